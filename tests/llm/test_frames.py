"""Test that corpus operators limit Arrow batch sizes and shuffle documents only once."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.frames import PYTHON_BATCH_BYTES, limit_arrow_batch_size, read_table
from skyledger.llm.mixing import apply_mix_plan, plan_mix
from skyledger.llm.near_duplicates import drop_near_duplicates
from tests.llm.support import generate_text, write_corpus
from tests.support.compare import settings

TEXT_BYTES = 100_000


def measure_max_batch_bytes(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )
    return (
        texts_df.mapInArrow(count_batch_rows, "rows long").agg(F.max("rows")).first()[0]
        * TEXT_BYTES
    )


@pytest.mark.parametrize("own_size", [None, 10_000_000])
def test_limits_batch_size_unless_session_overrides_it(spark, own_size):
    session = spark.newSession()
    if own_size:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_size)
    limit_arrow_batch_size(session)
    assert measure_max_batch_bytes(session) == pytest.approx(
        own_size or PYTHON_BATCH_BYTES, abs=TEXT_BYTES
    )


@pytest.mark.parametrize(
    "select",
    [drop_near_duplicates, lambda docs_df: apply_mix_plan(docs_df, plan_mix(docs_df))],
)
def test_selecting_documents_shuffles_them_once(spark, tmp_path, capsys, select):
    folder = write_corpus(
        spark, tmp_path, [(i, generate_text(20, i % 8), "web") for i in range(10)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        selected_df = select(read_table(spark, folder, "documents"))
        selected_df.collect()
    selected_df.explain("formatted")

    plan_tree, *nodes = capsys.readouterr().out.strip().split("\n\n")
    final_plan = plan_tree.partition("== Initial Plan ==")[0]
    exchanges = [node for node in nodes if f"Exchange {node.split()[0]}" in final_plan]
    # During deduplication, documents are shuffled in the aggregation buffer of "first".
    assert (
        sum("document#" in exchange or "first#" in exchange for exchange in exchanges)
        == 1
    )
