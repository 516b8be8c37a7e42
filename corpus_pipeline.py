"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the previous stage's output and the corpus directory. All but the last preserve
the input schema, so any of them can be skipped or run on its own. Null text is treated as empty
until the mixing stage, which drops documents with no words. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.frames import read_table, checkpoint_to_parquet
from skyledger.llm.mixing import apply_mix_plan, plan_mix
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.packing import tokenize_and_split, pack_pieces
from skyledger.llm.personal_data import redact
from skyledger.llm.toxicity import drop_toxic, learn_lexicon


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the ``labels`` table in ``sf_dir``."""
    return drop_toxic(docs, learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, if present, for non-null text."""
    redacted = docs.withColumn("text", redact("text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by the mix weights, so each appears zero, one or two times."""
    return apply_mix_plan(docs, plan_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents, pack them into 1,024-token sequences and return one row per piece.

    Each piece includes its token ``ids`` and their checksum, so the source text is not needed
    downstream. ``assemble_sequences`` converts the result to one padded row per sequence.
    """
    return pack_pieces(tokenize_and_split(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
