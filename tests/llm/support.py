"""Synthetic corpora and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.frames import create_local_frame
from tests.support.compare import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
LABELS_SCHEMA = "doc_id long, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key node group size queue row_id row_key training document position score length start offset"
    " rank piece spans matches skeleton toxic signature class_id place range _range _tie _id _row"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random three-syllable words that are not numeric and match no scanner pattern."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "hkmnprvz" for vowel in "aeou"]
    return ["".join(rng.choices(syllables, k=3)) for _ in range(count)]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


EDGE_CASE_ROWS = [
    (0, generate_text(60, 1), "a"),
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c ", "b"),
    (4, generate_text(40_000, 2), "b"),
    (5, generate_text(30, 3), "É"),
    (5, generate_text(30, 3), "É"),
    (6, generate_text(30, 4), "B"),
    (6, generate_text(30, 5), "B"),
    (None, generate_text(20, 6), None),
    (None, None, None),
    (-7, "Ünï cöde 😀 ДА \x00 İ one", ""),
    (2**62, "x", "a"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return create_local_frame(
        spark, [(*row, "web") for row in enumerate(texts)], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("own") for name in CONFLICTING_COLUMNS})


def applied(spark: SparkSession, column: Column, texts: Iterable[str | None]) -> list:
    """Evaluate an expression over the ``text`` column and return the values in input order."""
    rows = documents(spark, texts).select("doc_id", column).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def write_corpus(
    spark: SparkSession,
    folder: Path,
    docs: Sequence,
    labels: Sequence = (),
    vectors: Sequence = (),
) -> str:
    tables = {
        "documents": create_local_frame(spark, docs, DOCUMENTS_SCHEMA),
        "labels": create_local_frame(spark, labels, LABELS_SCHEMA),
        "embeddings": create_local_frame(spark, vectors, EMBEDDINGS_SCHEMA),
    }
    for name, df in tables.items():
        df = df if name == "labels" else with_conflicting_columns(df)
        df.coalesce(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def query_corpus(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against a corpus folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_texts(folder: str) -> list[tuple[int | None, str]]:
    return query_corpus(folder, "SELECT doc_id, coalesce(text, '') FROM documents")[1]


def assert_matches_corpus_sql(actual_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that ``actual_df`` matches the query result on the columns the query returns."""
    columns, expected = query_corpus(folder, sql)
    assert_same_rows(actual_df.select(*columns).collect(), expected)
