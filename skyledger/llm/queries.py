"""Named reports over a corpus directory containing ``documents``, ``labels`` and ``embeddings``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import licenses, personal_data, secrets, toxicity
from skyledger.llm.embedding_duplicates import link_embeddings
from skyledger.llm.expressions import format_spans
from skyledger.llm.frames import read_table
from skyledger.llm.language_model import score_documents
from skyledger.llm.license_rules import PHRASE_PRIORITY
from skyledger.llm.mixing import plan_mix
from skyledger.llm.near_duplicates import duplicate_classes
from skyledger.llm.packing import tokenize_and_split, pack_pieces


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licenses each document mentions and the positions of its base license phrases.

    The ``base`` columns count every occurrence of the three base phrases. ``labels`` adds the
    signature rule detections, and ``score`` is the confidence of the strongest match.
    """
    docs = read_table(spark, corpus_dir, "documents")
    scanned = docs.select("doc_id", F.inline(F.array(licenses.scan_licenses("text"))))
    phrases = F.filter("matches", lambda match: match.priority == PHRASE_PRIORITY)
    detections = F.concat(phrases, licenses.filter_detections(F.col("matches")))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases.start).cast("long").alias("first_word"),
        F.array_max(phrases.start).cast("long").alias("last_word"),
        _join_distinct_labels(phrases.label).alias("base_labels"),
        _join_distinct_labels(detections.label).alias("labels"),
        licenses.confidence(detections).alias("score"),
    )


def embedding_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each embedding's neighbour count (cosine >= 0.95) and its connected component."""
    return link_embeddings(read_table(spark, corpus_dir, "embeddings"))


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on six sevenths of the corpus."""
    scores = score_documents(
        read_table(spark, corpus_dir, "documents"), training=~_is_held_out(7)
    )
    return scores.select(
        "doc_id", _is_held_out(7).alias("held_out"), *scores.columns[2:]
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document piece's position in 1,024-token sequences and its token ids' CRC-32."""
    return packing_manifest(read_table(spark, corpus_dir, "documents"))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the packed pieces of ``docs``, with a checksum in place of their token ids."""
    pieces = tokenize_and_split(docs)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained on three quarters of the labels."""
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    lexicon = toxicity.learn_lexicon(docs, labels.filter(~_is_held_out(4)))
    scored = docs.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        toxicity.toxicity_score("text", lexicon).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def personal_data_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report personal data spans per document, with counts and a digest of the four base kinds."""
    docs = read_table(spark, corpus_dir, "documents")
    doc_spans = docs.select(
        "doc_id", personal_data.find_personal_data("text").alias("spans")
    )
    return _span_report(
        doc_spans, F.filter("spans", lambda span: span.base), personal_data.BASE_KINDS
    )


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report secret spans per document, with counts and a digest of the known-pattern matches."""
    docs = read_table(spark, corpus_dir, "documents")
    doc_spans = docs.select(
        "doc_id", F.explode(F.array(secrets.find_secrets("text"))).alias("spans")
    )
    kinds = [rule.kind for rule in secrets.SECRET_PATTERNS]
    return _span_report(
        doc_spans, F.filter("spans", lambda span: span.kind.isin(kinds)), kinds
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word count in the default mix, with its source's size and target."""
    plan = plan_mix(read_table(spark, corpus_dir, "documents"))
    sampled_words = F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0))
    first_position = F.min(F.when(F.col("taken"), F.col("position")))
    return (
        plan.groupBy("row_id", "doc_id", "size", "source_size", "target")
        .agg(sampled_words.alias("taken"), first_position.alias("first_position"))
        .drop("row_id")
    )


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a near-duplicate class, using five-word shingles and a 0.8 threshold."""
    return duplicate_classes(read_table(spark, corpus_dir, "documents"))


def _is_held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` folds by hashing the document id; null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _span_report(
    doc_spans: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    return doc_spans.select(
        "doc_id",
        *map(count_spans, kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
