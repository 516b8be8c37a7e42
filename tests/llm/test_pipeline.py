"""Tests for each stage of the corpus pipeline on typical, edge-case and empty input."""

import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from skyledger.llm.frames import read_table, checkpoint_to_parquet
from skyledger.llm.packing import END_ID, assemble_sequences
from skyledger.llm.tokens import ID_TYPE, default_tokenizer_file
from skyledger.operators.frames import create_local_frame
from tests.llm.support import documents, generate_text, write_corpus
from tests.support.compare import bag


def test_stages_preserve_schema_and_row_invariants(spark, corpus):
    results = [read_table(spark, corpus, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_parquet(stage(spark, results[-1], corpus)))
    docs, non_toxic, deduplicated, redacted, mixed, pieces = results

    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert bag(deduplicated) <= bag(non_toxic) <= bag(docs)
    assert non_toxic.count() >= 0.8 * docs.count()
    assert set(bag(deduplicated, "text").values()) <= {1}
    assert bag(redacted, "doc_id", "source") == bag(deduplicated, "doc_id", "source")
    assert bag(mixed) <= bag(redacted) + bag(redacted)
    assert bag(pieces.filter("start = 0"), "doc_id") == bag(mixed, "doc_id")


def test_drops_toxic_and_duplicate_documents_and_redacts_pii(spark, tmp_path):
    # The insults and the email address are synthetic test data.
    texts = [
        generate_text(100, 1),
        generate_text(101, 1),
        f"{generate_text(50, 2)} you stupid 1d10t",
        f"{generate_text(100, 3)} a-rather-long-name.with-many-tokens@mail.example.org",
        f"{generate_text(100, 3)} [EMAIL]",
    ]
    folder = write_corpus(spark, tmp_path, [(*row, "web") for row in enumerate(texts)])
    redacted_reference = read_table(spark, folder, "documents").filter("doc_id = 4")

    pieces = corpus_pipeline.run(spark, folder)

    assert set(bag(pieces, "doc_id")) == {0, 3}
    expected = (
        corpus_pipeline.pack_sequences(spark, redacted_reference, folder)
        .first()
        .ids_crc32
    )
    assert set(bag(pieces.filter("doc_id = 3"), "ids_crc32")) == {expected}


def test_packed_output_contains_every_token(spark):
    texts = [generate_text(700, 1), generate_text(20, 2), "é 😀"]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())

    packed = corpus_pipeline.pack_sequences(spark, documents(spark, texts), "")

    pieces = sorted(packed.collect(), key=lambda piece: piece.start)
    for doc_id, text in enumerate(texts):
        ids = b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, ID_TYPE).tolist() == [*expected, END_ID]
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for piece in pieces:
        assert sequences[piece.sequence_id].startswith(
            piece.ids, piece.offset * ID_TYPE.itemsize
        )


def test_redaction_updates_character_count(spark):
    docs = create_local_frame(
        spark, [("é a@example.org", 15), (None, 3)], "text string, n_chars long"
    )
    redacted = corpus_pipeline.redact_personal_data(spark, docs, "")
    assert bag(redacted) == Counter([("é [EMAIL]", 9), (None, 3)])
