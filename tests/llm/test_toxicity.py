"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import math
import os
import zlib
from pathlib import Path

import pytest

from skyledger.llm.queries import toxicity_scores
from skyledger.llm.toxicity import (
    STARTER_LEXICON,
    THRESHOLD,
    Lexicon,
    learn_lexicon,
    toxicity_score,
)
from skyledger.operators.frames import create_local_frame
from tests.llm.support import (
    LABELS_SCHEMA,
    applied,
    documents,
    generate_text,
    query_corpus,
    read_texts,
    write_corpus,
)
from tests.support.compare import assert_same_rows

LEXICON = Lexicon(
    {"loser": 1.0, "idiot*": 2.0, "trash": 0.5, "go away": 0.25}, ("trash can",)
)


def compute_raw_scores(spark, texts):
    scores = applied(spark, toxicity_score("text", LEXICON), texts)
    return pytest.approx([-math.log(1 - score) for score in scores])


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_normalizes_homoglyphs_and_leetspeak(spark):
    obfuscated = [
        "LOSER!",
        "l0s3r",
        "1o$er",
        "lоsеr",
        "ｌｏｓｅｒ",
        "lo\u200bser",
        "loser$$$",
    ]
    assert compute_raw_scores(spark, obfuscated) == [1.0] * len(obfuscated)


def test_handles_words_stems_phrases_and_exceptions(spark):
    cases = {
        "closer losers": 0,
        "idiotic": 2,
        "go\n away, loser loser": 2.25,
        "the trash-can": 0,
        "trash can trash": 0.5,
        "trash cannot": 0.5,
        "10537": 0,
        "": 0,
        None: 0,
    }
    assert compute_raw_scores(spark, cases) == list(cases.values())


def test_match_at_end_of_text_gets_length_normalized_score(spark):
    texts = [f"{generate_text(count - 1, 1)} loser" for count in (100, 400, 250_000)]
    assert compute_raw_scores(spark, texts) == [1, 1 / 2, 1 / 50]


def test_learns_toxic_stem_but_not_co_occurring_words(spark):
    clean = [generate_text(50, seed) for seed in range(200)]
    toxic = [
        f"{generate_text(50, 1000 + i)} glurb{generate_text(1, i)}" for i in range(60)
    ]
    toxic += [f"{generate_text(50, 2000)} bystander glurbo"] * 10
    labels = [(i, int(i >= len(clean))) for i in range(len(clean + toxic))]

    lexicon = learn_lexicon(
        documents(spark, clean + toxic),
        create_local_frame(spark, labels, LABELS_SCHEMA),
    )

    scores = applied(
        spark, toxicity_score("text", lexicon), ["glurbish", "bystander", "idiot"]
    )
    assert [score >= THRESHOLD for score in scores] == [True, False, True]


def test_falls_back_to_starter_lexicon_when_a_class_is_missing(spark):
    labels = create_local_frame(spark, [(0, 1), (1, 0)], LABELS_SCHEMA)
    assert (
        learn_lexicon(documents(spark, ["a", "b"]), labels, max_examples=1)
        == STARTER_LEXICON
    )


def test_assigns_score_and_fold_to_every_row(spark, corpus):
    rows = toxicity_scores(spark, corpus).collect()
    folds = [(doc_id, is_held_out(doc_id)) for doc_id, _ in read_texts(corpus)]
    assert_same_rows([row[:2] for row in rows], folds)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = [
        (i, "glurb" if is_held_out(i) else generate_text(9, i), "web")
        for i in range(100)
    ]
    labels = [(i, int(is_held_out(i) or i == 0)) for i in range(100)]
    scores = toxicity_scores(spark, write_corpus(spark, tmp_path, docs, labels))
    assert {row.score for row in scores.filter("held_out").collect()} == {0}


def test_recall_and_precision_on_held_out_documents(spark):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = dict(query_corpus(folder, "SELECT doc_id, toxic FROM labels")[1])
    rows = toxicity_scores(spark, folder).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives / (true_positives + outcomes.count((1, 0))) >= 0.95
    assert true_positives / (true_positives + outcomes.count((0, 1))) >= 0.95
