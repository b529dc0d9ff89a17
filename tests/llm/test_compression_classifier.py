import random
import statistics
import zlib

import pytest

from deedlake.llm import jobs
from deedlake.llm.compression_classifier import CompressionClassifier, fit_classifier
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, label int"


def junk(rng: random.Random, n_words: int) -> str:
    """Generate deliberately corrupted text."""
    return corpus.prose(rng, n_words).upper().replace(" ", "$$$ ")


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    quality = dict(corpus.sample_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = jobs.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out = [
        (row, quality[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in quality
    ]
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row, true_label in held_out
            if true_label == label
        ]
        assert statistics.fmean(is_correct) >= 0.9
    assert statistics.fmean((row.score - label) ** 2 for row, label in held_out) < 0.03


def test_edge_case_rows_are_scored_on_full_text_only(spark):
    rng = random.Random(1)
    texts = [(corpus.prose if n % 2 else junk)(rng, 150) for n in range(120)]
    labels = [(n, n % 2) for n in range(120)] + [
        (1, 1),
        (2, 1),
        (3, None),
        (None, 0),
        (777, 0),
    ]
    docs = corpus.documents(spark, [*enumerate(texts), (5, texts[5]), (None, None)])
    docs = corpus.with_clashing_columns(docs, "label")
    model = fit_classifier(
        docs, corpus.table(spark, LABELS_SCHEMA, labels), rows_per_class=50
    )
    reversed_labels = corpus.table(spark, LABELS_SCHEMA, labels[::-1])
    assert model == fit_classifier(docs, reversed_labels, rows_per_class=50)

    clean = corpus.prose(rng, 2000)
    rows = [
        (1, clean),
        (None, clean),
        (2, f"{clean} {junk(rng, 100_000)}"),
        (3, None),
        (4, ""),
    ]
    unseen_docs = corpus.with_clashing_columns(corpus.documents(spark, rows), "score")
    scored = (
        CompressionClassifier.from_json(model.to_json()).score(unseen_docs).collect()
    )
    scores = {row.doc_id: row.score for row in scored}
    assert (
        scores[1] == scores[None] > 0.8
        and scores[2] < 0.2
        and 0 < scores[3] == scores[4] < 1
    )
    assert corpus.clashing_columns_preserved(scored)


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (2, 0)], 1 / 2)]
)
def test_falls_back_to_smoothed_class_prior_with_too_few_labels(spark, labels, score):
    docs = corpus.documents(spark, [(1, "a"), (2, None)])
    model = fit_classifier(docs, corpus.table(spark, LABELS_SCHEMA, labels))
    scores = [row.score for row in model.score(docs).collect()]
    assert scores == pytest.approx([score] * 2, abs=0.01)
    assert model.score(corpus.documents(spark, [])).isEmpty()
