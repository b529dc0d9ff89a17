"""A text quality classifier based on two zstandard dictionaries.

One dictionary is trained on good text and one on bad. The main feature is the difference between
the two compressed sizes, normalised by text length: the more bytes the good dictionary saves, the
more likely the text is good. A logistic regression, fitted on held-out labelled documents,
converts that difference into a probability.

A difference near zero is ambiguous: very short texts compress under neither dictionary, and highly
repetitive texts compress to almost nothing under both. The model therefore also uses inverse text
length and compression ratio as features.
"""

import base64
import json
import math
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.llm.batches import map_column
from deedlake.sources.scratch import checkpoint

_COMPRESSION_LEVEL = 3
_EXCERPT_CHARS = 2048
_CALIBRATION_INTERVAL = 3
_NEWTON_STEPS = 100
_PADDING_BYTES = 200
# Prior standard deviation of each coefficient. The first is for the compressed size difference.
_PRIOR_STDDEVS = np.array([200.0, 5.0, 5.0, 5.0])


@dataclass(frozen=True)
class CompressionClassifier:
    """Scores texts by compressing them in blocks of ``block_bytes``. In a single stream, a long
    text would soon act as its own dictionary, and only its start would affect the score.
    """

    good: bytes
    bad: bytes
    block_bytes: int
    curve: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the full text is good.

        Null and empty texts are scored like very short texts. Only the ``text`` column is read.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(_logistic(self.evidence(texts) @ self.curve))

        return docs.withColumn(
            "score", map_column(score_batch, F.col("text"), "double")
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute the feature matrix, with one row per text.

        The columns are normalised size difference, compression ratio, inverse length and intercept.
        """

        def compute_sizes(text: bytes | None) -> list[int]:
            blocks = _split_into_blocks(text or b"", self.block_bytes)
            compressed_sizes = (
                sum(map(len, map(c.compress, blocks))) for c in self._compressors
            )
            return [*compressed_sizes, len(text or b"")]

        rows = [
            compute_sizes(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        # Pad every size, as if with incompressible bytes, to avoid division by zero.
        good_size, bad_size, raw_size = np.array(rows).T + _PADDING_BYTES
        return np.column_stack(
            [
                x / raw_size
                for x in (bad_size - good_size, good_size, _PADDING_BYTES, raw_size)
            ]
        )

    def to_json(self) -> str:
        encoded = [
            base64.b64encode(dictionary).decode()
            for dictionary in (self.good, self.bad)
        ]
        return json.dumps([*encoded, self.block_bytes, self.curve])

    @classmethod
    def from_json(cls, text: str) -> "CompressionClassifier":
        good, bad, block_bytes, coefs = json.loads(text)
        return cls(
            base64.b64decode(good), base64.b64decode(bad), block_bytes, tuple(coefs)
        )

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            )
            for dictionary in (self.good, self.bad)
        ]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 3000,
    dictionary_bytes: int = 110 << 10,
    block_bytes: int = 512,
) -> CompressionClassifier:
    """Fit a classifier from ``labels``, which maps ``doc_id`` to ``label`` (1 good, 0 bad).

    Up to ``rows_per_class`` documents per class are sampled by a hash of their id. Two thirds
    contribute an excerpt to their class's dictionary; the rest are held out in full for calibration.
    Null, conflicting and unmatched labels are ignored, and duplicate rows count once. If either
    class has no examples, every text is scored with the smoothed proportion of good labels.
    """
    valid_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    valid_labels = checkpoint(valid_labels.select("doc_id", "label"))
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    prior_coefs = (
        0.0,
        0.0,
        0.0,
        math.log((class_sizes.get(1, 0) + 1) / (class_sizes.get(0, 0) + 1)),
    )
    if len(class_sizes) < 2:
        return CompressionClassifier(b"", b"", block_bytes, prior_coefs)

    examples = _sample_examples(docs, valid_labels, rows_per_class)
    excerpts = (
        examples.filter("NOT calibrates")
        .select("doc_id", "label", _sample_excerpt())
        .collect()
    )
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for _, label, excerpt in sorted(excerpts):
        samples[label] += _split_into_blocks(excerpt.encode(), block_bytes)
    # Size both dictionaries for the minority class, or the larger would compress any text better.
    dict_size = min(
        dictionary_bytes, *(sum(map(len, blocks)) // 2 for blocks in samples.values())
    )
    good_dict, bad_dict = (
        _train_dictionary(samples[label], dict_size) for label in (1, 0)
    )
    model = CompressionClassifier(good_dict, bad_dict, block_bytes, prior_coefs)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(model.evidence(texts).tolist())

    holdout = examples.filter("calibrates")
    points = holdout.select(
        "label", map_column(extract_features, F.col("text"), "array<double>")
    )
    return replace(
        model, curve=_calibrate(sorted(points.collect()), class_sizes, prior_coefs)
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample documents from each class and assign them to the training or calibration split.

    Identical texts go to the same split to prevent data leakage.
    """
    bad_labels, good_labels = (
        labels.filter(f"label = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    return checkpoint(
        docs.select("doc_id", "text")
        .join(F.broadcast(bad_labels.union(good_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
        .withColumn("calibrates", F.xxhash64("text") % _CALIBRATION_INTERVAL == 0)
    )


def _sample_excerpt() -> Column:
    """Take an excerpt at a hash-based offset, so long documents do not dominate training."""
    n_offsets = F.greatest(F.length("text") - _EXCERPT_CHARS + 1, F.lit(1))
    return F.substring("text", F.pmod(F.hash("text"), n_offsets) + 1, _EXCERPT_CHARS)


def _split_into_blocks(text: bytes, max_bytes: int) -> list[bytes]:
    """Split ``text`` into evenly sized blocks of at most ``max_bytes`` bytes."""
    n = math.ceil(len(text) / max_bytes)
    return [text[len(text) * k // n : len(text) * (k + 1) // n] for k in range(n)]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[-size:]


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _calibrate(
    points: list[tuple], class_sizes: dict[int, int], prior_coefs: tuple
) -> tuple[float, ...]:
    """Fit a logistic regression to ``(label, features)`` points using Newton's method.

    Points are reweighted to the true class proportions. The fit starts from ``prior_coefs``, and a
    Gaussian prior centred on them keeps the coefficients finite when the classes are separable.
    """
    labels = np.array([label for label, _ in points], dtype=int)
    sample_counts = np.bincount(labels, minlength=2)
    class_totals = np.array([class_sizes[0], class_sizes[1]])
    if not sample_counts.all():
        return prior_coefs
    coefs, features = np.array(prior_coefs), np.array([vector for _, vector in points])
    weights = (class_totals / class_totals.sum() * len(labels) / sample_counts)[labels]

    def loss(candidate: np.ndarray) -> float:
        logits = features @ candidate
        z_scores = (candidate - prior_coefs) / _PRIOR_STDDEVS
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + z_scores @ z_scores / 2
        )

    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ coefs)
        gradient = (
            features.T @ (weights * (probs - labels))
            + (coefs - prior_coefs) / _PRIOR_STDDEVS**2
        )
        hessian = features.T * (weights * probs * (1 - probs)) @ features + np.diag(
            _PRIOR_STDDEVS**-2
        )
        step = np.linalg.solve(hessian, gradient)
        next_coefs = min(
            (coefs - step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(next_coefs) >= loss(coefs):
            break
        coefs = next_coefs
    return tuple(coefs.tolist())
