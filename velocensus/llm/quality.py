"""Classify text quality by comparing compressed sizes under two Zstandard dictionaries."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocensus.llm.batches import configure_arrow_batch_size, text_slices
from velocensus.llm.frames import bounded_sample, uniform
from velocensus.session import register_module_by_value
from velocensus.storage.scratch import materialize, short_lived_scratch

register_module_by_value(__name__)

_COMPRESSION_LEVEL = 3
# Compress in passages of this size; longer inputs mostly reference themselves, not the dictionary.
_PASSAGE_BYTES = 1024
# Maximum bytes of each sampled document used for dictionary training.
_EXCERPT_BYTES = 2048
# Training data must exceed the dictionary size so that only common patterns are retained.
_TRAINING_RATIO = 2
_MIN_DICTIONARY_BYTES = 1024
# Smoothing term added to each text's length so a few bytes cannot dominate a short text's score.
_PRIOR_BYTES = 100


class QualityModel(NamedTuple):
    """The two compression dictionaries and the logistic weights that calibrate the score."""

    bad_dictionary: bytes
    good_dictionary: bytes
    weights: tuple[float, ...]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_size: int = 8000,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Fit a model on at most ``sample_size`` documents that ``labels`` marks 1 (good) or 0 (bad).

    Half of the sample trains the per-label dictionaries, using one excerpt per document. The other
    half is compressed in full with both dictionaries to calibrate the score. Duplicate texts go
    to the same split, so memorised training texts cannot leak into calibration.

    Labels are ignored if they are null, neither 0 nor 1, conflicting, or have no matching document.
    Each key counts once. With no labels every score is 0.5, and with only one class the scores are
    biased toward that class.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")
    )
    consistent_labels = (
        labels.filter(F.col(label).isin(0, 1))
        .groupBy(F.col(key).alias("key"))
        .agg(F.avg(label).alias("label"))
        .filter("label IN (0, 1)")
    )
    with short_lived_scratch():
        matched_labels = materialize(
            consistent_labels.join(texts.select("key").distinct(), "key")
        )
        sampled_labels = F.broadcast(bounded_sample(matched_labels, "key", sample_size))
        sample = materialize(
            texts.join(sampled_labels, "key")
            .groupBy("key", "label")
            .agg(F.max("text").alias("text"))
        )
        is_train = uniform("text") < 0.5
        bad_dict, good_dict = _train_dictionaries(
            sample.filter(is_train), dictionary_bytes
        )
        calibration_rows = (
            sample.filter(~is_train)
            .select("label", *_compression_features("text", bad_dict, good_dict))
            .collect()
        )
    calibration_data = np.array(sorted(calibration_rows), np.float64).reshape(-1, 4)
    return QualityModel(
        bad_dict,
        good_dict,
        tuple(
            _fit_platt_scaling(calibration_data[:, 1:], calibration_data[:, 0]).tolist()
        ),
    )


def quality_score(model: QualityModel, text: str = "text") -> Column:
    """Return the probability that a text is high quality, based only on the text itself.

    The full text is compressed regardless of length, and null is scored as an empty string. Rows
    are scored independently, with no shuffle.
    """
    features = _compression_features(text, model.bad_dictionary, model.good_dictionary)
    logit = sum(weight * feature for weight, feature in zip(model.weights, features))
    return 1 / (1 + F.exp(-logit))


def _train_dictionaries(sample: DataFrame, max_bytes: int) -> list[bytes]:
    """Train the bad and good dictionaries. Calibration corrects for any difference in size."""
    max_offset = F.greatest(F.octet_length("text") - _EXCERPT_BYTES, F.lit(0))
    start = (uniform("text", F.lit("passage")) * max_offset).cast("int") + 1
    excerpt = F.substring(F.col("text").cast("binary"), start, _EXCERPT_BYTES)
    rows = sorted(
        sample.select(F.xxhash64("text"), "label", excerpt).distinct().collect()
    )
    excerpts_by_label = [
        [bytes(data) for _, label, data in rows if label == target_label]
        for target_label in (0, 1)
    ]
    return [_train_dictionary(excerpts, max_bytes) for excerpts in excerpts_by_label]


def _train_dictionary(excerpts: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary, falling back to the raw excerpts if there is too little training data."""
    supported_bytes = sum(map(len, excerpts)) // _TRAINING_RATIO
    size = max(min(supported_bytes, max_bytes), _MIN_DICTIONARY_BYTES)
    try:
        return zstandard.train_dictionary(
            size, excerpts, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(excerpts)[:size]


def _compression_features(text: str, bad_dict: bytes, good_dict: bytes) -> list[Column]:
    """Build the three feature columns for the logistic model.

    These are the fraction of bytes the good dictionary saves over the bad one, the prior's
    fraction of the smoothed length, and a constant for the intercept.
    """

    @F.arrow_udf("long")
    def bytes_saved(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compress_bad, compress_good = (
            zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            ).compress
            for dictionary in (bad_dict, good_dict)
        )

        def compute_savings(data: bytes) -> int:
            passages = (
                data[offset : offset + _PASSAGE_BYTES]
                for offset in range(0, len(data), _PASSAGE_BYTES)
            )
            return sum(
                len(compress_bad(passage)) - len(compress_good(passage))
                for passage in passages
            )

        for texts in text_slices(batches):
            yield pa.array(
                [compute_savings(data) for data in texts.cast("binary").to_pylist()],
                pa.int64(),
            )

    smoothed_length = (
        F.coalesce(F.octet_length(text).cast("long"), F.lit(0)) + _PRIOR_BYTES
    )
    return [
        bytes_saved(text) / smoothed_length,
        _PRIOR_BYTES / smoothed_length,
        F.lit(1.0),
    ]


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling weights. Smoothed targets keep them finite when classes are separable."""
    n_good = labels.sum()
    targets = np.where(
        labels == 1, (n_good + 1) / (n_good + 2), 1 / (len(labels) - n_good + 2)
    )
    ridge = np.array([1e-6, 1e-1, 1e-6])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(40):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - targets) + ridge * weights
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.diag(ridge)
        newton_step = np.linalg.solve(hessian, gradient)
        weights = min(
            (weights - newton_step / 4**n_backtracks for n_backtracks in range(6)),
            key=loss,
        )
    return weights
