"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good texts and one on bad texts. A text's *margin* is the
number of bytes the good dictionary saves over the bad one, per byte of text. Logistic calibration
converts the margin into the probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit, xxhash64

from tillhouse.llm.frames import bounded_sample
from tillhouse.llm.workers import apply_text_udf, prepare, text_bytes

# Compress in chunks so that back-references within a long text do not outweigh the dictionary.
_CHUNK_BYTES = 1024
# Smooth margins with a prior of this many bytes of average text, to stabilize short texts.
_PRIOR_BYTES = 100
_LEVEL = 3
_FOLDS = 4

_MODEL_SCHEMA = (
    "good binary, bad binary, mean_margin double, slope double, intercept double"
)


def _split_chunks(text: bytes) -> list[bytes]:
    num_chunks = -(-len(text) // _CHUNK_BYTES)
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _train_dictionary(texts: Iterable[bytes], max_bytes: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _split_chunks(text)]
    if sum(map(len, chunks)) <= 8 * _CHUNK_BYTES:
        return b"".join(chunks)[
            :max_bytes
        ]  # Too little training data; use the raw text instead.
    return zstandard.train_dictionary(
        max_bytes, chunks, k=200, d=6, level=_LEVEL
    ).as_bytes()


@dataclass(frozen=True)
class CompressionDictionaries:
    """Serialized Zstandard dictionaries for good and bad texts."""

    good: bytes
    bad: bytes

    @classmethod
    def train(
        cls, texts: np.ndarray, is_good: np.ndarray, max_bytes: int
    ) -> CompressionDictionaries:
        """Train one dictionary of at most `max_bytes` bytes per class.

        Lines found in both classes are excluded. Such boilerplate carries no signal, but would
        strongly bias the score if it happened to end up in only one dictionary.
        """
        bad_lines = {line for text in texts[~is_good] for line in text.splitlines()}
        good_lines = (line for text in texts[is_good] for line in text.splitlines())
        shared_lines = bad_lines.intersection(good_lines)

        def remove_shared_lines(text: bytes) -> bytes:
            return b"\n".join(
                line for line in text.splitlines() if line not in shared_lines
            )

        texts_by_class = (
            map(remove_shared_lines, texts[mask]) for mask in (is_good, ~is_good)
        )
        return cls(
            *(
                _train_dictionary(class_texts, max_bytes)
                for class_texts in texts_by_class
            )
        )

    def savings(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per text by using the good dictionary instead of the bad one."""
        compress_good, compress_bad = (
            compressor.compress for compressor in self._compressors
        )
        saved = [
            sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in _split_chunks(text)
            )
            for text in texts
        ]
        return np.array(saved, float)

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                _LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
            )
            for data in (self.good, self.bad)
        ]


def _compute_margins(
    savings: np.ndarray, texts: Sequence[bytes], mean_margin: float
) -> np.ndarray:
    sizes = np.array([len(text) for text in texts])
    return (savings + mean_margin * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def calibrate(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit a slope and intercept with Platt scaling. Label smoothing keeps them finite."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        )

    weights = np.zeros(2)
    for _ in range(100):
        scores = _logistic(features @ weights)
        hessian = (features.T * (scores * (1 - scores))) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - scores))
        # Backtrack, since an outlier can make a full Newton step overshoot.
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class QualityModel:
    """Trained dictionaries, the mean margin and the logistic calibration parameters."""

    dictionaries: CompressionDictionaries
    mean_margin: float
    slope: float
    intercept: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text, given as bytes, is good."""
        texts = texts.to_pylist()
        margins = _compute_margins(
            self.dictionaries.savings(texts), texts, self.mean_margin
        )
        return pa.array(_logistic(self.slope * margins + self.intercept))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 32 * 2**20,
    dictionary_bytes: int = 256 * 2**10,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the texts of `docs` that `labels` marks with `quality` 1 (good) or 0 (bad).

    Training runs in one task on a hash-based sample of at most `sample_rows` full texts and
    `sample_bytes` bytes. Calibration uses out-of-fold margins. Empty texts are ignored, as are
    labels that are null, have another value or match no document. Samples are deduplicated by text
    and label. With no labels, every score is 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    sampled_labels = bounded_sample(
        valid_labels.join(docs, "doc_id", "left_semi"), "doc_id", sample_rows, seed
    )
    size = length("text")
    sort_keys = [xxhash64(lit(seed), "text"), "quality"]
    sample = (
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(size.between(1, sample_bytes))
        .select("text", "quality")
        .distinct()
        .orderBy(*sort_keys)
        .limit(sample_rows)
        .withColumn("filled", F.sum(size).over(Window.orderBy(*sort_keys)))
        .filter(col("filled") <= sample_bytes)
    )
    prepare(docs.sparkSession)
    model_df = sample.groupBy().applyInArrow(
        lambda table: _fit(table, dictionary_bytes), _MODEL_SCHEMA
    )
    good_dict, bad_dict, *calibration = next(
        iter(model_df.collect()), (b"", b"", 0.0, 0.0, 0.0)
    )
    return QualityModel(
        CompressionDictionaries(bytes(good_dict), bytes(bad_dict)), *calibration
    )


def _fit(sample: pa.Table, dictionary_bytes: int) -> pa.Table:
    """Fit the model and return its parameters as a single-row table."""
    sample = sample.sort_by("filled")
    texts = sample["text"].to_numpy()
    is_good = sample["quality"].to_numpy() == 1
    savings = np.zeros(len(texts))
    fold_ids = np.arange(len(texts)) % _FOLDS
    for held_out in (fold_ids == fold for fold in range(_FOLDS)):
        dictionaries = CompressionDictionaries.train(
            texts[~held_out], is_good[~held_out], dictionary_bytes
        )
        savings[held_out] = dictionaries.savings(texts[held_out])
    mean_margin = float(savings.sum() / max(sum(map(len, texts)), 1))
    slope, intercept = calibrate(_compute_margins(savings, texts, mean_margin), is_good)
    params = asdict(CompressionDictionaries.train(texts, is_good, dictionary_bytes))
    params |= {"mean_margin": mean_margin, "slope": slope, "intercept": intercept}
    return pa.Table.from_pylist([params])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column between 0 and 1, computed solely from each document's full text.

    Null or empty texts get the score of average text, and identical texts get identical scores.
    Preserves all rows and requires no shuffle.
    """
    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, model.scores, "double")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `score_quality` score is at least `threshold`."""
    return docs.filter(
        apply_text_udf(docs.sparkSession, model.scores, "double") >= threshold
    )
