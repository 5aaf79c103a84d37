"""A text quality classifier based on two zstandard dictionaries.

One dictionary is trained on good text and one on bad. A text's *margin* is its compressed size with
the bad dictionary minus its compressed size with the good one, per byte of text. Texts are
compressed in short blocks, because a long stream soon matches against its own history and stops
using the dictionary.

Logistic regression on a separate calibration set converts the margin to a probability (Platt,
"Probabilistic outputs for support vector machines", 1999). The margin is noisy for short texts, so
it is shrunk towards a value fitted for them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    expr,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from leafleague.llm.batches import TextKernel, map_texts, sanitize_text
from leafleague.llm.tables import read_corpus, read_texts
from leafleague.sources.scratch import stage
from leafleague.sources.store import Store, Table
from leafleague.sources.tables import SourceLike

MAX_EXAMPLES = 10_000
MAX_TRAINING_BLOCKS = 16_000
BLOCK_BYTES = 512
DICTIONARY_BYTES = 2**16
FOLDS = 5

MODEL = Table(
    "compression_classifier",
    {"good": "binary", "bad": "binary", "weights": "array<double>"},
)

_LEVEL = 3
_SHORT_TEXT_BYTES = 256
_RIDGE = 0.01


@dataclass(frozen=True)
class CompressionClassifier:
    """A trained model: two dictionaries and the intercept, margin and shortness coefficients."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> CompressionClassifier:
        """Train on the documents whose `quality` in `labels` is 1 (good) or 0 (bad).

        At most `max_examples` documents are sampled by a hash of `doc_id`. Half of each class trains
        that class's dictionary, using at most `MAX_TRAINING_BLOCKS` blocks, and the other half is
        used for calibration. Duplicate ids are reduced to their minimum label and minimum text.
        With no labels, every score is 0.5.
        """
        examples = _sample_examples(docs, labels, max_examples)
        train_df = examples.filter("place % 2 = 1")
        good, bad = (
            _train_dictionary(train_df.filter(f"quality = {label}")) for label in (1, 0)
        )
        calibration_df = examples.filter("place % 2 = 0").select(
            *_build_features(good, bad), "quality"
        )
        matrix = np.array(sorted(calibration_df.collect()), float).reshape(-1, 4)
        return cls(
            good, bad, tuple(_fit_platt_scaling(matrix[:, :-1], matrix[:, -1]).tolist())
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CompressionClassifier:
        """Load the classifier most recently saved to `folder`."""
        row = Store(spark, folder).read(MODEL).first()
        if row is None:
            raise FileNotFoundError(f"No classifier has been saved in {folder}.")
        return cls(bytes(row.good), bytes(row.bad), tuple(row.weights))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the classifier to `folder` so that it can be reused on other corpora."""
        values = {"good": self.good, "bad": self.bad, "weights": list(self.weights)}
        model_df = spark.range(1, numPartitions=1).withColumns(
            {k: lit(v) for k, v in values.items()}
        )
        store = Store(spark, folder)
        store.commit(store.write(MODEL, model_df))

    def score(self) -> Column:
        """Return the probability that each row's `text` is good. Null text is treated as empty."""
        terms = zip(self.weights, _build_features(self.good, self.bad), strict=True)
        return 1 / (1 + exp(-sum(weight * feature for weight, feature in terms)))


def score_quality(
    spark: SparkSession,
    data: SourceLike,
    *,
    output: str | None = None,
    threshold: float = 0.3,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Train a classifier and score every document, saving the model to `output` if given.

    One id in five is `held_out` from training so that its label can be used for evaluation.
    """
    held_out = expr(f"(crc32(string(doc_id)) % {FOLDS}) <=> 0")
    docs = read_texts(spark, data)
    labels = read_corpus(spark, data, "labels")
    classifier = CompressionClassifier.fit(docs, labels.filter(~held_out), max_examples)
    if output:
        classifier.save(spark, output)
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents, returning `text`, `quality` and per-class row number `place`."""
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY quality ORDER BY xxhash64(doc_id)) AS place",
        )
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return stage(texts.groupBy("quality", "place").agg(F.min("text").alias("text")))


def _train_dictionary(examples: DataFrame) -> bytes:
    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [
                block
                for text in batch["text"].to_pylist()
                for block in _split_into_blocks(text)
            ]
            yield pa.record_batch({"block": pa.array(blocks, batch["text"].type)})

    blocks = examples.selectExpr("binary(text) AS text").mapInArrow(
        to_blocks, "block binary"
    )
    sampled_blocks = (
        blocks.distinct().orderBy(xxhash64("block")).limit(MAX_TRAINING_BLOCKS)
    )
    samples = sampled_blocks.toArrow()["block"].to_pylist()
    if sum(map(len, samples)) <= DICTIONARY_BYTES:
        # There is too little data to train on, so use the raw samples as the dictionary.
        return b"".join(samples)
    dictionary = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=200, d=6, level=_LEVEL
    )
    return dictionary.as_bytes()


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split the text into blocks of roughly equal size, each at most `BLOCK_BYTES`."""
    num_blocks = math.ceil(len(text) / BLOCK_BYTES)
    ends = (len(text) * i // num_blocks for i in range(1, num_blocks + 1))
    return [text[start:end] for start, end in itertools.pairwise([0, *ends])]


def _build_features(good: bytes, bad: bytes) -> list[Column]:
    """Build the feature columns: intercept, shrunk margin (per cent) and shortness (0 to 1)."""
    smoothed_size = zeroifnull(octet_length("text")) + _SHORT_TEXT_BYTES
    bytes_saved = map_texts(lambda: _make_bytes_saved_kernel(good, bad), "bigint")
    return [
        lit(1.0),
        100 * bytes_saved / smoothed_size,
        _SHORT_TEXT_BYTES / smoothed_size,
    ]


def _make_bytes_saved_kernel(good: bytes, bad: bytes) -> TextKernel:
    compress_good, compress_bad = (
        zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        ).compress
        for dictionary in (good, bad)
    )

    def compute_bytes_saved(texts: pa.StringArray) -> pa.Array:
        bytes_saved = [
            sum(
                len(compress_bad(block)) - len(compress_good(block))
                for block in _split_into_blocks(text)
            )
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(bytes_saved, pa.int64())

    return compute_bytes_saved


def _fit_platt_scaling(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, smoothing the labels to avoid overconfidence on small samples."""
    num_good = labels.sum()
    num_bad = (1 - labels).sum()
    targets = np.where(labels == 1, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _RIDGE / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = features.T * probs * (1 - probs) @ features + _RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, features.T @ (targets - probs) - _RIDGE * weights
        )
        if np.abs(step).max() < 1e-6:
            break
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
    return weights
