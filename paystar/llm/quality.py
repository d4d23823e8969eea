"""Text quality from a logistic regression on hashed word n-grams.

A text's features are its words and word pairs, once as written (in lower case) and once by
shape: lower case, capitalised, upper case, a number, a repeat of the word before, or the run of
punctuation itself.  Shapes let the model judge words that it never saw.  Each feature is hashed to
a weight and counts by its share of the text, so a score is one sparse dot product.  Weights are
learned one labelled text at a time by follow-the-regularised-leader updates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.samples import id_remainder, labelled_sample
from paystar.llm.text_arrays import find_tokens, hash_tokens, map_texts, mix, slices, text_buffers

BITS = 18
ACCEPT = 0.3
_SCORE = T.StructType([T.StructField("score", T.DoubleType())])
_LOWER, _CAPITALISED, _UPPER, _NUMBER, _REPEAT = np.arange(1, 6, dtype=np.uint64)

_BYTES = np.arange(256)
_IS_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_IS_LOWER = (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_IS_DIGIT = (_BYTES >= ord("0")) & (_BYTES <= ord("9"))
_TO_LOWER = np.where(_IS_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
# Byte classes of tokens: 0 white space and control characters, 1 words, 2 punctuation.
_CLASSES = np.where(_IS_UPPER | _IS_LOWER | _IS_DIGIT | (_BYTES >= 0x80), 1, np.where(_BYTES <= 0x20, 0, 2)).astype(
    np.uint8
)


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float


def _shapes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray, opening: np.ndarray
) -> np.ndarray:
    def count(of: np.ndarray) -> np.ndarray:
        before = np.concatenate(([0], np.cumsum(of[data], dtype=np.int32)))
        return before[ends] - before[starts]

    upper, lower = count(_IS_UPPER), count(_IS_LOWER)
    shape = np.where(upper == 0, _LOWER, np.where(lower == 0, _UPPER, _CAPITALISED))
    shape = np.where(_IS_DIGIT[data[starts]], _NUMBER, shape)
    repeat = np.zeros(len(words), bool)
    repeat[1:] = words[1:] == words[:-1]
    repeat[opening] = False
    shape = np.where(repeat, _REPEAT, shape)
    return np.where(_CLASSES[data[starts]] == 2, words, shape)


def ngram_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, four for each token (row), and the number of tokens before each text."""
    data, offsets = text_buffers(column)
    starts, ends, first = find_tokens(data, offsets, _CLASSES)
    if not len(starts):
        return np.zeros((0, 4), np.int64), first
    words = hash_tokens(_TO_LOWER[data], starts, ends)
    opening = first[:-1][first[:-1] < len(words)]  # where a text begins; its first token follows nothing
    shapes = mix(_shapes(data, starts, ends, words, opening) + np.uint64(11))
    found = np.empty((len(words), 4), np.uint64)
    for k, tokens in enumerate((words, shapes)):
        previous = np.roll(tokens, 1)
        previous[opening] = 0
        found[:, 2 * k] = tokens * np.uint64(2 * k + 3)
        found[:, 2 * k + 1] = tokens * np.uint64(0xD6E8FEB86659FD93) + mix(previous + np.uint64(k))
    return (found >> np.uint64(64 - BITS)).astype(np.int64), first


def score_texts(column: pa.Array, model: QualityModel) -> np.ndarray:
    """The probability that each text is good; an empty text gets that of the bias alone."""
    found, first = ngram_features(column)
    sums = np.concatenate(([0.0], np.cumsum(model.weights[found].sum(axis=1), dtype=np.float64)))
    logit = model.bias + (sums[first[1:]] - sums[first[:-1]]) / np.maximum(np.diff(first), 1)
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def train(
    good: list[str],
    bad: list[str],
    passes: int = 4,
    alpha: float = 2.0,
    beta: float = 0.05,
    l1: float = 0.002,
    l2: float = 0.01,
) -> QualityModel:
    """Weights from follow-the-regularised-leader updates over both classes in a fixed mixed order."""
    texts = pa.array([*good, *bad], pa.string())
    marks = np.array([1.0] * len(good) + [0.0] * len(bad))
    examples = []
    for part in slices(texts):
        found, first = ngram_features(part)
        for a, b in zip(first[:-1], first[1:], strict=True):
            places, counts = np.unique(found[a:b], return_counts=True)
            examples.append((places, counts / max(b - a, 1)))
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias_z, bias_n = 0.0, 0.0

    def leader(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    # Each class weighs the same in total, however many texts it has.
    worth = np.where(marks == 1, 1 / max(len(good), 1), 1 / max(len(bad), 1)) * len(marks) / 2
    order = np.random.default_rng(3)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            places, shares = examples[k]
            own_z, own_n = z[places], n[places]
            weights = leader(own_z, own_n)
            bias = -bias_z / ((1 + np.sqrt(bias_n)) / 0.1)
            error = (1 / (1 + np.exp(-np.clip(weights @ shares + bias, -30, 30))) - marks[k]) * worth[k]
            slope = error * shares
            more = own_n + slope**2
            z[places] = own_z + slope - (np.sqrt(more) - np.sqrt(own_n)) / alpha * weights
            n[places] = more
            bias_z += error - (np.sqrt(bias_n + error**2) - np.sqrt(bias_n)) / 0.1 * bias
            bias_n += error**2
    return QualityModel(leader(z, n).astype(np.float32), float(-bias_z / ((1 + np.sqrt(bias_n)) / 0.1)))


def learn_quality(documents: DataFrame, labels: DataFrame, per_class: int = 2_000) -> QualityModel:
    """Fit the model on up to ``per_class`` documents of each ``quality`` label, 1 for good and 0 for bad.

    With no labelled text at all every score is 0.5.
    """
    sample = labelled_sample(documents, labels, "quality", per_class)
    return train(sample[1], sample[0])


def score_quality(rows: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that the whole text is good.

    Null, empty and blank texts get the score of a text without features.  Equal texts score alike.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return map_texts(rows, text, keep, _SCORE, lambda texts: {"score": score_texts(texts, shared.value)})


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(id_remainder(F.col("doc_id"), 5) != 0)
    return score_quality(documents, learn_quality(documents, labels), ["doc_id"]).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )
