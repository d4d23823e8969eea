"""Toxicity from a bidirectional gated recurrent network over overlapping windows of words.

A word enters the network as its own learned vector, if it was frequent enough in training, and
as the mean vector of its character trigrams, so that unseen spellings still say something.  Two
gated recurrent layers read each window of 32 words forwards and backwards, attention pools their
states, and a logistic unit scores the window.  A text is as toxic as its worst window, and every
window of it is scored.  Training and scoring are numpy.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.samples import id_remainder, labelled_sample
from paystar.llm.text_arrays import filter_texts, find_tokens, hash_tokens, map_texts, slices, text_buffers

WINDOW, STRIDE = 32, 24
REJECT = 0.5
HIDDEN, WORD_SIZE, CHAR_SIZE = 8, 8, 8
_CHAR_ROWS = 4096
_BATCH = 4096
_SCORE = T.StructType([T.StructField("score", T.DoubleType())])

_BYTES = np.arange(256)
_TO_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)
_LETTERS = (((_TO_LOWER >= ord("a")) & (_TO_LOWER <= ord("z"))) | (_BYTES >= 0x80)).astype(np.uint8)

Parameters = dict[str, np.ndarray]


class ToxicityModel(NamedTuple):
    vocabulary: np.ndarray  # sorted hashes of the words with a vector of their own
    parameters: Parameters


class Windows(NamedTuple):
    """Windows of word numbers over some texts; row 0 of the words stands for "no word"."""

    words: np.ndarray  # (WINDOW, windows)
    owner: np.ndarray  # the text of each window
    hashes: np.ndarray  # of each distinct word
    trigrams: np.ndarray  # of all distinct words, one after the other
    trigram_starts: np.ndarray


def cut_windows(column: pa.Array) -> Windows:
    data, offsets = text_buffers(column)
    data = _TO_LOWER[data]
    starts, ends, first = find_tokens(data, offsets, _LETTERS)
    hashes, sample, number = np.unique(hash_tokens(data, starts, ends), return_index=True, return_inverse=True)
    start, size = starts[sample], (ends - starts)[sample]
    trigram_starts = np.cumsum(size) - size
    inside = np.arange(size.sum()) - np.repeat(trigram_starts, size)
    place = np.repeat(start, size) + inside
    before = np.where(inside > 0, data[place - 1], 0).astype(np.int64)
    after = np.where(inside < np.repeat(size, size) - 1, np.append(data, 0)[place + 1], 0)
    trigrams = (before * 961 + data[place] * 31 + after) % (_CHAR_ROWS - 1) + 1

    counts = np.diff(first)
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), windows)
    order = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    places = np.arange(WINDOW)[:, None] + (first[owner] + order * STRIDE)
    number = np.append(number.ravel() + 1, 0)
    words = number[np.where(places < first[owner + 1], places, len(number) - 1)]
    return Windows(words, owner, hashes, trigrams, trigram_starts)


def _known(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The vector row of each word; 0 for words outside the vocabulary."""
    if not len(vocabulary):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def _word_inputs(p: Parameters, rows: np.ndarray, trigrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Input vectors (inputs, 1 + words) of the distinct words, with zeros in front for "no word"."""
    inputs = np.zeros((WORD_SIZE + CHAR_SIZE, len(rows) + 1), np.float32)
    if len(rows):
        sizes = np.diff(np.append(starts, len(trigrams)))
        inputs[:WORD_SIZE, 1:] = p["words"][rows].T
        inputs[WORD_SIZE:, 1:] = (np.add.reduceat(p["chars"][trigrams], starts) / sizes[:, None]).T
    return inputs


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(gates: np.ndarray, words: np.ndarray, u: np.ndarray, steps: range, trace: list | None = None) -> np.ndarray:
    """States (WINDOW, HIDDEN, windows) of one recurrent layer that reads the words in the order of ``steps``.

    ``gates`` has a row for each distinct word: what it adds to the three gates.
    """
    states = np.empty((WINDOW, HIDDEN, words.shape[1]), np.float32)
    state = np.zeros((HIDDEN, words.shape[1]), np.float32)
    for t in steps:
        given = np.ascontiguousarray(gates[words[t]].T)
        own = u @ state
        opened = _sigmoid(given[: 2 * HIDDEN] + own[: 2 * HIDDEN])
        keep, reset = opened[:HIDDEN], opened[HIDDEN:]
        new = np.tanh(given[2 * HIDDEN :] + reset * own[2 * HIDDEN :])
        if trace is not None:
            trace.append((t, state, keep, reset, own[2 * HIDDEN :], new))
        state = new + keep * (state - new)
        states[t] = state
    return states


def _pool(p: Parameters, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention (WINDOW, windows), the pooled state and the logit of each window."""
    focus = np.where(words > 0, np.einsum("h,thn->tn", p["attention"], states), np.float32(-1e9))
    attention = np.exp(focus - focus.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tn,thn->hn", attention, states)
    return attention, pooled, p["out"] @ pooled + p["bias"]


def window_logits(windows: Windows, model: ToxicityModel) -> np.ndarray:
    p = model.parameters
    inputs = _word_inputs(p, _known(model.vocabulary, windows.hashes), windows.trigrams, windows.trigram_starts)
    ahead, back = (inputs.T @ p[f"w_{side}"].T + p[f"b_{side}"] for side in ("ahead", "back"))
    logits = np.empty(len(windows.owner), np.float32)
    for start in range(0, len(logits), _BATCH):
        words = windows.words[:, start : start + _BATCH]
        states = np.concatenate(
            (
                _read(ahead, words, p["u_ahead"], range(WINDOW)),
                _read(back, words, p["u_back"], range(WINDOW - 1, -1, -1)),
            ),
            axis=1,
        )
        logits[start : start + _BATCH] = _pool(p, states, words)[2]
    return logits


def score_texts(column: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The score of each text's worst window; 0 for a text without a word."""
    windows = cut_windows(column)
    worst = np.full(len(column), -np.inf)
    np.maximum.at(worst, windows.owner, window_logits(windows, model))
    return np.where(np.isneginf(worst), 0.0, 1 / (1 + np.exp(-np.clip(worst, -30, 30))))


def _slopes(
    p: Parameters, words: np.ndarray, inputs: np.ndarray, marks: np.ndarray, worth: np.ndarray
) -> tuple[Parameters, np.ndarray]:
    """Gradients of the mean weighted logistic loss over the windows, and of the word inputs."""
    slopes: Parameters = {}
    traces, states = {}, []
    for side, steps in (("ahead", range(WINDOW)), ("back", range(WINDOW - 1, -1, -1))):
        traces[side] = []
        gates = inputs.T @ p[f"w_{side}"].T + p[f"b_{side}"]
        states.append(_read(gates, words, p[f"u_{side}"], steps, traces[side]))
    both = np.concatenate(states, axis=1)
    attention, pooled, logits = _pool(p, both, words)
    error = ((_sigmoid(logits) - marks) * worth / len(marks)).astype(np.float32)
    slopes["out"], slopes["bias"] = pooled @ error, error.sum(keepdims=True)
    to_pooled = p["out"][:, None] * error
    to_attention = np.einsum("hn,thn->tn", to_pooled, both)
    to_focus = attention * (to_attention - (attention * to_attention).sum(axis=0))
    slopes["attention"] = np.einsum("tn,thn->h", to_focus, both)
    to_states = attention[:, None] * to_pooled + to_focus[:, None] * p["attention"][:, None]

    to_inputs = np.zeros_like(inputs)
    for k, side in enumerate(("ahead", "back")):
        u, later = p[f"u_{side}"], np.zeros((HIDDEN, words.shape[1]), np.float32)
        to_u, to_gates = np.zeros_like(u), np.zeros((3 * HIDDEN, inputs.shape[1]), np.float32)
        for t, state, keep, reset, own, new in reversed(traces[side]):
            later = later + to_states[t, k * HIDDEN : (k + 1) * HIDDEN]
            to_new = later * (1 - keep) * (1 - new**2)
            to_keep = later * (state - new) * keep * (1 - keep)
            to_reset = to_new * own * reset * (1 - reset)
            to_own = np.concatenate((to_keep, to_reset, to_new * reset))
            to_u += to_own @ state.T
            np.add.at(to_gates.T, words[t], np.concatenate((to_keep, to_reset, to_new)).T)
            later = later * keep + u.T @ to_own
        slopes[f"u_{side}"], slopes[f"b_{side}"] = to_u, to_gates.sum(axis=1)
        slopes[f"w_{side}"] = to_gates @ inputs.T
        to_inputs += p[f"w_{side}"].T @ to_gates
    return slopes, to_inputs


def train(toxic: list[str], clean: list[str], steps: int = 400, rate: float = 0.01, seed: int = 5) -> ToxicityModel:
    """Fit the network on whole labelled texts, in ``steps`` batches of 64 windows.

    The first passes learn from random windows.  Each later one takes the window of every text
    that the network finds worst, which singles out what makes a toxic text toxic, and a random
    window of each clean text.  Words in at least three texts, and in one of 200, get a vector of
    their own; rarer ones would only let the network learn its texts by heart.
    """
    random = np.random.default_rng(seed)
    windows = cut_windows(pa.array([*toxic, *clean], pa.string()))
    seen = np.unique(windows.owner * (len(windows.hashes) + 1) + windows.words, axis=None) % (len(windows.hashes) + 1)
    texts_with = np.bincount(seen, minlength=len(windows.hashes) + 1)[1:]
    vocabulary = windows.hashes[texts_with >= max(3, (len(toxic) + len(clean)) / 200)]

    def some(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) * 0.3).astype(np.float32)

    p: Parameters = {
        "words": some(len(vocabulary) + 1, WORD_SIZE),
        "chars": some(_CHAR_ROWS, CHAR_SIZE),
        "attention": some(2 * HIDDEN),
        "out": some(2 * HIDDEN),
        "bias": np.zeros(1, np.float32),
    }
    for side in ("ahead", "back"):
        p |= {f"w_{side}": some(3 * HIDDEN, WORD_SIZE + CHAR_SIZE), f"u_{side}": some(3 * HIDDEN, HIDDEN)}
        p[f"b_{side}"] = np.zeros(3 * HIDDEN, np.float32)
    model = ToxicityModel(vocabulary, p)
    if not toxic or not clean or not len(windows.owner):
        p["out"][:] = 0
        p["bias"][:] = -10.0  # nothing tells toxic from clean, so nothing is called toxic
        return model

    rows = _known(vocabulary, windows.hashes)
    sizes = np.diff(np.append(windows.trigram_starts, len(windows.trigrams)))
    toxic_window = windows.owner < len(toxic)
    moments = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in p.items()}
    updates = 0
    while updates < steps:
        chance = random.random(len(windows.owner))
        ranks = [chance] if updates < steps // 8 else [window_logits(windows, model), np.where(toxic_window, -1.0, chance)]
        chosen = []
        for rank in ranks:
            order = np.lexsort((rank, windows.owner))
            top = order[np.append(windows.owner[order][1:] != windows.owner[order][:-1], True)]
            chosen.append(top[rank[top] != -1.0])
        chosen = random.permutation(np.concatenate(chosen))
        share = toxic_window[chosen].mean()
        for batch in np.array_split(chosen, max(1, len(chosen) // 64)):
            numbers, words = np.unique(windows.words[:, batch], return_inverse=True)
            words = words.reshape(WINDOW, -1) + (numbers[0] != 0)
            own = numbers[numbers > 0] - 1
            size = sizes[own]
            starts = np.cumsum(size) - size
            inside = np.arange(size.sum()) - np.repeat(starts, size)
            trigrams = windows.trigrams[np.repeat(windows.trigram_starts[own], size) + inside]
            marks = toxic_window[batch].astype(np.float32)
            worth = np.where(marks == 1, 0.5 / share, 0.5 / (1 - share))
            slopes, to_inputs = _slopes(p, words, _word_inputs(p, rows[own], trigrams, starts), marks, worth)
            slopes["words"], slopes["chars"] = np.zeros_like(p["words"]), np.zeros_like(p["chars"])
            np.add.at(slopes["words"], rows[own], to_inputs[:WORD_SIZE, 1:].T)
            np.add.at(slopes["chars"], trigrams, np.repeat(to_inputs[WORD_SIZE:, 1:].T / size[:, None], size, axis=0))
            updates += 1
            for name, slope in slopes.items():
                mean, square = moments[name]
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                fair = np.sqrt(square / (1 - 0.999**updates)) + 1e-8
                p[name] -= (rate / (1 - 0.9**updates)) * mean / fair + 0.1 * rate * p[name]
    return model


def learn_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 600) -> ToxicityModel:
    """Fit the network on up to ``per_class`` documents of each ``toxic`` label, 1 for toxic and 0 for clean."""
    sample = labelled_sample(documents, labels, "toxic", per_class)
    return train(sample[1], sample[0])


def score_toxicity(rows: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and ``score``, the probability that the whole text is toxic.

    Null texts and texts without a word score 0.  Equal texts score alike.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    return map_texts(rows, text, keep, _SCORE, lambda texts: {"score": score_texts(texts, shared.value)})


def _known_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where(id_remainder(F.col("doc_id"), 5) != 0)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_toxicity(documents, learn_toxicity(documents, _known_labels(spark, sf_dir)), ["doc_id"]).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= REJECT).cast("int").alias("predicted"),
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, unchanged, that are not judged toxic."""
    shared = spark.sparkContext.broadcast(learn_toxicity(docs, _known_labels(spark, sf_dir)))
    return filter_texts(docs, "text", lambda texts: score_texts(texts, shared.value) < REJECT)
