"""Language identification by cross-parsing.

Labelled text of each language is kept as a suffix automaton, which knows every substring of
it.  A document is cut greedily into the longest phrases that occur in a language's text; the
fewer phrases it takes, each priced at the bits that point into that text, the closer the
document is to the language.  The cheapest language wins.

Parsing runs over blocks of 256 letters, all blocks of a batch in step, as table look-ups.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.samples import class_sample, id_remainder
from paystar.llm.text_arrays import filter_texts, map_texts, text_buffers

UNDETERMINED = "und"
BLOCK = 256
References = tuple[tuple[str, bytes], ...]

_OUTPUTS = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters as bytes with one space between words, and each text's offset."""
    data, offsets = text_buffers(pc.utf8_lower(column))
    letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep = letter.copy()
    keep[:-1] |= letter[1:]  # of a run of other characters, the last one stays as a space
    before = np.concatenate(([0], np.cumsum(keep)))
    return np.where(letter, data, np.uint8(ord(" ")))[keep], before[offsets]


def _suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``."""
    step: list[dict[int, int]] = [{}]
    link, longest = [-1], [0]
    last = 0
    for symbol in text:
        state = len(step)
        step.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = step[at][symbol]
            if longest[target] != longest[at] + 1:
                split = len(step)
                step.append(dict(step[target]))
                longest.append(longest[at] + 1)
                link.append(link[target])
                link[target] = split
                while at >= 0 and step[at].get(symbol) == target:
                    step[at][symbol] = split
                    at = link[at]
                target = split
            link[state] = target
        last = state
    return step


@lru_cache(maxsize=1)
def _parsers(references: References) -> tuple[np.ndarray, list[np.ndarray]]:
    """The code of each byte, and one look-up table per language.

    An entry holds the row that follows, shifted by one, and in its lowest bit whether a new
    phrase begins.  Code 0 is a byte that no reference has; the last code fills up blocks.
    """
    codes = np.zeros(256, np.int32)
    known = sorted(set().union(*(text for _, text in references)))
    codes[known] = np.arange(1, len(known) + 1)
    width = len(known) + 2
    tables = []
    for _, text in references:
        steps = _suffix_automaton(text)
        restart = np.ones(width, np.int32)
        for symbol, state in steps[0].items():
            restart[codes[symbol]] = state * width << 1 | 1
        table = np.tile(restart, (len(steps), 1))
        rows = np.repeat(np.arange(1, len(steps)), [len(row) for row in steps[1:]])
        symbols = np.fromiter(chain.from_iterable(steps[1:]), np.int64, len(rows))
        follow = np.fromiter(chain.from_iterable(row.values() for row in steps[1:]), np.int32, len(rows))
        table[rows, codes[symbols]] = follow * width << 1
        table[:, -1] = np.arange(len(steps), dtype=np.int32) * width << 1
        tables.append(table.ravel())
    return codes, tables


def phrase_costs(column: pa.Array, references: References) -> np.ndarray:
    """Bits per letter that each text (row) costs in the phrases of each language (column)."""
    codes, tables = _parsers(references)
    data, offsets = _letters(column)
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), blocks)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    places = np.arange(BLOCK)[:, None] + (offsets[owner] + inside * BLOCK)
    fill = codes.max() + 1
    letters = np.append(codes[data], np.int32(fill))[np.where(places < offsets[owner + 1], places, len(data))]
    costs = np.zeros((len(lengths), len(tables)))
    for k, table in enumerate(tables):
        state = np.zeros(len(owner), np.int32)
        phrases = np.zeros(len(owner), np.int32)
        for row in letters:
            state = table[(state >> 1) + row]
            phrases += state & 1
        bits = np.log2(len(references[k][1]) + 1)
        costs[:, k] = np.bincount(owner, phrases, len(lengths)) * bits / np.maximum(lengths, 1)
    return costs


def predict(column: pa.Array, references: References) -> dict[str, np.ndarray]:
    """The language of each text and how far ahead of the next one it is, from 0 to 1."""
    lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    names = np.array([name for name, _ in references] + [UNDETERMINED], object)
    best = np.full(len(column), len(references))
    score = np.zeros(len(column))
    if references and lettered.any():
        costs = phrase_costs(column, references)
        best = np.where(lettered, costs.argmin(axis=1), best)
        ahead = np.sort(costs, axis=1)
        if len(references) > 1:
            score = np.where(lettered, 1 - ahead[:, 0] / np.maximum(ahead[:, 1], 1e-9), 0.0)
        else:
            score = lettered.astype(float)
    return {"lang_pred": names[best], "score": np.clip(score, 0.0, 1.0)}


def learn_languages(
    rows: DataFrame, text: str = "text", lang: str = "lang", reference_bytes: int = 32_768, per_text: int = 1_024
) -> References:
    """Reference text of ``reference_bytes`` letters per language.

    It is put together from up to ``per_text`` letters of each text of a bounded sample, so its
    size does not depend on the table's.  Languages with fewer letters keep what they have.
    """
    sample = class_sample(rows, text, lang, 2 * reference_bytes // per_text)
    references = []
    for name, texts in sorted(sample.items()):
        data, offsets = _letters(pa.array(texts))
        parts = [data[a : min(a + per_text, b)].tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        if joined := b" ".join(parts).strip()[:reference_bytes]:
            references.append((str(name), joined))
    return tuple(references)


def identify_languages(rows: DataFrame, references: References, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``lang_pred`` and ``score`` for every row.

    Whole texts are parsed.  A null text, or one without a letter, is ``und`` with score 0; so
    is every text when nothing was learned.  Between equally close languages the
    alphabetically first wins, with score 0.  Repeated rows are judged alike, each by itself.
    """
    return map_texts(rows, text, keep, _OUTPUTS, lambda texts: predict(texts, references))


def documents_by_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    references = learn_languages(documents.where(~held_out))
    found = identify_languages(documents, references, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, unchanged, in which a language is recognised.

    Only undetermined texts go.  One that is equally close to two languages stays.
    """
    references = learn_languages(docs.where(id_remainder(F.col("doc_id"), 4) != 2))
    return filter_texts(docs, "text", lambda texts: predict(texts, references)["lang_pred"] != UNDETERMINED)
