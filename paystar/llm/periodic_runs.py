"""Periodic runs of words: stretches in which a passage repeats back to back, such as looped boilerplate.

A run is found by its last square, two neighbouring copies of a passage after which the next word breaks the
period.  Such a square starts at two suffixes that share exactly the passage, so they are parted at one place of the
suffix array: an entry of the LCP array that is as large as the passage is long.  For each entry only the suffixes on
its smaller side are looked at, and the inverse suffix array tells whether the suffix one passage further on (or back)
is on the other side.  That takes O(n log n) checks and no suffix tree.  Squares are then rotated to the left as far
as the period holds, which merges all squares of a run into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystar.llm.text_arrays import map_batches, slices

LEAST_WORDS, LEAST_REPEATS = 6, 4
_CHECKS = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class SuffixArray:
    """Suffixes of an integer sequence in order, with the common prefix of any two of them."""

    def __init__(self, values: np.ndarray) -> None:
        size = len(values)
        rank = np.unique(values, return_inverse=True)[1]
        # levels[k] ranks the stretches of 2**k values that start at each place.
        self.levels = [rank.astype(np.int32)]
        step = 1
        while step < size:
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:] + 1
            distinct, rank = np.unique(rank * np.int64(size + 1) + after, return_inverse=True)
            if len(distinct) == size:
                break
            self.levels.append(rank.astype(np.int32))
            step *= 2
        self.rank = rank
        self.order = np.empty(size, np.int64)
        self.order[rank] = np.arange(size)

    def common(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many values the suffixes at ``one`` and ``two`` (different places) share."""
        size, shared = len(self.rank), np.zeros(len(one), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            a, b = one + shared, two + shared
            inside = np.maximum(a, b) + (1 << k) <= size
            level = self.levels[k]
            shared += (inside & (level[np.where(inside, a, 0)] == level[np.where(inside, b, 0)])).astype(np.int64) << k
        return shared


def _sides(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each LCP entry, where the suffixes that share at least as much begin and end."""
    begins, ends, stack = [0] * len(depths), [len(depths)] * len(depths), []
    for at, depth in enumerate(depths):
        while stack and depths[stack[-1]] >= depth:
            ends[stack.pop()] = at
        begins[at] = stack[-1] if stack else 0
        stack.append(at)
    return np.array(begins, np.int64), np.array(ends, np.int64)


def _last_squares(suffixes: SuffixArray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of the squares whose period the next value breaks, in blocks."""
    order, rank, size = suffixes.order, suffixes.rank, len(suffixes.order)
    depths = np.concatenate(([0], suffixes.common(order[:-1], order[1:])))
    begins, ends = _sides(depths.tolist())
    # A run has a suffix for each of its copies of the passage on the two sides together.
    parts = np.flatnonzero((depths > 0) & (ends - begins >= repeats))
    left = parts - begins[parts] <= ends[parts] - parts
    small, large = np.where(left, begins[parts], parts), np.where(left, parts, begins[parts])
    small_size = np.where(left, parts, ends[parts]) - small
    large_end = np.where(left, ends[parts], parts)
    done, total = 0, np.cumsum(small_size)
    while done < len(parts):
        stop = max(done + 1, int(np.searchsorted(total, (total[done - 1] if done else 0) + _CHECKS, side="right")))
        sizes = small_size[done:stop]
        part = np.repeat(np.arange(done, stop), sizes)
        at = order[np.arange(len(part)) + np.repeat(small[done:stop] - np.cumsum(sizes) + sizes, sizes)]
        period = depths[parts[part]]
        for other, start in ((at + period, at), (at - period, at - period)):
            inside = (other >= 0) & (other < size)
            place = rank[np.where(inside, other, 0)]
            square = inside & (place >= large[part]) & (place < large_end[part])
            yield start[square], period[square]
        done = stop


def periodic_runs(
    words: np.ndarray, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs in a sequence of word numbers, by start, then period.

    No neighbouring word extends a run with its period.  It has at least ``least_words`` words and is at least
    ``repeats`` (2 or more) times as long as its period.
    """
    none = np.zeros(0, np.int64)
    # Every word of a run occurs in it that often, so the text can be cut at all rarer words.
    common = np.concatenate(([False], np.bincount(words)[words] >= repeats, [False])) if len(words) else none
    edges = np.flatnonzero(common[1:] != common[:-1])
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= least_words
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return none, none, none
    sizes = ends - begins + 1  # with one place for a value of its own that parts the pieces
    after = np.cumsum(sizes)
    places = np.arange(after[-1]) + np.repeat(begins - after + sizes, sizes)
    values = words[np.minimum(places, len(words) - 1)]
    values[after - 1] = len(words) + np.arange(len(after))

    suffixes = SuffixArray(values)
    squares = list(_last_squares(suffixes, repeats))
    last, period = (np.concatenate([found[k] for found in squares] or [none]) for k in (0, 1))
    end = last + 2 * period
    # Rotate to the left as far as the period holds, by bisection.
    low, high = np.zeros(len(last), np.int64), last.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        holds = suffixes.common(last - middle, last - middle + period) >= middle
        low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
    start = last - low
    enough = end - start >= np.maximum(least_words, repeats * period)
    start, end, period = start[enough], end[enough], period[enough]
    # Multiples of a run's period give the same stretch again.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[first], end[first], period[first]
    by = np.lexsort((period, start))
    return places[start[by]], places[start[by]] + (end - start)[by], period[by]


def _word_numbers(split: list[list[bytes]]) -> np.ndarray:
    """A number for each word; equal words have equal numbers within a text, and never across texts."""
    numbers: list[int] = []
    before = 0
    for words in split:
        known: dict[bytes, int] = {}
        numbers.extend([known.setdefault(word, before + len(known)) for word in words])
        before += len(known)
    return np.array(numbers, np.int64)


def find_runs(rows: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, the ``runs`` of each text and the text ``collapsed`` to one copy of each repeated passage.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` is an array of (``start``, ``length``,
    ``period``), ordered by start, then period.  In ``collapsed``, words are joined by single spaces, without those that
    follow the first period of a run.  Null, empty and blank texts have no runs and collapse to an empty text.  Every row
    is treated by itself, repeated ones too; an empty table gives an empty one, and other columns are ignored.
    """
    run_type = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType(
        [
            *(rows.schema[name] for name in keep),
            T.StructField("runs", T.ArrayType(run_type)),
            T.StructField("collapsed", T.StringType()),
        ]
    )

    def describe(column: pa.Array) -> tuple[pa.Array, pa.Array]:
        split = [(text or b"").split() for text in column.cast(pa.large_binary()).to_pylist()]
        firsts = np.concatenate(([0], np.cumsum([len(words) for words in split])))
        start, end, period = periodic_runs(_word_numbers(split))
        dropped = np.zeros(firsts[-1] + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, end, -1)
        kept = np.cumsum(dropped) == 0
        bounds = np.searchsorted(start, firsts)
        for k in np.flatnonzero(bounds[1:] > bounds[:-1]):
            split[k] = [split[k][at] for at in np.flatnonzero(kept[firsts[k] : firsts[k + 1]])]
        inside = start - np.repeat(firsts[:-1], np.diff(bounds))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (inside, end - start, period)], fields=list(_RUN))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs), pa.array(
            [b" ".join(words).decode() for words in split], pa.string()
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for part in slices(batch.column(len(keep))):
                kept = [batch.column(i).slice(first, len(part)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*kept, *describe(part)], names=schema.names)
                first += len(part)

    return map_batches(rows.select(*(rows[name] for name in keep), rows[text].alias("_text")), run, schema)


def run_digest(documents: DataFrame) -> DataFrame:
    """Per document, the number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    found = find_runs(documents, ["doc_id"])
    # The longest run; of equally long ones the first, then the one with the smallest period.
    longest = F.array_min(F.transform("runs", lambda run: F.struct(-run["length"], run["start"], run["period"])))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.select("*", longest.alias("top"), F.sha2(listed, 256).alias("runs_sha256"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.col1")).alias("length"),
        F.col("top.period").alias("period"),
        F.expr("1000 * -top.col1 div top.period").alias("exponent_milli"),
        "runs_sha256",
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
