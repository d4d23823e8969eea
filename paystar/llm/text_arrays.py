"""Texts as flat byte arrays, so that numpy can find and hash their words without a Python loop.

A column of texts is one byte array plus the offset of each text in it.  Tokens are runs of
bytes of one class (a 256-entry table maps bytes to classes, class 0 separates), and a token's
hash is a polynomial over a random value per byte, taken from prefix sums for all tokens at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1_000_000
# Whole texts make large rows; Spark's usual 10,000 of them would fill hundreds of MB in every task.
BATCH_ROWS = 1_000
_BLOCK = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def whitespace_classes() -> np.ndarray:
    """Byte classes for words between ASCII white space: 0 for white space, 1 for the rest."""
    classes = np.ones(256, np.uint8)
    classes[[0x20, *range(0x09, 0x0E)]] = 0
    return classes


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column, and each text's offset in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``most_bytes``; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def find_tokens(
    data: np.ndarray, offsets: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all tokens, and the number of tokens before each text."""
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    starts, ends = cuts[:-1], cuts[1:]
    token = kind[starts] != 0
    starts, ends = starts[token], ends[token]
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(n: int, _kept: dict[str, np.ndarray] = {}) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_kept.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            powers = np.full(max(n, _BLOCK), base, np.uint64)
            powers[0] = 1
            _kept[name] = np.cumprod(powers, dtype=np.uint64)
    return _kept["up"][:n], _kept["down"][:n]


def hash_tokens(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each token's bytes; equal tokens get equal hashes wherever they stand."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _BLOCK, side="right")))
        up, down = _powers(int(ends[last - 1] - origin))
        sums = np.zeros(len(up) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[origin : ends[last - 1]]] * up, out=sums[1:])
        at, end = starts[first:last] - origin, ends[first:last] - origin
        hashes[first:last] = mix((sums[end] - sums[at]) * down[at] + _GOLDEN * (end - at).astype(np.uint64))
        first = last
    return hashes


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``rows.mapInArrow``, with the session set to batches that suit rows of whole texts."""
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame,
    text: str,
    keep: list[str],
    outputs: T.StructType,
    score: Callable[[pa.Array], dict[str, np.ndarray]],
) -> DataFrame:
    """The ``keep`` columns of ``rows`` with the columns that ``score`` computes for each text."""
    schema = T.StructType([*(rows.schema[name] for name in keep), *outputs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in slices(batch.column(len(keep))):
                found = score(part)
                kept = [batch.column(i).slice(start, len(part)) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays(
                    [*kept, *(pa.array(found[name]) for name in outputs.names)], names=schema.names
                )
                start += len(part)

    return map_batches(rows.select(*(rows[name] for name in keep), rows[text].alias("_text")), run, schema)


def filter_texts(rows: DataFrame, text: str, wanted: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, whose text ``wanted`` marks as true."""

    @F.arrow_udf("boolean")
    def keep(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, bool), *map(wanted, slices(column))]).astype(bool))

    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return rows.where(keep(rows[text]))
