"""Packing of tokenised documents into sequences of a fixed length by bulk-synchronous best fit.

Documents longer than a sequence are cut.  The longest documents open sequences, at first all over half
a sequence and later as many as the rest lacks in room, which leaves gaps.  Then supersteps follow.  In
the first, waiting documents and gaps are range-sorted by size together, and each task sweeps its range
and gives every gap, smallest first, the largest documents that fit, ranked by id where several are
alike.  With many ranges small documents lie far from large gaps, so later supersteps deal what is left
evenly over the tasks, where it is sorted and swept in the same way.  When little fits any more, the
longest waiting documents open new sequences.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paystar.llm.text_arrays import map_batches

SEQUENCE = 2048
ROWS_PER_TASK = 20_000
_CACHED_WORDS, _LONGEST_CACHED = 200_000, 32

# Texts of these characters are split as the byte-level tokenizer splits them; others are left to it.
_PLAIN = re.compile(r"[\x00-\x7fÀ-ÖØ-öø-ÿ]*")
_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\t-\r A-Za-zÀ-ÖØ-öø-ÿ0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)


# A byte-level vocabulary spells each byte as one character: printable ones as themselves, the others from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_SPELLING = dict(zip(sorted(set(range(256)) - _PRINTABLE), range(256, 512), strict=False))


class TokenIds(dict):
    """The ids of a tokenizer as little-endian bytes; those of single words are kept for reuse."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(_SPELLING))
        ids = np.array([token.id for token in tokens], "<u4").tobytes()
        if len(word) <= _LONGEST_CACHED:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if not _PLAIN.fullmatch(text) or any(token in text for token in self.added):
            return self.encode(text)
        if len(self) > _CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, _WORDS.findall(text)))


@lru_cache(maxsize=1)
def _token_ids(path: str) -> TokenIds:
    return TokenIds(path)


def tokenized_pieces(rows: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document is its token ids and a closing id 0, so a null or empty text has length 1.  Only
    documents over 2048 ids are cut, so that all pieces but the first are full.
    """
    rows = rows.select(rows[doc_id].alias("doc_id"), F.coalesce(rows[text], F.lit("")).alias("text"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _token_ids(tokenizer)
        for batch in batches:
            found = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = memoryview(ids_of.of(text.as_py()) + bytes(4))
                length = len(ids) // 4
                cuts = [0, *range(length % SEQUENCE or SEQUENCE, length, SEQUENCE), length]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    found.append((name, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = zip(*found, strict=True) if found else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [pa.array(x, kind) for x, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])
        ids_of.clear()  # Python workers are reused, so the words would stay in memory during later stages

    return map_batches(rows, run, schema)


_WAITING, _GAP, _PLACED = range(3)
_STATE = "kind int, id long, size int, sequence_id long, offset int"


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill the gaps of one task with its documents."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches).sort_by([("size", "ascending"), ("id", "ascending")])
    kinds, ids, all_sizes = (column.to_pylist() for column in table.columns)
    waiting: dict[int, list[int]] = {}
    sizes = 0  # bit n is set while a document of length n waits
    for kind, name, size in zip(kinds, ids, all_sizes, strict=True):
        if kind == _WAITING:
            waiting.setdefault(size, []).append(name)
            sizes |= 1 << size
    rows = []
    for kind, name, free in zip(kinds, ids, all_sizes, strict=True):
        if kind == _GAP:
            while fitting := sizes & ((2 << free) - 1):
                length = fitting.bit_length() - 1
                rows.append((_PLACED, waiting[length].pop(), length, name, SEQUENCE - free))
                if not waiting[length]:
                    sizes ^= 1 << length
                free -= length
            rows.append((_GAP, name, free, None, None))
    rows += [(_WAITING, name, length, None, None) for length, names in waiting.items() for name in names]
    types = (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int32())
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
    yield pa.RecordBatch.from_arrays(arrays, names=["kind", "id", "size", "sequence_id", "offset"])


def _opens_sequence(sizes: dict[int, int], wanted: int, turn: int) -> Column:
    """Which waiting documents open a sequence: ``wanted`` of the longest."""
    least, share = 0, 1.0
    for least in sorted(sizes, reverse=True):
        if sizes[least] > wanted:
            # Of the documents of the last length a share is drawn, rather too few: the next superstep opens the rest.
            share = max(wanted - wanted**0.5, min(wanted, 1)) / sizes[least]
            break
        wanted -= sizes[least]
    drawn = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(1 << 40)) < int(share * (1 << 40))
    return (F.col("size") > least) | ((F.col("size") == least) & drawn)


def _sequences_wanted(sizes: dict[int, int], room: int, stalled: bool) -> int:
    """How many sequences to open: one for each document over half their length, else what the rest lacks in room."""
    total = sum(size * count for size, count in sizes.items())
    long = sum(count for size, count in sizes.items() if size > SEQUENCE // 2)
    return long or -(-(total - (0 if stalled else room)) // SEQUENCE)


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces``, each with a ``length`` of 1 to 2048, with their ``sequence_id`` and ``offset`` in it.

    Every piece is placed once, and a sequence is filled from 0 without gaps between its pieces.
    Only counts by length reach the driver.  Each superstep is checkpointed.
    """
    pieces = pieces.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    placed = [pieces.where(F.col("length") == SEQUENCE).select("id", F.col("id").alias("sequence_id"), F.lit(0).alias("offset"))]
    state = pieces.where(F.col("length") < SEQUENCE).select(
        F.lit(_WAITING).alias("kind"), "id", F.col("length").cast("int").alias("size")
    )
    before, turn = 0, 0
    while True:
        counts = state.groupBy("kind", "size").count().collect()
        sizes = {size: count for kind, size, count in counts if kind == _WAITING}
        if not sizes:
            break
        left = sum(sizes.values())
        room = sum(size * count for kind, size, count in counts if kind == _GAP and size >= min(sizes))
        wanted = _sequences_wanted(sizes, room, stalled=turn > 1 and left > 0.95 * before)
        if wanted > 0:
            opens = (F.col("kind") == _WAITING) & _opens_sequence(sizes, wanted, turn)
            placed.append(state.where(opens).select("id", F.col("id").alias("sequence_id"), F.lit(0).alias("offset")))
            gaps = state.where(opens).select(F.lit(_GAP).alias("kind"), "id", (SEQUENCE - F.col("size")).alias("size"))
            state = gaps.unionByName(state.where(~opens))
        state = state.where((F.col("kind") == _WAITING) | (F.col("size") >= min(sizes)))
        tasks = 1 + left // ROWS_PER_TASK
        dealt = state.repartition(tasks) if turn else state.repartitionByRange(tasks, "size", "id")
        state = dealt.mapInArrow(_sweep, _STATE).checkpoint()
        placed.append(state.where(F.col("kind") == _PLACED).select("id", "sequence_id", "offset"))
        state = state.where(F.col("kind") != _PLACED).select("kind", "id", "size")
        before, turn = left, turn + 1
    return pieces.join(reduce(DataFrame.unionByName, placed), "id").drop("id")


def pack_documents(rows: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens.

    See ``tokenized_pieces`` and ``pack_pieces``.  Repeated rows are packed once each; an empty table gives an
    empty result; other columns are ignored.
    """
    return pack_pieces(tokenized_pieces(rows, tokenizer, text, doc_id)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset")
    )


def default_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())


def pack_remaining(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that are left, packed into training sequences."""
    return pack_documents(docs, default_tokenizer())
