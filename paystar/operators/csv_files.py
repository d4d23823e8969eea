"""CSV files of any size, read in parallel splits although quoted fields may hold line breaks.

Whether a line break ends a record depends on the quotes before it, back to the start of the file.  So a first pass
summarises each split: its quotes, and how many records end in it if it starts outside quotes, or inside.  These
summaries are put together per file, which tells how every split really starts and how many records come before it.  A
second pass then cuts all splits into numbered records at the same time.  The pieces of a record that reaches over
the end of a split have the same number and are joined; every other record stays in its task.

The result does not depend on how the files are split, but both passes must split them alike: run them, with all jobs that
read their results, inside :func:`fixed_splits`.  Records end in LF, with an optional CR before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPLITS = ["file", "block", "quotes", "ends_outside", "ends_inside", "lines", "sum1", "sum2"]
_STARTS = "file long, block long, inside boolean, records_before long, digest string, records long, unclosed boolean"
_PIECES = "file long, record long, block long, whole boolean, text string"
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = 1 << 64
_LEAST_SPLITS = "spark.sql.files.minPartitionNum"


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Cut files at the same places in all reads meanwhile; by default that depends on the executors at hand."""
    before = spark.conf.get(_LEAST_SPLITS, None)
    spark.conf.set(_LEAST_SPLITS, "1")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_LEAST_SPLITS)
        else:
            spark.conf.set(_LEAST_SPLITS, before)


def folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """The files under a folder, one row each: ``file`` (a number for its path), ``file_name``, ``modified_at`` and ``size``.

    Empty files are passed over, and so are names that start with ``_`` or ``.``, as in all reads."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return found.select(
        _file().alias("file"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
        F.col("_metadata.file_size").alias("size"),
    )


def _file() -> Column:
    return F.xxhash64("_metadata.file_path")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files; those of a split are together and in order."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return text.select(_file().alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], int, int]]:
    """File and block of the splits in a batch, and the rows where each begins and ends."""
    file, block = (batch.column(k).to_numpy() for k in (0, 1))
    cuts = np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)], strict=True):
        if end > start:
            yield (int(file[start]), int(block[start])), start, end


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each split of a task."""
    found: dict[tuple[int, int], list[int]] = {}
    for batch in batches:
        quotes, *hashes = (batch.column(k).to_numpy() for k in (2, 3, 4))
        for split, start, end in _parts(batch):
            known = found.setdefault(split, [0] * 6)
            inside = (known[0] + np.cumsum(quotes[start:end])) % 2
            powers = np.full(end - start, _BASE, np.uint64)
            powers[0] = pow(_BASE, known[3], _WORD)
            powers = np.cumprod(powers, dtype=np.uint64)
            for k, values in enumerate(hashes, 4):
                known[k] = (known[k] + int((values[start:end].view(np.uint64) * powers).sum(dtype=np.uint64))) % _WORD
            known[0] += int(quotes[start:end].sum())
            known[1] += int((inside == 0).sum())
            known[2] += int((inside == 1).sum())
            known[3] += end - start
    rows = [(*split, *values[:4], *(value - _WORD * (value >> 63) for value in values[4:])) for split, values in found.items()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(_SPLITS)
    yield pa.RecordBatch.from_arrays([pa.array(list(column), pa.int64()) for column in columns], names=_SPLITS)


def _put_together(splits: pa.Table) -> pa.Table:
    """How each split of one file starts, and the file's number of records and digest."""
    inside, records, lines, sums, rows = False, 0, 0, [0, 0], []
    for split in splits.sort_by("block").to_pylist():
        rows.append({"file": split["file"], "block": split["block"], "inside": inside, "records_before": records})
        records += split["ends_inside"] if inside else split["ends_outside"]
        shift = pow(_BASE, lines, _WORD)
        sums = [(total + shift * split[name]) % _WORD for total, name in zip(sums, ("sum1", "sum2"), strict=True)]
        lines += split["lines"]
        inside ^= split["quotes"] % 2 == 1
    whole = {"digest": "".join(f"{total:016x}" for total in sums), "records": records, "unclosed": inside}
    names = ["file", "block", "inside", "records_before", "digest", "records", "unclosed"]
    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
    return pa.Table.from_pylist([row | whole for row in rows], pa.schema(list(zip(names, types, strict=True))))


def split_starts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per split of the files in a folder: whether it starts ``inside`` quotes and how many ``records_before`` it.

    The ``digest`` of the contents, the number of ``records`` (the header is one) and whether a quote is left ``unclosed``
    are those of the whole file.
    """
    lines = _lines(spark, folder)
    quotes = (F.length("text") - F.length(F.replace("text", F.lit('"')))).cast("long")
    hashes = (F.xxhash64("text", F.lit(seed)) for seed in (1, 2))
    marked = lines.select("file", "block", quotes.alias("quotes"), *hashes)
    return marked.mapInArrow(_summarise, ", ".join(f"{name} long" for name in _SPLITS)).groupBy("file").applyInArrow(_put_together, _STARTS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of a task's splits, and the pieces of those that reach over an end of a split."""
    split, record, inside, whole, kept = None, 0, False, True, []
    for batch in batches:
        quotes = batch.column(4).to_numpy() % 2 == 1
        rows = []
        for this, start, end in _parts(batch):
            if this != split:
                if kept:
                    rows.append((split[0], record, split[1], False, "\n".join(kept)))
                split, kept = this, []
                inside, record = batch.column(2)[start].as_py(), batch.column(3)[start].as_py()
                whole = not inside
            for odd, line in zip(quotes[start:end].tolist(), batch.column(5).slice(start, end - start).to_pylist(), strict=True):
                kept.append(line)
                inside ^= odd
                if not inside:
                    rows.append((split[0], record, split[1], whole, "\n".join(kept) if len(kept) > 1 else line))
                    kept, whole = [], True
                    record += 1
        yield _pieces(rows)
    if kept:
        yield _pieces([(split[0], record, split[1], False, "\n".join(kept))])


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string())
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    arrays = [pa.array(list(column), kind) for column, kind in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=["file", "record", "block", "whole", "text"])


def file_records(spark: SparkSession, folder: str, starts: DataFrame) -> DataFrame:
    """The records of all files: ``file``, ``record`` (the header is 0) and ``text``, without the line break at the end.

    ``starts`` is what :func:`split_starts` gives, best read from storage, since it is used more than once.  A record whose quotes are
    never closed is left out.
    """
    lines = _lines(spark, folder)
    quotes = (F.length("text") - F.length(F.replace("text", F.lit('"')))).cast("long").alias("quotes")
    lines = lines.select("file", "block", quotes, "text")
    known = starts.select("file", "block", "inside", "records_before")

    def cut(of: DataFrame) -> DataFrame:
        # Broadcast whatever its size, since lines must stay in order: a split of 128 MB has one row of some 40 bytes.
        rows = lines.join(F.broadcast(of), ["file", "block"])
        return rows.select("file", "block", "inside", "records_before", "quotes", "text").mapInArrow(_cut, _PIECES)

    records = cut(known).where("whole").select("file", "record", "text")
    # Only files with a split that starts inside quotes have records in pieces.
    broken = known.where("inside").select("file").distinct()
    if not broken.isEmpty():
        pieces = cut(known.join(broken, "file", "left_semi")).where("NOT whole")
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "text"))), lambda x: x["text"]), "\n")
        joined = pieces.groupBy("file", "record").agg(joined.alias("text"))
        closed = starts.select("file", "records").distinct()
        records = records.unionByName(joined.join(closed, "file").where("record < records").drop("records"))
    return records.withColumn("text", F.regexp_replace("text", "\r\\z", ""))
