"""Key handling shared by the loads: surrogate ids, size-checked broadcasts, latest rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROWS_PER_TASK = 100_000  # of numbered rows, so that small loads write few files

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits

# What a load keeps while it runs, released once its results are written.
_kept: list[DataFrame] = []


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` until :func:`release_kept`, so that several results can be made of it."""
    _kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
    return df


def max_id(df: DataFrame, id_col: str) -> int:
    """Highest existing id, or 0 for an empty table."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, id_col: str, after: int) -> tuple[DataFrame, int]:
    """Give every row a distinct id ``after + 1 .. after + n`` without a single-partition step.

    Rows are numbered inside their partition, and a partition's offset is the number of
    rows in the partitions before it.  The offsets come from one small job that counts
    rows per partition, so only one number per partition reaches the driver.  The input
    is persisted first, so the counted partitions are the numbered ones even if adaptive
    execution would plan a recomputation differently; the caller writes the result.
    """
    tagged = keep(df.withColumn("_pid", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    counts = {r["_pid"]: r["count"] for r in tagged.groupBy("_pid").count().collect()}
    offsets, running = [], 0
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return tagged.drop("_pid", "_row").withColumn(id_col, F.lit(None).cast("bigint")), 0
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_pid") + 1)
    local_row = F.col("_row") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    numbered = tagged.withColumn(id_col, F.lit(after + 1).cast("bigint") + offset + local_row)
    return numbered.drop("_pid", "_row").coalesce(running // _ROWS_PER_TASK + 1), running


def release_kept() -> None:
    """Unpersist what :func:`keep` kept, after the results are written."""
    while _kept:
        _kept.pop().unpersist()


def latest_per_key(df: DataFrame, key: list[str], order: list[Column]) -> DataFrame:
    """One whole row per key: the first under ``order`` (NULL keys group together).

    Groups are bounded by the key (a person or a business key), so a ranking window
    partitioned by the key spreads over the cluster; Spark plans the ``== 1`` filter as a
    group limit.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def insert_if_absent(target: DataFrame, candidates: DataFrame, key: list[str]) -> DataFrame:
    """Candidate rows whose key the target lacks (exact, NULL-unsafe equality)."""
    return candidates.join(target.select(*key), on=key, how="left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols`` where NULL equals NULL, keeping one copy of each key column."""
    if not cols:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols]
    )
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])
