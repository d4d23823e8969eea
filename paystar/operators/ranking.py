"""Exact order statistics per group without sorting a whole group in one task.

Ranks, quantiles and top-k sums need the order of every value in a group.  A window
partitioned by the group would sort each group inside a single task, which breaks down
when one agency or one year holds a large share of the rows.  Instead:

1. Values are counted per (group, value), so repeated values collapse map-side.
2. Approximate quantiles of each group's distinct values cut it into ``buckets`` ranges.
3. Per-bucket counts and sums are small; a window over them gives what lies below each
   bucket.
4. A window partitioned by (group, bucket) gives what lies below each value inside its
   bucket, so no task holds more than about 1/``buckets`` of a group's distinct values.

The result is exact: the approximate quantiles only decide how work is split.  The small
derived tables (bounds, bucket totals) are joined without hints; adaptive execution
broadcasts them once their real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paystar.operators.keys import join_null_safe

DEFAULT_BUCKETS = 64
_ACCURACY = 10_000


def value_ranks(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    buckets: int = DEFAULT_BUCKETS,
    weight_col: str | None = None,
) -> DataFrame:
    """Per group and distinct non-NULL value: ``cnt`` (rows with the value), ``below``
    (rows with a strictly smaller value), ``sum_below`` (their sum), and the group's ``n``
    and ``total``.

    With ``weight_col`` each input row stands for that many rows (an input already counted
    per value).
    """
    g = list(group_cols)
    v = value_col
    weight = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    counts = df.where(F.col(v).isNotNull()).groupBy(*g, v).agg(weight.alias("cnt"))
    fractions = [i / buckets for i in range(1, buckets)]
    if g:
        bounds = counts.groupBy(*g).agg(F.percentile_approx(v, fractions, _ACCURACY).alias("_bounds"))
        with_bounds = join_null_safe(counts, bounds, g)
    else:
        bounds = counts.agg(F.percentile_approx(v, fractions, _ACCURACY).alias("_bounds"))
        with_bounds = counts.crossJoin(F.broadcast(bounds))  # one row
    bucketed = with_bounds.withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < F.col(v)))
    ).drop("_bounds")
    weighted = (F.col(v) * F.col("cnt")).alias("_wsum")
    bucketed = bucketed.withColumn("_wsum", weighted)

    per_bucket = bucketed.groupBy(*g, "_bucket").agg(
        F.sum("cnt").alias("_bcnt"), F.sum("_wsum").alias("_bsum")
    )
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    per_bucket = per_bucket.select(
        *g,
        "_bucket",
        F.coalesce(F.sum("_bcnt").over(before), F.lit(0)).alias("_cnt_before"),
        F.sum("_bsum").over(before).alias("_sum_before"),
        F.sum("_bcnt").over(whole).alias("n"),
        F.sum("_bsum").over(whole).alias("total"),
    )
    joined = join_null_safe(bucketed, per_bucket, [*g, "_bucket"])
    inside = Window.partitionBy(*g, "_bucket").orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(joined.schema["_wsum"].dataType)
    return joined.select(
        *g,
        v,
        "cnt",
        (F.col("_cnt_before") + F.coalesce(F.sum("cnt").over(inside), F.lit(0))).alias("below"),
        (
            F.coalesce(F.col("_sum_before"), zero) + F.coalesce(F.sum("_wsum").over(inside), zero)
        ).alias("sum_below"),
        "n",
        "total",
    )


def counted_values(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows per group and value (``cnt``), computed once and checkpointed.

    Rank queries read their input from several branches (bounds, bucket totals, group
    sizes, lookups); reading this table instead of the input runs the input's scans and
    shuffles once.  The checkpoint goes to the shared checkpoint folder, so the table
    survives the loss of an executor.
    """
    from paystar.session import shared_dir

    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    return df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("cnt")).checkpoint()


def value_at_rank(ranks: DataFrame, group_cols: list[str], value_col: str, targets: DataFrame, rank_col: str) -> DataFrame:
    """For each target row (group keys + a zero-based ``rank_col``), the value holding that rank.

    Exactly one distinct value covers a rank in ``[0, n)``; other ranks find none.
    """
    t = targets.alias("t")
    r = ranks.alias("r")
    cond = [F.col(f"t.{c}").eqNullSafe(F.col(f"r.{c}")) for c in group_cols]
    cond.append(F.col("r.below") <= F.col(f"t.{rank_col}"))
    cond.append(F.col(f"t.{rank_col}") < F.col("r.below") + F.col("r.cnt"))
    # without group keys this is a range lookup of a few ranks: broadcast the constant-size
    # target list; with group keys adaptive execution picks the join from runtime sizes
    joined = r.join(F.broadcast(t) if not group_cols else t, on=cond, how="inner")
    return joined.select(*[F.col(f"t.{c}") for c in targets.columns], F.col(f"r.{value_col}").alias("_value"),
                         F.col("r.below").alias("_below"), F.col("r.sum_below").alias("_sum_below"))


def smallest_sum(ranks: DataFrame, group_cols: list[str], value_col: str, counts: DataFrame, m_col: str) -> DataFrame:
    """Per group, the sum of its ``m`` smallest values (``m`` from ``counts``, 0 gives 0).

    Ties at the cut do not matter: the m-th value is repeated as often as needed.
    """
    targets = counts.where(F.col(m_col) > 0).withColumn("_rank", F.col(m_col) - 1)
    hit = value_at_rank(ranks, group_cols, value_col, targets, "_rank")
    found = hit.select(
        *group_cols,
        (F.col("_sum_below") + (F.col(m_col) - F.col("_below")) * F.col("_value")).alias("_smallest"),
    )
    out = join_null_safe(counts, found, list(group_cols), "left")
    return out.withColumn(
        "_smallest",
        F.when(F.col(m_col) <= 0, F.lit(0)).otherwise(F.col("_smallest")),
    )


def exact_quantile(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    q: float,
    out_col: str,
    buckets: int = DEFAULT_BUCKETS,
    weight_col: str | None = None,
) -> DataFrame:
    """Per group, the exact ``q``-quantile of the non-NULL values as a double.

    The quantile sits at position ``q * (n - 1)`` of the ordered values and interpolates
    linearly between the two values around it.  Both values are looked up by rank, so a
    group that holds a large share of the rows is still split over many tasks.  With
    ``weight_col`` each input row stands for that many rows.
    """
    g = list(group_cols)
    ranks = value_ranks(df, g, value_col, buckets, weight_col)
    sizes = ranks.groupBy(*g).agg(F.max("n").alias("_n"))
    pos = sizes.select(*g, ((F.col("_n") - 1) * F.lit(q)).alias("_pos"))
    pos = pos.withColumn("_lo", F.floor("_pos").cast("bigint")).withColumn("_hi", F.ceil("_pos").cast("bigint"))
    lo = value_at_rank(ranks, g, value_col, pos.select(*g, "_pos", "_lo"), "_lo").select(
        *g, "_pos", "_lo", F.col("_value").cast("double").alias("_v_lo")
    )
    hi = value_at_rank(ranks, g, value_col, pos.select(*g, "_hi"), "_hi").select(
        *g, F.col("_value").cast("double").alias("_v_hi")
    )
    both = join_null_safe(lo, hi, g)
    value = F.col("_v_lo") + (F.col("_pos") - F.col("_lo")) * (F.col("_v_hi") - F.col("_v_lo"))
    return both.select(*g, value.alias(out_col))
