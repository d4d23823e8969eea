"""Workforce analytics over the fact: pay histories, concentration, ranks, churn and tenure.

Per-employee windows are partitioned by the employee, whose group is bounded by the years
they worked.  Per-year or per-agency order statistics (ranks, top shares) go through the
distributed rank operator instead of one window per year or agency, because one agency
may hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.numeric import rounded_mean, rounded_ratio, safe_percent
from paystar.operators.keys import join_null_safe
from paystar.operators.ranking import counted_values, exact_quantile, smallest_sum, value_ranks
from paystar.sources.tables import Tables


def employee_pay_history(fact: DataFrame) -> DataFrame:
    """Each employee's compensation per fiscal year and the change from the year before."""
    per_year = (
        fact.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id", "fiscal_year")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("total_compensation").alias("total_compensation"))
    )
    w = Window.partitionBy("employee_id").orderBy("fiscal_year")
    prev = F.when(F.lag("fiscal_year").over(w) == F.col("fiscal_year") - 1, F.lag("total_compensation").over(w))
    out = per_year.withColumn("prev_compensation", prev)
    change = safe_percent(F.col("total_compensation") - F.col("prev_compensation"), F.col("prev_compensation"))
    return out.select(
        "employee_id", "fiscal_year", "row_count", "total_compensation", "prev_compensation",
        change.alias("change_pct"),
    ).orderBy("employee_id", "fiscal_year")


def top_overtime_earners(fact: DataFrame, dim_employee: DataFrame, k: int = 10) -> DataFrame:
    """Per fiscal year, the ``k`` employees with the most overtime pay (ties by id).

    The per-year ranking filter is planned as a group limit on both sides of the shuffle,
    so each map task sends at most ``k`` rows per year.
    """
    per_emp = (
        fact.where(F.col("employee_id").isNotNull())
        .groupBy("fiscal_year", "employee_id")
        .agg(F.sum("total_ot_paid").alias("ot_paid"), F.sum("ot_hours").alias("ot_hours"))
        .where(F.col("ot_paid").isNotNull())
    )
    w = Window.partitionBy("fiscal_year").orderBy(F.desc("ot_paid"), F.asc("employee_id"))
    top = per_emp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    names = dim_employee.select("employee_id", "first_name", "last_name").join(
        top.select("employee_id").distinct(), "employee_id", "left_semi"
    )
    return (
        top.join(names, "employee_id", "left")
        .select("fiscal_year", "rank", "employee_id", "first_name", "last_name", "ot_paid", "ot_hours")
        .orderBy("fiscal_year", "rank")
    )


def distinct_headcount(fact: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """Distinct people per fiscal year and agency next to the fact-row count.

    Two aggregations: per (year, agency, employee), then per (year, agency); the first
    splits a large agency by employee.
    """
    wide = fact.join(dim_agency.select("agency_id", "agency_name"), "agency_id")
    per_emp = wide.groupBy("fiscal_year", "agency_name", "employee_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_emp.groupBy("fiscal_year", "agency_name")
        .agg(
            F.sum("_rows").cast("bigint").alias("fact_rows"),
            F.count("employee_id").alias("distinct_employees"),
            F.count_if(F.col("employee_id").isNotNull() & (F.col("_rows") > 1)).alias("multi_row_employees"),
        )
        .orderBy("fiscal_year", "agency_name")
    )


def approx_distinct_employees(fact: DataFrame, dim_agency: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact fact rows and a HyperLogLog estimate of distinct employees per year and agency."""
    wide = fact.join(dim_agency.select("agency_id", "agency_name"), "agency_id")
    return (
        wide.groupBy("fiscal_year", "agency_name")
        .agg(
            F.count(F.lit(1)).alias("fact_rows"),
            F.approx_count_distinct("employee_id", rsd).cast("bigint").alias("approx_employees"),
        )
        .orderBy("fiscal_year", "agency_name")
    )


def _top_share(per_emp: DataFrame, group: list[str], value: str, fraction_denominators: dict[str, int]) -> DataFrame:
    """Per group: n, total and, for each output name, the share of the total held by the
    ceil(n / d) largest values.  The sum of the k largest is the total minus the sum of
    the n - k smallest, found with the distributed rank operator."""
    counted = counted_values(per_emp, group, value)
    ranks = value_ranks(counted, group, value, weight_col="cnt")
    present = F.col(value).isNotNull()
    groups = counted.groupBy(*group).agg(
        F.coalesce(F.sum(F.when(present, F.col("cnt"))), F.lit(0)).cast("bigint").alias("_n"),
        F.sum(F.col(value) * F.col("cnt")).alias("_total"),
    )
    out = groups
    for name, d in fraction_denominators.items():
        m = groups.select(*group, "_n", (F.col("_n") - F.ceil(F.col("_n") / F.lit(d))).alias("_m"))
        smallest = smallest_sum(ranks, group, value, m, "_m").select(*group, F.col("_smallest").alias(f"_s_{name}"))
        out = join_null_safe(out, smallest, group, "left")
        top = F.col("_total") - F.col(f"_s_{name}")
        out = out.withColumn(name, safe_percent(top, F.col("_total"))).drop(f"_s_{name}")
    return out


def compensation_concentration(fact: DataFrame) -> DataFrame:
    """Share of each year's compensation paid to its top 1% and top 10% of employees."""
    per_emp = (
        fact.where(F.col("employee_id").isNotNull())
        .groupBy("fiscal_year", "employee_id")
        .agg(F.sum(F.coalesce("total_compensation", F.lit(0).cast("decimal(14,2)"))).alias("_comp"))
    )
    shares = _top_share(per_emp, ["fiscal_year"], "_comp", {"top1_share_pct": 100, "top10_share_pct": 10})
    return shares.select(
        "fiscal_year",
        F.col("_n").alias("employees"),
        F.col("_total").cast("decimal(24,2)").alias("total_compensation"),
        "top1_share_pct",
        "top10_share_pct",
    ).orderBy("fiscal_year")


def overtime_concentration(fact: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """Per year and agency, the share of overtime pay going to the top tenth of earners."""
    wide = fact.join(dim_agency.select("agency_id", "agency_name"), "agency_id")
    per_emp = (
        wide.where(F.col("employee_id").isNotNull())
        .groupBy("fiscal_year", "agency_name", "employee_id")
        .agg(F.sum("total_ot_paid").alias("_ot"))
        .where(F.col("_ot") > 0)
    )
    shares = _top_share(per_emp, ["fiscal_year", "agency_name"], "_ot", {"top10_share_pct": 10})
    return shares.select(
        "fiscal_year",
        "agency_name",
        F.col("_n").alias("ot_earners"),
        F.col("_total").cast("decimal(24,2)").alias("total_ot_paid"),
        "top10_share_pct",
    ).orderBy("fiscal_year", "agency_name")


def agency_pay_rank(fact: DataFrame) -> DataFrame:
    """Percentile rank of every fact row's compensation within its year and agency.

    rank = 1 + rows with strictly smaller compensation; pct_rank = (rank - 1) / (m - 1).
    Each row looks up its value's rank by a join instead of a window over the group.
    """
    group = ["fiscal_year", "agency_id"]
    counted = counted_values(fact, group, "total_compensation")
    ranks = value_ranks(counted, group, "total_compensation", weight_col="cnt").select(
        *group, "total_compensation", "below", "n"
    )
    joined = join_null_safe(
        fact.select("payroll_id", *group, "total_compensation"), ranks, [*group, "total_compensation"], "left"
    )
    rank = (F.col("below") + 1).cast("int")
    pct = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("below").cast("double") / (F.col("n") - 1))
    return joined.select(
        "payroll_id", "fiscal_year", "agency_id", "total_compensation",
        rank.alias("rank"),
        F.when(F.col("below").isNotNull(), pct).alias("pct_rank"),
    ).orderBy("payroll_id")


def employee_latest_snapshot(fact: DataFrame) -> DataFrame:
    """Each employee's most recent fact row (latest year, then highest payroll id)."""
    latest = (
        fact.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.max_by(
                F.struct("payroll_id", "fiscal_year", "agency_id", "title_id", "location_id", "base_salary",
                         "total_compensation"),
                F.struct("fiscal_year", "payroll_id"),
            ).alias("_r")
        )
    )
    return latest.select("employee_id", "_r.*").orderBy("employee_id")


def joiners_and_leavers(fact: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """Per agency and fiscal year: headcount, people new since the prior year, people gone.

    Membership of (agency, year, employee) is compared with (agency, year - 1, employee)
    by one full outer join keyed by agency and employee.
    """
    years = fact.select("fiscal_year").distinct()
    present = (
        fact.where(F.col("employee_id").isNotNull() & F.col("agency_id").isNotNull())
        .select("agency_id", "fiscal_year", "employee_id")
        .distinct()
    )
    shifted = present.select(
        "agency_id", (F.col("fiscal_year") + 1).cast("smallint").alias("fiscal_year"), "employee_id"
    ).withColumn("_prev", F.lit(True))
    now = present.withColumn("_now", F.lit(True))
    both = now.join(shifted, ["agency_id", "fiscal_year", "employee_id"], "full_outer")
    both = both.join(F.broadcast(years), "fiscal_year", "left_semi")  # distinct years: a few rows
    counts = both.groupBy("agency_id", "fiscal_year").agg(
        F.count_if(F.col("_now").isNotNull()).alias("headcount"),
        F.count_if(F.col("_now").isNotNull() & F.col("_prev").isNull()).alias("joiners"),
        F.count_if(F.col("_prev").isNotNull() & F.col("_now").isNull()).alias("leavers"),
    )
    return (
        counts.join(dim_agency.select("agency_id", "agency_name"), "agency_id")
        .select("fiscal_year", "agency_name", "headcount", "joiners", "leavers")
        .orderBy("fiscal_year", "agency_name")
    )


def tenure_bands(fact: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Fact rows and mean compensation per fiscal year and band of years since starting."""
    emp = dim_employee.where(F.col("agency_start_date").isNotNull()).select("employee_id", "agency_start_date")
    wide = fact.join(emp, "employee_id")
    tenure = F.col("fiscal_year") - F.year("agency_start_date")
    band = (
        F.when(tenure < 5, "0-4").when(tenure < 10, "5-9").when(tenure < 20, "10-19").otherwise("20+")
    )
    return (
        wide.withColumn("band", band)
        .groupBy("fiscal_year", "band")
        .agg(F.count(F.lit(1)).alias("fact_rows"), rounded_mean("total_compensation").alias("avg_total_compensation"))
        .orderBy("fiscal_year", "band")
    )


def overtime_outliers(fact: DataFrame, min_rows: int = 20, z: float = 3.0) -> DataFrame:
    """Fact rows whose overtime hours exceed their (year, title) mean by ``z`` population
    standard deviations, in groups of at least ``min_rows`` rows."""
    rows = fact.where(F.col("ot_hours").isNotNull() & F.col("title_id").isNotNull())
    stats = (
        rows.groupBy("fiscal_year", "title_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(F.col("ot_hours").cast("double")).alias("_mean"),
            F.stddev_pop(F.col("ot_hours").cast("double")).alias("_sd"),
        )
        .where((F.col("_n") >= min_rows) & (F.col("_sd") > 0))
    )
    joined = rows.join(stats, ["fiscal_year", "title_id"])
    score = (F.col("ot_hours").cast("double") - F.col("_mean")) / F.col("_sd")
    return (
        joined.where(F.col("ot_hours").cast("double") > F.col("_mean") + F.lit(z) * F.col("_sd"))
        .select("payroll_id", "fiscal_year", "title_id", "employee_id", "ot_hours", score.alias("z_score"))
        .orderBy("payroll_id")
    )


def approx_salary_quantiles(fact: DataFrame, dim_agency: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Approximate quartiles of base salary per agency and title pay basis (one pass)."""
    wide = fact.join(dim_agency.select("agency_id", "agency_name"), "agency_id").join(
        dim_title.select("title_id", "pay_basis"), "title_id"
    )
    q = wide.where(F.col("base_salary").isNotNull()).groupBy("agency_name", "pay_basis").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("base_salary", [0.25, 0.5, 0.75], 10_000).alias("_q"),
    )
    return q.select(
        "agency_name",
        "pay_basis",
        "n",
        *[F.col("_q")[i].cast("decimal(14,2)").alias(c) for i, c in enumerate(["p25", "p50", "p75"])],
    ).orderBy("agency_name", F.asc_nulls_last("pay_basis"))


def approx_top_titles(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with the most fact rows, from one aggregation pass.

    Counting by title with map-side combining moves at most one row per title and task,
    so the counts are exact; the top-k is a bounded sort of the per-title counts.
    """
    counts = fact.where(F.col("title_id").isNotNull()).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.orderBy(F.desc("est_count"), "title_id").limit(k)


def stratified_audit_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the fact rows from every agency, reproducible for a seed.

    Each row is kept when a hash of its payroll id and the seed falls below the fraction:
    independent per row, so every agency (NULL included) is sampled at the same rate, and
    the result does not depend on partitioning or row order.
    """
    scale = 1_000_000
    u = F.pmod(F.xxhash64(F.col("payroll_id"), F.lit(seed)), F.lit(scale))
    return (
        fact.where(u < F.lit(int(round(fraction * scale))))
        .select("payroll_id", "agency_id", "fiscal_year")
        .dropDuplicates(["payroll_id"])
        .orderBy("payroll_id")
    )


def status_transitions(staged: DataFrame) -> DataFrame:
    """How often a person's leave status changes between consecutive fiscal years.

    A person is (first name, last name, start date), skipping NULL start dates; each person
    and year keeps the staged row with the highest raw id.  The window is per person, a
    group bounded by the years they worked.
    """
    person = ["first_name", "last_name", "agency_start_date"]
    per_year = (
        staged.where(F.col("agency_start_date").isNotNull())
        .groupBy(*person, "fiscal_year")
        .agg(F.max_by("leave_status", "raw_id").alias("status"))
    )
    w = Window.partitionBy(*person).orderBy("fiscal_year")
    pairs = per_year.select(
        F.lag("fiscal_year").over(w).alias("_prev_year"),
        "fiscal_year",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
    ).where(F.col("_prev_year") == F.col("fiscal_year") - 1)
    return (
        pairs.groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transitions"))
        .orderBy(F.desc("transitions"), F.asc_nulls_last("from_status"), F.asc_nulls_last("to_status"))
    )


# A title's median base salary moving by this factor or more from one year to the next
# (up or down) is flagged as a probable change of pay basis, e.g. annual to hourly.
BASIS_SHIFT_FACTOR = 5
MEDIAN = "decimal(17,3)"


def title_pay_drift(fact: DataFrame, dim_title: DataFrame, factor: float = BASIS_SHIFT_FACTOR) -> DataFrame:
    """Per title and fiscal year, the exact median base salary next to the previous year's.

    ``basis_shift`` is true when both medians are positive and one is at least ``factor``
    times the other, which is how a title whose pay basis changed shows up in the pay it
    carries; it is NULL when there is no positive median of the immediately preceding year
    to compare with.  Medians come from the distributed rank operator, so a title holding a
    large share of the rows is not sorted in one task; the window then runs over one row
    per title and year.
    """
    rows = fact.where(F.col("title_id").isNotNull() & F.col("base_salary").isNotNull()).select(
        "title_id", "fiscal_year", "base_salary"
    )
    group = ["title_id", "fiscal_year"]
    counted = counted_values(rows, group, "base_salary")
    counts = counted.groupBy(*group).agg(F.sum("cnt").cast("bigint").alias("fact_rows"))
    medians = exact_quantile(counted, group, "base_salary", 0.5, "_median", weight_col="cnt")
    # a median of cents is a whole number of half cents: three decimal places hold it exactly
    medians = medians.select(*group, F.col("_median").cast(MEDIAN).alias("median_base_salary"))
    per_year = counts.join(medians, group)
    w = Window.partitionBy("title_id").orderBy("fiscal_year")
    prev = F.when(
        F.lag("fiscal_year").over(w) == F.col("fiscal_year") - 1, F.lag("median_base_salary").over(w)
    )
    per_year = per_year.withColumn("prev_median_base_salary", prev)
    cur, before = F.col("median_base_salary"), F.col("prev_median_base_salary")
    # both sides times ten are whole cents, which the exact percentage expects
    change = rounded_ratio((cur - before) * F.lit(10), before * F.lit(10), 100)
    shift = F.when(
        (before > 0) & (cur > 0), (cur >= before * F.lit(factor)) | (cur * F.lit(factor) <= before)
    )
    titles = dim_title.select("title_id", "title_description", "pay_basis")
    return (
        per_year.join(titles, "title_id", "left")
        .select(
            "title_id",
            "title_description",
            "pay_basis",
            "fiscal_year",
            "fact_rows",
            "median_base_salary",
            "prev_median_base_salary",
            change.alias("change_pct"),
            shift.alias("basis_shift"),
        )
        .orderBy("title_id", "fiscal_year")
    )


# Jobs over a folder of tables ------------------------------------------------------------


def employee_pay_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_pay_history(Tables(spark, tables_dir).fact_payroll)


def top_overtime_earners_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_overtime_earners(t.fact_payroll, t.dim_employee)


def distinct_headcount_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return distinct_headcount(t.fact_payroll, t.dim_agency)


def approx_distinct_employees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_distinct_employees(t.fact_payroll, t.dim_agency)


def compensation_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compensation_concentration(Tables(spark, tables_dir).fact_payroll)


def overtime_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return overtime_concentration(t.fact_payroll, t.dim_agency)


def agency_pay_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agency_pay_rank(Tables(spark, tables_dir).fact_payroll)


def employee_latest_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_latest_snapshot(Tables(spark, tables_dir).fact_payroll)


def joiners_and_leavers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joiners_and_leavers(t.fact_payroll, t.dim_agency)


def tenure_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tenure_bands(t.fact_payroll, t.dim_employee)


def overtime_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overtime_outliers(Tables(spark, tables_dir).fact_payroll)


def approx_salary_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return approx_salary_quantiles(t.fact_payroll, t.dim_agency, t.dim_title)


def approx_top_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_titles(Tables(spark, tables_dir).fact_payroll)


def status_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from paystar.operators.staging import stage_records
    from paystar.plans.profiles import PROFILE_TIME

    return status_transitions(stage_records(Tables(spark, tables_dir).payroll_raw, PROFILE_TIME))


def title_pay_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return title_pay_drift(t.fact_payroll, t.dim_title)


def stratified_audit_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_audit_sample(Tables(spark, tables_dir).fact_payroll)


# Reference SQL (DuckDB) stating the same answers, used to test the jobs -------------------


def _sql_helpers():
    from paystar.plans.reports import mean_sql, percent_sql

    return mean_sql, percent_sql


_mean, _pct = _sql_helpers()

EMPLOYEE_PAY_HISTORY_SQL = f"""
WITH y AS (SELECT employee_id, fiscal_year, count(*) AS row_count,
                  CAST(sum(total_compensation) AS DECIMAL(24,2)) AS total_compensation
           FROM fact_payroll WHERE employee_id IS NOT NULL GROUP BY 1, 2)
SELECT y.employee_id, y.fiscal_year, y.row_count, y.total_compensation,
       p.total_compensation AS prev_compensation,
       {_pct('y.total_compensation - p.total_compensation', 'p.total_compensation')} AS change_pct
FROM y LEFT JOIN y p ON p.employee_id = y.employee_id AND p.fiscal_year = y.fiscal_year - 1
ORDER BY 1, 2
"""

TOP_OVERTIME_EARNERS_SQL = """
WITH e AS (SELECT fiscal_year, employee_id, CAST(sum(total_ot_paid) AS DECIMAL(24,2)) AS ot_paid,
                  CAST(sum(ot_hours) AS DECIMAL(20,2)) AS ot_hours
           FROM fact_payroll WHERE employee_id IS NOT NULL GROUP BY 1, 2 HAVING sum(total_ot_paid) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY fiscal_year ORDER BY ot_paid DESC, employee_id) AS INTEGER)
                  AS rank FROM e)
SELECT r.fiscal_year, r.rank, r.employee_id, d.first_name, d.last_name, r.ot_paid, r.ot_hours
FROM r LEFT JOIN dim_employee d ON d.employee_id = r.employee_id
WHERE r.rank <= 10 ORDER BY 1, 2
"""

DISTINCT_HEADCOUNT_SQL = """
WITH e AS (SELECT f.fiscal_year, a.agency_name, f.employee_id, count(*) AS n
           FROM fact_payroll f JOIN dim_agency a ON f.agency_id = a.agency_id GROUP BY 1, 2, 3)
SELECT fiscal_year, agency_name, CAST(sum(n) AS BIGINT) AS fact_rows, count(employee_id) AS distinct_employees,
       count(*) FILTER (WHERE employee_id IS NOT NULL AND n > 1) AS multi_row_employees
FROM e GROUP BY 1, 2 ORDER BY 1, 2
"""


def _top_share_sql(denominator: int, share: str) -> str:
    return (
        f"CAST(CAST(sign(total) * ((20000 * abs(CAST(top{denominator} AS HUGEINT) * 100) + abs(CAST(total * 100 AS HUGEINT))) "
        f"// nullif(2 * abs(CAST(total * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS {share}"
    )


COMPENSATION_CONCENTRATION_SQL = """
WITH e AS (SELECT fiscal_year, employee_id, sum(coalesce(total_compensation, 0)) AS comp
           FROM fact_payroll WHERE employee_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year ORDER BY comp DESC) AS rn,
             count(*) OVER (PARTITION BY fiscal_year) AS n FROM e),
g AS (SELECT fiscal_year, max(n) AS employees, sum(comp) AS total,
             sum(comp) FILTER (WHERE rn <= ceil(n / 100.0)) AS top100,
             sum(comp) FILTER (WHERE rn <= ceil(n / 10.0)) AS top10
      FROM r GROUP BY 1)
SELECT fiscal_year, employees, CAST(total AS DECIMAL(24,2)) AS total_compensation,
       CAST(CAST(sign(top100) * sign(total) * ((20000 * abs(CAST(top100 * 100 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
            // nullif(2 * abs(CAST(total * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS top1_share_pct,
       CAST(CAST(sign(top10) * sign(total) * ((20000 * abs(CAST(top10 * 100 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
            // nullif(2 * abs(CAST(total * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS top10_share_pct
FROM g ORDER BY 1
"""

OVERTIME_CONCENTRATION_SQL = """
WITH e AS (SELECT f.fiscal_year, a.agency_name, f.employee_id, sum(f.total_ot_paid) AS ot
           FROM fact_payroll f JOIN dim_agency a ON f.agency_id = a.agency_id
           WHERE f.employee_id IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(f.total_ot_paid) > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year, agency_name ORDER BY ot DESC) AS rn,
             count(*) OVER (PARTITION BY fiscal_year, agency_name) AS n FROM e),
g AS (SELECT fiscal_year, agency_name, max(n) AS ot_earners, sum(ot) AS total,
             sum(ot) FILTER (WHERE rn <= ceil(n / 10.0)) AS top10
      FROM r GROUP BY 1, 2)
SELECT fiscal_year, agency_name, ot_earners, CAST(total AS DECIMAL(24,2)) AS total_ot_paid,
       CAST(CAST(sign(top10) * sign(total) * ((20000 * abs(CAST(top10 * 100 AS HUGEINT)) + abs(CAST(total * 100 AS HUGEINT)))
            // nullif(2 * abs(CAST(total * 100 AS HUGEINT)), 0)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS top10_share_pct
FROM g ORDER BY 1, 2
"""

AGENCY_PAY_RANK_SQL = """
SELECT payroll_id, fiscal_year, agency_id, total_compensation,
       CASE WHEN total_compensation IS NOT NULL THEN CAST(rank() OVER w AS INTEGER) END AS rank,
       CASE WHEN total_compensation IS NOT NULL THEN
         CASE WHEN count(total_compensation) OVER p = 1 THEN 0.0
              ELSE (rank() OVER w - 1) / (count(total_compensation) OVER p - 1) END END AS pct_rank
FROM fact_payroll
WINDOW w AS (PARTITION BY fiscal_year, agency_id, total_compensation IS NULL ORDER BY total_compensation),
       p AS (PARTITION BY fiscal_year, agency_id)
ORDER BY payroll_id
"""

EMPLOYEE_LATEST_SNAPSHOT_SQL = """
SELECT employee_id, payroll_id, fiscal_year, agency_id, title_id, location_id, base_salary, total_compensation
FROM fact_payroll WHERE employee_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY fiscal_year DESC, payroll_id DESC) = 1
ORDER BY employee_id
"""

JOINERS_AND_LEAVERS_SQL = """
WITH s AS (SELECT DISTINCT agency_id, fiscal_year, employee_id FROM fact_payroll
           WHERE employee_id IS NOT NULL AND agency_id IS NOT NULL),
y AS (SELECT DISTINCT fiscal_year FROM fact_payroll),
pairs AS (SELECT a.agency_id, y.fiscal_year FROM (SELECT DISTINCT agency_id FROM s) a CROSS JOIN y),
c AS (
  SELECT p.agency_id, p.fiscal_year,
         (SELECT count(*) FROM s WHERE s.agency_id = p.agency_id AND s.fiscal_year = p.fiscal_year) AS headcount,
         (SELECT count(*) FROM s WHERE s.agency_id = p.agency_id AND s.fiscal_year = p.fiscal_year
            AND s.employee_id NOT IN (SELECT employee_id FROM s s2 WHERE s2.agency_id = p.agency_id
                                       AND s2.fiscal_year = p.fiscal_year - 1)) AS joiners,
         (SELECT count(*) FROM s WHERE s.agency_id = p.agency_id AND s.fiscal_year = p.fiscal_year - 1
            AND s.employee_id NOT IN (SELECT employee_id FROM s s2 WHERE s2.agency_id = p.agency_id
                                       AND s2.fiscal_year = p.fiscal_year)) AS leavers,
         (SELECT count(*) FROM s WHERE s.agency_id = p.agency_id AND s.fiscal_year = p.fiscal_year - 1) AS prior
  FROM pairs p)
SELECT c.fiscal_year, a.agency_name, c.headcount, c.joiners, c.leavers
FROM c JOIN dim_agency a ON a.agency_id = c.agency_id
WHERE c.headcount > 0 OR c.prior > 0
ORDER BY 1, 2
"""

TENURE_BANDS_SQL = f"""
WITH t AS (SELECT f.fiscal_year, f.total_compensation, f.fiscal_year - year(e.agency_start_date) AS tenure
           FROM fact_payroll f JOIN dim_employee e ON f.employee_id = e.employee_id
           WHERE e.agency_start_date IS NOT NULL)
SELECT fiscal_year,
       CASE WHEN tenure < 5 THEN '0-4' WHEN tenure < 10 THEN '5-9' WHEN tenure < 20 THEN '10-19' ELSE '20+' END AS band,
       count(*) AS fact_rows, {_mean('total_compensation')} AS avg_total_compensation
FROM t GROUP BY 1, 2 ORDER BY 1, 2
"""

OVERTIME_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM fact_payroll WHERE ot_hours IS NOT NULL AND title_id IS NOT NULL),
s AS (SELECT fiscal_year, title_id, count(*) AS n, avg(CAST(ot_hours AS DOUBLE)) AS m,
             stddev_pop(CAST(ot_hours AS DOUBLE)) AS sd FROM r GROUP BY 1, 2)
SELECT r.payroll_id, r.fiscal_year, r.title_id, r.employee_id, r.ot_hours,
       (CAST(r.ot_hours AS DOUBLE) - s.m) / s.sd AS z_score
FROM r JOIN s USING (fiscal_year, title_id)
WHERE s.n >= 20 AND s.sd > 0 AND CAST(r.ot_hours AS DOUBLE) > s.m + 3 * s.sd
ORDER BY 1
"""

APPROX_TOP_TITLES_SQL = """
SELECT title_id, count(*) AS est_count FROM fact_payroll WHERE title_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""


def _status_sql():
    from paystar.plans.loads import STAGED_ROWS_CTE

    return f"""
WITH {STAGED_ROWS_CTE},
p AS (SELECT first_name, last_name, agency_start_date, fiscal_year,
             first(leave_status ORDER BY raw_id DESC) AS status
      FROM staged WHERE agency_start_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS transitions
FROM p a JOIN p b ON a.first_name = b.first_name AND a.last_name = b.last_name
 AND a.agency_start_date = b.agency_start_date AND b.fiscal_year = a.fiscal_year + 1
GROUP BY 1, 2 ORDER BY 3 DESC, 1 NULLS LAST, 2 NULLS LAST
"""


STATUS_TRANSITIONS_SQL = _status_sql()

TITLE_PAY_DRIFT_SQL = """
WITH r AS (SELECT title_id, fiscal_year, base_salary FROM fact_payroll
           WHERE title_id IS NOT NULL AND base_salary IS NOT NULL),
m AS (SELECT title_id, fiscal_year, count(*) AS fact_rows,
             CAST(quantile_cont(CAST(base_salary AS DOUBLE), 0.5) AS DECIMAL(17,3)) AS median_base_salary
      FROM r GROUP BY 1, 2),
p AS (SELECT m.*, (SELECT q.median_base_salary FROM m q
                   WHERE q.title_id = m.title_id AND q.fiscal_year = m.fiscal_year - 1) AS prev_median_base_salary
      FROM m),
c AS (SELECT p.*, CAST((median_base_salary - prev_median_base_salary) * 1000 AS HUGEINT) AS dn,
             CAST(prev_median_base_salary * 1000 AS HUGEINT) AS dd
      FROM p)
SELECT c.title_id, t.title_description, t.pay_basis, c.fiscal_year, c.fact_rows, c.median_base_salary,
       c.prev_median_base_salary,
       CASE WHEN dd <> 0 THEN CAST(CAST(sign(dn) * sign(dd) * ((20000 * abs(dn) + abs(dd)) // (2 * abs(dd)))
                                  AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) END AS change_pct,
       CASE WHEN prev_median_base_salary > 0 AND median_base_salary > 0 THEN
         median_base_salary >= prev_median_base_salary * 5 OR median_base_salary * 5 <= prev_median_base_salary
       END AS basis_shift
FROM c LEFT JOIN dim_title t ON t.title_id = c.title_id
ORDER BY 1, 4
"""
