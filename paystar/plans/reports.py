"""Compensation and overtime reports over the star.

Each report joins the fact to the one or two dimensions it needs (Spark broadcasts them while
they are under its size threshold), aggregates with Spark's partial and final
aggregation, and sorts the small result.  Counts are counts of fact rows, as the reports
have always defined "employees".  Means are exact and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.numeric import rounded_mean, rounded_ratio, safe_percent
from paystar.sources.tables import Tables


def _with_agency_year(fact: DataFrame, dim_agency: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with ``agency_name`` and the dimension's ``fiscal_year`` (inner joins)."""
    out = fact.drop("fiscal_year").join(
        dim_agency.select("agency_id", "agency_name"), "agency_id"
    )
    return out.join(dim_date.select("date_id", "fiscal_year"), "date_id")


def agency_compensation(fact: DataFrame, dim_agency: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows and pay totals per fiscal year and agency, largest spend first within a year."""
    wide = _with_agency_year(fact, dim_agency, dim_date)
    return (
        wide.groupBy("fiscal_year", "agency_name")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            F.sum("base_salary").alias("total_base_salary"),
            F.sum("total_ot_paid").alias("total_ot_paid"),
            F.sum("total_compensation").alias("total_compensation"),
        )
        .orderBy(F.asc("fiscal_year"), F.desc_nulls_first("total_compensation"), F.asc("agency_name"))
    )


def agency_overtime(fact: DataFrame, dim_agency: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Overtime hours and pay per fiscal year and agency over rows with overtime hours."""
    wide = _with_agency_year(fact.where(F.col("ot_hours") > 0), dim_agency, dim_date)
    return (
        wide.groupBy("fiscal_year", "agency_name")
        .agg(
            rounded_mean("ot_hours").alias("avg_ot_hours"),
            F.sum("ot_hours").alias("total_ot_hours"),
            F.sum("total_ot_paid").alias("total_ot_paid"),
            rounded_mean("total_ot_paid").alias("avg_ot_paid_per_employee"),
        )
        .orderBy(F.desc_nulls_first("total_ot_paid"), "fiscal_year", "agency_name")
    )


def yearly_trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows, mean salary, mean compensation and total spend per fiscal year."""
    wide = fact.drop("fiscal_year").join(
        dim_date.select("date_id", "fiscal_year"), "date_id"
    )
    return (
        wide.groupBy("fiscal_year")
        .agg(
            F.count(F.lit(1)).alias("total_employees"),
            rounded_mean("base_salary").alias("avg_base_salary"),
            rounded_mean("total_compensation").alias("avg_total_compensation"),
            F.sum("total_compensation").alias("total_payroll_spend"),
        )
        .orderBy("fiscal_year")
    )


def location_compensation(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Fact rows and mean pay per work location over all years ('' is its own group)."""
    wide = fact.join(
        dim_location.select("location_id", "work_location_boro"), "location_id"
    )
    return (
        wide.groupBy("work_location_boro")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            rounded_mean("base_salary").alias("avg_base_salary"),
            rounded_mean("total_compensation").alias("avg_total_compensation"),
        )
        .orderBy(F.desc_nulls_first("avg_total_compensation"), "work_location_boro")
    )


def top_titles(fact: DataFrame, dim_title: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (title, pay basis) groups with the highest mean total compensation."""
    wide = fact.join(
        dim_title.select("title_id", "title_description", "pay_basis"), "title_id"
    )
    groups = wide.groupBy("title_description", "pay_basis").agg(
        F.count(F.lit(1)).alias("employee_count"),
        rounded_mean("base_salary").alias("avg_base_salary"),
        F.max("base_salary").alias("max_base_salary"),
        rounded_mean("total_compensation").alias("avg_total_compensation"),
    )
    return groups.orderBy(
        F.desc_nulls_last("avg_total_compensation"),
        F.asc_nulls_last("title_description"),
        F.asc_nulls_last("pay_basis"),
    ).limit(k)


def leave_status_by_agency(fact: DataFrame, dim_employee: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """Fact rows and mean salary per agency and the employee's current leave status.

    The fact is first reduced to one row per (agency, employee) with partial sums, so the
    shuffle join with the employee dimension (which grows with the data) moves fewer rows.
    """
    per_person = fact.groupBy("agency_id", "employee_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("base_salary").alias("_sum"),
        F.count("base_salary").alias("_n"),
    )
    wide = per_person.join(dim_employee.select("employee_id", "leave_status"), "employee_id").join(
        dim_agency.select("agency_id", "agency_name"), "agency_id"
    )
    return (
        wide.groupBy("agency_name", "leave_status")
        .agg(
            F.sum("_rows").alias("employee_count"),
            rounded_ratio(F.sum("_sum"), F.sum("_n"), 1, "decimal(16,2)").alias("avg_base_salary"),
        )
        .orderBy(F.asc("agency_name"), F.desc("employee_count"), F.asc_nulls_last("leave_status"))
    )


def pay_basis_mix(fact: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Fact rows, mean salary and total compensation per pay basis of the title."""
    wide = fact.join(dim_title.select("title_id", "pay_basis"), "title_id")
    return (
        wide.groupBy("pay_basis")
        .agg(
            F.count(F.lit(1)).alias("employee_count"),
            rounded_mean("base_salary").alias("avg_base_salary"),
            F.sum("total_compensation").alias("total_compensation"),
        )
        .orderBy(F.desc("employee_count"), F.asc_nulls_last("pay_basis"))
    )


def agency_year_change(fact: DataFrame, dim_agency: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Year-over-year change of each agency's headcount and total compensation.

    Only the immediately preceding fiscal year counts; a gap gives NULL.  The window runs
    over the report's groups (agencies x years), which are few.
    """
    groups = agency_compensation(fact, dim_agency, dim_date).select(
        "fiscal_year", "agency_name", "employee_count", "total_compensation"
    )
    w = Window.partitionBy("agency_name").orderBy("fiscal_year")
    prev_year = F.lag("fiscal_year").over(w)
    prev_total = F.lag("total_compensation").over(w)
    out = groups.select(
        "fiscal_year",
        "agency_name",
        "employee_count",
        "total_compensation",
        F.when(prev_year == F.col("fiscal_year") - 1, prev_total).alias("prev_total_compensation"),
    )
    change = (F.col("total_compensation") - F.col("prev_total_compensation")).cast("decimal(25,2)")
    return (
        out.withColumn("compensation_change", change)
        .withColumn(
            "pct_change",
            safe_percent(F.col("compensation_change"), F.col("prev_total_compensation")),
        )
        .orderBy("agency_name", "fiscal_year")
    )


def agency_spend_share(fact: DataFrame, dim_agency: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Each agency's share of its year's total compensation and its spend rank that year."""
    groups = agency_compensation(fact, dim_agency, dim_date).select(
        "fiscal_year", "agency_name", "total_compensation"
    )
    year = Window.partitionBy("fiscal_year")
    ranked = Window.partitionBy("fiscal_year").orderBy(F.desc_nulls_last("total_compensation"))
    return groups.select(
        "fiscal_year",
        "agency_name",
        "total_compensation",
        safe_percent(F.col("total_compensation"), F.sum("total_compensation").over(year)).alias("share_pct"),
        F.rank().over(ranked).cast("int").alias("spend_rank"),
    ).orderBy("fiscal_year", "spend_rank", "agency_name")


def compensation_rollup(
    fact: DataFrame, dim_agency: DataFrame, dim_location: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Totals per year, agency and location with every rollup subtotal and a grand total.

    ``grouping_level`` counts the grouped columns, which tells a subtotal from a real NULL.
    """
    wide = _with_agency_year(fact, dim_agency, dim_date).join(
        dim_location.select("location_id", "work_location_boro"), "location_id"
    )
    rolled = wide.rollup("fiscal_year", "agency_name", "work_location_boro").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("total_compensation").alias("total_compensation"),
    )
    level = (F.lit(3) - F.bit_count(F.col("_gid"))).cast("int")
    return rolled.select(
        "fiscal_year",
        "agency_name",
        "work_location_boro",
        level.alias("grouping_level"),
        "employee_count",
        "total_compensation",
    ).orderBy(F.desc("grouping_level"), "fiscal_year", "agency_name", "work_location_boro")


# Jobs over a folder of tables ------------------------------------------------------------


def agency_compensation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return agency_compensation(t.fact_payroll, t.dim_agency, t.dim_date)


def agency_overtime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return agency_overtime(t.fact_payroll, t.dim_agency, t.dim_date)


def yearly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return yearly_trend(t.fact_payroll, t.dim_date)


def location_compensation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return location_compensation(t.fact_payroll, t.dim_location)


def top_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_titles(t.fact_payroll, t.dim_title)


def leave_status_by_agency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return leave_status_by_agency(t.fact_payroll, t.dim_employee, t.dim_agency)


def pay_basis_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_basis_mix(t.fact_payroll, t.dim_title)


def agency_year_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return agency_year_change(t.fact_payroll, t.dim_agency, t.dim_date)


def agency_spend_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return agency_spend_share(t.fact_payroll, t.dim_agency, t.dim_date)


def compensation_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return compensation_rollup(t.fact_payroll, t.dim_agency, t.dim_location, t.dim_date)


# Reference SQL (DuckDB) stating the same answers, used to test the jobs -------------------


def mean_sql(x: str) -> str:
    """DuckDB text for the exact mean of ``x`` rounded half away from zero to 2 places."""
    return (
        f"CAST(CAST(sign(sum({x})) * ((2 * abs(CAST(sum({x}) * 100 AS HUGEINT)) + count({x})) "
        f"// nullif(2 * count({x}), 0)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2))"
    )


AGENCY_COMPENSATION_SQL = """
SELECT d.fiscal_year, a.agency_name, count(*) AS employee_count,
       CAST(sum(f.base_salary) AS DECIMAL(24,2)) AS total_base_salary,
       CAST(sum(f.total_ot_paid) AS DECIMAL(24,2)) AS total_ot_paid,
       CAST(sum(f.total_compensation) AS DECIMAL(24,2)) AS total_compensation
FROM fact_payroll f
JOIN dim_agency a ON f.agency_id = a.agency_id
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1, 2
ORDER BY 1, 6 DESC NULLS FIRST, 2
"""

AGENCY_OVERTIME_SQL = f"""
SELECT d.fiscal_year, a.agency_name,
       {mean_sql('f.ot_hours')} AS avg_ot_hours,
       CAST(sum(f.ot_hours) AS DECIMAL(20,2)) AS total_ot_hours,
       CAST(sum(f.total_ot_paid) AS DECIMAL(24,2)) AS total_ot_paid,
       {mean_sql('f.total_ot_paid')} AS avg_ot_paid_per_employee
FROM fact_payroll f
JOIN dim_agency a ON f.agency_id = a.agency_id
JOIN dim_date d ON f.date_id = d.date_id
WHERE f.ot_hours > 0
GROUP BY 1, 2
ORDER BY 5 DESC NULLS FIRST, 1, 2
"""

YEARLY_TREND_SQL = f"""
SELECT d.fiscal_year, count(*) AS total_employees,
       {mean_sql('f.base_salary')} AS avg_base_salary,
       {mean_sql('f.total_compensation')} AS avg_total_compensation,
       CAST(sum(f.total_compensation) AS DECIMAL(24,2)) AS total_payroll_spend
FROM fact_payroll f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY 1 ORDER BY 1
"""

LOCATION_COMPENSATION_SQL = f"""
SELECT l.work_location_boro, count(*) AS employee_count,
       {mean_sql('f.base_salary')} AS avg_base_salary,
       {mean_sql('f.total_compensation')} AS avg_total_compensation
FROM fact_payroll f JOIN dim_location l ON f.location_id = l.location_id
GROUP BY 1 ORDER BY 4 DESC NULLS FIRST, 1
"""

TOP_TITLES_SQL = f"""
SELECT t.title_description, t.pay_basis, count(*) AS employee_count,
       {mean_sql('f.base_salary')} AS avg_base_salary,
       max(f.base_salary) AS max_base_salary,
       {mean_sql('f.total_compensation')} AS avg_total_compensation
FROM fact_payroll f JOIN dim_title t ON f.title_id = t.title_id
GROUP BY 1, 2
ORDER BY 6 DESC NULLS LAST, 1 ASC NULLS LAST, 2 ASC NULLS LAST
LIMIT 10
"""

LEAVE_STATUS_BY_AGENCY_SQL = f"""
SELECT a.agency_name, e.leave_status, count(*) AS employee_count,
       {mean_sql('f.base_salary')} AS avg_base_salary
FROM fact_payroll f
JOIN dim_employee e ON f.employee_id = e.employee_id
JOIN dim_agency a ON f.agency_id = a.agency_id
GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2 NULLS LAST
"""

PAY_BASIS_MIX_SQL = f"""
SELECT t.pay_basis, count(*) AS employee_count,
       {mean_sql('f.base_salary')} AS avg_base_salary,
       CAST(sum(f.total_compensation) AS DECIMAL(24,2)) AS total_compensation
FROM fact_payroll f JOIN dim_title t ON f.title_id = t.title_id
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def percent_sql(part: str, whole: str) -> str:
    """DuckDB text for 100 * part / whole rounded half away from zero to 2 places, exactly."""
    n = f"CAST(({part}) * 100 AS HUGEINT)"
    d = f"CAST(({whole}) * 100 AS HUGEINT)"
    return (
        f"CAST(CAST(sign({n}) * sign({d}) * ((20000 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)) "
        f"AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2))"
    )


AGENCY_YEAR_CHANGE_SQL = f"""
WITH g AS (
  SELECT d.fiscal_year, a.agency_name, count(*) AS employee_count,
         CAST(sum(f.total_compensation) AS DECIMAL(24,2)) AS total_compensation
  FROM fact_payroll f
  JOIN dim_agency a ON f.agency_id = a.agency_id
  JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY 1, 2)
SELECT g.fiscal_year, g.agency_name, g.employee_count, g.total_compensation,
       p.total_compensation AS prev_total_compensation,
       CAST(g.total_compensation - p.total_compensation AS DECIMAL(25,2)) AS compensation_change,
       {percent_sql('g.total_compensation - p.total_compensation', 'p.total_compensation')} AS pct_change
FROM g LEFT JOIN g p ON p.agency_name = g.agency_name AND p.fiscal_year = g.fiscal_year - 1
ORDER BY g.agency_name, g.fiscal_year
"""

AGENCY_SPEND_SHARE_SQL = f"""
WITH g AS (
  SELECT d.fiscal_year, a.agency_name,
         CAST(sum(f.total_compensation) AS DECIMAL(24,2)) AS total_compensation
  FROM fact_payroll f
  JOIN dim_agency a ON f.agency_id = a.agency_id
  JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY 1, 2),
y AS (SELECT fiscal_year, sum(total_compensation) AS year_total FROM g GROUP BY 1)
SELECT g.fiscal_year, g.agency_name, g.total_compensation,
       {percent_sql('g.total_compensation', 'y.year_total')} AS share_pct,
       CAST(rank() OVER (PARTITION BY g.fiscal_year ORDER BY g.total_compensation DESC NULLS LAST) AS INTEGER)
         AS spend_rank
FROM g JOIN y USING (fiscal_year)
ORDER BY 1, 5, 2
"""

COMPENSATION_ROLLUP_SQL = """
SELECT d.fiscal_year, a.agency_name, l.work_location_boro,
       CAST(3 - (grouping(d.fiscal_year) + grouping(a.agency_name) + grouping(l.work_location_boro))
            AS INTEGER) AS grouping_level,
       count(*) AS employee_count,
       CAST(sum(f.total_compensation) AS DECIMAL(24,2)) AS total_compensation
FROM fact_payroll f
JOIN dim_agency a ON f.agency_id = a.agency_id
JOIN dim_location l ON f.location_id = l.location_id
JOIN dim_date d ON f.date_id = d.date_id
GROUP BY ROLLUP (d.fiscal_year, a.agency_name, l.work_location_boro)
ORDER BY 4 DESC, 1, 2, 3
"""
