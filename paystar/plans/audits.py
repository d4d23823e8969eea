"""Integrity audits of the star and matching of near-duplicate dimension members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.operators.keys import join_null_safe
from paystar.schemas import BUSINESS_KEY
from paystar.sources.tables import Tables

# Foreign keys of the fact: (label, fact column, dimension table, dimension id column).
FOREIGN_KEYS = [
    ("employee", "employee_id", "dim_employee"),
    ("agency", "agency_id", "dim_agency"),
    ("title", "title_id", "dim_title"),
    ("location", "location_id", "dim_location"),
    ("date", "date_id", "dim_date"),
]


def orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per dimension, fact rows whose id is NULL and rows whose id has no dimension row.

    Each check is an anti join against the dimension's distinct ids, so repeated ids in a
    dimension do not change the counts.
    """
    parts = []
    for label, col, table in FOREIGN_KEYS:
        ids = dims[table].select(F.col(col)).where(F.col(col).isNotNull()).distinct()
        orphans = fact.where(F.col(col).isNotNull()).select(col).join(ids, col, "left_anti")
        counted = (
            fact.agg(F.count_if(F.col(col).isNull()).alias("null_count"))
            .crossJoin(orphans.agg(F.count(F.lit(1)).alias("orphan_count")))  # two one-row counts
            .select(F.lit(label).alias("dimension"), "orphan_count", "null_count")
        )
        parts.append(counted)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _surplus(df: DataFrame, cols: list[str], rule: str) -> DataFrame:
    present = None
    for c in cols:
        cond = F.col(c).isNotNull()
        present = cond if present is None else present & cond
    rows = df.where(present).select(*cols)
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus")
    ).select(F.lit(rule).alias("rule"), "surplus")


def star_constraint_audit(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Per key rule of the star, rows minus distinct values over rows with the key present."""
    checks = [
        ("dim_agency", ["agency_id"], "dim_agency.agency_id"),
        ("dim_agency", ["agency_name"], "dim_agency.agency_name"),
        ("dim_title", ["title_id"], "dim_title.title_id"),
        ("dim_title", ["title_description"], "dim_title.title_description"),
        ("dim_location", ["location_id"], "dim_location.location_id"),
        ("dim_location", ["work_location_boro"], "dim_location.work_location_boro"),
        ("dim_date", ["date_id"], "dim_date.date_id"),
        ("dim_date", ["fiscal_year"], "dim_date.fiscal_year"),
        ("dim_employee", ["employee_id"], "dim_employee.employee_id"),
        ("dim_employee", ["first_name", "last_name", "agency_start_date"], "dim_employee.name_start"),
        ("fact_payroll", ["payroll_id"], "fact_payroll.payroll_id"),
        ("fact_payroll", ["fiscal_year", "employee_id", "agency_id", "title_id"], "fact_payroll.grain"),
    ]
    tables = dict(dims)
    tables["fact_payroll"] = fact
    out = None
    for table, cols, rule in checks:
        part = _surplus(tables[table], cols, rule)
        out = part if out is None else out.unionByName(part)
    years = dims["dim_date"].select("date_id", F.col("fiscal_year").alias("_dim_year"))
    mismatch = (
        fact.join(years, "date_id")
        .agg(F.count_if(~F.col("fiscal_year").eqNullSafe(F.col("_dim_year"))).alias("surplus"))
        .select(F.lit("fact_payroll.date_year").alias("rule"), "surplus")
    )
    return out.unionByName(mismatch)


def employee_identity_resolution(dim_employee: DataFrame) -> DataFrame:
    """Cluster employee rows that are probably one person because start dates are missing.

    Two rows link when their trimmed, case-folded names are equal and their start dates
    are equal or either is NULL.  Within one name, a row without a start date links to all
    others, so the connected components are: the whole name when any of its rows lacks a
    start date, otherwise one cluster per start date.  That closed form replaces an
    iterative graph search; it needs two aggregations and two joins.
    """
    named = dim_employee.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    keyed = named.select(
        "employee_id",
        F.lower(F.trim("first_name")).alias("_first"),
        F.lower(F.trim("last_name")).alias("_last"),
        "agency_start_date",
    )
    name = ["_first", "_last"]
    open_names = keyed.groupBy(*name).agg(F.max(F.col("agency_start_date").isNull()).alias("_open"))
    clustered = keyed.join(open_names, name).withColumn(
        "_date_key", F.when(F.col("_open"), F.lit(None)).otherwise(F.col("agency_start_date"))
    )
    ckey = [*name, "_date_key"]
    clusters = clustered.groupBy(*ckey).agg(
        F.min("employee_id").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    linked = join_null_safe(clustered.select("employee_id", *ckey), clusters, ckey).select(
        "employee_id", "cluster_id", "cluster_size"
    )
    singles = dim_employee.where(F.col("first_name").isNull() | F.col("last_name").isNull()).select(
        "employee_id", F.col("employee_id").alias("cluster_id"), F.lit(1).cast("bigint").alias("cluster_size")
    )
    return linked.unionByName(singles).orderBy("employee_id")


def title_normalization(dim_title: DataFrame) -> DataFrame:
    """Map title spellings that differ only in case, spacing or punctuation to one title."""
    norm = F.trim(
        F.regexp_replace(F.regexp_replace(F.upper("title_description"), r"[^\p{L}\p{Nd}]", " "), " +", " ")
    )
    keyed = dim_title.select("title_id", "title_description", norm.alias("normalized_title"))
    groups = keyed.groupBy("normalized_title").agg(
        F.min("title_id").alias("canonical_title_id"), F.count(F.lit(1)).alias("variants")
    )
    return join_null_safe(keyed, groups, ["normalized_title"]).select(
        "title_id", "title_description", "normalized_title", "canonical_title_id", "variants"
    ).orderBy("title_id")


# Jobs over a folder of tables ------------------------------------------------------------


def orphan_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Tables(spark, tables_dir).star()
    return orphan_keys(star.pop("fact_payroll"), star)


def star_constraint_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = Tables(spark, tables_dir).star()
    return star_constraint_audit(star.pop("fact_payroll"), star)


def employee_identity_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_identity_resolution(Tables(spark, tables_dir).dim_employee)


def title_normalization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_normalization(Tables(spark, tables_dir).dim_title)


# Reference SQL (DuckDB) stating the same answers, used to test the jobs -------------------

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS dimension, "
    f"(SELECT count(*) FROM fact_payroll f WHERE f.{col} IS NOT NULL AND f.{col} NOT IN "
    f"(SELECT {col} FROM {table} WHERE {col} IS NOT NULL)) AS orphan_count, "
    f"(SELECT count(*) FROM fact_payroll WHERE {col} IS NULL) AS null_count"
    for label, col, table in FOREIGN_KEYS
)

TITLE_NORMALIZATION_SQL = """
WITH t AS (SELECT title_id, title_description,
                  trim(regexp_replace(regexp_replace(upper(title_description), '[^A-Z0-9]', ' ', 'g'), ' +', ' ', 'g'))
                    AS normalized_title FROM dim_title)
SELECT title_id, title_description, normalized_title,
       min(title_id) OVER (PARTITION BY normalized_title) AS canonical_title_id,
       count(*) OVER (PARTITION BY normalized_title) AS variants
FROM t ORDER BY title_id
"""


def _surplus_sql(table: str, cols: list[str], rule: str) -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"SELECT '{rule}' AS rule, CAST(count(*) - count(DISTINCT ({', '.join(cols)})) AS BIGINT) AS surplus "
        f"FROM {table} WHERE {present}"
    )


STAR_CONSTRAINT_AUDIT_SQL = " UNION ALL ".join(
    [
        _surplus_sql("dim_agency", ["agency_id"], "dim_agency.agency_id"),
        _surplus_sql("dim_agency", ["agency_name"], "dim_agency.agency_name"),
        _surplus_sql("dim_title", ["title_id"], "dim_title.title_id"),
        _surplus_sql("dim_title", ["title_description"], "dim_title.title_description"),
        _surplus_sql("dim_location", ["location_id"], "dim_location.location_id"),
        _surplus_sql("dim_location", ["work_location_boro"], "dim_location.work_location_boro"),
        _surplus_sql("dim_date", ["date_id"], "dim_date.date_id"),
        _surplus_sql("dim_date", ["fiscal_year"], "dim_date.fiscal_year"),
        _surplus_sql("dim_employee", ["employee_id"], "dim_employee.employee_id"),
        _surplus_sql("dim_employee", ["first_name", "last_name", "agency_start_date"], "dim_employee.name_start"),
        _surplus_sql("fact_payroll", ["payroll_id"], "fact_payroll.payroll_id"),
        _surplus_sql("fact_payroll", ["fiscal_year", "employee_id", "agency_id", "title_id"], "fact_payroll.grain"),
        "SELECT 'fact_payroll.date_year' AS rule, count(*) FILTER (WHERE f.fiscal_year IS DISTINCT FROM d.fiscal_year) "
        "AS surplus FROM fact_payroll f JOIN dim_date d ON f.date_id = d.date_id",
    ]
)


def repeated_staging_keys(staging: DataFrame) -> DataFrame:
    """Business keys that a stored staging table holds more than once, with the number of rows and the highest raw id.

    The rows are taken as stored, so case matters and ``''`` is a value.  A key with a NULL breaks no rule.
    """
    whole = staging.dropna(subset=BUSINESS_KEY).groupBy(*BUSINESS_KEY)
    return whole.agg(F.count("*").alias("copies"), F.max("raw_id").alias("latest_raw_id")).where("copies > 1")
