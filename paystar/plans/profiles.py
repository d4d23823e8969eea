"""Data-quality profiles of the raw and staging layers.

Most profiles are a single aggregation over the raw table: many conditional counts in one
scan rather than one scan per question.  Per-column profiles unpivot the 16 fields with
``stack`` and aggregate once, and their top-10 lists use a ranking filter that Spark
applies before and after the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions import cleaning as C
from paystar.functions.numeric import MEAN, rounded_mean, rounded_ratio, safe_percent
from paystar.operators import staging as S
from paystar.operators.ranking import value_at_rank, value_ranks
from paystar.schemas import BUSINESS_KEY, FROZEN_COLUMNS, LENGTH_LIMITS, MONEY_FIELDS, RAW_FIELDS
from paystar.sources.tables import Tables

# The run time stamped on staged rows when a profile stages records without writing them.
PROFILE_TIME = dt.datetime(1970, 1, 1)


def _staged(raw: DataFrame) -> DataFrame:
    return S.stage_records(raw, PROFILE_TIME)


def raw_overview(raw: DataFrame) -> DataFrame:
    """Row count, distinct year spellings and the earliest and latest year of raw.

    Years are compared as text for the distinct count (so ' 2019' and '2019' differ) and
    read as integers, blanks ignored, for the range; a non-integer year fails the job.
    """
    year = C.blank_to_null("fiscal_year")
    as_int = F.when(
        year.isNotNull() & year.try_cast("int").isNull(),
        F.raise_error(F.concat(F.lit("fiscal year is not an integer: "), year)),
    ).otherwise(year.try_cast("int"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("fiscal_year").alias("distinct_fiscal_years"),
        F.min(as_int).alias("earliest_year"),
        F.max(as_int).alias("latest_year"),
    )


def missing_counts(raw: DataFrame) -> DataFrame:
    """Per raw field, rows where it is NULL or only spaces, in one row."""
    return raw.agg(*[F.count_if(C.is_blank(c)).alias(f"null_{c}") for c in RAW_FIELDS])


def _duplicate_groups(raw: DataFrame) -> DataFrame:
    """Groups of 2 or more raw rows on the uncleaned business key (exact text, NULLs together)."""
    return (
        raw.groupBy(*BUSINESS_KEY)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def duplicate_keys(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest duplicated uncleaned business keys; ties by the key, NULLs last."""
    return _duplicate_groups(raw).orderBy(
        F.desc("duplicate_count"), *[F.asc_nulls_last(c) for c in BUSINESS_KEY]
    ).limit(k)


def duplicate_totals(raw: DataFrame) -> DataFrame:
    """Surplus rows and group count over all duplicated uncleaned keys; none gives (NULL, 0)."""
    return _duplicate_groups(raw).agg(
        F.sum(F.col("duplicate_count") - 1).cast("bigint").alias("total_duplicate_rows"),
        F.count(F.lit(1)).alias("duplicate_groups"),
    )


def invalid_money(raw: DataFrame) -> DataFrame:
    """Counts of present, non-blank money texts that do not look like money."""
    return raw.agg(
        *[
            F.count_if(C.fails_pattern(c, C.MONEY_PATTERN)).alias(f"invalid_{c}")
            for c in ["base_salary", "regular_gross_paid", "total_ot_paid"]
        ]
    )


def invalid_dates(raw: DataFrame) -> DataFrame:
    """Count of present, non-blank start dates not written as MM/DD/YYYY."""
    return raw.agg(F.count_if(C.fails_pattern("agency_start_date", C.DATE_PATTERN)).alias("invalid_dates"))


def salary_distribution(staged: DataFrame) -> DataFrame:
    """Range, exact mean, exact interpolated quartiles and outlier counts of base salary.

    Quartiles use position q * (n - 1) over the ordered values with linear interpolation.
    Staged rows are counted per distinct salary once, and that small table is checkpointed
    in the shared folder, so the staging work runs once; every statistic and the ordered
    positions (found with the distributed rank operator) come from the counts, so no task
    ever holds all salaries.
    """
    from paystar.session import shared_dir

    shared_dir(staged.sparkSession)  # makes sure a checkpoint folder is set
    sal = (
        staged.where(F.col("base_salary").isNotNull())
        .groupBy("base_salary")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .checkpoint()
    )
    n = F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint")
    stats = sal.agg(
        F.min("base_salary").alias("min_salary"),
        F.max("base_salary").alias("max_salary"),
        rounded_ratio(F.sum((F.col("base_salary") * F.col("cnt")).cast("decimal(24,2)")), F.sum("cnt"), 1, MEAN).alias("avg_salary"),
        F.coalesce(F.sum(F.when(F.col("base_salary") < 0, F.col("cnt"))), F.lit(0)).cast("bigint").alias("negative_salaries"),
        F.coalesce(F.sum(F.when(F.col("base_salary") == 0, F.col("cnt"))), F.lit(0)).cast("bigint").alias("zero_salaries"),
        F.coalesce(F.sum(F.when(F.col("base_salary") > 500000, F.col("cnt"))), F.lit(0))
        .cast("bigint")
        .alias("extreme_high_salaries"),
        n.alias("_n"),
    )
    ranks = value_ranks(sal, [], "base_salary", weight_col="cnt")
    quarts = [("p25", 0.25), ("median", 0.5), ("p75", 0.75)]
    pos = stats.select(
        "_n",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("q"), F.lit(q).alias("f")) for name, q in quarts])
        ).alias("_q"),
    ).select(
        F.col("_q.q").alias("q"),
        ((F.col("_n") - 1) * F.col("_q.f")).alias("pos"),
    )
    pos = pos.withColumn("lo", F.floor("pos").cast("bigint")).withColumn("hi", F.ceil("pos").cast("bigint"))
    lo = value_at_rank(ranks, [], "base_salary", pos.select("q", "pos", F.col("lo").alias("_r")), "_r")
    hi = value_at_rank(ranks, [], "base_salary", pos.select("q", F.col("hi").alias("_r")), "_r")
    both = lo.select("q", "pos", F.col("_r").alias("lo"), F.col("_value").cast("double").alias("v_lo")).join(
        hi.select("q", F.col("_value").cast("double").alias("v_hi")), "q"
    )
    interp = both.select(
        "q", (F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))).alias("value")
    )
    wide = interp.groupBy().pivot("q", [n for n, _ in quarts]).agg(F.first("value"))
    return stats.crossJoin(wide).select(
        "min_salary",
        "max_salary",
        "avg_salary",
        F.col("p25").cast("double"),
        F.col("median").cast("double"),
        F.col("p75").cast("double"),
        "negative_salaries",
        "zero_salaries",
        "extreme_high_salaries",
    )


def staging_attrition(raw: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows lost between raw and staging by filtering and deduplication."""
    raw_count = raw.agg(F.count(F.lit(1)).alias("raw_count"))
    stg_count = staged.agg(F.count(F.lit(1)).alias("stg_count"))
    both = raw_count.crossJoin(stg_count)  # two one-row counts
    return both.select(
        "raw_count",
        "stg_count",
        (F.col("raw_count") - F.col("stg_count")).alias("rows_dropped"),
        safe_percent(F.col("raw_count") - F.col("stg_count"), F.col("raw_count")).alias("pct_dropped"),
    )


def _unpivot_fields(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per (raw row, field): ``column_name`` and the field's text ``value``."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in RAW_FIELDS)
    cols = (extra or []) + [F.expr(f"stack({len(RAW_FIELDS)}, {pairs}) as (column_name, value)")]
    return raw.select(*cols)


def column_length_profile(raw: DataFrame) -> DataFrame:
    """Length statistics per raw field and how many trimmed values exceed the staging limit; an empty table has 16 rows too."""
    stats = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(c).alias("non_null"),
            F.max(F.char_length(c)).cast("int").alias("max_length"),
            F.avg(F.char_length(c)).cast("double").alias("avg_length"),
            F.count_if(F.char_length(F.trim(c)) > LENGTH_LIMITS.get(c, 2**31 - 1)).alias("over_limit"),
        ).alias(c)
        for c in RAW_FIELDS
    ]
    return raw.agg(*stats).select(F.inline(F.array(*RAW_FIELDS)))


def _top_per_column(counted: DataFrame, key: str, k: int) -> DataFrame:
    w = Window.partitionBy("column_name").orderBy(F.desc("value_count"), F.asc_nulls_last(key))
    return counted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def value_pattern_profile(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per raw field, the ``k`` most common value shapes (digits as 9, letters as A)."""
    shapes = _unpivot_fields(raw).select("column_name", C.value_shape("value").alias("pattern"))
    counted = shapes.groupBy("column_name", "pattern").agg(F.count(F.lit(1)).alias("value_count"))
    return _top_per_column(counted, "pattern", k).orderBy(
        "column_name", F.desc("value_count"), F.asc_nulls_last("pattern")
    )


def value_frequency_profile(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per raw field, the ``k`` most frequent exact values and their share of all rows."""
    counted = _unpivot_fields(raw).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("value_count")
    )
    top = _top_per_column(counted, "value", k)
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    return (
        top.crossJoin(total)  # one row
        .select(
            "column_name",
            "value",
            "value_count",
            safe_percent(F.col("value_count"), F.col("_total")).alias("share_pct"),
        )
        .orderBy("column_name", F.desc("value_count"), F.asc_nulls_last("value"))
    )


def late_rows(raw: DataFrame) -> DataFrame:
    """Per extract file, records for years older than any year an earlier file delivered.

    Files are ordered by their lowest raw id.  The running maximum runs over the file
    summary, one row per file.
    """
    year = C.blank_to_null("fiscal_year").try_cast("int")
    rows = raw.select("source_file", "raw_id", year.alias("_year"))
    files = rows.groupBy("source_file").agg(
        F.min("raw_id").alias("first_raw_id"),
        F.count(F.lit(1)).alias("row_count"),
        F.max("_year").alias("_max_year"),
    )
    earlier = Window.orderBy("first_raw_id").rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("max_prior_year", F.max("_max_year").over(earlier).cast("int"))
    flagged = rows.join(files.select("source_file", "max_prior_year"), "source_file")
    late = flagged.groupBy("source_file").agg(
        F.count_if(F.col("_year") < F.col("max_prior_year")).alias("late_count")
    )
    return (
        files.join(late, "source_file", "left")
        .select(
            "source_file",
            "first_raw_id",
            "row_count",
            F.coalesce("late_count", F.lit(0)).alias("late_count"),
            "max_prior_year",
        )
        .orderBy("first_raw_id")
    )


def raw_exact_repeats(raw: DataFrame) -> DataFrame:
    """Per extract file, records equal in all 16 fields to a record with a lower raw id.

    Each group of identical records has exactly one first occurrence; a file's repeats are
    its rows minus the first occurrences it holds.  Two aggregations, no join, so a hot
    group of identical records is combined map-side.
    """
    firsts = (
        raw.groupBy(*RAW_FIELDS)
        .agg(F.min_by("source_file", "raw_id").alias("source_file"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    per_file = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"), F.min("raw_id").alias("_first_id")
    )
    return (
        per_file.join(firsts, "source_file", "left")
        .select(
            "source_file",
            "row_count",
            (F.col("row_count") - F.coalesce("_firsts", F.lit(0))).alias("repeat_count"),
            "_first_id",
        )
        .orderBy("_first_id")
        .drop("_first_id")
    )


def title_basis_conflicts(raw: DataFrame) -> DataFrame:
    """Titles delivered with two or more distinct pay bases (trimmed, blank as NULL)."""
    rows = raw.select(
        C.blank_to_null("title_description").alias("title_description"),
        C.blank_to_null("pay_basis").alias("pay_basis"),
    ).where(F.col("title_description").isNotNull())
    per_title = rows.groupBy("title_description").agg(
        F.array_sort(F.collect_set("pay_basis")).alias("bases"),
        F.count(F.lit(1)).alias("row_count"),
    )
    return (
        per_title.withColumn("basis_count", F.size("bases").cast("bigint"))
        .where(F.col("basis_count") >= 2)
        .select("title_description", "basis_count", "bases", "row_count")
        .orderBy("title_description")
    )


def frozen_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Per frozen attribute, staged keys delivered with two or more distinct values
    (NULL counting as a value), and the rows of those keys."""
    cleaned = S.clean_records(raw, strict=False)
    per_key = cleaned.groupBy(*BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        # The least and the greatest value tell whether there are several, without a copy of the rows for each attribute.
        *[
            ((F.count(c) > 0) & ((F.min(c) != F.max(c)) | (F.count(c) < F.count(F.lit(1))))).alias(f"_d_{c}")
            for c in FROZEN_COLUMNS
        ],
    )
    totals = per_key.agg(
        *[
            x
            for c in FROZEN_COLUMNS
            for x in (
                F.count_if(f"_d_{c}").alias(f"_k_{c}"),
                F.coalesce(F.sum(F.when(F.col(f"_d_{c}"), F.col("_rows"))), F.lit(0)).alias(f"_r_{c}"),
            )
        ]
    )
    pairs = ", ".join(f"'{c}', `_k_{c}`, `_r_{c}`" for c in FROZEN_COLUMNS)
    return totals.select(
        F.expr(f"stack({len(FROZEN_COLUMNS)}, {pairs}) as (attribute, keys_with_conflict, rows_in_conflict)")
    ).select("attribute", F.col("keys_with_conflict").cast("bigint"), F.col("rows_in_conflict").cast("bigint"))


def constraint_violations(raw: DataFrame, mark: int = 0, batch_size: int | None = None) -> DataFrame:
    """Audit of the staging rules over the batch winners, run before staging is written.

    One row per rule, always present: length limits, typing failures and the uniqueness of
    the final staged key.
    """
    from paystar.schemas import DEFAULT_BATCH_SIZE

    size = batch_size or DEFAULT_BATCH_SIZE
    cand = S.audit_candidates(raw, mark, size)
    length_rules = [
        F.count_if(F.char_length(c) > F.lit(n)).alias(f"length:{c}") for c, n in LENGTH_LIMITS.items()
    ]
    cleaned_text = {
        "fiscal_year": C.blank_to_null("_text_fiscal_year"),
        "agency_start_date": C.blank_to_null("_text_agency_start_date"),
        "regular_hours": C.blank_to_null("_text_regular_hours"),
        "ot_hours": C.blank_to_null("_text_ot_hours"),
    }
    for c in MONEY_FIELDS:
        cleaned_text[c] = F.nullif(F.translate(F.trim(F.col(f"_text_{c}")), "$,", ""), F.lit(""))
    cast_cols = ["fiscal_year", "agency_start_date", "base_salary", "regular_hours", "regular_gross_paid",
                 "ot_hours", "total_ot_paid", "total_other_pay"]
    cast_rules = [
        F.count_if(cleaned_text[c].isNotNull() & F.col(c).isNull()).alias(f"cast:{c}") for c in cast_cols
    ]
    counts = cand.agg(*length_rules, *cast_rules)
    # surplus final staged rows per fully non-NULL key: keys with NULLs are staged per batch
    null_key = F.col("agency_name").isNull() | F.col("agency_start_date").isNull()
    final_rows = cand.withColumn("_grp", F.when(null_key, F.col("_batch"))).groupBy(*BUSINESS_KEY, "_grp").agg(
        F.lit(1).alias("_one")
    )
    all_present = None
    for k in BUSINESS_KEY:
        cond = F.col(k).isNotNull()
        all_present = cond if all_present is None else all_present & cond
    unique = (
        final_rows.where(all_present)
        .groupBy(*BUSINESS_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("unique_key"))
    )
    names = [f"length:{c}" for c in LENGTH_LIMITS] + [f"cast:{c}" for c in cast_cols]
    both = counts.crossJoin(unique)  # two one-row aggregates
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names + ["unique_key"])
    return both.select(F.expr(f"stack({len(names) + 1}, {pairs}) as (rule, violations)"))


# Jobs over a folder of tables ------------------------------------------------------------


def raw_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_overview(Tables(spark, tables_dir).payroll_raw)


def missing_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_counts(Tables(spark, tables_dir).payroll_raw)


def duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_keys(Tables(spark, tables_dir).payroll_raw)


def duplicate_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_totals(Tables(spark, tables_dir).payroll_raw)


def invalid_money_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_money(Tables(spark, tables_dir).payroll_raw)


def invalid_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_dates(Tables(spark, tables_dir).payroll_raw)


def salary_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_distribution(_staged(Tables(spark, tables_dir).payroll_raw))


def staging_attrition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).payroll_raw
    return staging_attrition(raw, _staged(raw))


def column_length_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_length_profile(Tables(spark, tables_dir).payroll_raw)


def value_pattern_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_pattern_profile(Tables(spark, tables_dir).payroll_raw)


def value_frequency_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_frequency_profile(Tables(spark, tables_dir).payroll_raw)


def late_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_rows(Tables(spark, tables_dir).payroll_raw)


def raw_exact_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_exact_repeats(Tables(spark, tables_dir).payroll_raw)


def title_basis_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_basis_conflicts(Tables(spark, tables_dir).payroll_raw)


def frozen_attribute_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frozen_attribute_conflicts(Tables(spark, tables_dir).payroll_raw)


def constraint_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraint_violations(Tables(spark, tables_dir).payroll_raw)


# Reference SQL (DuckDB) stating the same answers, used to test the jobs -------------------

_FIELDS_SQL = ", ".join(RAW_FIELDS)


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def _fails_sql(c: str, pattern: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}) <> '' AND NOT regexp_full_match({c}, '{pattern}'))"


_MONEY_RE = r"-?[$]?[0-9,]*\.?[0-9]*"
_DATE_RE = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"

RAW_OVERVIEW_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT fiscal_year) AS distinct_fiscal_years,
       min(CAST(nullif(trim(fiscal_year), '') AS INTEGER)) AS earliest_year,
       max(CAST(nullif(trim(fiscal_year), '') AS INTEGER)) AS latest_year
FROM payroll_raw
"""

MISSING_COUNTS_SQL = (
    "SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {_blank_sql(c)}) AS null_{c}" for c in RAW_FIELDS)
    + " FROM payroll_raw"
)

DUPLICATE_KEYS_SQL = """
SELECT fiscal_year, agency_name, last_name, first_name, agency_start_date, title_description,
       count(*) AS duplicate_count
FROM payroll_raw
GROUP BY ALL HAVING count(*) > 1
ORDER BY duplicate_count DESC, fiscal_year NULLS LAST, agency_name NULLS LAST, last_name NULLS LAST,
         first_name NULLS LAST, agency_start_date NULLS LAST, title_description NULLS LAST
LIMIT 20
"""

DUPLICATE_TOTALS_SQL = """
SELECT CAST(sum(n - 1) AS BIGINT) AS total_duplicate_rows, count(*) AS duplicate_groups
FROM (SELECT count(*) AS n FROM payroll_raw
      GROUP BY fiscal_year, agency_name, last_name, first_name, agency_start_date, title_description
      HAVING count(*) > 1)
"""

INVALID_MONEY_SQL = (
    "SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE {_fails_sql(c, _MONEY_RE)}) AS invalid_{c}"
        for c in ["base_salary", "regular_gross_paid", "total_ot_paid"]
    )
    + " FROM payroll_raw"
)

INVALID_DATES_SQL = (
    f"SELECT count(*) FILTER (WHERE {_fails_sql('agency_start_date', _DATE_RE)}) AS invalid_dates FROM payroll_raw"
)

_LIMITS_SQL = "CASE column_name " + " ".join(f"WHEN '{c}' THEN {n}" for c, n in LENGTH_LIMITS.items()) + " END"
_UNPIVOT_SQL = (
    "SELECT * FROM (SELECT " + _FIELDS_SQL + " FROM payroll_raw) "
    "UNPIVOT INCLUDE NULLS (value FOR column_name IN (" + _FIELDS_SQL + "))"
)

COLUMN_LENGTH_PROFILE_SQL = f"""
SELECT column_name, count(value) AS non_null, CAST(max(length(value)) AS INTEGER) AS max_length,
       avg(length(value)) AS avg_length,
       count(*) FILTER (WHERE value IS NOT NULL AND length(trim(value)) > coalesce({_LIMITS_SQL}, 2147483647))
         AS over_limit
FROM ({_UNPIVOT_SQL})
GROUP BY column_name
"""

VALUE_FREQUENCY_PROFILE_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS value_count FROM ({_UNPIVOT_SQL}) GROUP BY ALL),
t AS (SELECT count(*) AS total FROM payroll_raw)
SELECT column_name, value, value_count,
       CAST(CAST((20000 * value_count + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS share_pct
FROM c, t
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value ASC NULLS LAST) <= 10
ORDER BY column_name, value_count DESC, value NULLS LAST
"""

VALUE_PATTERN_PROFILE_SQL = f"""
WITH c AS (
  SELECT column_name,
         regexp_replace(regexp_replace(value, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS pattern,
         count(*) AS value_count
  FROM ({_UNPIVOT_SQL}) GROUP BY ALL)
SELECT column_name, pattern, value_count FROM c
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, pattern ASC NULLS LAST) <= 10
ORDER BY column_name, value_count DESC, pattern NULLS LAST
"""

LATE_ROWS_SQL = """
WITH r AS (SELECT source_file, raw_id, TRY_CAST(nullif(trim(fiscal_year), '') AS INTEGER) AS y FROM payroll_raw),
f AS (SELECT source_file, min(raw_id) AS first_raw_id, count(*) AS row_count, max(y) AS max_year
      FROM r GROUP BY 1),
p AS (SELECT *, CAST(max(max_year) OVER (ORDER BY first_raw_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     AS INTEGER) AS max_prior_year FROM f)
SELECT p.source_file, p.first_raw_id, p.row_count,
       (SELECT count(*) FROM r WHERE r.source_file = p.source_file AND r.y < p.max_prior_year) AS late_count,
       p.max_prior_year
FROM p ORDER BY p.first_raw_id
"""

RAW_EXACT_REPEATS_SQL = f"""
WITH g AS (SELECT raw_id, source_file,
                  min(raw_id) OVER (PARTITION BY {_FIELDS_SQL}) AS first_id FROM payroll_raw)
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE raw_id > first_id) AS repeat_count
FROM g GROUP BY source_file ORDER BY min(raw_id)
"""

TITLE_BASIS_CONFLICTS_SQL = """
WITH r AS (SELECT nullif(trim(title_description), '') AS t, nullif(trim(pay_basis), '') AS b FROM payroll_raw)
SELECT t AS title_description, count(DISTINCT b) AS basis_count,
       list_sort(list_distinct(list(b) FILTER (WHERE b IS NOT NULL))) AS bases, count(*) AS row_count
FROM r WHERE t IS NOT NULL
GROUP BY t HAVING count(DISTINCT b) >= 2
ORDER BY t
"""


def _staging_sql():
    from paystar.plans.loads import STAGED_ROWS_CTE
    from paystar.plans.reports import mean_sql, percent_sql

    return STAGED_ROWS_CTE, mean_sql, percent_sql


_CTE, _mean, _pct = _staging_sql()

SALARY_DISTRIBUTION_SQL = f"""
WITH {_CTE}
SELECT min(base_salary) AS min_salary, max(base_salary) AS max_salary,
       {_mean('base_salary')} AS avg_salary,
       quantile_cont(CAST(base_salary AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(base_salary AS DOUBLE), 0.5) AS median,
       quantile_cont(CAST(base_salary AS DOUBLE), 0.75) AS p75,
       count(*) FILTER (WHERE base_salary < 0) AS negative_salaries,
       count(*) FILTER (WHERE base_salary = 0) AS zero_salaries,
       count(*) FILTER (WHERE base_salary > 500000) AS extreme_high_salaries
FROM staged
"""

STAGING_ATTRITION_SQL = f"""
WITH {_CTE},
r AS (SELECT count(*) AS raw_count FROM payroll_raw),
s AS (SELECT count(*) AS stg_count FROM staged)
SELECT raw_count, stg_count, raw_count - stg_count AS rows_dropped,
       {_pct('raw_count - stg_count', 'raw_count')} AS pct_dropped
FROM r, s
"""
