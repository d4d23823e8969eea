"""Learned and matched estimates: salaries, pay bases, overtime anomalies, agency spellings.

All models are per-group statistics or Spark ML estimators fitted on DataFrames, so
training and scoring run on the executors; only fitted parameters reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.functions import cleaning as C
from paystar.operators.keys import join_null_safe
from paystar.session import shared_dir
from paystar.sources.tables import Tables

_ACCURACY = 10_000

PAY_BASES = ["per Annum", "per Hour", "per Day", "Prorated Annual"]


def _with_features(fact: DataFrame, dim_employee: DataFrame, dim_title: DataFrame) -> DataFrame:
    tenure = F.col("fiscal_year") - F.year("agency_start_date")
    band = F.when(tenure.isNull(), "unknown").when(tenure < 5, "0-4").when(tenure < 10, "5-9").when(
        tenure < 20, "10-19"
    ).otherwise("20+")
    return (
        fact.join(dim_title.select("title_id", "pay_basis"), "title_id", "left")
        .join(dim_employee.select("employee_id", "agency_start_date"), "employee_id", "left")
        .withColumn("_band", band)
    )


def salary_prediction(fact: DataFrame, dim_employee: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Predict the latest fiscal year's base salaries from earlier years.

    The model is a back-off of group medians learned on the earlier years: (title, agency,
    tenure band), then (title, agency), then title, then the title's pay basis, then all
    rows.  All five levels are one approximate-median aggregation over grouping sets, so
    the training rows are read, joined and shuffled once, and its result is checkpointed
    so the five lookups do not repeat it; scoring is a chain of left joins
    on the group keys, each against one level of that result.  The row's own pay columns
    are never used.
    """
    latest = fact.agg(F.max("fiscal_year")).first()[0]
    rows = _with_features(fact, dim_employee, dim_title)
    train = rows.where((F.col("fiscal_year") < F.lit(latest)) & F.col("base_salary").isNotNull())
    score = rows.where(F.col("fiscal_year") == F.lit(latest))
    keys_all = ["title_id", "agency_id", "_band", "pay_basis"]
    levels = [
        ["title_id", "agency_id", "_band"],
        ["title_id", "agency_id"],
        ["title_id"],
        ["pay_basis"],
        [],
    ]
    shared_dir(fact.sparkSession)  # makes sure a checkpoint folder is set
    # one row per group of every level: computed once, then read by the five lookups
    medians = (
        train.groupingSets(levels, *keys_all)
        .agg(
            F.grouping_id(*keys_all).alias("_gid"),
            F.percentile_approx(F.col("base_salary").cast("double"), 0.5, _ACCURACY).alias("_m"),
        )
        .checkpoint()
    )

    def level_id(keys: list[str]) -> int:
        # grouping_id has one bit per column, most significant first, set when not grouped
        return sum(1 << (len(keys_all) - 1 - i) for i, c in enumerate(keys_all) if c not in keys)

    out = score.select("payroll_id", *keys_all)
    preds = []
    for i, keys in enumerate(levels):
        level = medians.where(F.col("_gid") == level_id(keys)).select(*keys, F.col("_m").alias(f"_m{i}"))
        # the last level is the single overall row, broadcast to every scored row
        out = join_null_safe(out, level if keys else F.broadcast(level), keys, "left")
        preds.append(F.col(f"_m{i}"))
    return out.select("payroll_id", F.coalesce(*preds).cast("double").alias("predicted_salary")).orderBy(
        "payroll_id"
    )


def _log_abs(c) -> "F.Column":
    return F.log10(F.abs(c) + F.lit(1.0))


def _robust_z(value: str, median: str, spread: str) -> "F.Column":
    return F.when(F.col(spread) > 0, (F.col(value) - F.col(median)) / F.col(spread))


def _spread(value: str, median: str) -> "F.Column":
    """The standard deviation as the median absolute deviation suggests it, or the mean one where that is 0."""
    off = F.abs(F.col(value) - F.col(median))
    mad = F.percentile_approx(off, 0.5, _ACCURACY)
    return F.when(mad > 0, F.lit(1.4826) * mad).otherwise(F.lit(1.2533) * F.avg(off))


def title_pay_profile(fact: DataFrame) -> DataFrame:
    """Per title, distribution features of what was paid under it (never its text)."""
    q = [0.25, 0.5, 0.75]
    agg = fact.where(F.col("title_id").isNotNull()).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.percentile_approx(F.col("base_salary").cast("double"), q, _ACCURACY).alias("_sal"),
        F.percentile_approx(F.col("regular_hours").cast("double"), 0.5, _ACCURACY).alias("_hours"),
        F.percentile_approx(F.col("regular_gross_paid").cast("double"), 0.5, _ACCURACY).alias("_gross"),
    )
    return agg.select(
        "title_id",
        "fact_rows",
        _log_abs(F.col("_sal")[0]).alias("log_sal_p25"),
        _log_abs(F.col("_sal")[1]).alias("log_sal_p50"),
        _log_abs(F.col("_sal")[2]).alias("log_sal_p75"),
        F.coalesce(F.col("_hours"), F.lit(0.0)).alias("hours_p50"),
        _log_abs(F.col("_gross")).alias("log_gross_p50"),
        (_log_abs(F.col("_gross")) - _log_abs(F.col("_sal")[1])).alias("gross_to_salary"),
    )


def pay_basis_inference(fact: DataFrame, dim_title: DataFrame, seed: int = 7) -> DataFrame:
    """Predict every title's pay basis from the salaries, hours and gross pay paid under it.

    A Spark ML decision tree is trained on titles with a known basis, holding out every
    title whose id is divisible by 5.  Titles without fact rows get the most common basis.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    features = ["log_sal_p25", "log_sal_p50", "log_sal_p75", "hours_p50", "log_gross_p50", "gross_to_salary"]
    profile = title_pay_profile(fact).fillna(0.0, subset=features)
    titles = dim_title.select("title_id", "pay_basis").join(profile, "title_id", "left")
    train = titles.where(
        F.col("pay_basis").isNotNull() & F.col("fact_rows").isNotNull() & (F.col("title_id") % 5 != 0)
    )
    indexer = StringIndexer(inputCol="pay_basis", outputCol="label").fit(train)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=6, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted_basis", labels=indexer.labels),
        ]
    ).fit(indexer.transform(train))
    scored = model.transform(titles.where(F.col("fact_rows").isNotNull()))
    common = train.groupBy("pay_basis").count().orderBy(F.desc("count"), "pay_basis").first()
    fallback = common["pay_basis"] if common else PAY_BASES[0]
    predicted = scored.select("title_id", "predicted_basis")
    return (
        dim_title.select("title_id")
        .join(predicted, "title_id", "left")
        .select("title_id", F.coalesce("predicted_basis", F.lit(fallback)).alias("predicted_basis"))
        .orderBy("title_id")
    )


def overtime_anomaly_model(fact: DataFrame, dim_title: DataFrame) -> DataFrame:
    """Score fact rows by how unusual their overtime hours and overtime pay rate are for
    their title.

    A title's normal pattern is the median and median absolute deviation of overtime hours
    and of overtime pay per hour, learned over all years.  A row's robust z-scores are
    (value - median) / (1.4826 * MAD); ``anomaly_score`` is the larger absolute one.  Where
    over half of a title's rows are alike, mostly without overtime, the MAD is 0 and 1.2533
    times the mean absolute deviation takes its place.  A title whose rows are all alike has
    no z-score for that measure.
    """
    ot = fact.where(F.col("ot_hours").isNotNull() & F.col("title_id").isNotNull()).select(
        "payroll_id",
        "fiscal_year",
        "title_id",
        "employee_id",
        F.col("ot_hours").cast("double").alias("hours"),
        F.col("total_ot_paid").cast("double").alias("paid"),
        F.when(F.col("ot_hours") > 0, F.col("total_ot_paid") / F.col("ot_hours")).cast("double").alias("rate"),
    )
    med = ot.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("hours", 0.5, _ACCURACY).alias("_h_med"),
        F.percentile_approx("rate", 0.5, _ACCURACY).alias("_r_med"),
    )
    dev = ot.join(med, "title_id").groupBy("title_id").agg(
        _spread("hours", "_h_med").alias("_h_spread"),
        _spread("rate", "_r_med").alias("_r_spread"),
    )
    pattern = med.join(dev, "title_id")
    scored = ot.join(pattern, "title_id").join(dim_title.select("title_id", "title_description"), "title_id", "left")
    scored = scored.select(
        "payroll_id",
        "fiscal_year",
        "title_id",
        "title_description",
        "employee_id",
        F.col("hours").alias("ot_hours"),
        F.col("paid").alias("total_ot_paid"),
        _robust_z("hours", "_h_med", "_h_spread").alias("hours_z"),
        _robust_z("rate", "_r_med", "_r_spread").alias("rate_z"),
    )
    score = F.greatest(F.abs(F.coalesce("hours_z", F.lit(0.0))), F.abs(F.coalesce("rate_z", F.lit(0.0))))
    return scored.withColumn("anomaly_score", score)


# Common agency-name abbreviations, written out in full for matching.
AGENCY_ABBREVIATIONS = {
    "DEPT": "DEPARTMENT",
    "DEP": "DEPARTMENT",
    "OFF": "OFFICE",
    "BD": "BOARD",
    "COMM": "COMMISSION",
    "BUR": "BUREAU",
    "SVCS": "SERVICES",
    "SVC": "SERVICES",
    "MGMT": "MANAGEMENT",
    "ADMIN": "ADMINISTRATION",
    "INFO": "INFORMATION",
    "TECH": "TECHNOLOGY",
    "AND": "&",
}


def agency_match_key(c) -> "F.Column":
    """Upper-case words of letters, digits and '&', abbreviations written out, in order."""
    words = F.split(F.trim(F.regexp_replace(F.upper(c), r"[^\p{L}\p{Nd}&]+", " ")), " ")
    table = F.create_map(*[F.lit(x) for kv in AGENCY_ABBREVIATIONS.items() for x in kv])
    full = F.transform(words, lambda w: F.coalesce(F.element_at(table, w), w))
    return F.array_join(full, " ")


def agency_name_reconciliation(raw: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """Match each raw agency spelling to one agency dimension member.

    Spellings first match the member that staging would produce (title case, exact); the
    rest match by a normalised key (case, punctuation, spacing and common abbreviations
    ignored), which is an equi-join, never a comparison of all pairs.  A key shared by
    several members picks the lowest id.  Unmatched spellings keep NULL ids.
    """
    spellings = raw.where(F.col("agency_name").isNotNull()).groupBy("agency_name").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    spellings = spellings.select(
        F.col("agency_name").alias("raw_agency_name"),
        "row_count",
        C.title_case("agency_name").alias("_staged"),
        agency_match_key("agency_name").alias("_key"),
    )
    members = dim_agency.select("agency_id", "agency_name")
    exact = members.groupBy("agency_name").agg(F.min("agency_id").alias("_exact_id")).withColumnRenamed(
        "agency_name", "_staged"
    )
    by_key = (
        members.select("agency_id", agency_match_key("agency_name").alias("_key"))
        .groupBy("_key")
        .agg(F.min("agency_id").alias("_key_id"))
    )
    matched = spellings.join(exact, "_staged", "left").join(by_key, "_key", "left")
    agency_id = F.coalesce("_exact_id", "_key_id")
    match_type = (
        F.when(F.col("_exact_id").isNotNull(), "exact")
        .when(F.col("_key_id").isNotNull(), "normalized")
        .otherwise("unmatched")
    )
    out = matched.select("raw_agency_name", "row_count", agency_id.alias("agency_id"), match_type.alias("match_type"))
    return out.join(members, "agency_id", "left").select(
        "raw_agency_name", "row_count", "agency_id", "agency_name", "match_type"
    ).orderBy(F.desc("row_count"), "raw_agency_name")


def _trend_sums(rows: str, years_from_target: str, prefix: str) -> list:
    """Aggregates: the exact integer sums a least-squares line of ``rows`` over years needs.

    Years are counted from the target year, so the line's value at the target is its
    intercept.
    """
    x = F.col(years_from_target).cast("bigint")
    y = F.col(rows).cast("bigint")
    return [
        F.count(F.lit(1)).alias(f"{prefix}n"),
        F.sum(x).alias(f"{prefix}sx"),
        F.sum(y).alias(f"{prefix}sy"),
        F.sum(x * x).alias(f"{prefix}sxx"),
        F.sum(x * y).alias(f"{prefix}sxy"),
    ]


def _trend_estimate(prefix: str) -> "F.Column":
    """The line's value at the target year as a whole count, never below 0, rounded half
    up; NULL with fewer than two distinct years.

    The intercept is ``(sy * sxx - sx * sxy) / (n * sxx - sx * sx)``, a ratio of integers, so
    it is rounded by integer division and comes out the same on any engine.
    """
    wide = "decimal(38,0)"
    n, sx, sy, sxx, sxy = (F.col(f"{prefix}{c}").cast(wide) for c in ("n", "sx", "sy", "sxx", "sxy"))
    den = n * sxx - sx * sx
    num = sy * sxx - sx * sxy
    top = F.lit(2).cast(wide) * num + den
    bottom = F.lit(2).cast(wide) * den
    rounded = ((top - F.pmod(top, bottom)) / bottom).cast("bigint")  # exact: top - top mod bottom
    return F.when(den > 0, F.when(num <= 0, F.lit(0).cast("bigint")).otherwise(rounded))


def agency_headcount_forecast(fact: DataFrame, dim_agency: DataFrame) -> DataFrame:
    """Next fiscal year's fact rows per agency from a linear trend over its yearly history.

    The latest fiscal year of the fact is held out: a trend fitted on the earlier years
    predicts it (``predicted_rows``) next to the naive guess of repeating the last earlier
    year (``naive_rows``) and what was actually loaded, so the two can be compared.  The
    forecast of the year after uses every year.  An agency with a single year of history
    repeats it.  Only per-agency, per-year counts are fitted, so the work after the first
    aggregation is one small row per agency and year.
    """
    yearly = (
        fact.where(F.col("agency_id").isNotNull())
        .groupBy("agency_id", "fiscal_year")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    latest = fact.agg(F.max("fiscal_year").alias("held_out_year"))
    y = yearly.crossJoin(F.broadcast(latest))  # one row: the held-out year
    train = (
        y.where(F.col("fiscal_year") < F.col("held_out_year"))
        .withColumn("_x", F.col("fiscal_year") - F.col("held_out_year"))
        .groupBy("agency_id")
        .agg(
            F.count(F.lit(1)).alias("history_years"),
            *_trend_sums("_rows", "_x", "_t_"),
            F.max_by("_rows", "fiscal_year").alias("naive_rows"),
        )
    )
    whole = (
        y.withColumn("_x", F.col("fiscal_year") - F.col("held_out_year") - 1)
        .groupBy("agency_id")
        .agg(
            F.first("held_out_year").alias("held_out_year"),
            F.sum(F.when(F.col("fiscal_year") == F.col("held_out_year"), F.col("_rows"))).alias("_actual"),
            *_trend_sums("_rows", "_x", "_w_"),
            F.max_by("_rows", "fiscal_year").alias("_last"),
        )
    )
    both = whole.join(train, "agency_id", "left")
    actual = F.coalesce(F.col("_actual"), F.lit(0)).cast("bigint")
    predicted = F.coalesce(_trend_estimate("_t_"), F.col("naive_rows"))
    out = both.select(
        "agency_id",
        F.coalesce(F.col("history_years"), F.lit(0)).cast("bigint").alias("history_years"),
        F.col("held_out_year").cast("int").alias("held_out_year"),
        actual.alias("actual_rows"),
        predicted.cast("bigint").alias("predicted_rows"),
        F.col("naive_rows").cast("bigint").alias("naive_rows"),
        (F.col("held_out_year") + 1).cast("int").alias("forecast_year"),
        F.coalesce(_trend_estimate("_w_"), F.col("_last")).cast("bigint").alias("forecast_rows"),
    )
    error = F.when(
        F.col("actual_rows") > 0,
        F.round(F.abs(F.col("predicted_rows") - F.col("actual_rows")) / F.col("actual_rows") * 100, 2),
    )
    names = dim_agency.select("agency_id", "agency_name")
    return (
        out.withColumn("abs_pct_error", error)
        .join(names, "agency_id", "left")
        .select(
            "agency_id", "agency_name", "history_years", "held_out_year", "actual_rows", "predicted_rows",
            "naive_rows", "abs_pct_error", "forecast_year", "forecast_rows",
        )
        .orderBy("agency_id")
    )


# Jobs over a folder of tables ------------------------------------------------------------


def salary_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return salary_prediction(t.fact_payroll, t.dim_employee, t.dim_title)


def pay_basis_inference_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return pay_basis_inference(t.fact_payroll, t.dim_title)


def overtime_anomaly_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return overtime_anomaly_model(t.fact_payroll, t.dim_title)


def agency_name_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return agency_name_reconciliation(t.payroll_raw, t.dim_agency)


def agency_headcount_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return agency_headcount_forecast(t.fact_payroll, t.dim_agency)


# Reference SQL (DuckDB) stating the same answer, used to test the job ---------------------

AGENCY_HEADCOUNT_FORECAST_SQL = """
WITH h AS (SELECT max(fiscal_year) AS held_out_year FROM fact_payroll),
y AS (SELECT agency_id, fiscal_year, count(*) AS n, h.held_out_year
      FROM fact_payroll, h WHERE agency_id IS NOT NULL GROUP BY agency_id, fiscal_year, h.held_out_year),
t AS (SELECT agency_id, count(*) AS history_years,
             CAST(count(*) AS HUGEINT) AS c, CAST(sum(fiscal_year - held_out_year) AS HUGEINT) AS sx,
             CAST(sum(n) AS HUGEINT) AS sy, CAST(sum((fiscal_year - held_out_year) ^ 2) AS HUGEINT) AS sxx,
             CAST(sum((fiscal_year - held_out_year) * n) AS HUGEINT) AS sxy,
             arg_max(n, fiscal_year) AS naive_rows
      FROM y WHERE fiscal_year < held_out_year GROUP BY 1),
w AS (SELECT agency_id, max(held_out_year) AS held_out_year,
             sum(CASE WHEN fiscal_year = held_out_year THEN n END) AS actual,
             CAST(count(*) AS HUGEINT) AS c, CAST(sum(fiscal_year - held_out_year - 1) AS HUGEINT) AS sx,
             CAST(sum(n) AS HUGEINT) AS sy, CAST(sum((fiscal_year - held_out_year - 1) ^ 2) AS HUGEINT) AS sxx,
             CAST(sum((fiscal_year - held_out_year - 1) * n) AS HUGEINT) AS sxy,
             arg_max(n, fiscal_year) AS last_n
      FROM y GROUP BY 1),
e AS (SELECT w.agency_id, t.history_years, t.naive_rows, w.held_out_year, w.actual, w.last_n,
             t.sy * t.sxx - t.sx * t.sxy AS t_num, t.c * t.sxx - t.sx * t.sx AS t_den,
             w.sy * w.sxx - w.sx * w.sxy AS w_num, w.c * w.sxx - w.sx * w.sx AS w_den
      FROM w LEFT JOIN t USING (agency_id)),
o AS (SELECT agency_id, CAST(coalesce(history_years, 0) AS BIGINT) AS history_years,
             CAST(held_out_year AS INTEGER) AS held_out_year, CAST(coalesce(actual, 0) AS BIGINT) AS actual_rows,
             CAST(CASE WHEN t_den > 0 THEN (CASE WHEN t_num <= 0 THEN 0 ELSE (2 * t_num + t_den) // (2 * t_den) END)
                  ELSE naive_rows END AS BIGINT) AS predicted_rows,
             CAST(naive_rows AS BIGINT) AS naive_rows,
             CAST(held_out_year + 1 AS INTEGER) AS forecast_year,
             CAST(CASE WHEN w_den > 0 THEN (CASE WHEN w_num <= 0 THEN 0 ELSE (2 * w_num + w_den) // (2 * w_den) END)
                  ELSE last_n END AS BIGINT) AS forecast_rows
      FROM e)
SELECT o.agency_id, a.agency_name, history_years, held_out_year, actual_rows, predicted_rows, naive_rows,
       CASE WHEN actual_rows > 0 THEN round(abs(predicted_rows - actual_rows) / actual_rows * 100, 2) END
         AS abs_pct_error,
       forecast_year, forecast_rows
FROM o LEFT JOIN dim_agency a USING (agency_id)
ORDER BY 1
"""
