"""Load jobs over a folder of tables: staging, star, landing and the incremental warehouse.

Every job builds a warehouse in a new folder under the session's shared folder
(``spark.checkpoint.dir``), seeded with the landed history and star found in the tables
folder, runs the load through :class:`paystar.plans.warehouse.Warehouse`, and returns what
it wrote, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paystar.functions.numeric import total_compensation
from paystar.operators import landing as L
from paystar.operators import staging as S
from paystar.operators import star as ST
from paystar.plans.warehouse import (
    DIM_NAMES,
    LoadInterrupted,
    Warehouse,
    new_warehouse_root,
    run_warehouse_load,
)

from paystar.schemas import DIMENSIONS, MEASURES, STAGING_COLUMNS
from paystar.sources.tables import Tables, read_table


def _path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def seeded_warehouse(spark: SparkSession, tables_dir: str, with_star: bool = True) -> Warehouse:
    """A new warehouse holding the landed history and (optionally) the given star."""
    wh = Warehouse(spark, new_warehouse_root(spark))
    dims = {n: _path(tables_dir, n) for n in DIM_NAMES} if with_star else None
    fact = read_table(spark, tables_dir, "fact_payroll") if with_star else None
    wh.seed(_path(tables_dir, "payroll_raw"), dims, fact)
    return wh


def initial_load(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Stage the landed history into empty staging, then load it onto the given star."""
    wh = seeded_warehouse(spark, tables_dir)
    wh.stage()
    wh.load_star()
    return wh


def _drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payroll_drops")


# Staging and star ----------------------------------------------------------------------------


def staging_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, type and deduplicate the landed history into empty staging (written by year)."""
    wh = seeded_warehouse(spark, tables_dir, with_star=False)
    wh.stage()
    return wh.staging().select(*STAGING_COLUMNS).orderBy("raw_id")


def _dimension_job(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        wh = Warehouse(spark, new_warehouse_root(spark))
        wh.seed(_path(tables_dir, "payroll_raw"), {name: _path(tables_dir, name)}, None)
        wh.stage()
        wh.load_dimension(name)
        _, id_col, _ = DIMENSIONS[name]
        return wh.dim(name).orderBy(id_col)

    job.__name__ = f"{name}_load_job"
    job.__doc__ = f"The given {name} dimension, extended by the staged history."
    return job


dim_agency_load_job = _dimension_job("dim_agency")
dim_title_load_job = _dimension_job("dim_title")
dim_location_load_job = _dimension_job("dim_location")
dim_date_load_job = _dimension_job("dim_date")
dim_employee_load_job = _dimension_job("dim_employee")


def star_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact, in natural attributes, after loading the staged history onto the star."""
    return initial_load(spark, tables_dir).natural_fact()


def fact_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after the dimension loads and the fact load of the staged history."""
    return initial_load(spark, tables_dir).natural_fact()


def layer_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of raw, staging and fact after loading the landed history."""
    wh = initial_load(spark, tables_dir)
    raw = wh.raw().agg(F.count(F.lit(1)).alias("row_count")).withColumn("layer", F.lit("raw"))
    stg = wh.staging().agg(F.count(F.lit(1)).alias("row_count")).withColumn("layer", F.lit("stg"))
    fact = wh.fact().agg(F.count(F.lit(1)).alias("row_count")).withColumn("layer", F.lit("fact"))
    return raw.unionByName(stg).unionByName(fact).select("layer", "row_count")


def source_file_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file, its raw rows, the staged rows it supplied and the facts they became."""
    wh = initial_load(spark, tables_dir)
    raw = wh.raw().select("raw_id", "source_file")
    staged = wh.staging().select("raw_id").withColumn("_staged", F.lit(1))
    facts = wh.fact_sources().select("raw_id").withColumn("_fact", F.lit(1))
    joined = raw.join(staged, "raw_id", "left").join(facts, "raw_id", "left")
    return (
        joined.groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count("_staged").alias("staged_rows"),
            F.count("_fact").alias("fact_rows"),
            F.min("raw_id").alias("_first"),
        )
        .orderBy("_first")
        .drop("_first")
    )


# The first reason a raw record supplies no fact row, in the order they are checked.
REJECT_REASONS = ["missing_required", "superseded", "incomplete", "unresolved", "existing_key"]


def record_outcomes(wh: Warehouse) -> DataFrame:
    """Every raw record with ``outcome``: ``fact`` when it supplied a fact row, else the
    first reason it did not.

    missing_required: a required field is blank; superseded: a later record of the same
    business key replaced it in staging; incomplete: salary or gross pay missing;
    unresolved: agency, borough or start date missing, so a dimension key is not found;
    existing_key: the fact already had a row for its natural key.  The required-field check
    is a column of the record itself; staging and the fact are joined on the raw id, so each
    record is looked up once in each.
    """
    raw = wh.raw()
    staged = wh.staging().select(
        "raw_id",
        (F.col("base_salary").isNull() | F.col("regular_gross_paid").isNull()).alias("_incomplete"),
        (
            F.col("agency_name").isNull()
            | F.col("work_location_boro").isNull()
            | F.col("agency_start_date").isNull()
        ).alias("_unresolved"),
    )
    facts = wh.fact_sources().select("raw_id").withColumn("_fact", F.lit(True))
    joined = (
        raw.select("raw_id", "source_file", S.has_required_fields().alias("_passes"))
        .join(staged.withColumn("_staged", F.lit(True)), "raw_id", "left")
        .join(facts, "raw_id", "left")
    )
    outcome = (
        F.when(F.col("_fact").isNotNull(), "fact")
        .when(~F.col("_passes"), "missing_required")
        .when(F.col("_staged").isNull(), "superseded")
        .when(F.col("_incomplete"), "incomplete")
        .when(F.col("_unresolved"), "unresolved")
        .otherwise("existing_key")
    )
    return joined.select("raw_id", "source_file", outcome.alias("outcome"))


def reject_reasons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that supply no fact row in the initial load, each with its first reason.

    The list is also written to the warehouse's quarantine folder.
    """
    wh = initial_load(spark, tables_dir)
    rejects = record_outcomes(wh).where(F.col("outcome") != "fact").select(
        "raw_id", "source_file", F.col("outcome").alias("reason")
    )
    folder = wh._path("quarantine", "rejected_records")
    rejects.write.mode("append").parquet(folder)
    return spark.read.parquet(folder).select("raw_id", "source_file", "reason").orderBy("raw_id")


def load_run_reconciliation(wh: Warehouse) -> DataFrame:
    """Per load run: the records it landed, how many became fact rows, and the rest by the
    first reason they did not.

    Run 0 is the landed history; runs 1.. are the landed deliveries in landing order, each
    holding the raw ids ``(raw_mark - row_count, raw_mark]`` of its ledger entry.  Records
    are matched to runs by file name with the id range as a filter, against the ledger (one
    row per landed file), so the raw records are not shuffled for it.  A fact row carries
    the raw id of the record it was loaded from, which always belongs to the run whose star
    load added it.  In every row ``landed_records`` equals ``fact_rows`` plus the rejects.
    """
    order = Window.orderBy("raw_mark")  # one row per landed file
    runs = wh.landed_files().select(
        F.row_number().over(order).alias("run_no"),
        F.col("file_name").alias("_file"),
        "file_hash",
        "modified_at",
        (F.col("raw_mark") - F.col("row_count")).alias("_after"),
        F.col("raw_mark").alias("_upto"),
    )
    outcomes = record_outcomes(wh)
    in_run = (
        (outcomes["source_file"] == runs["_file"])
        & (outcomes["raw_id"] > runs["_after"])
        & (outcomes["raw_id"] <= runs["_upto"])
    )
    tagged = outcomes.join(runs, in_run, "left").select(
        F.coalesce(F.col("run_no"), F.lit(0)).alias("run_no"), "raw_id", "outcome"
    )
    counts = tagged.groupBy("run_no").agg(
        F.min("raw_id").alias("first_raw_id"),
        F.max("raw_id").alias("last_raw_id"),
        F.count(F.lit(1)).alias("landed_records"),
        F.count_if(F.col("outcome") == "fact").alias("fact_rows"),
        *[F.count_if(F.col("outcome") == r).alias(r) for r in REJECT_REASONS],
    )
    history = wh.spark.createDataFrame([(0, "history")], "run_no int, source string")
    listed = runs.select(F.col("run_no").cast("int"), F.col("_file").alias("source"), "file_hash", "modified_at")
    listed = listed.unionByName(history, allowMissingColumns=True)
    # a delivery that landed no records is still a run; the history row only when it has records
    out = listed.join(counts, "run_no", "left").where((F.col("run_no") > 0) | F.col("landed_records").isNotNull())
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_no", "source", "file_hash", "modified_at", "first_raw_id", "last_raw_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["landed_records", "fact_rows", *REJECT_REASONS]],
    ).orderBy("run_no")


def load_run_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run-by-run reconciliation after the full incremental load."""
    return load_run_reconciliation(warehouse_load(spark, tables_dir))


# Landing --------------------------------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, int, DataFrame]:
    wh = seeded_warehouse(spark, tables_dir, with_star=False)
    before = wh.state["raw_mark"]
    outcomes = wh.land(_drops(spark, tables_dir))
    return wh, before, outcomes


def raw_landing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every delivered file once, numbering records after the landed history."""
    wh, before, _ = _landed(spark, tables_dir)
    return wh.raw().where(F.col("raw_id") > F.lit(before)).orderBy("raw_id")


def file_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The file ledger after landing every delivered file."""
    wh, _, _ = _landed(spark, tables_dir)
    return wh.ledger().orderBy("file_name", "file_hash")


def load_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: landed, skipped or rejected, records added and the raw mark after it."""
    _, _, outcomes = _landed(spark, tables_dir)
    return outcomes.select(
        "file_name", "modified_at", "outcome", "rows_inserted", "raw_mark"
    ).orderBy(*L.DELIVERY_ORDER)


def landing_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines of any delivery whose field count is not 16, written to a quarantine folder."""
    from paystar.session import fresh_dir

    folder = fresh_dir(spark, "quarantine")
    L.rejected_lines(_drops(spark, tables_dir)).write.parquet(folder)
    return spark.read.parquet(folder).select(*L.DELIVERY, "line_no", "field_count").orderBy(
        *L.DELIVERY, "line_no"
    )


def staging_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging after merging every delivered file's records onto the staged history."""
    wh = seeded_warehouse(spark, tables_dir, with_star=False)
    wh.stage()
    wh.land(_drops(spark, tables_dir))
    wh.stage()
    return wh.staging().select(*STAGING_COLUMNS).orderBy("raw_id")


def staging_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which staged records the delivered files inserted, updated or merely repeated."""
    wh = seeded_warehouse(spark, tables_dir, with_star=False)
    wh.stage()
    wh.land(_drops(spark, tables_dir))
    wh.stage(track_changes=True)
    return wh.changes()


# The incremental warehouse ----------------------------------------------------------------------


def warehouse_load(spark: SparkSession, tables_dir: str, root: str | None = None, stop_at: str | None = None) -> Warehouse:
    """The landed history, then each delivered file as its own run, onto the given star.

    ``stop_at`` names a point where the load stops on purpose (see ``Warehouse``).
    """
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, root or new_warehouse_root(spark))
    wh.stop_at = stop_at
    dims = {n: _path(tables_dir, n) for n in DIM_NAMES}
    return run_warehouse_load(wh, _path(tables_dir, "payroll_raw"), dims, t.fact_payroll, t.payroll_drops)


def warehouse_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final fact, in natural attributes, after the full incremental load."""
    return warehouse_load(spark, tables_dir).natural_fact()


def fact_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after staged corrections are applied to it, with each corrected row's old compensation."""
    wh = warehouse_load(spark, tables_dir)
    wh.restate_facts()
    replaced = wh.replaced_facts().select("payroll_id", F.col("total_compensation").alias("old_compensation"))
    fact = ST.natural_fact(wh.fact(), wh.dims(), ("payroll_id",)).join(replaced.withColumn("corrected", F.lit(True)), "payroll_id", "left")
    return fact.select(*ST.NATURAL_FACT_COLUMNS, F.coalesce("corrected", F.lit(False)).alias("corrected"), "old_compensation")


def watermark_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw, staging and final marks after the full incremental load."""
    wh = warehouse_load(spark, tables_dir)
    st = wh.state
    rows = []
    for layer, key in (("raw", "raw_mark"), ("stg", "stg_mark"), ("final", "final_mark")):
        stamp = st["updated_at"].get(key)
        rows.append((layer, int(st[key]), dt.datetime.fromisoformat(stamp) if stamp else None))
    return spark.createDataFrame(rows, "layer_name string, last_raw_id bigint, updated_at timestamp_ntz")


def full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty a warehouse that holds the existing star, restart ids and marks, and rebuild it
    from all delivered data."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, new_warehouse_root(spark, "refresh"))
    dims = {name: _path(tables_dir, name) for name in DIM_NAMES}
    wh.seed(_path(tables_dir, "payroll_raw"), dims, t.fact_payroll)
    wh.reset()
    return run_warehouse_load(wh, _path(tables_dir, "payroll_raw"), None, None, t.payroll_drops).natural_fact()


# Where the resumed load stops, in the order in which these points are reached: before the mark of the landed deliveries, after
# landing, before the mark of staging, inside the star load and before its mark.
RESUME_STOPS = ["raw:written", "run:landed", "stg:written", "star:dims", "star:fact"]


def load_resume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the incremental load part way (during landing, between a layer's data write and
    its mark, and between layers), then run it again to completion from what the log
    recorded."""
    root = new_warehouse_root(spark, "resume")
    for stop in RESUME_STOPS:
        try:
            warehouse_load(spark, tables_dir, root=root, stop_at=stop)
        except LoadInterrupted:
            pass
    return warehouse_load(spark, tables_dir, root=root).natural_fact()


def unapplied_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows whose measures differ from the fact row of the same natural key.

    Facts are insert-only, so a later correction reaches staging but not the fact.
    """
    wh = warehouse_load(spark, tables_dir)
    keys = ["fiscal_year", "agency_name", "first_name", "last_name", "agency_start_date", "title_description"]
    stg = wh.staging().select(
        *keys, *[F.col(m).alias(f"s_{m}") for m in MEASURES], total_compensation().alias("staged_compensation")
    )
    fact = wh.natural_fact().select(
        *keys, *[F.col(m).alias(f"f_{m}") for m in MEASURES], F.col("total_compensation").alias("fact_compensation")
    )
    joined = stg.join(fact, keys, "inner")
    differs = None
    for m in MEASURES:
        d = ~F.col(f"s_{m}").eqNullSafe(F.col(f"f_{m}"))
        differs = d if differs is None else differs | d
    return joined.where(differs).select(*keys, "staged_compensation", "fact_compensation").orderBy(*keys)



# Reference SQL (DuckDB) stating the same answers, used to test the jobs -------------------


def title_case_sql(x: str) -> str:
    """DuckDB text for trimming and title-casing ASCII text (a word starts after any
    character that is not a letter or digit)."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string([upper(w[1]) || lower(w[2:]) "
        f"for w in regexp_extract_all(trim({x}), '[A-Za-z0-9]+|[^A-Za-z0-9]+')], '') END"
    )


def _money_sql(c: str) -> str:
    return f"CAST(nullif(replace(replace(trim({c}), '$', ''), ',', ''), '') AS DECIMAL(14,2))"


_UPDATED = ["leave_status", "base_salary", "regular_hours", "regular_gross_paid", "ot_hours", "total_ot_paid", "total_other_pay"]
_KEY = "fiscal_year, agency_name, last_name, first_name, agency_start_date, title_description"

# Staging of the whole raw table into empty staging, batches of 100000 raw ids.
STAGED_ROWS_CTE = f"""
cleaned AS (
  SELECT raw_id,
         CAST(nullif(trim(fiscal_year), '') AS SMALLINT) AS fiscal_year,
         {title_case_sql('agency_name')} AS agency_name,
         nullif(trim(last_name), '') AS last_name,
         nullif(trim(first_name), '') AS first_name,
         nullif(trim(mid_init), '') AS mid_init,
         CAST(strptime(nullif(trim(agency_start_date), ''), '%m/%d/%Y') AS DATE) AS agency_start_date,
         {title_case_sql('work_location_boro')} AS work_location_boro,
         nullif(trim(title_description), '') AS title_description,
         nullif(trim(leave_status), '') AS leave_status,
         {_money_sql('base_salary')} AS base_salary,
         nullif(trim(pay_basis), '') AS pay_basis,
         CAST(nullif(trim(regular_hours), '') AS DECIMAL(10,2)) AS regular_hours,
         {_money_sql('regular_gross_paid')} AS regular_gross_paid,
         CAST(nullif(trim(ot_hours), '') AS DECIMAL(10,2)) AS ot_hours,
         {_money_sql('total_ot_paid')} AS total_ot_paid,
         {_money_sql('total_other_pay')} AS total_other_pay,
         (raw_id - 1) // 100000 AS batch
  FROM payroll_raw
  WHERE nullif(trim(fiscal_year), '') IS NOT NULL AND nullif(trim(first_name), '') IS NOT NULL
    AND nullif(trim(last_name), '') IS NOT NULL AND nullif(trim(title_description), '') IS NOT NULL
),
winners AS (
  SELECT * FROM cleaned
  QUALIFY row_number() OVER (PARTITION BY {_KEY}, batch ORDER BY raw_id DESC) = 1
),
staged AS (
  SELECT max(raw_id) AS raw_id, {_KEY},
         {", ".join(f"first({c} ORDER BY raw_id DESC) AS {c}" for c in _UPDATED)},
         first(mid_init ORDER BY batch) AS mid_init,
         first(work_location_boro ORDER BY batch) AS work_location_boro,
         first(pay_basis ORDER BY batch) AS pay_basis
  FROM winners
  GROUP BY {_KEY}, CASE WHEN agency_name IS NULL OR agency_start_date IS NULL THEN batch END
)"""

STAGING_LOAD_SQL = f"""
WITH {STAGED_ROWS_CTE}
SELECT raw_id, fiscal_year, agency_name, last_name, first_name, mid_init, agency_start_date,
       work_location_boro, title_description, leave_status, base_salary, pay_basis, regular_hours,
       regular_gross_paid, ot_hours, total_ot_paid, total_other_pay
FROM staged ORDER BY raw_id
"""
