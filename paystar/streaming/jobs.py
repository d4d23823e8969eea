"""Structured Streaming jobs: the landing stream, its monitors and incremental reports.

Every stream keeps a checkpoint under the warehouse folder and runs with
``trigger(availableNow=True)``: it processes what has arrived and stops, so any scheduler
can start it.  Restarting from the checkpoint skips what was already committed; replayed
micro-batches are harmless because loads skip files whose content the ledger holds and
the sinks are keyed by batch id or rebuilt whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paystar.functions import cleaning as C
from paystar.operators import landing as L
from paystar.operators.staging import in_runs
from paystar.plans.warehouse import DIM_NAMES, Warehouse, new_warehouse_root
from paystar.plans.reports import agency_compensation
from paystar.schemas import RAW_FIELDS, REQUIRED_FIELDS
from paystar.sources.tables import read_table
from paystar.streaming.sources import raw_stream, table_stream


def _run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_landing_stream(wh: Warehouse, drops: DataFrame, checkpoint: str, after_run=None) -> None:
    """Load every delivery of the stream through raw, staging and star, one run per file.

    A micro-batch's deliveries land together in order of modification time, then name
    (the file source hands out older files first, so the overall order is the delivery
    order); staging and the star then run once per landed file.  A replayed micro-batch
    finds its files in the ledger and only finishes runs the log does not record.  Runs that
    were landed before, such as a seeded history, are loaded with the first deliveries.
    ``after_run(wh)`` is called after each star load and whenever loading starts, so that
    what it maintains also catches up with a star load whose attempt stopped before the call.
    """
    wh.after_star = after_run

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            wh.land(batch)
            wh.catch_up()  # also finishes runs a previous attempt left part way
        finally:
            batch.unpersist()

    _run_available(drops, handle, checkpoint)
    wh.catch_up()  # what was landed before, if no delivery arrived


def _seeded(spark: SparkSession, tables_dir: str, prefix: str) -> Warehouse:
    wh = Warehouse(spark, new_warehouse_root(spark, prefix))
    dims = {n: os.path.join(tables_dir, f"{n}.parquet") for n in DIM_NAMES}
    wh.seed(os.path.join(tables_dir, "payroll_raw.parquet"), dims, read_table(spark, tables_dir, "fact_payroll"))
    return wh


def _drops_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, os.path.join(tables_dir, "payroll_drops*.parquet"))


def landing_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed history, then every delivery read as a file stream; the final fact."""
    wh = _seeded(spark, tables_dir, "stream")
    run_landing_stream(wh, _drops_stream(spark, tables_dir), wh.stream_checkpoint("landing"))
    return wh.natural_fact()


# Incrementally maintained agency compensation ----------------------------------------------------

_REPORT_KEYS = ["date_id", "agency_id"]


_REPORT_TOTALS = {
    "employee_count": "bigint",
    "total_base_salary": "decimal(24,2)",
    "total_ot_paid": "decimal(24,2)",
    "total_compensation": "decimal(24,2)",
}


def _current_totals(report: DataFrame) -> DataFrame:
    """The totals of each group after the last load run that changed it."""
    last = report.groupBy(*_REPORT_KEYS).agg(F.max_by(F.struct(*_REPORT_TOTALS), "load_run").alias("_t"))
    return last.select(*_REPORT_KEYS, "_t.*")


def fold_agency_compensation(wh: Warehouse) -> None:
    """Fold fact rows committed since the last fold into the report's running totals.

    Facts are insert-only, so adding the new rows' counts and sums to the stored totals
    keeps the report exact without recomputing it.  The totals are per (date id, agency id),
    which are stable; names are attached when the report is read.  Each load run adds the new
    totals of the groups that it changed, with its number in ``load_run``, even if several
    runs were committed together.
    """
    st = wh.state
    report = st.get("reports", {}).get("agency_compensation", {"folder": None, "parts": 0})
    new_parts = st["fact_parts"][report["parts"]:]
    if not new_parts:
        return
    spark = wh.spark
    added = in_runs(wh.fact_rows(new_parts), wh.run_limits())
    partial = added.groupBy(*_REPORT_KEYS, F.coalesce("load_run", F.lit(-1)).alias("load_run")).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("base_salary").alias("total_base_salary"),
        F.sum("total_ot_paid").alias("total_ot_paid"),
        F.sum("total_compensation").alias("total_compensation"),
    )
    if report["folder"]:
        partial = _current_totals(spark.read.parquet(report["folder"])).withColumn("load_run", F.lit(-1)).unionByName(partial)
    # A group has at most one row for each run, so these windows are small.
    so_far = Window.partitionBy(*_REPORT_KEYS).orderBy("load_run")
    totals = partial.select(*_REPORT_KEYS, "load_run", *[F.sum(c).over(so_far).cast(t).alias(c) for c, t in _REPORT_TOTALS.items()])
    folder = wh._new_dir("report_agency_compensation")
    totals.write.parquet(folder)
    reports = dict(st.get("reports", {}))
    reports["agency_compensation"] = {"folder": folder, "parts": len(st["fact_parts"])}
    wh._commit("report", reports=reports)


def read_agency_compensation(wh: Warehouse) -> DataFrame:
    """The maintained report with agency names and fiscal years from the dimensions."""
    report = wh.state.get("reports", {}).get("agency_compensation")
    if not report:
        return agency_compensation(wh.fact(), wh.dim("dim_agency"), wh.dim("dim_date"))
    totals = _current_totals(wh.spark.read.parquet(report["folder"]))
    named = totals.join(wh.dim("dim_agency").select("agency_id", "agency_name"), "agency_id").join(
        wh.dim("dim_date").select("date_id", "fiscal_year"), "date_id"
    )
    return (
        named.groupBy("fiscal_year", "agency_name")
        .agg(
            F.sum("employee_count").cast("bigint").alias("employee_count"),
            F.sum("total_base_salary").cast("decimal(24,2)").alias("total_base_salary"),
            F.sum("total_ot_paid").cast("decimal(24,2)").alias("total_ot_paid"),
            F.sum("total_compensation").cast("decimal(24,2)").alias("total_compensation"),
        )
        .orderBy(F.asc("fiscal_year"), F.desc_nulls_first("total_compensation"), F.asc("agency_name"))
    )


def agency_compensation_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the agency compensation report current after every load run of the stream."""
    wh = _seeded(spark, tables_dir, "stream-report")
    run_landing_stream(
        wh, _drops_stream(spark, tables_dir), wh.stream_checkpoint("landing"), after_run=fold_agency_compensation
    )
    return read_agency_compensation(wh)


# Monitors --------------------------------------------------------------------------------------

_QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("file_hash", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("missing_required", T.LongType()),
        T.StructField("invalid_base_salary", T.LongType()),
        T.StructField("invalid_dates", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def drop_quality(batch: DataFrame, landed_hashes: DataFrame | None) -> DataFrame:
    """Quality counts for the deliveries of one batch that land (copies and rejects give none)."""
    outcomes = L.file_outcomes(batch, landed_hashes, 0)
    landed = outcomes.where(F.col("outcome") == "landed").select(*L.DELIVERY, "file_hash", "records")
    lines = L.parsed_lines(batch).where(F.col("line_no") > 1).join(landed.select(*L.DELIVERY), L.DELIVERY, "left_semi")
    records = lines.select(*L.DELIVERY, *L.field_columns())
    missing = None
    for c in REQUIRED_FIELDS:
        cond = C.is_blank(c)
        missing = cond if missing is None else missing | cond
    per_file = records.groupBy(*L.DELIVERY).agg(
        F.count_if(missing).alias("missing_required"),
        F.count_if(C.fails_pattern("base_salary", C.MONEY_PATTERN)).alias("invalid_base_salary"),
        F.count_if(C.fails_pattern("agency_start_date", C.DATE_PATTERN)).alias("invalid_dates"),
    )
    joined = landed.join(per_file, L.DELIVERY, "left")
    counts = ["missing_required", "invalid_base_salary", "invalid_dates"]
    return joined.select(
        *L.DELIVERY,
        "file_hash",
        F.col("records").cast("bigint").alias("rows"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def run_drop_quality_stream(spark: SparkSession, drops: DataFrame, out: str, checkpoint: str) -> None:
    """Append one quality row per landed delivery; a replayed batch rewrites the same rows."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        try:
            earlier = spark.read.schema(_QUALITY_SCHEMA).parquet(out).where(F.col("batch_id") < batch_id)
            hashes = earlier.select("file_hash")
        except AnalysisException:
            hashes = None  # no output yet
        rows = drop_quality(batch, hashes).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("append").parquet(out)

    _run_available(drops, handle, checkpoint)


def read_drop_quality(spark: SparkSession, out: str) -> DataFrame:
    return (
        spark.read.schema(_QUALITY_SCHEMA)
        .parquet(out)
        .dropDuplicates(L.DELIVERY)
        .select(*L.DELIVERY, "rows", "missing_required", "invalid_base_salary", "invalid_dates")
        .orderBy(*L.DELIVERY_ORDER)
    )


def drop_quality_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed delivery: records, records staging would drop, malformed money and dates."""
    from paystar.session import fresh_dir

    root = fresh_dir(spark, "drop-quality")
    out = f"{root}/quality"
    run_drop_quality_stream(spark, _drops_stream(spark, tables_dir), out, f"{root}/_checkpoint")
    return read_drop_quality(spark, out)


def distinct_records(records: DataFrame) -> DataFrame:
    """Streaming aggregation: one row per distinct 16-field record, its lowest raw id and
    how many landed records share it (NULL equals NULL when grouping)."""
    return records.groupBy(*RAW_FIELDS).agg(
        F.min("raw_id").alias("first_raw_id"),
        F.count(F.lit(1)).alias("copies"),
    )


def _complete_to_folder(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Write each complete-mode result under ``out/batch=<id>``; the highest id is current."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # a replayed batch writes a second, identical attempt; readers take one attempt
        batch.write.parquet(f"{out}/batch={batch_id:09d}/attempt={uuid.uuid4().hex[:12]}")

    query = (
        stream.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _latest_batch(spark: SparkSession, out: str) -> DataFrame:
    all_batches = spark.read.parquet(out)
    last = all_batches.groupBy("batch").agg(F.min("attempt").alias("attempt")).orderBy(F.desc("batch")).first()
    if last is None:
        return all_batches.drop("batch", "attempt")
    chosen = (F.col("batch") == F.lit(last["batch"])) & (F.col("attempt") == F.lit(last["attempt"]))
    return all_batches.where(chosen).drop("batch", "attempt")


def drop_record_dedup_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delivered records with their first raw id and copy count, from a stream of
    the records the landing stream added."""
    wh = Warehouse(spark, new_warehouse_root(spark, "dedup"))
    wh.seed(os.path.join(tables_dir, "payroll_raw.parquet"), None, None)
    _run_available(
        _drops_stream(spark, tables_dir), lambda batch, _: wh.land(batch), wh.stream_checkpoint("landing")
    )
    if not wh.state["ledger_parts"]:  # nothing landed, so there is no folder to stream from
        return distinct_records(wh.raw().limit(0)).select(*RAW_FIELDS, "first_raw_id", "copies")
    out = wh._path("_streams", "distinct_records_out")
    records = raw_stream(spark, wh._path("raw", "run=*"))
    _complete_to_folder(distinct_records(records), out, wh._path("_streams", "distinct_records"))
    return _latest_batch(spark, out).select(*RAW_FIELDS, "first_raw_id", "copies").orderBy("first_raw_id")


def landing_volume(records: DataFrame) -> DataFrame:
    """Streaming aggregation: records, files and highest raw id per landing hour.

    No watermark: a late record still updates its hour, which complete mode allows.
    """
    w = F.window("raw_loaded_at", "1 hour")
    return records.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.collect_set("source_file")).cast("bigint").alias("file_count"),
        F.max("raw_id").alias("max_raw_id"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "row_count", "file_count", "max_raw_id"
    )


def landing_volume_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and files landed per hour, with the raw table read as a stream."""
    from paystar.session import fresh_dir

    root = fresh_dir(spark, "volume")
    stream = raw_stream(spark, os.path.join(tables_dir, "payroll_raw*.parquet"))
    _complete_to_folder(landing_volume(stream), f"{root}/out", f"{root}/_checkpoint")
    return _latest_batch(spark, f"{root}/out").orderBy("window_start")

