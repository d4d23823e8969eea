"""The incremental payroll warehouse on plain Parquet folders.

Layout under one root folder (on storage every executor can reach):

* ``raw/run=<id>/``     landed records of one landing run (append-only)
* ``ledger/run=<id>/``  file ledger entries of one landing run (append-only)
* ``staging/run=<id>/`` staging rows of the fiscal years a staging run touched,
                        partitioned by ``fiscal_year``; a year is read from its latest run
* ``steps/run=<id>/``   staging rows as each of several load runs left them, for staging and the next star load;
                        when there was no staging before, these are in ``staging`` itself, with ``next_run``
* ``dim_*/run=<id>/``   a whole dimension as of one star load
* ``fact/run=<id>/``    fact rows added by one star load, partitioned by ``fiscal_year``
* ``quarantine/...``    rejected CSV lines and records that never became facts
* ``_log/``             the commit log: one row per layer commit

A layer first writes its data to new folders, then appends one row to the log naming them
together with the layer marks.  Readers follow the newest log row, so folders of an
interrupted run are never read, and the next run redoes that layer from the marks.  There
is one writer at a time.

Marks follow accepted rows: the raw mark is the highest landed raw id, the staging mark
the highest staged raw id, and the final mark the highest staged raw id that passed the
fact's NULL guard.  The log also keeps the raw mark each staging run consumed and the
staging mark each star load consumed, so a run with nothing new does nothing.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from paystar.operators import csv_files as CSV
from paystar.operators import landing as L
from paystar.operators import staging as S
from paystar.operators import star as ST
from paystar.operators.keys import keep, release_kept
from paystar.schemas import (
    DEFAULT_BATCH_SIZE,
    DIMENSIONS,
    FACT_SCHEMA,
    LEDGER_SCHEMA,
    PERSON,
    RAW_SCHEMA,
    STAGING_COLUMNS,
    STAGING_SCHEMA,
)
from paystar.sources.tables import conform, no_rows

DIM_NAMES = ["dim_agency", "dim_title", "dim_location", "dim_date", "dim_employee"]

_ROWS_PER_FILE = 20_000  # of landed records, at least

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


class LoadInterrupted(RuntimeError):
    """Raised by a deliberate stop point (used to exercise recovery)."""


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def empty_state() -> dict:
    return {
        "seq": 0,
        "raw_mark": 0,
        "stg_mark": 0,
        "final_mark": 0,
        "stg_input_mark": 0,
        "star_input_mark": 0,
        "raw_parts": [],
        "ledger_parts": [],
        "staging_parts": {},
        "dims": {},
        "fact_parts": [],
        "max_ids": {},
        "updated_at": {},
        "reports": {},
        "change_parts": [],
        "audit_parts": [],
        "steps_part": None,
        "steps_runs": None,
    }


class Warehouse:
    """A payroll warehouse rooted at ``root``; see the module notes for the layout."""

    def __init__(self, spark: SparkSession, root: str, batch_size: int = DEFAULT_BATCH_SIZE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch_size = batch_size
        self.stop_at: str | None = None
        self.after_star = None  # called with the warehouse after each committed star load
        self._reached: dict[str, int] = {}
        self._state = self._read_state()

    # -- commit log -------------------------------------------------------------------

    def _read_state(self) -> dict:
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).parquet(self._path("_log"))
            row = log.orderBy(F.desc("seq")).select("state").limit(1).collect()
        except AnalysisException:
            row = []
        return json.loads(row[0]["state"]) if row else empty_state()

    @property
    def state(self) -> dict:
        return self._state

    def _commit(self, layer: str, **changes) -> None:
        state = dict(self._state)
        state.update(changes)
        state["seq"] = self._state["seq"] + 1
        now = _now()
        updated = dict(state.get("updated_at", {}))
        for mark in ("raw_mark", "stg_mark", "final_mark"):
            if mark in changes and changes[mark] != self._state.get(mark):
                updated[mark] = now.isoformat()
        state["updated_at"] = updated
        values = [state["seq"], layer, json.dumps(state), now.isoformat()]
        row = [F.lit(value).cast(f.dataType).alias(f.name) for value, f in zip(values, _LOG_SCHEMA, strict=True)]
        self.spark.range(0, 1, 1, 1).select(*row).write.mode("append").parquet(self._path("_log"))
        self._state = state

    def _checkpoint(self, point: str) -> None:
        """Stop here on purpose when ``stop_at`` names this point (``point`` or
        ``point#n`` for its n-th occurrence); used to exercise recovery."""
        self._reached[point] = self._reached.get(point, 0) + 1
        if self.stop_at in (point, f"{point}#{self._reached[point]}"):
            self.stop_at = None
            raise LoadInterrupted(point)

    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _new_dir(self, table: str) -> str:
        return self._path(table, f"run={self._state['seq'] + 1:06d}-{uuid.uuid4().hex[:8]}")

    # -- readers ------------------------------------------------------------------------

    def _read_parts(self, parts: list[str], schema: T.StructType, base: str | None = None) -> DataFrame:
        """Read the committed folders of a table with its declared schema (a run may have
        written no rows); partitioned tables share one base path, so their runs and years
        are read by a single scan."""
        if not parts:
            return no_rows(self.spark, schema)
        if base:
            full = T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])
            if base == "fact":
                full = T.StructType(list(full.fields) + [T.StructField("raw_id", T.LongType())])
            reader = self.spark.read.schema(full).option("basePath", self._path(base))
        else:
            reader = self.spark.read.schema(schema)
        return conform(reader.parquet(*parts), schema)

    def raw(self) -> DataFrame:
        return self._read_parts(self._state["raw_parts"], RAW_SCHEMA)

    def ledger(self) -> DataFrame:
        return self._read_parts(self._state["ledger_parts"], LEDGER_SCHEMA)

    def landed_files(self) -> DataFrame:
        """Ledger entries with the delivery time and the raw mark after each landed file."""
        schema = T.StructType(
            list(LEDGER_SCHEMA.fields)
            + [T.StructField("modified_at", T.TimestampNTZType()), T.StructField("raw_mark", T.LongType())]
        )
        if not self._state["ledger_parts"]:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*self._state["ledger_parts"])

    def run_limits(self) -> list[int]:
        """The highest raw id of each load run with records, in order: a run for what was landed before the first delivery,
        if anything was, then one for each landed delivery."""
        if not self._state["ledger_parts"]:
            return []
        after = self.landed_files().where(F.col("raw_mark").isNotNull()).select("raw_mark", "row_count").collect()  # one row per file
        return sorted({mark for r in after for mark in (r["raw_mark"] - r["row_count"], r["raw_mark"]) if mark > 0})

    def fact(self) -> DataFrame:
        return self._read_parts(self._state["fact_parts"], FACT_SCHEMA, "fact")

    def fact_sources(self) -> DataFrame:
        """``payroll_id`` and the staged ``raw_id`` behind every fact row this warehouse added."""
        return self.fact_rows(self._state["fact_parts"]).where(F.col("raw_id").isNotNull()).select(
            "payroll_id", "raw_id"
        )

    def fact_rows(self, parts: list[str]) -> DataFrame:
        """Fact rows of the given committed parts, with the staged ``raw_id`` of added rows."""
        schema = T.StructType(list(FACT_SCHEMA.fields) + [T.StructField("raw_id", T.LongType())])
        if not parts:
            return no_rows(self.spark, schema)
        full = T.StructType(list(schema.fields) + [T.StructField("run", T.StringType())])
        read = self.spark.read.schema(full).option("basePath", self._path("fact")).parquet(*parts)
        return conform(read, schema)

    def dim(self, name: str) -> DataFrame:
        folder = self._state["dims"].get(name)
        schema = DIMENSIONS[name][0]
        if folder is None:
            return no_rows(self.spark, schema)
        return conform(self.spark.read.parquet(folder), schema)

    def dims(self) -> dict[str, DataFrame]:
        return {n: self.dim(n) for n in DIM_NAMES}

    def staging(self, years: list[int] | None = None) -> DataFrame:
        """Staging rows, each fiscal year read from the run that last wrote it."""
        paths = [
            f"{folder}/fiscal_year={year}"
            for year, folder in sorted(self._state["staging_parts"].items())
            if years is None or int(year) in years
        ]
        # Rows that a later run replaced lie beside the others if their runs were the first to be staged.
        rows = self._read_parts(paths, T.StructType([*STAGING_SCHEMA.fields, T.StructField("next_run", T.IntegerType())]), "staging")
        return rows.where("next_run IS NULL").drop("next_run")

    def natural_fact(self) -> DataFrame:
        return ST.natural_fact(self.fact(), self.dims())

    # -- seeding ------------------------------------------------------------------------

    def seed(
        self,
        raw: DataFrame | str | None,
        dims: dict[str, DataFrame | str] | None,
        fact: DataFrame | None,
    ) -> None:
        """Start from an existing landed history and star (or empty ones).

        ``raw`` and the dimensions may be given as Parquet paths, which the warehouse then
        reads in place; the fact is rewritten once into the warehouse's year-partitioned
        layout.
        """
        st = self._state
        if st["raw_parts"] or st["dims"] or st["fact_parts"]:
            return
        changes: dict = {}
        if raw is not None:
            if isinstance(raw, str):
                folder = raw
            else:
                folder = self._new_dir("raw")
                conform(raw, RAW_SCHEMA).write.parquet(folder)
            mark = self.spark.read.parquet(folder).agg(F.max("raw_id")).first()[0] or 0
            changes.update(raw_parts=[folder], raw_mark=int(mark))
        dim_dirs = {}
        for name in DIM_NAMES:
            given = (dims or {}).get(name)
            if isinstance(given, str):
                dim_dirs[name] = given
            elif given is not None:
                folder = self._new_dir(name)
                conform(given, DIMENSIONS[name][0]).write.parquet(folder)
                dim_dirs[name] = folder
        changes["dims"] = dim_dirs

        def highest(item: tuple[str, str]) -> tuple[str, int]:
            name, folder = item
            id_col = DIMENSIONS[name][1]
            return name, int(self.spark.read.parquet(folder).agg(F.max(id_col)).first()[0] or 0)

        def copy_fact() -> tuple[str, int]:
            folder = self._new_dir("fact")
            conform(fact, FACT_SCHEMA).withColumn("raw_id", F.lit(None).cast("bigint")).write.partitionBy(
                "fiscal_year"
            ).parquet(folder)
            changes["fact_parts"] = [folder]
            return "fact_payroll", int(fact.agg(F.max("payroll_id")).first()[0] or 0)

        # independent small jobs: submit them together
        with ThreadPoolExecutor(max_workers=6) as pool:
            futures = [pool.submit(highest, item) for item in dim_dirs.items()]
            if fact is not None:
                futures.append(pool.submit(copy_fact))
            changes["max_ids"] = dict(f.result() for f in futures)
        self._commit("seed", **changes)

    def reset(self) -> None:
        """Empty every table and report, restart ids and marks, and let streams begin anew.

        Earlier folders are no longer read."""
        fresh = empty_state()
        fresh.pop("seq")
        self._commit("reset", **fresh, resets=self._state.get("resets", 0) + 1)

    def stream_checkpoint(self, name: str) -> str:
        """The checkpoint folder of a stream into this warehouse, a new one after each reset."""
        return self._path("_streams", f"{name}-{self._state.get('resets', 0)}")

    # -- raw layer ------------------------------------------------------------------------

    def land(self, drops: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Land deliveries into raw (once per content), record them, advance the raw mark.

        Returns the per-delivery outcomes.  Rejected lines go to the quarantine folder.
        """
        loaded_at = loaded_at or _now()
        ledger = self.ledger() if self._state["ledger_parts"] else None
        outcomes = L.file_outcomes(drops, ledger, self._state["raw_mark"]).persist(StorageLevel.MEMORY_AND_DISK)
        summary = outcomes.agg(
            F.count_if(F.col("outcome") == "landed").alias("landed"),
            F.max("raw_mark").alias("mark"),
            F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        ).first()
        if summary["rejected"]:
            rejects = L.rejected_lines(drops.join(outcomes.where("outcome = 'rejected'").select(*L.DELIVERY), L.DELIVERY, "left_semi"))
            rejects.withColumn("rejected_at", F.lit(loaded_at).cast("timestamp_ntz")).write.mode("append").parquet(
                self._path("quarantine", "landing")
            )
        if summary["landed"]:
            self._commit_landing(L.landed_records(drops, outcomes, loaded_at), outcomes, loaded_at, int(summary["mark"]))
        return outcomes

    def _commit_landing(self, records: DataFrame, outcomes: DataFrame, loaded_at: dt.datetime, mark: int) -> None:
        raw_dir = self._new_dir("raw")
        # Spark counts every small file as a large one when it deals files to tasks, so many would leave some tasks the rest.
        records.coalesce((mark - self._state["raw_mark"]) // _ROWS_PER_FILE + 1).write.parquet(raw_dir)
        ledger_dir = self._new_dir("ledger")
        L.ledger_rows(outcomes, loaded_at).write.parquet(ledger_dir)
        self._checkpoint("raw:written")
        self._commit(
            "raw",
            raw_parts=self._state["raw_parts"] + [raw_dir],
            ledger_parts=self._state["ledger_parts"] + [ledger_dir],
            raw_mark=max(self._state["raw_mark"], mark),
        )

    def land_folder(self, folder: str, files: DataFrame | None = None, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Land a folder of CSV files of any size, once per content; returns the outcome of each file.

        The rules are those of :meth:`land`, but quoted fields may hold line breaks, and the hash is not an MD5.  ``files`` may
        replace the listing of :func:`paystar.operators.csv_files.folder_files`, to give files other names or times, which
        set their order.
        """
        with CSV.fixed_splits(self.spark):
            return self._land_files(folder, CSV.folder_files(self.spark, folder) if files is None else files, loaded_at or _now())

    def _land_files(self, folder: str, files: DataFrame, loaded_at: dt.datetime) -> DataFrame:
        work = self._new_dir("_splits")
        CSV.split_starts(self.spark, folder).write.parquet(work)
        starts = self.spark.read.parquet(work)
        records = L.with_tokens(CSV.file_records(self.spark, folder, starts).where("record > 0").withColumnRenamed("text", "line"))
        bad = records.where(F.col("field_count") != L.FIELD_COUNT)
        counts = files.join(starts.select("file", "digest", "records", "unclosed").distinct(), "file", "left")
        counts = counts.join(bad.groupBy("file").agg(F.count("*").alias("bad_lines")), "file", "left")
        counts = counts.select(
            "file",
            *L.DELIVERY,
            F.md5(F.concat_ws("-", "digest", F.col("size").cast("string"))).alias("file_hash"),
            (F.coalesce("records", F.lit(1)) - 1).alias("records"),
            (F.coalesce("bad_lines", F.lit(0)) + F.coalesce(F.col("unclosed").cast("int"), F.lit(0))).alias("bad_lines"),
        ).checkpoint()
        outcomes = L.decide_outcomes(counts, self.ledger() if self._state["ledger_parts"] else None, self._state["raw_mark"])
        outcomes = outcomes.join(counts.select("file", *L.DELIVERY), L.DELIVERY).checkpoint()
        summary = outcomes.agg(F.count_if(F.col("outcome") == "landed").alias("landed"), F.max("raw_mark").alias("mark")).first()
        rejected = outcomes.where("outcome = 'rejected'").select("file", *L.DELIVERY)
        if not rejected.isEmpty():
            lines = bad.join(rejected, "file").select(*L.DELIVERY, (F.col("record") + 1).alias("line_no"), "field_count")
            lines.withColumn("rejected_at", F.lit(loaded_at).cast("timestamp_ntz")).write.mode("append").parquet(
                self._path("quarantine", "landing")
            )
        if summary["landed"]:
            landed = outcomes.where("outcome = 'landed'").select("file", "file_name", "first_raw_id")
            rows = records.join(landed, "file").select(
                (F.col("first_raw_id") + F.col("record")).alias("raw_id"),
                *L.field_columns(),
                F.lit(loaded_at).cast("timestamp_ntz").alias("raw_loaded_at"),
                F.col("file_name").alias("source_file"),
            )
            self._commit_landing(rows, outcomes, loaded_at, int(summary["mark"]))
        return outcomes.drop("file")

    # -- staging layer --------------------------------------------------------------------

    def stage(
        self,
        loaded_at: dt.datetime | None = None,
        upto: int | None = None,
        quarantine: bool = False,
        track_changes: bool = False,
    ) -> int:
        """Stage raw rows above the staging mark (up to raw id ``upto``, by default all) and
        merge them; returns rows staged.

        Only the fiscal years the delta touches are rewritten.  A typing or length failure
        raises before anything is committed, leaving staging and its mark unchanged.  With
        ``quarantine`` it never does: records with such a field are set aside, see
        :meth:`quarantined_fields`.  With ``track_changes`` the merge is also written to :meth:`changes`.
        """
        st = self._state
        limit = st["raw_mark"] if upto is None else min(upto, st["raw_mark"])
        if limit <= st["stg_input_mark"]:
            return 0
        loaded_at = loaded_at or _now()
        mark = st["stg_mark"]
        delta_raw = self.raw().where((F.col("raw_id") > F.lit(mark)) & (F.col("raw_id") <= F.lit(limit)))
        if quarantine:
            # Records up to the input mark were checked by an earlier run, and those that it did not stage stay out.
            delta_raw = delta_raw.where(F.col("raw_id") > F.lit(st["stg_input_mark"]))
            failed = delta_raw.where(S.has_required_fields()).select("raw_id", F.inline(S.field_failures()))
            failed.write.mode("overwrite").parquet(self._quarantine_dir(limit))
            set_aside = self.spark.read.parquet(self._quarantine_dir(limit)).select("raw_id")
            delta_raw = delta_raw.join(set_aside, "raw_id", "left_anti")
        delta = S.stage_records(delta_raw, loaded_at, mark, self.batch_size)
        info = [
            F.count(F.lit(1)).alias("n"),
            F.max("raw_id").alias("mark"),
            F.collect_set("fiscal_year").alias("years"),  # distinct fiscal years: a few
        ]
        folder, changes = self._new_dir("staging"), {}
        try:
            if st["staging_parts"] or track_changes:
                delta = delta.persist(StorageLevel.MEMORY_AND_DISK)
                staged = delta.agg(*info).first()
                years = sorted(int(y) for y in staged["years"])
                existing = self.staging(years)
                if staged["n"]:
                    S.merge_staging(existing, delta, loaded_at).write.partitionBy("fiscal_year").parquet(folder)
                if staged["n"] and track_changes:
                    feed = self._new_dir("changes")
                    S.staging_changes(delta, existing).write.parquet(feed)
                    changes["change_parts"] = [*st.get("change_parts", []), feed]
            else:  # nothing to merge with: the rows are written as they come, and looked at in storage
                delta.write.partitionBy("fiscal_year").parquet(folder)
                staged = self.spark.read.schema(STAGING_SCHEMA).parquet(folder).agg(*info).first()
                years = sorted(int(y) for y in staged["years"])
            if staged["n"] == 0:
                self._commit("stg", stg_input_mark=limit)
                return 0
            self._checkpoint("stg:written")
            self._commit(
                "stg",
                staging_parts={**st["staging_parts"], **{str(y): folder for y in years}},
                stg_mark=max(mark, int(staged["mark"])),
                stg_input_mark=limit,
                **changes,
            )
            return int(staged["n"])
        finally:
            delta.unpersist()

    def stage_runs(self, limits: list[int], loaded_at: dt.datetime | None = None) -> int:
        """Stage the raw rows up to each of ``limits`` (ascending raw ids) as a load run of its own, with a single merge.

        Staging and the marks become what one :meth:`stage` for each run gives.  The rows that star loads between the
        runs would have seen are kept for the next :meth:`load_star`.  Returns their number.
        """
        st = self._state
        loaded_at = loaded_at or _now()
        above = F.col("raw_id") > F.lit(st["stg_mark"])
        delta_raw = self.raw().where(above & (F.col("raw_id") <= F.lit(limits[-1])))
        accepted = S.in_runs(S.require_fields(delta_raw), limits).groupBy("load_run", S.year_of_record().alias("year"))
        found = accepted.agg(F.max("raw_id").alias("mark")).collect()  # one row per run and fiscal year
        if not found:
            self._commit("stg", stg_input_mark=limits[-1])
            return 0
        runs = sorted({r["load_run"] for r in found})
        marks = [st["stg_mark"], *[max(r["mark"] for r in found if r["load_run"] == run) for run in runs]]
        years = sorted({r["year"] for r in found if r["year"] is not None})
        # Staged rows that the last star load found incomplete are seen again by the next ones.
        waiting = None if st["final_mark"] >= st["stg_mark"] else self.staging().where(F.col("raw_id") > F.lit(st["final_mark"]))
        rows = S.stage_runs(delta_raw, waiting, [limits[run] for run in runs], marks[:-1], loaded_at, self.batch_size)
        folder = self._new_dir("staging")
        if st["staging_parts"]:
            steps, existing = self._new_dir("steps"), self.staging(years)
            S.keep_frozen(rows, existing).write.parquet(steps)
            new = self._read_steps(steps).where("load_run >= 0")
            merged = S.merge_staging(existing, new.where("next_run IS NULL").select(*STAGING_COLUMNS), loaded_at)
            merged.write.partitionBy("fiscal_year").parquet(folder)
        else:  # nothing to merge with: staging and the star load share the rows
            steps = folder
            rows.write.partitionBy("fiscal_year").parquet(folder)
            new = self._read_steps(steps)
        whole = ST.complete_rows(new).groupBy("load_run").agg(F.max("raw_id")).collect()  # one row per run
        self._checkpoint("stg:written")
        self._commit(
            "stg",
            staging_parts={**st["staging_parts"], **{str(y): folder for y in years}},
            stg_mark=marks[-1],
            stg_input_mark=limits[-1],
            steps_part=steps,
            steps_runs=[len(runs), [list(r) for r in whole]],
        )
        return len(runs)

    def _read_steps(self, folder: str) -> DataFrame:
        """Staging rows as each of several load runs left them."""
        runs = [T.StructField(name, T.IntegerType()) for name in ("load_run", "next_run")]
        return self.spark.read.schema(T.StructType([*runs, *STAGING_SCHEMA.fields])).parquet(folder)

    def _quarantine_dir(self, limit: int) -> str:
        """Named by the records it covers, so that a repeated run replaces it."""
        return self._path("quarantine", "fields", f"after={self._state['stg_input_mark']}-upto={limit}-{self._state.get('resets', 0)}")

    def quarantined_fields(self) -> DataFrame:
        """The fields for which records were set aside: ``raw_id``, ``column_name``, ``value`` as landed, and ``reason``."""
        schema = "raw_id long, column_name string, value string, reason string"
        found = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        try:
            return found.parquet(self._path("quarantine", "fields"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def changes(self) -> DataFrame:
        """What each tracked merge did to staging, see :func:`paystar.operators.staging.staging_changes`."""
        parts = self._state.get("change_parts")
        return self.spark.read.parquet(*parts) if parts else S.staging_changes(self.staging([]), self.staging([]))

    # -- star layer -----------------------------------------------------------------------

    def _star_delta(self) -> DataFrame:
        """The staged rows that the next star load takes."""
        if self._state.get("steps_part"):
            runs, marks = self._state["steps_runs"]
            return ST.with_last_run(self._read_steps(self._state["steps_part"]), dict(marks), runs)
        return self.staging().where(F.col("raw_id") > F.lit(self._state["final_mark"]))

    def _write_dimensions(
        self, names: list[str], delta: DataFrame, dim_dirs: dict[str, str], max_ids: dict[str, int]
    ) -> None:
        """Write the named dimensions as ``delta`` extends them; updates the folders and highest ids of all dimensions."""

        def load_one(name: str) -> tuple[str, str | None, int]:
            table, added = ST.DIMENSION_LOADS[name](delta, self.dim(name), max_ids.get(name))
            if added == 0 and name != "dim_employee" and name in dim_dirs:
                return name, None, 0
            folder = self._new_dir(name)
            table.write.parquet(folder)
            return name, folder, added

        # the dimension loads are independent Spark jobs; submit them together
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for name, folder, added in list(pool.map(load_one, names)):
                if folder is not None:
                    dim_dirs[name] = folder
                    max_ids[name] = max_ids.get(name, 0) + added

    def load_dimension(self, name: str) -> None:
        """Extend one dimension by the staged rows that the next star load takes.

        The final mark stays, so that star load still takes these rows, for the fact and the other dimensions.  It adds
        people without a start date once more, as every load does."""
        try:
            dim_dirs, max_ids = dict(self._state["dims"]), dict(self._state.get("max_ids", {}))
            rows = self._star_delta()
            # Only the employees are grouped by person; the other dimensions take their distinct values as the rows lie.
            self._write_dimensions([name], rows.repartition(*PERSON) if name == "dim_employee" else rows, dim_dirs, max_ids)
            self._commit(name, dims=dim_dirs, max_ids=max_ids)
        finally:
            release_kept()

    def load_star(self, loaded_at: dt.datetime | None = None) -> int:
        """Load the five dimensions, then the fact, from staged rows above the final mark.

        Skipped when the staging mark has not moved since the last star load.  Runs that were
        staged together are loaded together, as if each had its own star load.  A dimension
        that gains no rows keeps its folder; the employee dimension is rewritten because
        statuses change.  Returns the number of fact rows added.
        """
        st = self._state
        if st["stg_mark"] == st["star_input_mark"]:
            return 0
        loaded_at = loaded_at or _now()
        dim_dirs, max_ids = dict(st["dims"]), dict(st.get("max_ids", {}))

        def written(name: str) -> DataFrame:
            return conform(self.spark.read.parquet(dim_dirs[name]), DIMENSIONS[name][0])

        try:
            rows = self._star_delta()
            self._write_dimensions(ST.SMALL_DIMENSIONS, rows, dim_dirs, max_ids)
            delta = keep(ST.by_person(ST.with_dimension_ids(rows, {name: written(name) for name in ST.SMALL_DIMENSIONS})))
            guard = ST.complete_rows(delta).agg(
                F.max("raw_id").alias("mark"),
                F.collect_set("fiscal_year").alias("years"),  # distinct fiscal years: a few
            ).first()
            years = sorted(int(y) for y in (guard["years"] or []))
            self._write_dimensions(["dim_employee"], delta, dim_dirs, max_ids)
            self._checkpoint("star:dims")
            added_rows, count = ST.new_fact_rows(
                delta, written("dim_employee"), self.fact(), loaded_at, max_ids.get("fact_payroll", 0), years
            )
            folder = self._new_dir("fact")
            added_rows.write.partitionBy("fiscal_year").parquet(folder)
            self._checkpoint("star:fact")
            max_ids["fact_payroll"] = max_ids.get("fact_payroll", 0) + count
            final = max(st["final_mark"], int(guard["mark"])) if guard["mark"] is not None else st["final_mark"]
            self._commit(
                "final",
                dims=dim_dirs,
                fact_parts=st["fact_parts"] + ([folder] if count else []),
                final_mark=final,
                star_input_mark=st["stg_mark"],
                max_ids=max_ids,
                steps_part=None,
                steps_runs=None,
            )
            if self.after_star is not None:
                self.after_star(self)
            return int(count)
        finally:
            release_kept()

    def restate_facts(self, restated_at: dt.datetime | None = None) -> int:
        """Bring fact rows up to date with later staged corrections; returns how many changed.

        The rows as they were go to :meth:`replaced_facts`.  Only the years with corrections are rewritten, and a second run
        changes nothing.  Maintained reports start anew.
        """
        # In storage their size is known, so that few corrections are joined without shuffling the fact.
        work = self._new_dir("_corrections")
        ST.fact_corrections(self.fact(), self.dims(), self.staging()).write.parquet(work)
        corrections = self.spark.read.parquet(work)
        years = [r["year"] for r in corrections.select("year").distinct().collect()]  # a few
        if not years:
            return 0
        source = self.spark.read.option("basePath", self._path("fact")).parquet(*self._state["fact_parts"])
        kept = source.where(~F.col("fiscal_year").isin(years)).select("run", "fiscal_year").distinct().collect()
        rows = self.fact_rows(self._state["fact_parts"]).where(F.col("fiscal_year").isin(years))
        audit, folder = self._new_dir("fact_audit"), self._new_dir("fact")
        stamp = F.lit(restated_at or _now()).cast("timestamp_ntz").alias("replaced_at")
        rows.join(corrections, "payroll_id", "left_semi").select("*", stamp).write.parquet(audit)
        ST.restated(rows, corrections).write.partitionBy("fiscal_year").parquet(folder)
        self._checkpoint("fact:restated")
        parts = sorted(self._path("fact", f"run={r['run']}", f"fiscal_year={r['fiscal_year']}") for r in kept)
        self._commit("restate", fact_parts=[*parts, folder], audit_parts=[*self._state.get("audit_parts", []), audit], reports={})
        return corrections.count()

    def replaced_facts(self) -> DataFrame:
        """Every version of a fact row that a restatement replaced, with ``replaced_at``."""
        parts = self._state.get("audit_parts")
        empty = self.fact_rows([]).withColumn("replaced_at", F.lit(None).cast("timestamp_ntz"))
        return self.spark.read.schema(empty.schema).parquet(*parts) if parts else empty

    # -- whole runs -----------------------------------------------------------------------

    def catch_up(self) -> None:
        """Finish every load run whose input is landed: a run for each landed delivery, in
        landing order, and one for anything landed without a ledger entry (such as a seeded
        history).  Runs already recorded in the log are skipped; the others are staged and
        loaded together, with the result of one after the other.

        A star load that an earlier attempt left pending comes first, because its result
        depends on nothing later being staged yet."""
        self.load_star()
        if self.after_star is not None:
            self.after_star(self)
        limits = {*self.run_limits(), self._state["raw_mark"]}
        self._load_runs(sorted(m for m in limits if m > self._state["stg_input_mark"]))

    def _load_runs(self, limits: list[int]) -> None:
        """Stage and load the runs that end at these raw ids.  A run that cannot be staged fails, after those before it are loaded."""
        if len(limits) > 1:
            try:
                self.stage_runs(limits)
            except LoadInterrupted:
                raise
            except Exception:
                half = len(limits) // 2
                self._load_runs(limits[:half])
                self._load_runs(limits[half:])
                return
        elif limits:
            self.stage(upto=limits[0])
        self.load_star()

    def run_file(self, drop: DataFrame) -> DataFrame:
        """One load run: land one delivery, stage what it added, load the star."""
        outcomes = self.land(drop)
        self._checkpoint("run:landed")
        self.catch_up()
        return outcomes


def run_warehouse_load(
    wh: Warehouse,
    raw: DataFrame | str | None,
    dims: dict[str, DataFrame | str] | None,
    fact: DataFrame | None,
    drops: DataFrame,
) -> Warehouse:
    """The incremental load: the landed history first, then each delivery as its own run.

    Landing depends only on the file ledger and the raw mark, so all deliveries land in
    one pass with the same ids, outcomes and ledger that landing them one by one gives.
    The results of staging and the star depend on the order of runs, so their rows carry the
    number of their run; that lets all runs, also that of the history, share the same few jobs.

    Safe to rerun on the same warehouse: finished runs are recognised from the log, a
    delivered file already in the ledger is skipped, and a stopped layer is redone.
    """
    wh.seed(raw, dims, fact)
    wh.land(drops)
    wh._checkpoint("run:landed")
    wh.catch_up()
    return wh


def new_warehouse_root(spark: SparkSession, prefix: str = "warehouse") -> str:
    from paystar.session import fresh_dir

    return fresh_dir(spark, prefix)


__all__ = [
    "Warehouse",
    "LoadInterrupted",
    "run_warehouse_load",
    "new_warehouse_root",
]
