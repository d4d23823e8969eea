"""Staging: clean, type and deduplicate landed records, and merge them onto staging.

The load is a single aggregation over the delta instead of a loop over id batches, but it
gives the batch loop's answer, including where the batch width shows:

* Records are cut into batches of ``batch_size`` raw ids counted from the staging mark.
* Within a batch a key keeps its record with the highest raw id.
* Across batches a key's raw id, leave status and six measures come from its latest record,
  while mid initial, borough and pay basis keep the values of the first batch holding it.
* A key with a NULL agency or start date never matches an earlier row, so it is staged once
  per batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystar.functions import cleaning as C
from paystar.functions.numeric import total_compensation
from paystar.schemas import (
    BUSINESS_KEY,
    MONEY_FIELDS,
    DEFAULT_BATCH_SIZE,
    FROZEN_COLUMNS,
    LENGTH_LIMITS,
    PERSON,
    REQUIRED_FIELDS,
    STAGING_COLUMNS,
    UPDATED_COLUMNS,
)

# Fields typed during staging (the rest stay text).
TYPED_FIELDS = [
    "fiscal_year",
    "agency_start_date",
    "base_salary",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
]


def has_required_fields() -> Column:
    """True when year, first name, last name and title are all present and not blank (on
    the text); never NULL."""
    cond = None
    for c in REQUIRED_FIELDS:
        ok = ~C.is_blank(c)
        cond = ok if cond is None else cond & ok
    return cond


def require_fields(raw: DataFrame) -> DataFrame:
    """Drop records with a NULL or blank year, first name, last name or title (on the text)."""
    return raw.where(has_required_fields())


def typed_projection(raw: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean and type the 16 fields, keeping ``raw_id`` and the columns named in ``keep``.

    Names, title, status, initial and basis are trimmed with blank as NULL; agency and
    borough are title-cased with blank kept as ``''``.  In strict mode each typed field is
    parsed once into a column and then checked against its text in a second projection, so
    no parse is evaluated twice.
    """
    typed = raw.select(*keep, *typed_columns(strict=False), *[_text(c).alias(f"_text_{c}") for c in TYPED_FIELDS])
    if not strict:
        return typed.drop(*[f"_text_{c}" for c in TYPED_FIELDS])
    checks = {c: C.require_typed(f"_text_{c}", c, _WHAT[c]).alias(c) for c in TYPED_FIELDS}
    return typed.select(*keep, *[checks.get(c, F.col(c)) for c in TYPED_OUTPUT])


def _text(c: str) -> Column:
    return C.money_text(c) if c in MONEY_FIELDS else C.blank_to_null(c)


def year_of_record() -> Column:
    """The fiscal year that a raw record is staged under; NULL if it cannot be typed."""
    return C.parse_year("fiscal_year", strict=False)


_WHAT = {
    "fiscal_year": "fiscal year",
    "agency_start_date": "date",
    "regular_hours": "hours",
    "ot_hours": "hours",
    **{c: "money" for c in MONEY_FIELDS},
}


def typed_columns(strict: bool = True) -> list[Column]:
    """The columns of :func:`typed_projection`, for use in a wider ``select``."""
    return [
        F.col("raw_id"),
        C.parse_year("fiscal_year", strict).alias("fiscal_year"),
        C.title_case("agency_name").alias("agency_name"),
        C.blank_to_null("last_name").alias("last_name"),
        C.blank_to_null("first_name").alias("first_name"),
        C.blank_to_null("mid_init").alias("mid_init"),
        C.parse_date("agency_start_date", strict).alias("agency_start_date"),
        C.title_case("work_location_boro").alias("work_location_boro"),
        C.blank_to_null("title_description").alias("title_description"),
        C.blank_to_null("leave_status").alias("leave_status"),
        C.parse_money("base_salary", strict).alias("base_salary"),
        C.blank_to_null("pay_basis").alias("pay_basis"),
        C.parse_hours("regular_hours", strict).alias("regular_hours"),
        C.parse_money("regular_gross_paid", strict).alias("regular_gross_paid"),
        C.parse_hours("ot_hours", strict).alias("ot_hours"),
        C.parse_money("total_ot_paid", strict).alias("total_ot_paid"),
        C.parse_money("total_other_pay", strict).alias("total_other_pay"),
    ]


TYPED_OUTPUT = [
    "raw_id",
    "fiscal_year",
    "agency_name",
    "last_name",
    "first_name",
    "mid_init",
    "agency_start_date",
    "work_location_boro",
    "title_description",
    "leave_status",
    "base_salary",
    "pay_basis",
    "regular_hours",
    "regular_gross_paid",
    "ot_hours",
    "total_ot_paid",
    "total_other_pay",
]


def field_failures() -> Column:
    """The fields of a raw record that staging cannot take: an array of (``column_name``, ``value``, ``reason``).

    The reason is ``type`` if the cleaned text has no value of the column's type, or ``length`` if it is too long.  Missing
    and blank values never fail; ``value`` is the text as landed.
    """
    cleaned = {name: column for name, column in zip(TYPED_OUTPUT, typed_columns(strict=False), strict=True)}
    wrong = {c: _text(c).isNotNull() & cleaned[c].isNull() for c in TYPED_FIELDS}
    long = {c: F.char_length(cleaned[c]) > limit for c, limit in LENGTH_LIMITS.items()}
    failures = [
        F.when(fails, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(reason).alias("reason")))
        for reason, checks in (("type", wrong), ("length", long))
        for c, fails in checks.items()
    ]
    return F.filter(F.array(*failures), lambda failure: failure.isNotNull())


def staging_changes(delta: DataFrame, existing: DataFrame) -> DataFrame:
    """What a staged delta does to the existing staging rows, one row for each of its rows.

    ``change`` is ``insert`` for a key that staging lacks or that has a NULL, ``unchanged`` if leave status and measures
    stay as they are, else ``update``, with the ``changed_columns`` in order of their names.  Compensation is given before
    (NULL for an insert) and after.
    """
    compared = sorted(c for c in UPDATED_COLUMNS if c != "raw_id")
    before = existing.select(*BUSINESS_KEY, F.struct(*compared).alias("before"), total_compensation().alias("old_compensation"))
    joined = delta.join(before, BUSINESS_KEY, "left")
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]), lambda name: name.isNotNull()
    )
    none = F.array().cast("array<string>")
    joined = joined.withColumn("changed_columns", F.when(F.col("before").isNotNull(), differing).otherwise(none))
    change = F.when(F.col("before").isNull(), "insert").when(F.size("changed_columns") == 0, "unchanged").otherwise("update")
    return joined.select(
        "raw_id", *BUSINESS_KEY, change.alias("change"), "changed_columns", "old_compensation", total_compensation().alias("new_compensation")
    )


def clean_records(raw: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Required-field filter on the raw text, then the typed projection."""
    return typed_projection(require_fields(raw), strict, keep)


def batch_number(mark: int | Column, batch_size: int) -> Column:
    """Zero-based staging batch of a raw id: ``(raw_id - mark - 1) div batch_size``."""
    return F.floor((F.col("raw_id") - F.lit(mark) - F.lit(1)) / F.lit(batch_size)).cast("bigint")


def _latest_rows(records: DataFrame, loaded_at: dt.datetime, check_lengths: bool, apart: tuple[str, ...] = ()) -> DataFrame:
    """Of cleaned records with their ``load_run`` and ``_batch``, the staging row that each run leaves of a business key.

    Runs and batches follow the raw ids, so a single sort by raw id tells where each of them ends: a batch keeps the last
    record of a key, a complete key the last record of the run with the frozen columns of its first batch, and a key with
    a NULL one row per batch.  ``next_run`` is the run that replaces the row, if any does.  Length limits concern the rows
    that win their batch.
    """
    keys = Window.partitionBy(*BUSINESS_KEY, *apart).orderBy("raw_id")
    step = F.struct("load_run", "_batch")
    rows = records.select("*", F.lead(step).over(keys).alias("_next")).withColumn("_wins", ~step.eqNullSafe(F.col("_next")))
    if check_lengths:
        limits = {c: n for c, n in LENGTH_LIMITS.items() if c not in BUSINESS_KEY}
        checked = {c: F.when(F.col("_wins"), C.limit_length(c, n, c)).otherwise(F.col(c)).alias(c) for c, n in limits.items()}
        rows = rows.select(*[checked.get(c, F.col(c)) for c in rows.columns])
    whole = F.col("agency_name").isNotNull() & F.col("agency_start_date").isNotNull()
    first = F.first(F.when(F.col("_wins"), F.struct(*FROZEN_COLUMNS)), ignorenulls=True)
    rows = rows.select("*", first.over(keys.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_f"))
    next_run = F.col("_next.load_run")
    rows = rows.where(F.when(whole, ~F.col("load_run").eqNullSafe(next_run)).otherwise(F.col("_wins")))
    kept = {c: F.when(whole, F.col(f"_f.{c}")).otherwise(F.col(c)).alias(c) for c in FROZEN_COLUMNS}
    kept["stg_loaded_at"] = F.lit(loaded_at).cast("timestamp_ntz").alias("stg_loaded_at")
    return rows.select("load_run", F.when(whole, next_run).alias("next_run"), *apart, *[kept.get(c, F.col(c)) for c in STAGING_COLUMNS])


def _by_person(raw_delta: DataFrame, strict: bool, apart: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned records, with those of a person, and so of a business key, in one task.

    This is the only shuffle of staging.  The lengths of key columns are checked before it, which keeps the partitioning known.
    """
    cleaned = clean_records(raw_delta, strict, apart)
    if strict:
        limits = {c: n for c, n in LENGTH_LIMITS.items() if c in BUSINESS_KEY}
        cleaned = cleaned.select(*[C.limit_length(c, limits[c], c).alias(c) if c in limits else F.col(c) for c in cleaned.columns])
    return cleaned.repartition(*PERSON)


def stage_records(
    raw_delta: DataFrame,
    loaded_at: dt.datetime,
    mark: int = 0,
    batch_size: int = DEFAULT_BATCH_SIZE,
    strict: bool = True,
    apart: tuple[str, ...] = (),
) -> DataFrame:
    """Staging rows for a delta of raw records (all above ``mark``), before any merge.

    A value that cannot be typed, or a winning text over its length limit, fails the job.
    Records that differ in the columns ``apart`` are staged as if each group came alone, in
    one pass over all of them; the rows keep these columns.
    """
    records = _by_person(raw_delta, strict, apart).withColumn("load_run", F.lit(0)).withColumn("_batch", batch_number(mark, batch_size))
    return _latest_rows(records, loaded_at, strict, apart).select(*apart, *STAGING_COLUMNS)


def in_runs(rows: DataFrame, limits: list[int]) -> DataFrame:
    """Add ``load_run``: the place in ``limits`` (ascending, the highest raw id of each run) of the run that ``raw_id`` is in."""
    if not limits:
        return rows.withColumn("load_run", F.lit(0))
    splits = [float("-inf"), *[limit + 0.5 for limit in limits], float("inf")]
    found = Bucketizer(splits=splits, inputCol="raw_id", outputCol="load_run", handleInvalid="keep").transform(rows)
    return found.withColumn("load_run", F.col("load_run").cast("int"))


def stage_runs(
    raw_delta: DataFrame, carried: DataFrame | None, limits: list[int], marks: list[int], loaded_at: dt.datetime, batch_size: int
) -> DataFrame:
    """Staging rows as each of several load runs in a row leaves them, before any merge.

    Run ``i`` takes the records up to ``limits[i]`` and starts from the staging mark ``marks[i]``.  A complete key has a row for
    every ``load_run`` that holds it, always with the frozen columns of the first; ``next_run`` is the run that replaces
    the row, if any does.  ``carried`` are staged rows from before the first run, which get run -1.
    """
    records = in_runs(_by_person(raw_delta, strict=True), limits)
    mark = F.element_at(F.array(*[F.lit(m).cast("bigint") for m in marks]), F.col("load_run") + 1)
    records = records.withColumn("_batch", batch_number(mark, batch_size))
    if carried is not None:
        # Staged rows are final, so each has a batch of its own.
        earlier = carried.withColumn("load_run", F.lit(-1)).withColumn("_batch", F.col("raw_id"))
        records = records.unionByName(earlier.select(*records.columns))
    return _latest_rows(records, loaded_at, check_lengths=True)


def keep_frozen(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """The rows with the frozen columns of the existing staging rows of the same keys, where there are such."""
    known = existing.join(rows.select(*BUSINESS_KEY), BUSINESS_KEY, "left_semi").select(*BUSINESS_KEY, F.struct(*FROZEN_COLUMNS).alias("_f"))
    joined = rows.join(known, BUSINESS_KEY, "left")
    kept = {c: F.when(F.col("_f").isNotNull(), F.col(f"_f.{c}")).otherwise(F.col(c)).alias(c) for c in FROZEN_COLUMNS}
    return joined.select(*[kept.get(c, F.col(c)) for c in rows.columns])


def merge_staging(existing: DataFrame, delta: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Type 1 upsert of staged delta rows onto existing staging rows.

    A delta row whose six key columns are all non-NULL and equal to an existing row's
    replaces that row's raw id, leave status and measures (even with NULLs) and keeps its
    frozen columns.  Every other delta row is inserted; existing rows without a match pass
    unchanged.  NULL keys never match because the join uses plain equality.
    """
    s, d = existing.alias("s"), delta.alias("d")
    # The delta is small next to the years it touches, so neither join has to shuffle those.
    joined = s.join(d, on=[F.col(f"s.{k}") == F.col(f"d.{k}") for k in BUSINESS_KEY], how="left")
    in_delta = F.col("d.raw_id").isNotNull()
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    kept = []
    for c in STAGING_COLUMNS:
        new = stamp if c == "stg_loaded_at" else F.col(f"d.{c}")
        kept.append((F.col(f"s.{c}") if c in FROZEN_COLUMNS else F.when(in_delta, new).otherwise(F.col(f"s.{c}"))).alias(c))
    known = existing.select(*BUSINESS_KEY).join(delta.select(*BUSINESS_KEY), BUSINESS_KEY, "left_semi")
    fresh = delta.join(known, BUSINESS_KEY, "left_anti").withColumn("stg_loaded_at", stamp)
    return joined.select(*kept).unionByName(fresh.select(*STAGING_COLUMNS))


def audit_candidates(raw: DataFrame, mark: int = 0, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """Cleaned, filtered records that win their key within their batch, typed leniently.

    Each typed column comes with its text (``_text_<col>``) so cast failures can be counted.
    """
    req = require_fields(raw)
    lenient = req.select(
        *typed_columns(strict=False), *[F.col(c).alias(f"_text_{c}") for c in TYPED_FIELDS]
    )
    keyed = lenient.withColumn("_batch", batch_number(mark, batch_size))
    non_key = [c for c in keyed.columns if c not in BUSINESS_KEY and c != "_batch"]
    # A key value that cannot be typed is NULL by now; its text still tells different keys apart.
    untyped = [
        F.when(F.col(k).isNull(), F.nullif(F.trim(f"_text_{k}"), F.lit(""))).alias(f"_untyped_{k}")
        for k in BUSINESS_KEY
        if k in TYPED_FIELDS
    ]
    winners = keyed.groupBy(*BUSINESS_KEY, "_batch", *untyped).agg(F.max_by(F.struct(*non_key), "raw_id").alias("_w"))
    return winners.select(*BUSINESS_KEY, "_batch", *[F.col(f"_w.{c}").alias(c) for c in non_key])
