"""Star schema loads: the five dimensions and the insert-only fact.

Each function takes a staging delta (staged rows above the final mark) and the current
table, and returns the whole new table; ids of existing rows never change.  A delta may hold
the rows of several load runs, with ``load_run`` and ``last_run``; the result is that of
loading the runs one after the other.  Surrogate ids
are assigned by :func:`paystar.operators.keys.assign_ids`, which numbers rows in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystar.functions.numeric import total_compensation
from paystar.operators.keys import assign_ids, insert_if_absent, keep, max_id
from paystar.schemas import (
    BUSINESS_KEY,
    DIMENSIONS,
    DIM_AGENCY_SCHEMA,
    DIM_DATE_SCHEMA,
    DIM_EMPLOYEE_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_TITLE_SCHEMA,
    FACT_GRAIN,
    FACT_SCHEMA,
    MEASURES,
    NATURAL_FACT_COLUMNS,
    PERSON,
)

# All but the employees: a few thousand rows at most, so their ids are looked up without a shuffle.
SMALL_DIMENSIONS = ["dim_agency", "dim_title", "dim_location", "dim_date"]


def _extend(
    dim: DataFrame, new_rows: DataFrame, id_col: str, key: list[str], columns: list[str], after: int | None
) -> tuple[DataFrame, int]:
    """Existing rows unchanged plus new-key rows with fresh ids above ``after`` (the current
    maximum id, looked up when not given); also returns how many rows were added."""
    fresh = insert_if_absent(dim, new_rows, key)
    numbered, added = assign_ids(fresh, id_col, max_id(dim, id_col) if after is None else after)
    return dim.select(*columns).unionByName(numbered.select(*columns)), added


def load_dim_agency(delta: DataFrame, dim: DataFrame, after: int | None = None) -> tuple[DataFrame, int]:
    """Add every distinct non-NULL staged agency the dimension lacks (``''`` is a member)."""
    new = delta.where(F.col("agency_name").isNotNull()).select("agency_name").distinct()
    return _extend(dim, new, "agency_id", ["agency_name"], DIM_AGENCY_SCHEMA.fieldNames(), after)


def load_dim_location(delta: DataFrame, dim: DataFrame, after: int | None = None) -> tuple[DataFrame, int]:
    """Add every distinct non-NULL staged borough the dimension lacks."""
    new = delta.where(F.col("work_location_boro").isNotNull()).select("work_location_boro").distinct()
    return _extend(dim, new, "location_id", ["work_location_boro"], DIM_LOCATION_SCHEMA.fieldNames(), after)


def load_dim_date(delta: DataFrame, dim: DataFrame, after: int | None = None) -> tuple[DataFrame, int]:
    """Add every distinct staged fiscal year the dimension lacks; no calendar attributes."""
    new = delta.where(F.col("fiscal_year").isNotNull()).select("fiscal_year").distinct()
    return _extend(dim, new, "date_id", ["fiscal_year"], DIM_DATE_SCHEMA.fieldNames(), after)


def load_dim_title(delta: DataFrame, dim: DataFrame, after: int | None = None) -> tuple[DataFrame, int]:
    """Add unseen titles, each with the pay basis of its lowest staged raw id (maybe NULL).

    A title's basis is chosen once and never updated.
    """
    new = (
        delta.where(F.col("title_description").isNotNull())
        .groupBy("title_description")
        .agg(F.min_by("pay_basis", "raw_id").alias("pay_basis"))
    )
    return _extend(dim, new, "title_id", ["title_description"], DIM_TITLE_SCHEMA.fieldNames(), after)


def latest_person_rows(delta: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Per person (names and start date, NULLs together), the staged row of the latest
    fiscal year, ties to the highest raw id."""
    return (
        delta.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
        .groupBy(*PERSON, *apart)
        .agg(
            F.max_by(
                F.struct("mid_init", "leave_status"), F.struct("fiscal_year", "raw_id")
            ).alias("_t")
        )
        .select(*PERSON, *apart, "_t.mid_init", "_t.leave_status")
    )


def dated_people(delta: DataFrame) -> DataFrame:
    """The people with a start date that star loads for several runs in a row would take, as one load may take them.

    Each run sees the rows whose ``load_run`` to ``last_run`` include it.  A person's middle initial comes from the first
    run that has them, and the leave status from the last.
    """
    named = delta.where("first_name IS NOT NULL AND last_name IS NOT NULL AND agency_start_date IS NOT NULL")
    return named.groupBy(*PERSON).agg(
        F.max_by("mid_init", F.struct(-F.col("load_run"), "fiscal_year", "raw_id")).alias("mid_init"),
        F.max_by("leave_status", F.struct("last_run", "fiscal_year", "raw_id")).alias("leave_status"),
    )


def undated_people(delta: DataFrame) -> DataFrame:
    """The people without a start date that these star loads would take: every run adds them anew."""
    seen = delta.where("agency_start_date IS NULL").withColumn("load_run", F.explode(F.sequence("load_run", "last_run")))
    return latest_person_rows(seen, ("load_run",)).drop("load_run")


def load_dim_employee(delta: DataFrame, dim: DataFrame, after: int | None = None) -> tuple[DataFrame, int]:
    """Insert new people and overwrite the leave status of known ones (even with NULL).

    A known person has equal names and an equal non-NULL start date; the middle initial is
    never changed.  A NULL start date never matches, so such a person is added each time.
    The people of a delta are few next to the dimension, so the joins need not shuffle it.
    """
    in_runs = "load_run" in delta.columns
    taken = keep(dated_people(delta)) if in_runs else latest_person_rows(delta)
    e, t = dim.alias("e"), taken.alias("t")
    joined = e.join(t, on=[F.col(f"e.{k}") == F.col(f"t.{k}") for k in PERSON], how="left")
    known = joined.select(
        "e.employee_id",
        "e.first_name",
        "e.mid_init",
        "e.last_name",
        "e.agency_start_date",
        F.when(F.col("t.first_name").isNotNull(), F.col("t.leave_status"))
        .otherwise(F.col("e.leave_status"))
        .alias("leave_status"),
    )
    matched = dim.select(*PERSON).join(taken.select(*PERSON), PERSON, "left_semi")
    fresh = taken.join(matched, PERSON, "left_anti")
    if in_runs:
        fresh = fresh.unionByName(undated_people(delta))
    numbered, added = assign_ids(fresh, "employee_id", max_id(dim, "employee_id") if after is None else after)
    cols = DIM_EMPLOYEE_SCHEMA.fieldNames()
    return known.select(*cols).unionByName(numbered.select(*cols)), added


def is_complete() -> Column:
    """True for staged rows that may become facts: year, base salary and gross pay present."""
    return F.col("fiscal_year").isNotNull() & F.col("base_salary").isNotNull() & F.col("regular_gross_paid").isNotNull()


def complete_rows(delta: DataFrame) -> DataFrame:
    """Staged rows that may become facts, see :func:`is_complete`."""
    return delta.where(is_complete())


def with_last_run(rows: DataFrame, marks: dict[int, int], runs: int) -> DataFrame:
    """Rows of :func:`paystar.operators.staging.stage_runs` with ``last_run``, the last star load that sees them.

    ``marks`` has the highest raw id of each run's complete rows.  A star load sees what is above the final mark before it,
    so an incomplete row is seen again until a run with a later complete row is loaded or the row is replaced.
    """
    following, until = runs - 1, []
    for run in reversed(range(-1, runs)):
        until.append(following)
        following = run if run in marks else following
    until = F.element_at(F.array(*map(F.lit, reversed(until))), F.col("load_run") + 2)
    mark = F.element_at(F.array(*[F.lit(marks.get(run)).cast("bigint") for run in range(-1, runs)]), F.col("load_run") + 2)
    last = F.when(mark >= F.col("raw_id"), F.col("load_run")).otherwise(F.least(until, F.col("next_run") - 1))
    rows = rows.withColumn("last_run", last).withColumn("load_run", F.greatest("load_run", F.lit(0)))
    return rows.where("load_run <= last_run").drop("next_run")


def with_dimension_ids(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Staged rows with the ids of the four small dimensions in place of their names, NULL where there is none.

    Titles and agencies have long names, so this comes before the rows are shuffled.  The dimensions are broadcast by
    their size.
    """
    for name in SMALL_DIMENSIONS:
        _, id_col, (key, *_) = DIMENSIONS[name]
        rows = rows.join(dims[name].select(id_col, key), key, "left")
    return rows.drop("agency_name", "title_description", "work_location_boro", "pay_basis", "stg_loaded_at")


def by_person(rows: DataFrame) -> DataFrame:
    """Rows of :func:`with_dimension_ids` with those of a person in one task, sorted as the employees and the fact group them."""
    return rows.repartition(*PERSON).sortWithinPartitions(*PERSON, *[c for c in FACT_GRAIN if c != "employee_id"])


def new_fact_rows(
    delta: DataFrame,
    employees: DataFrame,
    fact: DataFrame,
    loaded_at: dt.datetime,
    after: int | None = None,
    years: list[int] | None = None,
) -> tuple[DataFrame, int]:
    """Fact rows to append for staged rows of :func:`with_dimension_ids`: complete, resolved, and of an unseen grain.

    A NULL or unknown value of any dimension drops the row.  A grain already in the
    fact keeps its existing row (facts are insert-only); within the delta the lowest raw id takes a grain.  People take the
    place of employee ids in the grain until the employees are joined, so a delta that is partitioned by person is not
    shuffled up to there.  Only the fact years the delta touches
    are read, which prunes the fact's year partitions.  Returns the rows (with the staged ``raw_id``) and their number.
    """
    rows = complete_rows(delta).dropna(subset=[DIMENSIONS[name][1] for name in SMALL_DIMENSIONS])
    rows = rows.withColumn("total_compensation", total_compensation())
    measures = ["raw_id", "location_id", "date_id", *MEASURES, "total_compensation"]
    grain = [*PERSON, *[c for c in FACT_GRAIN if c != "employee_id"]]
    first = rows.groupBy(*grain).agg(F.min_by(F.struct(*measures), "raw_id").alias("_m"))
    resolved = first.join(employees.select("employee_id", *PERSON), PERSON).select(*FACT_GRAIN, "_m.*")
    if years is None:
        years = [r[0] for r in delta.select("fiscal_year").where("fiscal_year is not null").distinct().collect()]
    existing = fact.where(F.col("fiscal_year").isin(years)).select(*FACT_GRAIN)
    fresh = resolved.join(existing, on=FACT_GRAIN, how="left_anti")
    numbered, added = assign_ids(fresh, "payroll_id", max_id(fact, "payroll_id") if after is None else after)
    numbered = numbered.withColumn("fact_loaded_at", F.lit(loaded_at).cast("timestamp_ntz"))
    return numbered.select("raw_id", *FACT_SCHEMA.fieldNames()), added


def final_mark(delta: DataFrame, previous: int) -> int:
    """Highest raw id passing the fact's NULL guard, even if a join dropped it; never lower."""
    value = complete_rows(delta).agg(F.max("raw_id")).first()[0]
    return max(previous, int(value)) if value is not None else previous


def natural_fact(fact: DataFrame, dims: dict[str, DataFrame], keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact with natural attributes in place of ids (inner joins; unmatched ids drop), and its ``keep`` columns."""
    emp = dims["dim_employee"].select("employee_id", *PERSON)
    # Employees are joined by shuffle, so they come first, before ids are replaced by long names.
    out = fact.drop("fiscal_year").join(emp, "employee_id").join(
        dims["dim_date"].select("date_id", "fiscal_year"), "date_id"
    )
    out = out.join(dims["dim_agency"].select("agency_id", "agency_name"), "agency_id")
    out = out.join(dims["dim_title"].select("title_id", "title_description"), "title_id")
    out = out.join(
        dims["dim_location"].select("location_id", "work_location_boro"),
        "location_id",
    )
    return out.select(*NATURAL_FACT_COLUMNS, *keep)


def fact_corrections(fact: DataFrame, dims: dict[str, DataFrame], staging: DataFrame) -> DataFrame:
    """Fact rows whose measures staging has corrected: ``payroll_id``, the fact's ``year`` and the new ``measures``.

    A staging row corrects the facts of the same year, agency, person and title if any measure differs and its own base
    salary and gross pay are present.  Unknown ids and NULL attributes match nothing.
    """
    keys = natural_fact(fact.withColumn("year", F.col("fiscal_year")), dims, ("payroll_id", "year"))
    staged = complete_rows(staging).select(*BUSINESS_KEY, F.struct(*MEASURES).alias("measures"))
    joined = keys.join(staged, BUSINESS_KEY)
    return joined.where(~F.col("measures").eqNullSafe(F.struct(*MEASURES))).select("payroll_id", "year", "measures")


def restated(fact: DataFrame, corrections: DataFrame) -> DataFrame:
    """The fact rows with corrected measures and compensation; ids, places and load times stay."""
    joined = fact.join(corrections.select("payroll_id", "measures"), "payroll_id", "left")
    new = [F.when(F.col("measures").isNotNull(), F.col(f"measures.{c}")).otherwise(F.col(c)).alias(c) for c in MEASURES]
    joined = joined.select(*[c for c in fact.columns if c not in MEASURES], *new, F.col("measures").isNotNull().alias("_corrected"))
    total = F.when(F.col("_corrected"), total_compensation()).otherwise(F.col("total_compensation"))
    return joined.withColumn("total_compensation", total).select(*fact.columns)


DIMENSION_LOADS = {
    "dim_agency": load_dim_agency,
    "dim_title": load_dim_title,
    "dim_location": load_dim_location,
    "dim_date": load_dim_date,
    "dim_employee": load_dim_employee,
}


def load_dimensions(
    delta: DataFrame, dims: dict[str, DataFrame], max_ids: dict[str, int] | None = None
) -> dict[str, tuple[DataFrame, int]]:
    """The five extended dimensions for one staging delta, each with its number of new rows."""
    max_ids = max_ids or {}
    return {name: load(delta, dims[name], max_ids.get(name)) for name, load in DIMENSION_LOADS.items()}
