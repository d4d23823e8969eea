"""Values that cannot be staged, changes that deliveries make, restated facts, and people over time, on made-up records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from golden import FILE_A, FILE_A_LINES, FILE_B, body, drops
from paystar.plans.audits import repeated_staging_keys
from paystar.plans.people import misspelled_employees, status_versions
from paystar.plans.warehouse import Warehouse, new_warehouse_root
from paystar.schemas import BUSINESS_KEY


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse after both files, with the changes that the second one made to staging."""
    wh = Warehouse(spark, new_warehouse_root(spark))
    wh.run_file(drops(spark, FILE_A))
    wh.land(drops(spark, FILE_B))
    wh.stage(track_changes=True)
    wh.load_star()
    return wh


def test_changes_of_a_delivery(loaded):
    found = {r["last_name"]: r for r in loaded.changes().collect()}
    assert {name: r["change"] for name, r in found.items()} == {
        "DOE": "update", "POE": "insert", "MOE": "unchanged", "ZOE": "update", "BOE": "insert",
    }
    every = ["base_salary", "leave_status", "ot_hours", "regular_gross_paid", "total_ot_paid", "total_other_pay"]
    assert found["DOE"]["changed_columns"] == every
    assert found["ZOE"]["changed_columns"] == ["base_salary", "regular_gross_paid", "regular_hours"]
    pay = {name: (r["old_compensation"], r["new_compensation"]) for name, r in found.items()}
    assert pay["DOE"] == (88_000, 89_000)
    assert pay["ZOE"] == (0, 30_000)
    assert pay["MOE"] == (43_000, 43_000)
    assert pay["POE"] == (None, 42_000)
    assert all(r["changed_columns"] == [] for r in found.values() if r["change"] != "update")


def test_facts_are_restated_once(loaded):
    before = {r["payroll_id"]: r for r in loaded.fact().collect()}
    assert loaded.restate_facts() == 1
    after = {r["payroll_id"]: r for r in loaded.fact().collect()}
    replaced = loaded.replaced_facts().collect()
    assert [r["total_compensation"] for r in replaced] == [Decimal("88000.00")]
    changed = replaced[0]["payroll_id"]
    assert {k: r for k, r in after.items() if k != changed} == {k: r for k, r in before.items() if k != changed}
    old, new = before[changed], after[changed]
    assert (new["base_salary"], new["ot_hours"], new["total_compensation"]) == (90_000, 0, 89_000)
    assert all(old[c] == new[c] for c in old.asDict() if c.endswith("_id") or c == "fact_loaded_at")
    state = dict(loaded.state)
    assert loaded.restate_facts() == 0
    assert loaded.state == state
    assert repeated_staging_keys(loaded.staging()).count() == 0


def test_bad_values_are_set_aside_and_the_rest_is_staged(spark):
    good = FILE_A_LINES[0]
    bad = [
        good.replace('"$80,000.00"', "N/A").replace("01/15/2010", "02/30/2010"),
        good.replace(",A,", ",JR,"),
        good.replace(",DOE,", ", ,").replace("2080", "many"),  # no last name, so it is never checked
    ]
    other = good.replace("ALEX", "KIM")
    wh = Warehouse(spark, new_warehouse_root(spark))
    wh.land(drops(spark, ("a.csv", dt.datetime(2025, 1, 1), body([good, *bad]))))
    wh.stage(quarantine=True)
    expected = {
        (2, "base_salary", "N/A", "type"),
        (2, "agency_start_date", "02/30/2010", "type"),
        (3, "mid_init", "JR", "length"),
    }
    assert {tuple(r) for r in wh.quarantined_fields().collect()} == expected
    assert [r["raw_id"] for r in wh.staging().collect()] == [1]
    wh.land(drops(spark, ("b.csv", dt.datetime(2025, 1, 2), body([other, other.replace("2080", "x")]))))
    wh.stage(quarantine=True)
    found = [tuple(r) for r in wh.quarantined_fields().collect()]
    assert len(found) == 4 and set(found) == expected | {(6, "regular_hours", "x", "type")}
    assert sorted(r["raw_id"] for r in wh.staging().collect()) == [1, 5]
    assert wh.state["stg_mark"] == 5


def test_repeated_keys_in_stored_staging(spark):
    day = dt.date(2010, 1, 15)
    rows = [
        (2020, "Parks", "DOE", "ANN", day, "AIDE", 1),
        (2020, "Parks", "DOE", "ANN", day, "AIDE", 7),
        (2020, "PARKS", "DOE", "ANN", day, "AIDE", 8),
        (2020, "Parks", "DOE", "ANN", None, "AIDE", 2),
        (2020, "Parks", "DOE", "ANN", None, "AIDE", 3),
    ]
    staging = spark.createDataFrame(rows, [*BUSINESS_KEY, "raw_id"])
    assert [tuple(r) for r in repeated_staging_keys(staging).collect()] == [(2020, "Parks", "DOE", "ANN", day, "AIDE", 2, 7)]


def test_status_versions(spark):
    day = dt.date(2010, 1, 15)
    statuses = [(2015, 1, "ACTIVE"), (2016, 2, "CEASED"), (2016, 3, "ACTIVE"), (2019, 4, None), (2020, 5, None), (2021, 6, "ACTIVE")]
    rows = [("ANN", "DOE", day, *x) for x in statuses] + [("ANN", "DOE", None, 2015, 9, "ACTIVE")]
    staging = spark.createDataFrame(
        rows, "first_name string, last_name string, agency_start_date date, fiscal_year smallint, raw_id long, leave_status string"
    )
    found = [tuple(r)[3:] for r in status_versions(staging).orderBy("valid_from").collect()]
    assert found == [("ACTIVE", 2015, 2018, False), (None, 2019, 2020, False), ("ACTIVE", 2021, None, True)]


def test_misspelled_employees(spark):
    day, other = dt.date(2010, 1, 15), dt.date(2011, 1, 1)
    people = [
        (1, "Ann", "Doe", day),
        (2, " ANN ", "DOEE", day),
        (3, "anna", "doe", day),
        (4, "anna", "doee", day),
        (5, "ann", "doe", day),
        (6, "Ann", "Dae", other),
        (7, "", "Doe", day),
        (8, "A", "doe", day),
        (9, None, "Doe", day),
        (10, "ann", "ode", day),
    ]
    employees = spark.createDataFrame(people, "employee_id long, first_name string, last_name string, agency_start_date date")
    assert sorted(tuple(r) for r in misspelled_employees(employees).collect()) == [
        (1, 2, "last_name"),
        (1, 3, "first_name"),
        (2, 4, "first_name"),
        (2, 5, "last_name"),
        (3, 4, "last_name"),
        (3, 5, "first_name"),
        (7, 8, "first_name"),
    ]
