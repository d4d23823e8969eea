"""The two-file golden sequence: a first load, a replay, and a second file."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from golden import FILE_A, FILE_B, drops
from paystar.plans import profiles, reports
from paystar.plans.warehouse import Warehouse
from paystar.session import fresh_dir


def _load(spark, *files, batch_size=100_000):
    wh = Warehouse(spark, fresh_dir(spark, "golden"), batch_size=batch_size)
    wh.seed(None, None, None)
    for f in files:
        wh.run_file(drops(spark, f))
    return wh


def _ids(df, col="raw_id"):
    return sorted(r[0] for r in df.select(col).collect())


def _fact_raw_ids(wh):
    return sorted(r[0] for r in wh.fact_sources().select("raw_id").collect())


@pytest.fixture(scope="module")
def after_a(spark):
    return _load(spark, FILE_A)


@pytest.fixture(scope="module")
def after_ab(spark):
    return _load(spark, FILE_A, FILE_B)


def test_first_file_layers(after_a):
    wh = after_a
    assert wh.raw().count() == 14
    assert _ids(wh.staging()) == [2, 3, 4, 7, 8, 9, 10, 11, 12, 13]
    assert _fact_raw_ids(wh) == [2, 3, 4, 9, 11, 12]
    counts = [wh.dim(n).count() for n in ["dim_employee", "dim_agency", "dim_title", "dim_location", "dim_date"]]
    assert counts == [9, 3, 4, 3, 2]
    st = wh.state
    assert (st["raw_mark"], st["stg_mark"], st["final_mark"]) == (14, 13, 12)
    total = wh.fact().agg(F.sum("total_compensation")).first()[0]
    assert total == Decimal("826150.00")


def test_status_follows_latest_year(after_a, after_ab):
    def status(wh):
        row = wh.dim("dim_employee").where("first_name = 'ALEX' AND last_name = 'DOE'").collect()
        assert len(row) == 1
        return row[0]["leave_status"]

    assert status(after_a) == "ON LEAVE"
    assert status(after_ab) == "CEASED"


def test_replaying_a_file_changes_nothing(spark, after_a):
    wh = Warehouse(spark, after_a.root)
    before = dict(wh.state)
    outcomes = wh.run_file(drops(spark, FILE_A))
    assert [r["outcome"] for r in outcomes.collect()] == ["skipped"]
    after = wh.state
    for key in ["raw_mark", "stg_mark", "final_mark", "raw_parts", "staging_parts", "fact_parts", "dims"]:
        assert after[key] == before[key]


def test_second_file_layers(after_ab):
    wh = after_ab
    assert wh.raw().count() == 19
    assert _ids(wh.staging()) == [3, 4, 7, 9, 10, 11, 12, 15, 16, 17, 18, 19]
    assert _fact_raw_ids(wh) == [2, 3, 4, 9, 11, 12, 18, 19]
    counts = [wh.dim(n).count() for n in ["dim_employee", "dim_agency", "dim_title", "dim_location", "dim_date"]]
    assert counts == [11, 4, 4, 3, 3]
    st = wh.state
    assert (st["raw_mark"], st["stg_mark"], st["final_mark"]) == (19, 19, 19)
    assert wh.fact().agg(F.sum("total_compensation")).first()[0] == Decimal("891300.00")
    # a title's pay basis is chosen once
    aide = wh.dim("dim_title").where("title_description = 'AIDE'").first()
    assert aide["pay_basis"] == "per Hour"


def test_attrition(after_a, after_ab):
    for wh, pct in [(after_a, Decimal("28.57")), (after_ab, Decimal("36.84"))]:
        row = profiles.staging_attrition(wh.raw(), wh.staging()).first()
        assert row["pct_dropped"] == pct


def test_agency_report_after_first_file(after_a):
    wh = after_a
    rows = reports.agency_compensation(wh.fact(), wh.dim("dim_agency"), wh.dim("dim_date")).collect()
    got = [tuple(r) for r in rows]
    assert got == [
        (2020, "Fire Dept", 3, Decimal("643900.00"), Decimal("0.00"), Decimal("633900.00")),
        (2020, "Police Dept", 1, Decimal("82000.00"), Decimal("6000.00"), Decimal("88000.00")),
        (2020, "Children'S Svcs/Hq", 1, Decimal("20.01"), Decimal("300.00"), Decimal("20250.00")),
        (2021, "Police Dept", 1, Decimal("85000.00"), None, Decimal("84000.00")),
    ]


def test_profiles_after_first_file(after_a):
    raw, stg = after_a.raw(), after_a.staging()
    assert tuple(profiles.duplicate_totals(raw).first()) == (1, 1)
    assert tuple(profiles.invalid_money(raw).first()) == (1, 0, 0)
    assert tuple(profiles.invalid_dates(raw).first()) == (1,)
    got = tuple(profiles.salary_distribution(stg).first())
    assert got[:3] == (Decimal("-100.00"), Decimal("600000.00"), Decimal("94092.00"))
    assert got[3:6] == pytest.approx((10515.0075, 43500.0, 72750.0))
    assert got[6:] == (1, 1, 1)


def test_batch_width_is_visible(spark):
    wh = _load(spark, FILE_A, batch_size=1)
    stg = wh.staging()
    assert stg.count() == 11
    row = stg.where("raw_id = 2").first()
    assert (row["mid_init"], row["work_location_boro"]) == ("A", "Manhattan")


def test_load_run_reconciliation(after_ab):
    from paystar.plans.loads import load_run_reconciliation

    rows = [r.asDict() for r in load_run_reconciliation(after_ab).collect()]
    keep = ["run_no", "source", "first_raw_id", "last_raw_id", "landed_records", "fact_rows", "missing_required",
            "superseded", "incomplete", "unresolved", "existing_key"]
    got = [tuple(r[k] for k in keep) for r in rows]
    assert got == [
        # blank last name or title; replaced within the file or by the second file; no start date or agency
        (1, "file_a.csv", 1, 14, 14, 6, 2, 4, 0, 2, 0),
        # a correction of a loaded key; no start date; a borough staging keeps from the first file
        (2, "file_b.csv", 15, 19, 5, 2, 0, 0, 0, 2, 1),
    ]


def test_load_run_reconciliation_balances(spark, sf0001):
    from collections import Counter

    from paystar.plans.loads import load_run_reconciliation, record_outcomes, warehouse_load

    wh = warehouse_load(spark, sf0001)
    rows = load_run_reconciliation(wh).collect()
    reasons = ["missing_required", "superseded", "incomplete", "unresolved", "existing_key"]
    for r in rows:
        assert r.landed_records == r.fact_rows + sum(r[x] for x in reasons)
    # brute force: each record's run from the ledger ranges, by file name
    ledger = sorted(wh.landed_files().collect(), key=lambda e: e.raw_mark)
    def run_of(raw_id, source):
        for i, e in enumerate(ledger, start=1):
            if e.file_name == source and e.raw_mark - e.row_count < raw_id <= e.raw_mark:
                return i
        return 0
    expected = Counter()
    for o in record_outcomes(wh).collect():
        expected[(run_of(o.raw_id, o.source_file), o.outcome)] += 1
    got = Counter()
    for r in rows:
        got[(r.run_no, "fact")] += r.fact_rows
        for x in reasons:
            got[(r.run_no, x)] += r[x]
    assert +got == +expected
    by_run = {r.run_no: r for r in rows}
    for i, e in enumerate(ledger, start=1):
        assert by_run[i].landed_records == e.row_count and by_run[i].source == e.file_name
    assert sum(r.fact_rows for r in rows) == wh.fact_sources().count()
