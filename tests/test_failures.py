"""Inputs that must fail a load, and what a failed load leaves behind."""

from __future__ import annotations

import datetime as dt

import pytest

from golden import FILE_A, FILE_B, HEADER, drops
from paystar.plans.reports import agency_compensation
from paystar.plans.warehouse import LoadInterrupted, Warehouse, run_warehouse_load
from paystar.session import fresh_dir
from paystar.streaming.jobs import fold_agency_compensation, read_agency_compensation

GOOD = "2023,PARKS,NEW,ONE,,02/02/2020,QUEENS,AIDE,ACTIVE,$35000.00,per Annum,1820,$35000.00,5,$150.00,$0.00"


def _with(field: int, value: str) -> str:
    parts = GOOD.split(",")
    parts[field] = value
    return ",".join(parts)


def _loaded(spark):
    wh = Warehouse(spark, fresh_dir(spark, "failures"))
    wh.seed(None, None, None)
    wh.run_file(drops(spark, FILE_A))
    return wh


@pytest.mark.parametrize(
    "field,value",
    [
        (0, "2020.0"),
        (0, "40000"),
        (5, "02/30/2020"),
        (9, "N/A"),
        (9, "-"),
        (9, "1000000000000"),
        (11, '"1,820"'),
        (4, "AB"),
    ],
)
def test_bad_value_fails_staging_and_keeps_it(spark, field, value):
    wh = _loaded(spark)
    before = dict(wh.state)
    bad = ("bad.csv", dt.datetime(2025, 6, 1), HEADER + "\n" + _with(field, value) + "\n")
    with pytest.raises(Exception):
        wh.run_file(drops(spark, bad))
    reread = Warehouse(spark, wh.root).state
    assert reread["stg_mark"] == before["stg_mark"]
    assert reread["staging_parts"] == before["staging_parts"]
    assert reread["raw_mark"] == before["raw_mark"] + 1  # raw keeps the landed record
    assert reread["final_mark"] == before["final_mark"]


def test_header_only_file(spark):
    wh = Warehouse(spark, fresh_dir(spark, "empty"))
    wh.seed(None, None, None)
    outcomes = wh.run_file(drops(spark, ("h.csv", dt.datetime(2025, 1, 1), HEADER + "\n")))
    assert [(r.outcome, r.rows_inserted) for r in outcomes.collect()] == [("landed", 0)]
    st = wh.state
    assert (st["raw_mark"], st["stg_mark"], st["final_mark"]) == (0, 0, 0)
    assert wh.ledger().count() == 1


@pytest.mark.parametrize("stop", ["raw:written", "run:landed", "stg:written", "star:dims", "star:fact"])
def test_resume_after_a_stop(spark, stop):
    """A run stopped between a data write and its mark finishes on the next run, with the
    same result as an uninterrupted run."""
    root = fresh_dir(spark, "resume")
    wh = Warehouse(spark, root)
    wh.seed(None, None, None)
    wh.stop_at = stop
    with pytest.raises(LoadInterrupted):
        wh.run_file(drops(spark, FILE_A))
    again = Warehouse(spark, root)
    again.run_file(drops(spark, FILE_A))
    st = again.state
    assert (st["raw_mark"], st["stg_mark"], st["final_mark"]) == (14, 13, 12)
    assert again.raw().count() == 14
    assert again.staging().count() == 10
    assert again.fact().count() == 6
    ids = [r[0] for r in again.fact().select("payroll_id").collect()]
    assert len(set(ids)) == len(ids)


@pytest.fixture(scope="module")
def both_loaded(spark):
    wh = Warehouse(spark, fresh_dir(spark, "whole"))
    wh.seed(None, None, None)
    wh.run_file(drops(spark, FILE_A))
    wh.run_file(drops(spark, FILE_B))
    return wh


def _contents(wh):
    ids = {"fact_loaded_at", "stg_loaded_at", "payroll_id"}

    def rows(df):
        return sorted(repr(tuple(r)) for r in df.select(*(c for c in df.columns if c not in ids)).collect())

    marks = [wh.state[k] for k in ("raw_mark", "stg_mark", "final_mark")]
    return rows(wh.natural_fact()), rows(wh.staging()), marks


@pytest.mark.parametrize("stop", ["run:landed", "star:dims#1", "star:fact#1"])
def test_resume_keeps_the_order_of_runs(spark, both_loaded, stop):
    """Two deliveries landed together give the same facts wherever the load stopped before."""
    root = fresh_dir(spark, "resume-order")
    wh = Warehouse(spark, root)
    wh.stop_at = stop
    with pytest.raises(LoadInterrupted):
        run_warehouse_load(wh, None, None, None, drops(spark, FILE_A, FILE_B))
    again = run_warehouse_load(Warehouse(spark, root), None, None, None, drops(spark, FILE_A, FILE_B))
    assert _contents(again) == _contents(both_loaded)


def test_maintained_report_catches_up_after_a_stop(spark):
    """A load that stopped after the star commit, before the report, is folded in at the next start."""
    root = fresh_dir(spark, "report")
    wh = Warehouse(spark, root)
    wh.run_file(drops(spark, FILE_A))
    fold_agency_compensation(wh)
    wh.run_file(drops(spark, FILE_B))  # nothing folds this one
    again = Warehouse(spark, root)
    again.after_star = fold_agency_compensation
    again.catch_up()
    want = agency_compensation(again.fact(), again.dim("dim_agency"), again.dim("dim_date"))
    assert sorted(map(repr, read_agency_compensation(again).collect())) == sorted(map(repr, want.collect()))


def test_reset_empties_a_filled_warehouse(spark, both_loaded):
    wh = Warehouse(spark, fresh_dir(spark, "reset"))
    wh.after_star = fold_agency_compensation
    wh.run_file(drops(spark, FILE_B))
    before = wh.stream_checkpoint("landing")
    wh.reset()
    assert wh.fact().count() == wh.staging().count() == wh.raw().count() == 0
    assert wh.stream_checkpoint("landing") != before
    run_warehouse_load(wh, None, None, None, drops(spark, FILE_A, FILE_B))
    assert _contents(wh) == _contents(both_loaded)
    assert read_agency_compensation(wh).agg({"employee_count": "sum"}).first()[0] == wh.fact().count()
