"""Deliveries that are loaded together give what loading them one after the other gives, on made-up records."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from golden import HEADER, body, drops
from paystar.operators import landing as L
from paystar.plans import loads
from paystar.plans.warehouse import DIM_NAMES, LoadInterrupted, Warehouse, run_warehouse_load
from paystar.session import fresh_dir
from paystar.streaming.jobs import fold_agency_compensation, read_agency_compensation

FILES = 6


def _line(rng: random.Random) -> str:
    """A record of one of a few people, now and then without a field that a later layer needs."""
    pay = rng.choice(["", f"${rng.randint(1, 9)}000.00"])
    start = rng.choice(["", "01/02/2010", "03/04/2015", "03/04/2015"])
    return ",".join([
        str(rng.choice([2020, 2021])), rng.choice(["PARKS", "FIRE", ""]), rng.choice(["DOE", "ROE", "POE", ""]), "ANN", rng.choice("ABC"), start,
        rng.choice(["", "BRONX", "QUEENS"]), rng.choice(["AIDE", "CLERK"]), rng.choice(["ACTIVE", "CEASED", ""]), pay,
        rng.choice(["per Day", "per Hour"]), "10", rng.choice([pay, ""]), "0", "$1.00", "",
    ])


def _files(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    # One file has no record that can be staged; the next has no pay, so its record waits for a later star load.
    texts = [[_line(rng) for _ in range(rng.choice([2, 5, 9]))] for _ in range(FILES)]
    texts[3] = [",PARKS,DOE,ANN,,,,AIDE,,,,,,,,"]
    texts[4] = ["2021,PARKS,DOE,ANN,,,BRONX,AIDE,ACTIVE,,per Day,,,,,"]
    return [(f"f{i}.csv", dt.datetime(2025, 1, 1 + i), body(lines)) for i, lines in enumerate(texts)]


def _contents(wh: Warehouse) -> dict:
    def rows(df):
        kept = [c for c in df.columns if not c.endswith(("_id", "_at")) or c == "raw_id"]
        return sorted(repr(tuple(r)) for r in df.select(*kept).collect())

    tables = {name: rows(wh.dim(name)) for name in DIM_NAMES}
    marks = [wh.state[k] for k in ("raw_mark", "stg_mark", "final_mark", "stg_input_mark", "star_input_mark")]
    return tables | {"fact": rows(wh.natural_fact()), "sources": rows(wh.fact_sources()), "staging": rows(wh.staging()), "marks": marks}


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_loaded_together_equal_runs_in_a_row(spark, seed):
    files = _files(seed)
    one_by_one, together = (Warehouse(spark, fresh_dir(spark, "runs"), batch_size=3) for _ in range(2))
    for file in files:
        one_by_one.run_file(drops(spark, file))
    together.run_file(drops(spark, files[0]))
    commits = together.state["seq"]
    together.run_file(drops(spark, *files[1:]))
    assert _contents(together) == _contents(one_by_one)
    assert together.state["seq"] == commits + 3  # one commit for each layer, not for each delivery


def test_the_history_is_loaded_together_with_the_deliveries(spark):
    files = _files(3)
    landed = L.landed_records(drops(spark, files[0]), L.file_outcomes(drops(spark, files[0]), None, 0), dt.datetime(2025, 1, 1))
    apart, together = (Warehouse(spark, fresh_dir(spark, "history"), batch_size=3) for _ in range(2))
    apart.seed(landed, None, None)
    apart.catch_up()
    for file in files[1:]:
        apart.run_file(drops(spark, file))
    run_warehouse_load(together, landed, None, None, drops(spark, *files[1:]))
    assert _contents(together) == _contents(apart)
    assert together.state["seq"] == 4  # the seed and one commit for each layer


def test_a_delivery_that_cannot_be_staged_stops_only_what_follows(spark):
    good = "2020,PARKS,DOE,ANN,,01/02/2010,BRONX,AIDE,ACTIVE,$9.00,per Day,1,$9.00,0,,"
    texts = [good, good.replace("DOE", "ROE"), good.replace(",1,", ",many,"), good.replace("DOE", "POE")]
    wh = Warehouse(spark, fresh_dir(spark, "bad-run"))
    with pytest.raises(Exception, match="many"):
        wh.run_file(drops(spark, *[(f"f{i}.csv", dt.datetime(2025, 1, 1 + i), f"{HEADER}\n{x}\n") for i, x in enumerate(texts)]))
    assert [wh.state[k] for k in ("raw_mark", "stg_mark", "final_mark")] == [4, 2, 2]
    assert wh.fact().count() == 2


def test_the_resumed_load_reaches_every_stop(spark, sf0001):
    root = fresh_dir(spark, "stops")
    for stop in loads.RESUME_STOPS:
        with pytest.raises(LoadInterrupted):
            loads.warehouse_load(spark, sf0001, root=root, stop_at=stop)


def test_the_maintained_report_has_the_totals_after_each_run(spark):
    line = "2020,PARKS,DOE,ANN,,01/02/2010,BRONX,AIDE,ACTIVE,$9.00,per Day,1,$9.00,0,,"
    files = [(f"f{i}.csv", dt.datetime(2025, 1, 1 + i), f"{HEADER}\n{line.replace('DOE', name)}\n") for i, name in enumerate(["DOE", "ROE", "POE"])]
    wh = Warehouse(spark, fresh_dir(spark, "report-runs"))
    wh.after_star = fold_agency_compensation
    wh.run_file(drops(spark, *files))
    report = spark.read.parquet(wh.state["reports"]["agency_compensation"]["folder"])
    assert sorted((r["load_run"], r["employee_count"]) for r in report.collect()) == [(0, 1), (1, 2), (2, 3)]
    assert [r["employee_count"] for r in read_agency_compensation(wh).collect()] == [3]
