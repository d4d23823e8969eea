"""Loads read only what they need, and shuffle each record once and without what can be looked up later."""

from __future__ import annotations

import datetime as dt

from golden import FILE_A_LINES, body, drops
from paystar.operators import landing as L
from paystar.operators import staging as S
from paystar.operators import star as ST
from paystar.plans import loads, profiles
from paystar.plans.warehouse import Warehouse
from paystar.schemas import BUSINESS_KEY, DIMENSIONS, FACT_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA

T0 = dt.datetime(2025, 1, 1)


def _raw(spark, *names):
    files = drops(spark, *[(name, T0 + dt.timedelta(days=i), body(FILE_A_LINES[i:])) for i, name in enumerate(names)])
    return L.landed_records(files, L.file_outcomes(files, None, 0), T0)


def test_a_dimension_loads_without_the_rest_of_the_star(spark, tmp_path):
    _raw(spark, "a.csv").write.parquet(str(tmp_path / "payroll_raw.parquet"))
    given = spark.createDataFrame([(7, "Queens")], DIMENSIONS["dim_location"][0])
    given.write.parquet(str(tmp_path / "dim_location.parquet"))
    found = {r["work_location_boro"]: r["location_id"] for r in loads.dim_location_load_job(spark, str(tmp_path)).collect()}
    assert set(found) == {"Queens", "Bronx", ""} and found["Queens"] == 7


def test_files_are_staged_apart_in_one_pass(spark):
    raw = _raw(spark, "a.csv", "b.csv").persist()
    apart = S.stage_records(raw, T0, apart=("source_file",))
    alone = [S.stage_records(raw.where(f"source_file = '{name}'"), T0) for name in ("a.csv", "b.csv")]
    expected = alone[0].unionByName(alone[1]).collect()
    assert sorted(map(repr, apart.drop("source_file").collect())) == sorted(map(repr, expected))


def test_load_runs_are_staged_with_one_shuffle_and_one_sort(spark, capsys):
    S.stage_runs(spark.createDataFrame([], RAW_SCHEMA), None, [3, 6], [0, 3], T0, 2).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1


def test_conflicts_are_counted_without_copies_of_the_records(spark, capsys):
    profiles.frozen_attribute_conflicts(_raw(spark, "a.csv")).explain()
    assert "Expand" not in capsys.readouterr().out


def test_employees_are_joined_before_long_names(spark, capsys):
    dims = {name: spark.createDataFrame([], schema) for name, (schema, _, _) in DIMENSIONS.items()}
    ST.natural_fact(spark.createDataFrame([], FACT_SCHEMA), dims).explain("extended")
    plan = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[0]
    joins = [line for line in plan.splitlines() if "Join " in line]
    assert "employee_id" in joins[-1]  # the deepest join comes first


def test_employees_and_fact_use_the_order_in_which_a_star_load_keeps_its_rows(spark, capsys):
    dims = {name: spark.createDataFrame([], schema) for name, (schema, _, _) in DIMENSIONS.items()}
    rows = ST.with_dimension_ids(spark.createDataFrame([], STAGING_SCHEMA).selectExpr("*", "0 AS load_run", "0 AS last_run"), dims)
    assert not {"agency_name", "title_description", "work_location_boro"} & set(rows.columns)  # ids are shuffled, not names
    rows = spark.createDataFrame([], rows.schema)
    ST.dated_people(ST.by_person(rows)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1


def test_first_load_runs_write_landed_and_staged_rows_once(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.land(drops(spark, *[(f"{i}.csv", T0 + dt.timedelta(days=i), body(FILE_A_LINES[i:])) for i in range(3)]))
    assert len(list((tmp_path / "warehouse" / "raw").glob("run=*/*.parquet"))) == 1  # so few records need one file
    warehouse.stage_runs(warehouse.run_limits())
    replaced = warehouse._read_steps(warehouse.state["steps_part"]).where("next_run IS NOT NULL").count()
    assert replaced > 0 and not (tmp_path / "warehouse" / "steps").exists()
    keys = warehouse.staging().dropna(subset=BUSINESS_KEY).select(*BUSINESS_KEY)
    assert keys.count() == keys.distinct().count() > 0


def test_few_corrections_are_joined_without_shuffling_the_fact(spark, tmp_path, monkeypatch):
    warehouse, plans = Warehouse(spark, str(tmp_path / "warehouse")), []
    # The second file corrects the pay of the first.
    first = [line.replace(".00", ".50") for line in FILE_A_LINES]
    for day, lines in enumerate((first, FILE_A_LINES)):
        warehouse.run_file(drops(spark, (f"{day}.csv", T0 + dt.timedelta(days=day), body(lines))))

    def restated(rows, corrections, restate=ST.restated):
        plans.append(restate(rows, corrections)._jdf.queryExecution().executedPlan().toString())
        return restate(rows, corrections)

    monkeypatch.setattr(ST, "restated", restated)
    assert warehouse.restate_facts() > 0
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
