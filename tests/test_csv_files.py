"""Folders of CSV files: records with line breaks, and the same rows however the files are split."""

from __future__ import annotations

import csv

import pytest

from golden import HEADER
from paystar.operators.csv_files import file_records, fixed_splits, split_starts
from paystar.plans.warehouse import Warehouse, new_warehouse_root
from paystar.schemas import RAW_FIELDS


def _record(k: int) -> list[str]:
    """A made-up record, some with line breaks, quotes and commas inside fields."""
    odd = ["plain", 'say "hi"', "two\nlines", 'a\r\n"b",\n\nc', " spaces ", "", "é" * (k % 40), "\n" * (k % 5)][k % 8]
    return ["2020", f"AGENCY {k}", odd, "ANN", *["x"] * 12]


@pytest.fixture
def extract(tmp_path):
    rows = [_record(k) for k in range(300)]
    with open(tmp_path / "b.csv", "w", newline="", encoding="utf-8") as file:
        file.write(HEADER + "\r\n")
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(rows)
    return str(tmp_path), rows


@pytest.mark.parametrize("split", ["1g", "1900"])
def test_records_do_not_depend_on_splits(spark, extract, split):
    folder, rows = extract
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, split)
    try:
        with fixed_splits(spark):
            starts = split_starts(spark, folder).checkpoint()
            texts = [r["text"] for r in file_records(spark, folder, starts).orderBy("record").collect()]
        warehouse = Warehouse(spark, new_warehouse_root(spark))
        outcome = warehouse.land_folder(folder).first()
        landed = warehouse.raw().orderBy("raw_id").collect()
        again = warehouse.land_folder(folder).first()
    finally:
        spark.conf.set(setting, before)
    assert (starts.count() > 1) == (split != "1g")
    assert (outcome["outcome"], outcome["records"]) == ("landed", 300)
    assert texts[0] == HEADER and len(texts) == 301
    assert [r["raw_id"] for r in landed] == list(range(1, 301))
    assert [[r[c] for c in RAW_FIELDS] for r in landed] == rows
    assert (again["outcome"], warehouse.state["raw_mark"]) == ("skipped", 300)


def test_digests_tell_files_apart_and_copies_land_once(spark, tmp_path):
    line = ",".join("abcdefghijklmnop")
    other = line.replace("a", "z")
    bodies = {
        "1.csv": [HEADER, line, other],
        "2.csv": [HEADER, other, line],
        "3.csv": [HEADER, line, other],
        "4.csv": [HEADER, line + ",more"],
        "5.csv": [HEADER, line, '"never closed,b'],
        "6.csv": [HEADER],
    }
    for name, lines in bodies.items():
        (tmp_path / name).write_text("".join(f"{x}\n" for x in lines))
    warehouse = Warehouse(spark, new_warehouse_root(spark))
    found = {r["file_name"]: (r["outcome"], r["records"]) for r in warehouse.land_folder(str(tmp_path)).collect()}
    outcomes = sorted(found[name][0] for name in ("1.csv", "3.csv"))
    assert outcomes == ["landed", "skipped"]
    assert [found[f"{k}.csv"][0] for k in (2, 4, 5, 6)] == ["landed", "rejected", "rejected", "landed"]
    assert warehouse.state["raw_mark"] == 4 == warehouse.raw().count()
