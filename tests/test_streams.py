"""Streams agree with their batch counterparts."""

from __future__ import annotations

import datetime as dt

from golden import drops
from paystar.plans import loads, profiles, reports
from paystar.schemas import RAW_FIELDS
from paystar.sources.tables import read_table
from paystar.streaming import jobs as streams


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_stream_report_equals_batch_report(spark, sf0001):
    wh = loads.warehouse_load(spark, sf0001)
    batch = reports.agency_compensation(wh.fact(), wh.dim("dim_agency"), wh.dim("dim_date"))
    streamed = streams.agency_compensation_stream_job(spark, sf0001)
    assert _rows(streamed) == _rows(batch)
    assert _rows(streams.landing_stream_job(spark, sf0001)) == _rows(wh.natural_fact())


def test_quality_monitor_rows_match_landing(spark, sf0001):
    stats = {(r.file_name, r.modified_at): r for r in loads.load_stats_job(spark, sf0001).collect()}
    quality = streams.drop_quality_stream_job(spark, sf0001).collect()
    landed = {k for k, r in stats.items() if r.outcome == "landed"}
    assert {(r.file_name, r.modified_at) for r in quality} == landed
    for r in quality:
        assert r.rows == stats[(r.file_name, r.modified_at)].rows_inserted


def test_dedup_stream_counts_every_landed_record(spark, sf0001):
    landed = loads.raw_landing_job(spark, sf0001)
    distinct = streams.drop_record_dedup_stream_job(spark, sf0001).collect()
    assert sum(r.copies for r in distinct) == landed.count()
    assert len(distinct) == landed.drop("raw_id", "raw_loaded_at", "source_file").distinct().count()


def test_dedup_stream_is_empty_when_nothing_lands(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "payroll_raw").limit(3).write.parquet(str(tmp_path / "payroll_raw.parquet"))
    bad = drops(spark, ("bad.csv", dt.datetime(2025, 1, 1), "header\nonly,three,fields\n"))
    bad.write.parquet(str(tmp_path / "payroll_drops.parquet"))
    assert streams.drop_record_dedup_stream_job(spark, str(tmp_path)).collect() == []


def test_length_profile_of_an_empty_table_has_every_field(spark, sf0001):
    rows = profiles.column_length_profile(read_table(spark, sf0001, "payroll_raw").limit(0)).collect()
    assert [r["column_name"] for r in rows] == RAW_FIELDS
    assert {tuple(r)[1:] for r in rows} == {(0, None, None, 0)}
