"""Each query against reference SQL run by DuckDB over the same sample tables."""

from __future__ import annotations

import decimal
import glob
import math
import os

import duckdb
import pytest

from paystar.plans import audits, loads, models, profiles, reports, turnover, workforce

CASES = {
    "agency_compensation": (reports.agency_compensation_job, reports.AGENCY_COMPENSATION_SQL),
    "agency_overtime": (reports.agency_overtime_job, reports.AGENCY_OVERTIME_SQL),
    "yearly_trend": (reports.yearly_trend_job, reports.YEARLY_TREND_SQL),
    "location_compensation": (reports.location_compensation_job, reports.LOCATION_COMPENSATION_SQL),
    "top_titles": (reports.top_titles_job, reports.TOP_TITLES_SQL),
    "leave_status_by_agency": (reports.leave_status_by_agency_job, reports.LEAVE_STATUS_BY_AGENCY_SQL),
    "pay_basis_mix": (reports.pay_basis_mix_job, reports.PAY_BASIS_MIX_SQL),
    "agency_year_change": (reports.agency_year_change_job, reports.AGENCY_YEAR_CHANGE_SQL),
    "agency_spend_share": (reports.agency_spend_share_job, reports.AGENCY_SPEND_SHARE_SQL),
    "compensation_rollup": (reports.compensation_rollup_job, reports.COMPENSATION_ROLLUP_SQL),
    "raw_overview": (profiles.raw_overview_job, profiles.RAW_OVERVIEW_SQL),
    "missing_counts": (profiles.missing_counts_job, profiles.MISSING_COUNTS_SQL),
    "duplicate_keys": (profiles.duplicate_keys_job, profiles.DUPLICATE_KEYS_SQL),
    "duplicate_totals": (profiles.duplicate_totals_job, profiles.DUPLICATE_TOTALS_SQL),
    "invalid_money": (profiles.invalid_money_job, profiles.INVALID_MONEY_SQL),
    "invalid_dates": (profiles.invalid_dates_job, profiles.INVALID_DATES_SQL),
    "column_length_profile": (profiles.column_length_profile_job, profiles.COLUMN_LENGTH_PROFILE_SQL),
    "value_frequency_profile": (profiles.value_frequency_profile_job, profiles.VALUE_FREQUENCY_PROFILE_SQL),
    "value_pattern_profile": (profiles.value_pattern_profile_job, profiles.VALUE_PATTERN_PROFILE_SQL),
    "late_rows": (profiles.late_rows_job, profiles.LATE_ROWS_SQL),
    "raw_exact_repeats": (profiles.raw_exact_repeats_job, profiles.RAW_EXACT_REPEATS_SQL),
    "title_basis_conflicts": (profiles.title_basis_conflicts_job, profiles.TITLE_BASIS_CONFLICTS_SQL),
    "salary_distribution": (profiles.salary_distribution_job, profiles.SALARY_DISTRIBUTION_SQL),
    "staging_attrition": (profiles.staging_attrition_job, profiles.STAGING_ATTRITION_SQL),
    "employee_pay_history": (workforce.employee_pay_history_job, workforce.EMPLOYEE_PAY_HISTORY_SQL),
    "top_overtime_earners": (workforce.top_overtime_earners_job, workforce.TOP_OVERTIME_EARNERS_SQL),
    "distinct_headcount": (workforce.distinct_headcount_job, workforce.DISTINCT_HEADCOUNT_SQL),
    "compensation_concentration": (
        workforce.compensation_concentration_job,
        workforce.COMPENSATION_CONCENTRATION_SQL,
    ),
    "overtime_concentration": (workforce.overtime_concentration_job, workforce.OVERTIME_CONCENTRATION_SQL),
    "agency_pay_rank": (workforce.agency_pay_rank_job, workforce.AGENCY_PAY_RANK_SQL),
    "employee_latest_snapshot": (workforce.employee_latest_snapshot_job, workforce.EMPLOYEE_LATEST_SNAPSHOT_SQL),
    "joiners_and_leavers": (workforce.joiners_and_leavers_job, workforce.JOINERS_AND_LEAVERS_SQL),
    "tenure_bands": (workforce.tenure_bands_job, workforce.TENURE_BANDS_SQL),
    "overtime_outliers": (workforce.overtime_outliers_job, workforce.OVERTIME_OUTLIERS_SQL),
    "approx_top_titles": (workforce.approx_top_titles_job, workforce.APPROX_TOP_TITLES_SQL),
    "status_transitions": (workforce.status_transitions_job, workforce.STATUS_TRANSITIONS_SQL),
    "spend_change_drivers": (turnover.spend_change_drivers_job, turnover.SPEND_CHANGE_DRIVERS_SQL),
    "title_pay_drift": (workforce.title_pay_drift_job, workforce.TITLE_PAY_DRIFT_SQL),
    "agency_headcount_forecast": (models.agency_headcount_forecast_job, models.AGENCY_HEADCOUNT_FORECAST_SQL),
    "orphan_keys": (audits.orphan_keys_job, audits.ORPHAN_KEYS_SQL),
    "star_constraint_audit": (audits.star_constraint_audit_job, audits.STAR_CONSTRAINT_AUDIT_SQL),
    "title_normalization": (audits.title_normalization_job, audits.TITLE_NORMALIZATION_SQL),
}

# Columns stamped with the run time, which SQL cannot state.
RUN_TIME_COLUMNS = {"stg_loaded_at"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _compare(spark, folder, job, sql):
    df = job(spark, folder)
    cols = [c for c in df.columns if c not in RUN_TIME_COLUMNS]
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in df.select(*cols).collect())
    rel = _duck(folder).sql(sql)
    assert rel.columns == cols
    expected = sorted(repr(tuple(_norm(x) for x in r)) for r in rel.fetchall())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    _compare(spark, sf001, job, sql)


@pytest.mark.parametrize(
    "name",
    [
        "agency_compensation",
        "staging_attrition",
        "duplicate_keys",
        "raw_exact_repeats",
        "star_constraint_audit",
        "orphan_keys",
        "agency_pay_rank",
        "compensation_concentration",
        "salary_distribution",
        "employee_pay_history",
        "spend_change_drivers",
        "title_pay_drift",
        "agency_headcount_forecast",
    ],
)
def test_odd_tables(spark, data_root, name):
    job, sql = CASES[name]
    _compare(spark, os.path.join(data_root, "odd"), job, sql)


def test_staging_load_matches_sql(spark, sf001):
    _compare(spark, sf001, loads.staging_load_job, loads.STAGING_LOAD_SQL)
