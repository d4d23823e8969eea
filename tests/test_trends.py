"""Year-over-year title medians and the agency headcount forecast on small built tables."""

from __future__ import annotations

import statistics
from decimal import Decimal

import pytest

from paystar.plans import models, workforce
from paystar.schemas import DIM_AGENCY_SCHEMA, DIM_TITLE_SCHEMA, FACT_SCHEMA


def _fact(spark, rows):
    """rows: (fiscal_year, agency_id, title_id, base_salary) -> fact table with those columns set."""
    full = []
    for i, (year, agency, title, salary) in enumerate(rows, start=1):
        pay = None if salary is None else Decimal(str(salary)).quantize(Decimal("0.01"))
        full.append((i, year, i, agency, title, 1, 1, pay, None, None, None, None, None, Decimal("0.00"), None))
    return spark.createDataFrame(full, FACT_SCHEMA)


@pytest.fixture(scope="module")
def titles(spark):
    return spark.createDataFrame(
        [(1, "CLERK", "per Annum"), (2, "AIDE", "per Hour"), (3, "TEACHER", "per Annum")], DIM_TITLE_SCHEMA
    )


def test_title_pay_drift(spark, titles):
    rows = [(2020, 1, 1, s) for s in (100, 200, 300, 400)]
    rows += [(2021, 1, 1, s) for s in (50000, 60000, 70000)]
    rows += [(2023, 1, 1, 61000)]  # 2022 is missing: no comparison
    rows += [(2020, 1, 2, None), (2020, 1, 2, 1000), (2021, 1, 2, 1100)]
    rows += [(2020, 1, None, 5)]  # no title: ignored
    big = [(2020, 1, 3, v) for v in range(1, 1001)] + [(2020, 1, 3, 7)] * 300  # one large, skewed group
    rows += big
    out = {(r.title_id, r.fiscal_year): r for r in workforce.title_pay_drift(_fact(spark, rows), titles).collect()}
    assert set(out) == {(1, 2020), (1, 2021), (1, 2023), (2, 2020), (2, 2021), (3, 2020)}
    assert out[(1, 2020)].median_base_salary == 250.0
    assert out[(1, 2020)].basis_shift is None
    r = out[(1, 2021)]
    assert (r.fact_rows, r.median_base_salary, r.prev_median_base_salary) == (3, 60000.0, 250.0)
    assert r.change_pct == 23900.0 and r.basis_shift is True
    assert out[(1, 2023)].prev_median_base_salary is None and out[(1, 2023)].basis_shift is None
    assert out[(2, 2020)].fact_rows == 1 and out[(2, 2020)].median_base_salary == 1000.0
    assert out[(2, 2021)].change_pct == 10.0 and out[(2, 2021)].basis_shift is False
    assert out[(2, 2021)].title_description == "AIDE"
    expected = statistics.median([v for _, _, _, v in big])
    assert out[(3, 2020)].median_base_salary == pytest.approx(expected)
    assert out[(3, 2020)].fact_rows == 1300


def test_agency_headcount_forecast(spark):
    rows = []
    for year, n in ((2020, 10), (2021, 20), (2022, 30), (2023, 40)):
        rows += [(year, 1, 1, 1)] * n  # a straight line: the trend is exact
    rows += [(2023, 2, 1, 1)] * 5  # first seen in the held-out year
    rows += [(2021, 3, 1, 1)] * 7  # one year of history, gone in the held-out year
    rows += [(2021, 4, 1, 1)] * 10 + [(2022, 4, 1, 1)] * 2  # falling below zero is clipped
    rows += [(2020, 5, 1, 1)] + [(2022, 5, 1, 1)] * 2  # the line reaches exactly 2.5 in 2023
    rows += [(2023, None, 1, 1)] * 3  # no agency: ignored
    agencies = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E")], DIM_AGENCY_SCHEMA)
    out = {r.agency_id: r for r in models.agency_headcount_forecast(_fact(spark, rows), agencies).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    a = out[1]
    assert (a.history_years, a.held_out_year, a.actual_rows, a.predicted_rows, a.naive_rows) == (3, 2023, 40, 40, 30)
    assert (a.abs_pct_error, a.forecast_year, a.forecast_rows) == (0.0, 2024, 50)
    b = out[2]
    assert (b.history_years, b.actual_rows, b.predicted_rows, b.naive_rows, b.forecast_rows) == (0, 5, None, None, 5)
    c = out[3]
    assert (c.history_years, c.actual_rows, c.predicted_rows, c.abs_pct_error, c.forecast_rows) == (1, 0, 7, None, 7)
    d = out[4]
    assert (d.predicted_rows, d.naive_rows, d.forecast_rows) == (0, 2, 0)
    e = out[5]
    assert (e.predicted_rows, e.naive_rows, e.actual_rows, e.forecast_rows) == (3, 2, 0, 3)  # half rounds up


def test_forecast_trend_is_scored_on_the_held_out_year(spark, sf001):
    """On the sample the trend's error is reported for every agency with earlier history."""
    rows = models.agency_headcount_forecast_job(spark, sf001).collect()
    scored = [r for r in rows if r.history_years > 0 and r.actual_rows > 0]
    assert scored
    assert all(r.abs_pct_error is not None and r.predicted_rows is not None for r in scored)
    assert len({r.held_out_year for r in rows}) == 1


def test_unusual_hours_stand_out_where_most_rows_have_none(spark, titles):
    """Title 1 has mostly no overtime, title 2 a usual amount, and all rows of title 3 are alike."""
    hours = [(1, h) for h in [0] * 40 + [10, 900]] + [(2, h) for h in [*range(90, 111), 300]] + [(3, 5)] * 4
    rows = [
        (i, 2020, i, 1, title, 1, 1, None, None, None, Decimal(h), Decimal(30 * h), None, Decimal("0.00"), None)
        for i, (title, h) in enumerate(hours, start=1)
    ]
    out = models.overtime_anomaly_model(spark.createDataFrame(rows, FACT_SCHEMA), titles).collect()
    assert len(out) == len(rows)
    ranked = sorted(out, key=lambda r: -r.anomaly_score)
    assert {(r.title_id, r.ot_hours) for r in ranked[:2]} == {(1, 900.0), (2, 300.0)}
    assert all(r.anomaly_score == 0 for r in out if r.title_id == 3 or r.ot_hours == 0)
