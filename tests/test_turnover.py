"""Spending explained by joiners and leavers, and the chance of leaving, on built and sample tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from paystar.plans.turnover import leaver_prediction, spend_change_drivers
from paystar.schemas import DIM_AGENCY_SCHEMA, FACT_SCHEMA
from paystar.sources.tables import Tables


def _fact(spark, rows):
    """rows: (fiscal_year, employee_id, agency_id, total_compensation)"""
    names = FACT_SCHEMA.fieldNames()
    full = []
    for number, (year, employee, agency, pay) in enumerate(rows, start=1):
        known = {"payroll_id": number, "fiscal_year": year, "employee_id": employee, "agency_id": agency}
        known["total_compensation"] = None if pay is None else Decimal(pay)
        full.append(tuple(known.get(name) for name in names))
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_spending_is_explained(spark):
    agencies = spark.createDataFrame([(1, "Parks"), (2, "Fire")], DIM_AGENCY_SCHEMA)
    rows = [
        (2020, 1, 1, 100), (2020, 2, 1, 50), (2020, 3, 1, None),
        (2021, 1, 1, 70), (2021, 1, 1, 60),  # stays, with two rows
        (2021, 2, 2, 55),  # leaves for an agency that had nobody
        (2021, 3, 1, 5), (2021, 4, 1, 20), (2021, None, 1, 999), (2021, 5, 9, 999),
        (2023, 1, 1, 130),  # nobody was paid in 2022
    ]
    found = [tuple(r) for r in spend_change_drivers(_fact(spark, rows), agencies).collect()]
    assert found == [("Parks", 2021, 150, 155, 20, 50, 35)]
    assert spend_change_drivers(_fact(spark, []), agencies).collect() == []


def test_no_prediction_looks_ahead(spark):
    rows = [(year, person, person % 2, 1) for year in (2019, 2020, 2021, 2022) for person in range(40) if person % 7 > year - 2019]
    whole = {tuple(r[:2]): r[2] for r in leaver_prediction(_fact(spark, rows)).collect()}
    assert set(whole) == {(person, year) for year, person, _, _ in rows if year >= 2021}
    changed = [row for row in rows if row[0] < 2022 or row[1] == 5] + [(2022, None, None, 1), (2021, 5, 1, 1)]
    other = {tuple(r[:2]): r[2] for r in leaver_prediction(_fact(spark, changed)).collect()}
    before = {key: chance for key, chance in whole.items() if key[1] == 2021}
    assert {key: chance for key, chance in other.items() if key[1] == 2021} == pytest.approx(before)


def test_predictions_without_a_past(spark):
    assert leaver_prediction(_fact(spark, [])).collect() == []
    assert [tuple(r) for r in leaver_prediction(_fact(spark, [(2020, 1, None, None)])).collect()] == [(1, 2020, 0.5)]


def test_predictions_beat_the_plain_share(spark, sf001):
    fact = Tables(spark, sf001).fact_payroll
    seen = {tuple(r) for r in fact.where("employee_id IS NOT NULL").select("employee_id", "fiscal_year").distinct().collect()}
    last = max(year for _, year in seen)
    past = [(person, year + 1) not in seen for person, year in seen if year <= last - 2]
    share = sum(past) / len(past)
    judged = [(r[2], (r[0], last) not in seen) for r in leaver_prediction(fact).collect() if r[1] == last - 1]
    assert len(judged) == sum(year == last - 1 for _, year in seen)
    assert sum((p - left) ** 2 for p, left in judged) <= 0.98 * sum((share - left) ** 2 for _, left in judged)
