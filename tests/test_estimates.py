"""Models and approximate queries, checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paystar.plans import audits, models, workforce
from paystar.sources.tables import Tables


@pytest.fixture(scope="module")
def fact_rows(spark, sf001):
    return Tables(spark, sf001).fact_payroll.collect()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_salary_prediction_beats_title_medians(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    t = Tables(spark, sf001)
    fact = t.fact_payroll
    latest = fact.agg(F.max("fiscal_year")).first()[0]
    pred = {r.payroll_id: r.predicted_salary for r in models.salary_prediction_job(spark, sf001).collect()}
    rows = fact.select("payroll_id", "fiscal_year", "title_id", "base_salary").collect()
    train = [r for r in rows if r.fiscal_year < latest and r.base_salary is not None]
    test = [r for r in rows if r.fiscal_year == latest and r.base_salary is not None]
    assert {r.payroll_id for r in rows if r.fiscal_year == latest} == set(pred)

    def median(values):
        v = sorted(values)
        n = len(v)
        return float(v[n // 2]) if n % 2 else (float(v[n // 2 - 1]) + float(v[n // 2])) / 2

    by_title = defaultdict(list)
    for r in train:
        by_title[r.title_id].append(r.base_salary)
    overall = median([r.base_salary for r in train])
    medians = {k: median(v) for k, v in by_title.items()}
    baseline = sum(abs(float(r.base_salary) - medians.get(r.title_id, overall)) for r in test) / len(test)
    model = sum(abs(float(r.base_salary) - pred[r.payroll_id]) for r in test) / len(test)
    assert model <= 0.9 * baseline


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_pay_basis_inference_on_held_out_titles(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    t = Tables(spark, sf001)
    pred = {r.title_id: r.predicted_basis for r in models.pay_basis_inference_job(spark, sf001).collect()}
    titles = t.dim_title.collect()
    assert set(pred) == {r.title_id for r in titles}
    assert set(pred.values()) <= set(models.PAY_BASES)
    rows = Counter(r.title_id for r in t.fact_payroll.select("title_id").collect())
    held = [r for r in titles if r.title_id % 5 == 0 and r.pay_basis is not None and rows[r.title_id] >= 5]
    assert held
    right = sum(pred[r.title_id] == r.pay_basis for r in held)
    assert right / len(held) >= 0.9


def test_approx_distinct_employees_within_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    names = {r.agency_id: r.agency_name for r in t.dim_agency.collect()}
    exact = defaultdict(set)
    rows = Counter()
    for r in t.fact_payroll.select("fiscal_year", "agency_id", "employee_id").collect():
        if r.agency_id in names:
            key = (r.fiscal_year, names[r.agency_id])
            rows[key] += 1
            if r.employee_id is not None:
                exact[key].add(r.employee_id)
    got = workforce.approx_distinct_employees_job(spark, sf001).collect()
    assert {(r.fiscal_year, r.agency_name) for r in got} == set(rows)
    for r in got:
        key = (r.fiscal_year, r.agency_name)
        assert r.fact_rows == rows[key]
        n = len(exact[key])
        assert abs(r.approx_employees - n) <= max(2, 0.05 * n)


def test_approx_salary_quantiles_within_rank_tolerance(spark, sf001):
    t = Tables(spark, sf001)
    agency = {r.agency_id: r.agency_name for r in t.dim_agency.collect()}
    basis = {r.title_id: r.pay_basis for r in t.dim_title.collect()}
    groups = defaultdict(list)
    for r in t.fact_payroll.select("agency_id", "title_id", "base_salary").collect():
        if r.agency_id in agency and r.title_id in basis and r.base_salary is not None:
            groups[(agency[r.agency_id], basis[r.title_id])].append(r.base_salary)
    got = workforce.approx_salary_quantiles_job(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.agency_name, r.pay_basis)])
        n = len(values)
        assert r.n == n
        slack = math.ceil(0.01 * n)
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_approx_top_titles_within_tolerance(spark, sf001, fact_rows):
    counts = Counter(r.title_id for r in fact_rows if r.title_id is not None)
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = workforce.approx_top_titles_job(spark, sf001).collect()
    assert len(got) <= 20
    returned = {r.title_id for r in got}
    for title, c in counts.items():
        if c > c20 + 0.001 * total:
            assert title in returned
    for r in got:
        assert counts[r.title_id] >= c20 - 0.001 * total
        assert abs(r.est_count - counts[r.title_id]) <= 0.001 * total


def test_stratified_sample_sizes(spark, sf001, fact_rows):
    strata = Counter(r.agency_id for r in fact_rows)
    sample = workforce.stratified_audit_sample_job(spark, sf001).collect()
    ids = [r.payroll_id for r in sample]
    assert len(ids) == len(set(ids))
    got = Counter(r.agency_id for r in sample)
    for agency, n in strata.items():
        assert abs(got[agency] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_sample_rate_over_seeds(spark, sf001):
    fact = Tables(spark, sf001).fact_payroll
    n = fact.count()
    sizes = [workforce.stratified_audit_sample(fact, seed=s).count() for s in range(5)]
    assert abs(sum(sizes) / (5 * n) - 0.01) < 0.003
    first = workforce.stratified_audit_sample(fact, seed=1).collect()
    assert first == workforce.stratified_audit_sample(fact, seed=1).collect()


def test_identity_clusters_match_union_find(spark, sf001):
    rows = Tables(spark, sf001).dim_employee.collect()
    parent = {r.employee_id: r.employee_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    named = [r for r in rows if r.first_name is not None and r.last_name is not None]
    by_name = defaultdict(list)
    for r in named:
        by_name[(r.first_name.strip().lower(), r.last_name.strip().lower())].append(r)
    for members in by_name.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                if a.agency_start_date is None or b.agency_start_date is None or a.agency_start_date == b.agency_start_date:
                    parent[find(a.employee_id)] = find(b.employee_id)
    comps = defaultdict(list)
    for r in rows:
        comps[find(r.employee_id)].append(r.employee_id)
    expected = {}
    for members in comps.values():
        for m in members:
            expected[m] = (min(members), len(members))
    got = {r.employee_id: (r.cluster_id, r.cluster_size) for r in audits.employee_identity_resolution_job(spark, sf001).collect()}
    assert got == expected
