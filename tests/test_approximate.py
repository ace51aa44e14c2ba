"""Approximate figures stay within their stated error of the exact ones."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from scorebook.plans import reports


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def _key(r):
    return (r.match_year, r.batter, r.gender)


def test_approx_top_strike_rates_within_one_percentile_point(spark, tables):
    exact = {_key(r): r for r in reports.strike_rate_percentiles(spark, tables).collect()}
    got = {_key(r) for r in reports.approx_top_strike_rate_batters(spark, tables).collect()}
    for k, r in exact.items():
        if r.strike_rate is None:
            assert k not in got
        elif r.strike_rate_pctl <= 0.05 - 0.01:
            assert k in got, k
        elif r.strike_rate_pctl > 0.05 + 0.01:
            assert k not in got, k
    assert got <= set(exact)


def test_approx_distinct_batters_within_five_percent(spark, tables):
    exact = defaultdict(set)
    for r in reports.batter_year_totals(spark, tables).collect():
        exact[(r.match_year, r.gender)]
        if r.batter is not None:
            exact[(r.match_year, r.gender)].add(r.batter)
    got = {(r.match_year, r.gender): r.batters
           for r in reports.approx_distinct_batters_per_year(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, names in exact.items():
        assert abs(got[k] - len(names)) <= 0.05 * len(names), k


def test_approx_quantiles_are_values_near_the_exact_rank(spark, tables):
    values = defaultdict(list)
    for r in reports.batter_year_totals(spark, tables).collect():
        if r.strike_rate is not None:
            values[(r.match_year, r.gender)].append(r.strike_rate)
    got = {(r.match_year, r.gender): r for r in reports.approx_strike_rate_quantiles(spark, tables).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            exact_rank = next(i + 1 for i, x in enumerate(vs) if i + 1 >= q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (k, q, v)
            assert any(abs(r - exact_rank) <= slack for r in ranks), (k, q, v)
