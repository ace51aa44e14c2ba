"""The split percent rank equals the windowed one."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scorebook.operators import batting
from scorebook.operators.ranking import percent_rank_desc
from scorebook.sources.tables import deliveries, matches


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("buckets", [2, 7, 64])
def test_split_strike_rate_percentiles_equal_window(spark, request, folder, buckets):
    tables = request.getfixturevalue(folder)
    m, d = matches(spark, tables), deliveries(spark, tables)
    assert _rows(batting.strike_rate_percentiles(m, d, buckets)) == _rows(batting.strike_rate_percentiles(m, d))
    assert _rows(batting.top_strike_rate_batters(m, d, 2019, 0.05, buckets)) == \
        _rows(batting.top_strike_rate_batters(m, d, 2019, 0.05))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]),
                          st.one_of(st.none(), st.sampled_from([0.0, 50.0, 100.0, 133.3, 250.0]))),
                min_size=1, max_size=40),
       st.integers(min_value=2, max_value=9))
def test_split_percent_rank_on_ties_and_nulls(spark, rows, buckets):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "id int, g string, v double")
    split = percent_rank_desc(df, ["g"], "v", "p", buckets)
    window = percent_rank_desc(df, ["g"], "v", "p")
    assert _rows(split) == _rows(window)
