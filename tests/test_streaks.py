"""Longest winning streaks against reference SQL and a direct count."""

from __future__ import annotations

import datetime

import pytest

from scorebook.operators.streaks import LONGEST_WINNING_STREAKS_SQL, longest_winning_streaks
from scorebook.sources.schemas import MATCH_OUTCOME
from scorebook.sources.tables import matches
from tests.compare import assert_same

STAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


@pytest.mark.parametrize("folder", ["sf01", "sf1", "odd"])
@pytest.mark.parametrize("granularity", ["month", "year"])
def test_streaks_match_reference_sql(spark, request, folder, granularity):
    tables = request.getfixturevalue(folder)
    df = longest_winning_streaks(matches(spark, tables), granularity)
    assert_same(df, tables, LONGEST_WINNING_STREAKS_SQL)


def test_streak_crossing_many_buckets(spark):
    # One made-up team wins every match across three months, loses once, then
    # wins twice more in the same month as the loss.
    days = [datetime.date(2019, 1, 5), datetime.date(2019, 1, 20), datetime.date(2019, 2, 3),
            datetime.date(2019, 3, 1), datetime.date(2019, 3, 2), datetime.date(2019, 3, 3),
            datetime.date(2019, 3, 4)]
    winners = ["A", "A", "A", "A", "B", "A", "A"]
    rows = [(i, "ODI", None, "2019", d, "male", "A", "B", w, None, None, STAMP, 0, STAMP)
            for i, (d, w) in enumerate(zip(days, winners))]
    got = {r.team: tuple(r)[2:] for r in longest_winning_streaks(
        spark.createDataFrame(rows, MATCH_OUTCOME)).collect()}
    assert got == {"A": (7, 6, 4), "B": (7, 1, 1)}
