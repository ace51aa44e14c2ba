"""Toss outcomes and venue records read from archive documents, against
plain-Python counts."""

from __future__ import annotations

import pytest

from scorebook.plans.archive_jobs import bowler_wicket_figures, toss_decision_outcomes, venue_win_records
from tests import brute
from tests.compare import normalise


@pytest.mark.parametrize("folder", ["sf01", "sf1", "odd"])
def test_toss_outcomes(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = toss_decision_outcomes(spark, tables).collect()
    assert normalise(rows) == normalise(brute.toss_outcomes(tables))


@pytest.mark.parametrize("folder", ["sf01", "sf1", "odd"])
def test_venue_records(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = venue_win_records(spark, tables).collect()
    assert normalise(rows) == normalise(brute.venue_records(tables))


@pytest.mark.parametrize("folder", ["sf01", "sf1", "odd"])
def test_bowler_wicket_figures(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = bowler_wicket_figures(spark, tables).collect()
    assert normalise(rows) == normalise(brute.wicket_figures(tables))
