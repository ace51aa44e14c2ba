"""Ratings against direct solutions with dense matrices."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from scorebook.plans import reports


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_adjusted_scoring_rates(spark, tables):
    genders = {r["file_number"]: r["gender"] for r in pq.read_table(f"{tables}/match_outcome.parquet").to_pylist()}
    pairs = defaultdict(lambda: defaultdict(lambda: np.zeros(2)))
    for r in pq.read_table(f"{tables}/innings.parquet", columns=["file_number", "batter", "bowler", "batter_runs"]).to_pylist():
        if r["file_number"] in genders and None not in (r["batter"], r["bowler"], r["batter_runs"]):
            pairs[genders[r["file_number"]]][r["batter"], r["bowler"]] += (1, r["batter_runs"])
    expected = {}
    for gender, met in pairs.items():
        people = sorted({("batter", a) for a, _ in met} | {("bowler", b) for _, b in met})
        place = {person: i + 1 for i, person in enumerate(people)}
        matrix, right, balls = np.zeros((len(people) + 1,) * 2), np.zeros(len(people) + 1), Counter()
        for (a, b), (n, runs) in met.items():
            at = [0, place["batter", a], place["bowler", b]]
            matrix[np.ix_(at, at)] += n
            right[at] += runs
            balls["batter", a] += int(n)
            balls["bowler", b] += int(n)
        matrix[range(1, len(matrix)), range(1, len(matrix))] += 100
        values = np.linalg.solve(matrix, right)
        expected |= {(gender, *person): (balls[person], 100 * (values[0] + values[place[person]])) for person in people}
    found = {(r.gender, r.role, r.name): (r.deliveries, r.runs_per_100) for r in reports.adjusted_scoring_rates(spark, tables).collect()}
    assert found.keys() == expected.keys()
    for key, (balls, rate) in found.items():
        assert balls == expected[key][0] and abs(rate - expected[key][1]) <= 1e-4 * abs(expected[key][1])


def test_team_strengths_balance_wins(spark, tables):
    met = defaultdict(list)
    for r in pq.read_table(f"{tables}/match_outcome.parquet").to_pylist():
        a, b = r["team_1"], r["team_2"]
        if None not in (a, b) and a != b and r["winner"] in (a, b):
            met[r["gender"], a].append((b, r["winner"] == a))
            met[r["gender"], b].append((a, r["winner"] == b))
    found = {(r.gender, r.team): r for r in reports.team_strength_ratings(spark, tables).collect()}
    assert found.keys() == met.keys()
    for (gender, team), games in met.items():
        row = found[gender, team]
        wins, s = sum(won for _, won in games), row.strength
        assert (row.matches, row.wins) == (len(games), wins)
        expected = sum(s / (s + found[gender, other].strength) for other, _ in games) + 2 * s / (s + 1)
        # The balance moves by at least a tenth of a relative error.
        assert abs(wins + 1 - expected) < 1e-5
