"""A seven-match archive with results worked out by hand.

All names, teams and ids are made up for the test.
"""

from __future__ import annotations

import datetime
import json

import pytest

from scorebook.operators import batting
from scorebook.plans.load import load_archive
from scorebook.session import new_scratch_dir
from scorebook.sources.schemas import ARCHIVE_MEMBERS
from scorebook.sources.warehouse import Warehouse

META = {"data_version": "1.0.0", "created": "2020-01-05", "revision": 1}
REGISTRY = {"A One": "p1", "A Two": "p2", "B One": "p3", "U Umpire": "p9"}


def _delivery(batter, bowler, runs, extras=0, non_striker=None):
    d = {"batter": batter, "bowler": bowler, "runs": {"batter": runs, "extras": extras, "total": runs + extras}}
    if non_striker:
        d["non_striker"] = non_striker
    return d


def _doc(season, dates, gender, team_names, outcome, innings, players=None, registry=None):
    return {"meta": META,
            "info": {"match_type": "ODI", "match_type_number": 1, "season": season, "gender": gender,
                     "dates": dates, "teams": team_names, "outcome": outcome,
                     "players": players or {}, "registry": {"people": registry or {}}},
            "innings": innings}


def _one(team, batter, runs):
    return [{"team": team, "overs": [{"over": 0, "deliveries": [_delivery(batter, "X", runs)]}]}]


DOCS = [
    ("105.json", _doc("2018/19", ["2019-03-01"], "male", ["Alpha", "Bravo"],
                      {"winner": "Alpha", "by": {"runs": 10}},
                      [{"team": "Alpha", "overs": [
                          {"over": 0, "deliveries": [_delivery("A One", "B One", 4, 0, "A Two"),
                                                     _delivery("A One", "B One", 0, 1, "A Two"),
                                                     _delivery("A One", "B One", 1, 0, "A Two")]},
                          {"over": 1, "deliveries": [_delivery("A Two", "B One", 6, 0, "A One")]}]},
                       {"team": "Bravo", "overs": [
                           {"over": 0, "deliveries": [_delivery("B One", "A One", 2)]}]}],
                      players={"Alpha": ["A One", "A Two", "A Ghost"], "Bravo": ["B One"]},
                      registry=REGISTRY)),
    ("README.txt", None),
    ("101.json", _doc(2019, ["2019-04-01"], "male", ["Bravo", "Alpha"],
                      {"winner": "Bravo", "by": {"wickets": 3}}, _one("Alpha", "A Two", 0),
                      players={"Bravo": ["A One"]}, registry=REGISTRY)),
    ("102.json", _doc(2019, ["2019-05-01"], "male", ["Alpha", "Charlie"], {"winner": "Alpha"}, [])),
    ("103.json", _doc("2019/20", ["2019-12-31", "2020-01-01"], "male", ["Charlie", "Bravo"],
                      {"winner": "Bravo", "by": {"wickets": 2, "runs": 9}}, [])),
    ("104.json", _doc(2019, ["2019-07-01"], "male", ["Alpha", "Delta"], {}, [])),
    ("106.json", _doc(2019, ["2019-08-01"], "female", ["Alpha", "Bravo"], {}, _one("Alpha", "W Two", 1))),
    ("107.json", _doc(2018, ["2018-06-01"], "female", ["Alpha", "Bravo"],
                      {"winner": "Bravo", "by": {"runs": 1}}, _one("Bravo", "W One", 6))),
]


@pytest.fixture(scope="module")
def loaded(spark):
    stamp = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [(i, name, stamp, (json.dumps(doc) if doc else "Made-up readme.").encode())
            for i, (name, doc) in enumerate(DOCS)]
    archive = spark.createDataFrame(rows, ARCHIVE_MEMBERS)
    wh = Warehouse(spark, new_scratch_dir(spark, "golden"))
    report = load_archive(spark, archive, wh, on_error="skip")
    return wh, report


def test_load(loaded):
    wh, report = loaded
    assert {r.status for r in report.member_statuses().collect()} == {"loaded"}
    assert wh.read("file_processed").count() == 7
    assert wh.read("match_outcome").count() == 7
    assert wh.read("innings").count() == 8
    assert sorted((r.id, r.team) for r in wh.read("players").collect()) == \
        [("p1", "Alpha"), ("p2", "Alpha"), ("p3", "Bravo")]
    m = {r.file_number: r for r in wh.read("match_outcome").collect()}
    assert m[103].match_date == datetime.date(2019, 12, 31)
    assert (m[103].outcome_type, m[103].outcome_by) == ("wickets", 2)
    assert m[102].winner == "Alpha" and m[102].outcome_type is None
    assert m[101].season == "2019" and m[105].season == "2018/19"


def test_top_strike_rates(loaded):
    wh, _ = loaded
    rows = batting.top_strike_rate_batters(wh.read("match_outcome"), wh.read("innings"), 2019).collect()
    assert [tuple(r) for r in rows] == [(2019, "W Two", "female", 1, 1, 100.0),
                                        (2019, "A Two", "male", 2, 6, 300.0)]
