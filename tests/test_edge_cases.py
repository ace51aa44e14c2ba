"""Edge cases of member names, loading, runs and ratios on small made-up inputs.

Every document, team and player here is invented for the test.
"""

from __future__ import annotations

import datetime
import json

import pytest

from scorebook.operators import batting
from scorebook.plans.load import ArchiveLoadError, load_archive
from scorebook.session import new_scratch_dir
from scorebook.sources.documents import list_members, parse_members
from scorebook.sources.schemas import ARCHIVE_MEMBERS, MATCH_OUTCOME, INNINGS
from scorebook.sources.warehouse import Warehouse
from scorebook.operators import documents as docs
from scorebook.operators.wickets import bowler_wicket_figures, delivery_detail_rows

STAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)


def doc(teams_=("Alpha", "Bravo"), winner="Alpha", innings=None, dates=("2019-03-01",), **info):
    d = {"meta": {"data_version": "1.0.0", "created": "2019-03-02", "revision": 1},
         "info": {"match_type": "ODI", "season": 2019, "gender": "male", "dates": list(dates),
                  "teams": list(teams_), "outcome": {"winner": winner} if winner else {},
                  "players": {}, "registry": {"people": {}}, **info},
         "innings": innings if innings is not None else []}
    return json.dumps(d).encode()


def archive_of(spark, members):
    rows = [(i, name, STAMP, content) for i, (name, content) in enumerate(members)]
    return spark.createDataFrame(rows, ARCHIVE_MEMBERS)


def empty_warehouse(spark):
    wh = Warehouse(spark, new_scratch_dir(spark, "edge"))
    wh.create_tables()
    return wh


def test_member_names(spark):
    a = archive_of(spark, [("007.json.bak", doc()), ("8.JSON", doc()), ("dir/9.json", doc()),
                           ("README", b"made-up readme"), ("99999999999999999999.json", doc())])
    listed = {r.member_name: (r.is_json, r.file_number) for r in list_members(a).collect()}
    assert listed == {"007.json.bak": (True, 7), "8.JSON": (False, 8), "dir/9.json": (True, None),
                      "README": (False, None), "99999999999999999999.json": (True, None)}
    reasons = {r.member_name: r.reason for r in parse_members(a).collect()}
    assert reasons["007.json.bak"] is None
    assert reasons["dir/9.json"] and reasons["99999999999999999999.json"]


@pytest.mark.parametrize("content,ok", [
    (b"", False),
    (b'{"meta": {"revision": 1}, "info": {"registry"', False),
    (b"\xff\xfe{}", False),
    (doc(), True),
    (doc(winner=None, dates=("2019-1-5",)), False),
    (doc(teams_=("Alpha",)), False),
    (json.dumps({"meta": {}, "info": {"registry": {"people": {}}, "outcome": {"by": {}},
                                      "dates": ["2019-01-01"], "teams": ["A", "B"]},
                 "innings": []}).encode(), False),
    (json.dumps({"info": {"registry": {"people": {}}, "outcome": {},
                          "dates": ["2019-01-01"], "teams": ["A", "B"]}, "innings": []}).encode(), False),
    (json.dumps({"meta": {}, "info": {"registry": {"people": {"x": "1"}}, "outcome": {},
                                      "dates": ["2019-01-01"], "teams": ["A", "B"]},
                 "innings": []}).encode(), False),
    (json.dumps({"meta": {}, "info": {"registry": {"people": {}}, "outcome": {},
                                      "dates": ["2019-01-01"], "teams": ["A", "B"]},
                 "innings": [{"team": "A", "overs": [{"over": 0, "deliveries": [{"batter": "x"}]}]}]}).encode(),
     False),
    (doc() + b" trailing", False),
    (b"[1, 2]", False),
])
def test_document_checks(spark, content, ok):
    reason = parse_members(archive_of(spark, [("1.json", content)])).first().reason
    assert (reason is None) == ok, reason


def test_stop_and_skip_on_good_bad_good(spark):
    a = archive_of(spark, [("1.json", doc()), ("2.json", b"{truncated"), ("3.json", doc()),
                           ("001.json", doc())])
    wh = empty_warehouse(spark)
    with pytest.raises(ArchiveLoadError) as stopped:
        load_archive(spark, a, wh, on_error="stop")
    statuses = {r.member_ordinal: r.status for r in stopped.value.report.member_statuses().collect()}
    assert statuses == {0: "loaded", 1: "failed", 2: "not_reached", 3: "not_reached"}
    assert wh.read("file_processed").count() == 1
    wh2 = empty_warehouse(spark)
    report = load_archive(spark, a, wh2, on_error="skip")
    statuses = {r.member_ordinal: r.status for r in report.member_statuses().collect()}
    assert statuses == {0: "loaded", 1: "invalid", 2: "loaded", 3: "duplicate"}
    assert sorted(r.file_number for r in wh2.read("file_processed").collect()) == [1, 3]


def test_team_batting_twice_and_empty_runs(spark):
    over0 = lambda b: {"over": 0, "deliveries": [{"batter": b, "bowler": "Z", "runs": {}}]}
    innings = [{"team": "Alpha", "overs": [over0("a")]}, {"team": "Bravo", "overs": [over0("b")]},
               {"team": "Alpha", "overs": [over0("c")]}]
    valid = parse_members(archive_of(spark, [("5.json", doc(innings=innings))]))
    rows = docs.delivery_rows(valid).collect()
    assert [(r.team, r.over, r.delivery, r.batter) for r in rows] == \
        [("Alpha", 0, 0, "a"), ("Bravo", 0, 0, "b"), ("Alpha", 0, 0, "c")]
    assert all(r.batter_runs is None and r.total_runs is None for r in rows)


def _matches(spark, rows):
    full = [(fn, "ODI", None, "2019", d, g, t1, t2, w, None, None, STAMP, 0, STAMP)
            for fn, d, g, t1, t2, w in rows]
    return spark.createDataFrame(full, MATCH_OUTCOME)


@pytest.mark.parametrize("n,kept", [(1, 1), (20, 1), (21, 2), (41, 3)])
def test_percentile_cut_sizes(spark, n, kept):
    d = datetime.date(2019, 5, 1)
    m = _matches(spark, [(i, d, "male", "A", "B", "A") for i in range(n)])
    inn = spark.createDataFrame(
        [(i, "A", 0, 0, f"p{i}", "q", None, None, None, None, None, None, i, 0, i, STAMP, 0, STAMP)
         for i in range(n)], INNINGS)
    assert batting.top_strike_rate_batters(m, inn, 2019).count() == kept


def test_namesakes_merge_in_batting(spark):
    d = datetime.date(2019, 5, 1)
    m = _matches(spark, [(1, d, "male", "A", "B", "A"), (2, d, "male", "A", "B", "A")])
    inn = spark.createDataFrame(
        [(fn, "A", 0, 0, "Same Name", "q", None, None, None, None, None, None, 1, 0, 1, STAMP, 0, STAMP)
         for fn in (1, 2)], INNINGS)
    rows = batting.batter_year_totals(m, inn).collect()
    assert [(r.batter, r.delivery_cnt, r.total_batter_runs) for r in rows] == [("Same Name", 2, 2)]


def test_wide_given_as_text_is_no_legal_ball(spark):
    legal = {"batter": "A One", "bowler": "B One", "non_striker": "A Two", "runs": {"batter": 0, "extras": 0, "total": 0}}
    wide = {**legal, "extras": {"wides": "1"}}
    innings = [{"team": "Alpha", "overs": [{"over": 0, "deliveries": [legal, wide]}]}]
    rows = delivery_detail_rows(archive_of(spark, [("1.json", doc(innings=innings))]))
    figures = bowler_wicket_figures(rows).first()
    assert (figures.deliveries, figures.legal_balls) == (2, 1)
