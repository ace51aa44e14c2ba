"""Every rule for loadable documents, alone and through a load.

The documents are invented for the test.
"""

from __future__ import annotations

import json

from scorebook.plans.load import load_archive
from tests.test_edge_cases import archive_of, doc, empty_warehouse


def changed(*steps, value, **info):
    """A valid document with one more value put in at a path."""
    runs = {"batter": 1, "extras": 0, "total": 1}
    ball = {"batter": "Ann A", "bowler": "Bea B", "non_striker": "Cat C", "runs": runs}
    made = json.loads(doc(innings=[{"team": "Alpha", "overs": [{"over": 0, "deliveries": [ball]}]}],
                          players={"Alpha": ["Ann A"]}, registry={"people": {"Ann A": "0a"}}, **info))
    at = made
    for step in steps[:-1]:
        at = at[step]
    at[steps[-1]] = value
    return json.dumps(made).encode()


BALL = ("innings", 0, "overs", 0, "deliveries", 0)

LOADABLE = {
    "number as decimal": changed("meta", "revision", value=2.0),
    "number as text": changed("meta", "revision", value="2"),
    "number null": changed("meta", "revision", value=None),
    "match number as text": changed("info", "match_type_number", value="4012"),
    "over as decimal": changed("innings", 0, "overs", 0, "over", value=7.0),
    "runs as text": changed(*BALL, "runs", "batter", value="4"),
    "margin as decimal": changed("info", "outcome", value={"winner": "Alpha", "by": {"runs": 12.0}}),
    "greatest number": changed("meta", "revision", value=2 ** 63 - 1),
    "by null": changed("info", "outcome", value={"by": None}),
    "later margin ignored": changed("info", "outcome", value={"by": {"runs": 3, "innings": "one"}}),
    "third team ignored": changed("info", "teams", value=["A", "B", {"c": 1}]),
    "players unused without people": changed("info", value={**json.loads(doc())["info"], "players": ["x"]}),
    "text that begins with a bracket": changed(*BALL, "batter", value="[Ann] A"),
    "season as number": changed("info", "season", value=2021),
    "empty lists": changed("innings", value=[{"team": "Alpha", "overs": []}, {"team": "B", "overs": [{"over": 1, "deliveries": []}]}]),
    "unknown fields": changed("info", "umpires", value=[{"a": []}]),
    "odd extras ignored": changed(*BALL, "extras", value=["wides"]),
    "white space around": b"\n  " + changed("meta", "revision", value=1) + b" \n",
}
REJECTED = {
    "fraction": changed("meta", "revision", value=2.5),
    "fraction as text": changed("meta", "revision", value="2.5"),
    "number out of range": changed("meta", "revision", value=2 ** 63),
    "word as number": changed("info", "match_type_number", value="first"),
    "truth value as number": changed("innings", 0, "overs", 0, "over", value=True),
    "list as runs": changed(*BALL, "runs", "total", value=[1]),
    "word as margin": changed("info", "outcome", value={"by": {"runs": "many"}}),
    "by no object": changed("info", "outcome", value={"by": "runs"}),
    "by empty": changed("info", "outcome", value={"by": {}}),
    "object as gender": changed("info", "gender", value={"a": 1}),
    "list as winner": changed("info", "outcome", value={"winner": ["Alpha"]}),
    "object as batter": changed(*BALL, "batter", value={"name": "Ann A"}),
    "list as season": changed("info", "season", value=[2021]),
    "object as team": changed("info", "teams", value=["A", {"b": 1}]),
    "object as innings team": changed("innings", 0, "team", value={"b": 1}),
    "list as player id": changed("info", "registry", "people", "Ann A", value=["0a"]),
    "object as listed player": changed("info", "players", "Alpha", value=[{"name": "Ann A"}]),
    "players as list": changed("info", "players", value=["Ann A"]),
    "one roster no list": changed("info", "players", value={"Alpha": ["Ann A"], "Bravo": "Bea B"}),
    "people as list": changed("info", "registry", "people", value=["Ann A"]),
    "outcome null": changed("info", "outcome", value=None),
    "date as number": changed("info", "dates", value=[20190101]),
    "impossible date": changed("info", "dates", value=["2019-02-30"]),
    "one team": changed("info", "teams", value=["A"]),
    "overs missing": changed("innings", value=[{"team": "Alpha"}]),
    "an over without deliveries": changed("innings", 0, "overs", value=[{"over": 1}]),
    "runs as number": changed(*BALL, "runs", value=4),
    "meta as text": changed("meta", value="1.0.0"),
    "two objects": doc() + doc(),
}


def test_each_rule_decides_a_load(spark):
    contents = [*LOADABLE.items(), *REJECTED.items()]
    archive = archive_of(spark, [(f"{i}.json", content) for i, (_, content) in enumerate(contents)])
    warehouse = empty_warehouse(spark)
    report = load_archive(spark, archive, warehouse, on_error="skip")
    names = [name for name, _ in contents]
    assert {names[r.member_ordinal]: r.reason for r in report.rejected().collect()}.keys() == REJECTED.keys()
    number = {name: i for i, name in enumerate(names)}
    revisions = {r.file_number: r.revision for r in warehouse.read("file_processed").collect()}
    assert set(revisions) == {number[name] for name in LOADABLE}
    assert [revisions[number[f"number {way}"]] for way in ("as decimal", "as text", "null")] == [2, 2, None]
    matches = {r.file_number: r for r in warehouse.read("match_outcome").collect()}
    assert matches[number["match number as text"]].match_type_number == 4012
    assert (matches[number["margin as decimal"]].outcome_type, matches[number["margin as decimal"]].outcome_by) == ("runs", 12)
    assert matches[number["season as number"]].season == "2021"
    balls = {r.file_number: r for r in warehouse.read("innings").collect()}
    assert balls[number["over as decimal"]].over == 7
    assert balls[number["runs as text"]].batter_runs == 4
    assert balls[number["text that begins with a bracket"]].batter == "[Ann] A"
