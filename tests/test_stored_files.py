"""Audits, filled details and undone loads against plain Python."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorebook.plans import archive_jobs
from scorebook.plans.details import fill_details
from scorebook.plans.load import load_archive
from scorebook.plans.load_jobs import seeded_warehouse
from scorebook.plans.rollback import SINCE, undo_loads
from scorebook.sources.schemas import MATCH_DATA_COLUMNS
from scorebook.sources.tables import archive
from tests import brute
from tests.compare import normalise


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def stored(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def documents_of(tables: str, ledger: dict) -> dict:
    """(ordinal, document) of each ledger file in the revision stored."""
    found = {}
    for m, doc in brute.valid_docs(tables):
        number = brute.file_number(m["member_name"])
        if number in ledger and doc.get("meta").get("revision") == ledger[number]:
            found.setdefault(number, (m["member_ordinal"], doc))
    return found


def test_audit(spark, tables):
    found = documents_of(tables, {r["file_number"]: r["revision"] for r in stored(tables, "file_processed")})
    ordinals = {ordinal for ordinal, _ in found.values()}
    told = {row[1]: row[1:] for row in brute.match_rows(tables) if row[0] in ordinals}
    kept = {r["file_number"]: tuple(r[c] for c in MATCH_DATA_COLUMNS) for r in stored(tables, "match_outcome")}
    said = {number: Counter() for number in found}
    held = {number: Counter() for number in found}
    for row in brute.deliveries(tables):
        if row[0] in ordinals:
            said[row[1]][row[2:]] += 1
    names = ["team", "over", "delivery", "batter", "bowler", "non_striker", "batter_runs", "extras_runs", "total_runs"]
    for r in stored(tables, "innings"):
        if r["file_number"] in held:
            held[r["file_number"]][tuple(r[c] for c in names)] += 1
    expected = [(number, "missing" if number not in kept else "equal" if kept[number] == told[number] else "different",
                 (said[number] - held[number]).total(), (held[number] - said[number]).total()) for number in found]
    assert normalise(archive_jobs.audit_stored_matches(spark, tables).collect()) == normalise(expected)


def test_details_are_filled_and_other_files_stay(spark, tables):
    warehouse = seeded_warehouse(spark, tables)
    load_archive(spark, archive(spark, tables), warehouse, on_error="skip")
    ledger = {r.file_number: r.revision for r in warehouse.read("file_processed").collect()}
    before = warehouse.read("innings").groupBy("file_number").count().collect()
    found = documents_of(tables, ledger)
    expected = []
    for number, (_, doc) in found.items():
        for _, team, over, place, d in brute.balls(doc):
            extra = next(iter(d.get("extras") or []), (None, None))
            wicket = next(iter(brute.wickets(d)), brute._Obj())
            fielder = next(iter(wicket.get("fielders") or []), brute._Obj())
            expected.append((number, team, over, place, *map(d.get, ("batter", "bowler", "non_striker")), *extra,
                             wicket.get("kind"), wicket.get("player_out"), fielder.get("name"),
                             *map(d.get("runs").get, ("batter", "extras", "total"))))
    expected = normalise(expected)
    for _ in range(2):
        assert normalise(fill_details(archive(spark, tables), warehouse).collect()) == expected
        rows = warehouse.read("innings")
        replaced = F.col("file_number").isin(list(found))
        assert rows.where(replaced).count() == len(expected)
        others = {r.file_number: r["count"] for r in rows.where(~replaced).groupBy("file_number").count().collect()}
        assert others == {r.file_number: r["count"] for r in before if r.file_number not in found}
    assert warehouse.read("match_outcome").where(replaced).count() > 0


def test_loads_are_undone_and_can_be_repeated(spark, tables):
    warehouse = seeded_warehouse(spark, tables)
    members = archive(spark, tables)
    load_archive(spark, members, warehouse, on_error="skip")
    names = ["file_processed", "match_outcome", "innings", "players"]
    whole = {name: warehouse.read(name).count() for name in names}
    late = {name: [r.file_number if name != "players" else r.id for r in
                   warehouse.read(name).where(F.col("create_dt_tm") >= F.lit(SINCE)).collect()] for name in names}
    assert late["file_processed"] and late["innings"]
    balls = Counter(late["innings"])
    removed = undo_loads(warehouse, SINCE)
    files = set(late["file_processed"]) | set(late["match_outcome"]) | set(balls)
    assert normalise(removed.collect()) == normalise(
        [(n, n in late["file_processed"], n in late["match_outcome"], balls[n]) for n in files])
    for name in names:
        rows = warehouse.read(name)
        assert rows.count() == whole[name] - len(late[name])
        assert rows.where(F.col("create_dt_tm") >= F.lit(SINCE)).isEmpty()
    commits = len(warehouse.commits())
    assert undo_loads(warehouse, SINCE).isEmpty() and len(warehouse.commits()) == commits
    again = load_archive(spark, members, warehouse, on_error="skip")
    loaded = {r.file_number for r in again.member_statuses().where("status = 'loaded'").collect()}
    valid = {brute.file_number(m["member_name"]) for m, _ in brute.valid_docs(tables)}
    assert loaded == valid - {r.file_number for r in warehouse.read("file_processed").where(F.col("create_dt_tm") < F.lit(SINCE)).collect()}
