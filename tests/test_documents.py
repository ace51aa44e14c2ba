"""Document jobs against a brute-force Python reading of the same archive."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from scorebook.plans import archive_jobs
from scorebook.session import new_scratch_dir
from scorebook.sources.schemas import INNINGS
from scorebook.sources.warehouse import Warehouse
from tests import brute
from tests.compare import normalise


@pytest.fixture(params=["sf01", "sf1", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_list_members_flags_and_file_numbers(spark, tables):
    rows = archive_jobs.list_archive_members(spark, tables).collect()
    expected = [(m["member_ordinal"], m["member_name"], ".json" in m["member_name"],
                 brute.file_number(m["member_name"]), len(m["content"]))
                for m in brute.members(tables)]
    assert normalise(rows) == normalise(expected)


def test_validation_rejects_exactly_the_unloadable_members(spark, tables):
    rejected = archive_jobs.validate_match_documents(spark, tables).collect()
    expected = {m["member_ordinal"] for m in brute.members(tables)
                if ".json" in m["member_name"] and not brute.is_valid(m)}
    assert {r.member_ordinal for r in rejected} == expected
    assert all(r.reason for r in rejected)


def test_flatten_deliveries(spark, tables):
    rows = archive_jobs.flatten_deliveries(spark, tables).collect()
    assert normalise(rows) == normalise(brute.deliveries(tables))


def test_extract_match_outcomes(spark, tables):
    rows = archive_jobs.extract_match_outcomes(spark, tables).collect()
    assert normalise(rows) == normalise(brute.match_rows(tables))


def test_unnest_registry(spark, tables):
    rows = archive_jobs.unnest_registry(spark, tables).collect()
    assert normalise(rows) == normalise(brute.registry(tables))


def test_unnest_rosters(spark, tables):
    rows = archive_jobs.unnest_rosters(spark, tables).collect()
    assert normalise(rows) == normalise(brute.rosters(tables))


def test_roster_registry_players(spark, tables):
    rows = archive_jobs.roster_registry_players(spark, tables).collect()
    assert normalise(rows) == normalise(brute.roster_registry(tables))


def test_duplicates_point_at_first_valid_member(spark, tables):
    rows = archive_jobs.detect_duplicate_members(spark, tables).collect()
    first, expected = {}, []
    for m, _ in brute.valid_docs(tables):
        fn = brute.file_number(m["member_name"])
        if fn in first:
            expected.append((m["member_ordinal"], m["member_name"], fn, first[fn]))
        else:
            first[fn] = m["member_ordinal"]
    assert normalise(rows) == normalise(expected)


def _ledger(tables):
    return {r["file_number"]: r["revision"] for r in pq.read_table(f"{tables}/file_processed.parquet").to_pylist()}


def test_extract_file_metadata(spark, tables):
    expected = [(m["member_ordinal"], brute.file_number(m["member_name"]), brute._text(doc.get("meta").get("data_version")),
                 brute._date(doc.get("meta").get("created")), doc.get("meta").get("revision")) for m, doc in brute.valid_docs(tables)]
    assert normalise(archive_jobs.extract_file_metadata(spark, tables).collect()) == normalise(expected)


def test_pending_revisions(spark, tables):
    ledger, expected = _ledger(tables), []
    for m, doc in brute.valid_docs(tables):
        number, revision = brute.file_number(m["member_name"]), doc.get("meta").get("revision")
        if None not in (revision, ledger.get(number)) and revision > ledger[number]:
            expected.append((m["member_ordinal"], number, ledger[number], revision))
    assert normalise(archive_jobs.pending_revisions(spark, tables).collect()) == normalise(expected)


def test_players_with_several_teams(spark, tables):
    teams = defaultdict(list)
    for row in sorted(brute.roster_registry(tables), key=lambda r: (r[0], *r[6:])):
        if row[2] is not None:
            teams[row[2]].append(row[4])
    expected = [(person, sorted(set(own)), own[0]) for person, own in teams.items() if len(set(own)) > 1]
    assert normalise(archive_jobs.players_with_several_teams(spark, tables).collect()) == normalise(expected)


def test_registry_id_name_conflicts(spark, tables):
    names, documents = defaultdict(set), defaultdict(set)
    for ordinal, _, name, person, _ in brute.registry(tables):
        if person is not None:
            names[person].add(name)
            documents[person].add(ordinal)
    expected = [(person, sorted(own), len(documents[person])) for person, own in names.items() if len(own) > 1]
    assert normalise(archive_jobs.registry_id_name_conflicts(spark, tables).collect()) == normalise(expected)


def test_missing_tables_are_created_empty(spark, sf001):
    warehouse = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    warehouse.import_tables(sf001, names=["file_processed", "players"])
    before = {name: warehouse.read(name).count() for name in ("file_processed", "players")}
    assert not warehouse.table_exists("innings")
    assert warehouse.create_tables() == ["match_outcome", "innings"] and warehouse.create_tables() == []
    assert {name: warehouse.read(name).count() for name in before} == before and min(before.values()) > 0
    assert warehouse.read("match_outcome").isEmpty() and warehouse.read("innings").schema == INNINGS
