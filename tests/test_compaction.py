"""Compaction keeps every visible row and supersedes the small loads."""

from __future__ import annotations

from scorebook.plans import load_jobs, revisions
from scorebook.plans.load import load_archive
from scorebook.sources.tables import archive

TABLES = ("file_processed", "match_outcome", "innings", "players")


def _snapshot(wh):
    return {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in TABLES}


def test_compaction_keeps_rows(spark, sf1):
    wh = load_jobs.seeded_warehouse(spark, sf1)
    load_archive(spark, archive(spark, sf1), wh, on_error="skip", commit_every=60)
    revisions.apply_revisions(spark, archive(spark, sf1), wh)
    before = _snapshot(wh)
    record = wh.compact()
    assert record is not None and set(record["supersedes"]) >= {"innings", "file_processed"}
    assert _snapshot(wh) == before
    own_loads = {r[0] for r in wh.read("innings", with_load_id=True).select("load_id").distinct().collect()}
    attached = {c["load_id"] for c in wh.commits() if "attached" in c}
    assert own_loads - attached == {record["load_id"]}
    assert wh.compact() is None
