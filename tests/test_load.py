"""The archive load against a member-by-member simulation, plus reload,
crash and restart behaviour."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorebook.plans import load_jobs
from scorebook.plans.load import ArchiveLoadError, load_archive
from scorebook.sources.schemas import MATCH_DATA_COLUMNS
from scorebook.sources.tables import archive
from scorebook.sources.warehouse import Warehouse
from tests import brute
from tests.compare import normalise

_DELIVERY = ["file_number", "team", "over", "delivery", "batter", "bowler", "non_striker",
             "batter_runs", "extras_runs", "total_runs"]


@pytest.fixture(params=["sf01", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("mode", ["skip", "stop"])
def test_load_matches_member_by_member_simulation(spark, tables, mode):
    expected = brute.simulate_load(tables, stop=(mode == "stop"))
    report = load_jobs.run_load(spark, tables, mode)
    assert normalise(report.member_statuses().collect()) == normalise(expected["statuses"])
    assert normalise(report.appended("innings").select(*_DELIVERY).collect()) == \
        normalise(expected["innings"])
    assert normalise(report.appended("match_outcome").select(*MATCH_DATA_COLUMNS).collect()) == \
        normalise(expected["match_outcome"])
    assert normalise(report.appended("players").select("id", "name", "gender", "team").collect()) == \
        normalise(expected["players"])
    ledger = report.appended("file_processed")
    assert ledger.count() == len(expected["loaded"])
    audit = ledger.select("create_dt_tm", "updt_dt_tm", "updt_cnt", "file_full_name").distinct().collect()
    assert len(audit) <= 1 and (not audit or (audit[0][0] == audit[0][1] and audit[0][2] == 0
                                              and audit[0][3] is None))


def test_reload_adds_nothing(spark, sf01):
    first = load_jobs.run_load(spark, sf01, "skip")
    wh = first.warehouse
    before = {t: wh.read(t).count() for t in ("file_processed", "match_outcome", "innings", "players")}
    second = load_archive(spark, archive(spark, sf01), wh, on_error="skip")
    statuses = {r.member_ordinal: r.status for r in second.member_statuses().collect()}
    for r in first.member_statuses().collect():
        if r.status == "loaded":
            assert statuses[r.member_ordinal] == "duplicate"
    assert "loaded" not in statuses.values()
    after = {t: wh.read(t).count() for t in before}
    assert after == before
    with pytest.raises(ArchiveLoadError):
        load_archive(spark, archive(spark, sf01), wh, on_error="stop")


def test_crash_before_commit_leaves_no_rows_and_retry_loads_once(spark, sf01, monkeypatch):
    wh = load_jobs.seeded_warehouse(spark, sf01)
    before = {t: wh.read(t).count() for t in ("file_processed", "match_outcome", "innings", "players")}

    def lost(*args, **kwargs):
        raise RuntimeError("process lost before the commit record")

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "commit", lost)
        with pytest.raises(RuntimeError):
            load_archive(spark, archive(spark, sf01), wh, on_error="skip")
    assert {t: wh.read(t).count() for t in before} == before
    report = load_archive(spark, archive(spark, sf01), wh, on_error="skip")
    expected = brute.simulate_load(sf01, stop=False)
    assert wh.read("innings").count() == before["innings"] + len(expected["innings"])
    assert normalise(report.member_statuses().collect()) == normalise(expected["statuses"])


def test_restart_after_partial_commits_equals_one_run(spark, sf01):
    wh = load_jobs.seeded_warehouse(spark, sf01)
    calls = []

    def stop_after_first(chunk):
        calls.append(chunk)
        if len(calls) == 1:
            raise KeyboardInterrupt("stopped after the first chunk")

    with pytest.raises(KeyboardInterrupt):
        load_archive(spark, archive(spark, sf01), wh, on_error="skip", run_id="r1",
                     commit_every=10, on_commit=stop_after_first)
    report = load_archive(spark, archive(spark, sf01), wh, on_error="skip", run_id="r1",
                          commit_every=10)
    expected = brute.simulate_load(sf01, stop=False)
    assert normalise(report.member_statuses().collect()) == normalise(expected["statuses"])
    appended = report.appended("innings").select(*_DELIVERY).collect()
    assert normalise(appended) == normalise(expected["innings"])
    assert len(report.committed_chunks) > 1
    ledger = wh.read("file_processed").groupBy("file_number").count().where(F.col("count") > 1)
    assert ledger.count() == 0


def test_resumed_load_leaves_files_that_another_load_took_in(spark, sf01):
    wh = load_jobs.seeded_warehouse(spark, sf01)

    def stop(chunk):
        raise KeyboardInterrupt("stopped after the first chunk")

    with pytest.raises(KeyboardInterrupt):
        load_archive(spark, archive(spark, sf01), wh, on_error="skip", run_id="r1", commit_every=10, on_commit=stop)
    load_archive(spark, archive(spark, sf01), wh, on_error="skip")
    before = {t: wh.read(t).count() for t in ("file_processed", "match_outcome", "innings", "players")}
    report = load_archive(spark, archive(spark, sf01), wh, on_error="skip", run_id="r1", commit_every=10)
    assert {t: wh.read(t).count() for t in before} == before
    statuses = {r.member_ordinal: r.status for r in report.member_statuses().collect()}
    planned = {r[0]: r[-1] for r in brute.simulate_load(sf01, stop=False)["statuses"]}
    assert {o for o, status in statuses.items() if status == "loaded"} == {
        o for o, status in planned.items() if status == "loaded" and o < 10 * (1 + report.committed_chunks[0])}
