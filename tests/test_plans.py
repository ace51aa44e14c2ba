"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from scorebook.plans import archive_jobs, reports

REPORTS = [name for name, job in vars(reports).items()
           if not name.startswith("_") and getattr(job, "__module__", None) == reports.__name__]
DOCUMENT_JOBS = ["validate_match_documents", "extract_file_metadata", "extract_match_outcomes",
                 "flatten_deliveries", "unnest_registry", "unnest_rosters", "roster_registry_players",
                 "players_with_several_teams", "pending_revisions", "list_archive_members",
                 "toss_decision_outcomes", "venue_win_records", "bowler_wicket_figures",
                 "match_scorecards", "player_career_records", "player_team_history", "audit_stored_matches",
                 "chase_chances", "player_run_values"]
FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
             "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_pair_joins_or_python(spark, sf01, name):
    plan = _plan(getattr(reports, name)(spark, sf01))
    assert not [f for f in FORBIDDEN if f in plan], plan


@pytest.mark.parametrize("name", DOCUMENT_JOBS)
def test_document_jobs_have_no_pair_joins_or_python(spark, sf01, name):
    plan = _plan(getattr(archive_jobs, name)(spark, sf01))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_delivery_scan_reads_only_needed_columns(spark, sf01):
    plan = _plan(reports.batter_year_totals(spark, sf01))
    scan = next(line for line in plan.split("\n") if "FileScan" in line and "batter_runs" in line)
    read_schema = scan[scan.index("ReadSchema"):]
    assert "batter_runs" in read_schema and "bowler" not in read_schema and "create_dt_tm" not in read_schema


def test_single_year_filter_reaches_the_scan(spark, sf01):
    plan = _plan(reports.top_win_pct_teams(spark, sf01))
    scan = next(line for line in plan.split("\n") if "FileScan" in line and "match_date" in line)
    assert "PushedFilters" in scan and "match_date" in scan[scan.index("PushedFilters"):]
