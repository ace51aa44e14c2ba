"""Jobs over an archive of match documents read from a tables folder
(``archive_members``), with the stored tables of the same folder where a job
compares against them. Each returns a DataFrame; jobs that would read the
parsed documents in two branches stage them below the checkpoint folder
first, so each document is parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import documents as docs
from scorebook.operators import audit, careers, forecasts, loading, run_values, toss, wickets
from scorebook.operators.balls import ball_rows
from scorebook.plans.staging import stage
from scorebook.sources.documents import list_members, parse_members, rejected_members, valid_members
from scorebook.sources.tables import archive, deliveries, ledger, matches


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return valid_members(parse_members(archive(spark, tables)))


def list_archive_members(spark: SparkSession, tables: str) -> DataFrame:
    return list_members(archive(spark, tables))


def validate_match_documents(spark: SparkSession, tables: str) -> DataFrame:
    return rejected_members(parse_members(archive(spark, tables)))


def _member_checks(spark: SparkSession, tables: str) -> DataFrame:
    """Keys and rejection reasons of the JSON members, parsed once and staged."""
    parsed = parse_members(archive(spark, tables))
    return stage(parsed.select("member_ordinal", "member_name", "file_number", "reason"), "member-checks")


def detect_duplicate_members(spark: SparkSession, tables: str) -> DataFrame:
    return loading.duplicate_members(_member_checks(spark, tables))


def extract_file_metadata(spark: SparkSession, tables: str) -> DataFrame:
    return docs.file_metadata(_valid(spark, tables))


def extract_match_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return docs.match_rows(_valid(spark, tables))


def flatten_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return docs.delivery_rows(_valid(spark, tables))


def unnest_registry(spark: SparkSession, tables: str) -> DataFrame:
    return docs.registry_rows(_valid(spark, tables))


def unnest_rosters(spark: SparkSession, tables: str) -> DataFrame:
    return docs.roster_rows(_valid(spark, tables))


def roster_registry_players(spark: SparkSession, tables: str) -> DataFrame:
    return docs.roster_registry_players(_valid(spark, tables))


def players_with_several_teams(spark: SparkSession, tables: str) -> DataFrame:
    return docs.players_with_several_teams(docs.roster_registry_players(_valid(spark, tables)))


def registry_id_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    registry = stage(docs.registry_rows(_valid(spark, tables)), "registry")
    return docs.registry_id_name_conflicts(registry)


def toss_decision_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """How often the toss winner wins, per year, gender and decision, read
    from the archive's documents."""
    return toss.toss_decision_outcomes(stage(toss.match_fact_rows(archive(spark, tables)), "match-facts"))


def bowler_wicket_figures(spark: SparkSession, tables: str) -> DataFrame:
    """Legal balls and wickets per year, bowler and gender, read from the
    archive's documents."""
    rows = stage(wickets.delivery_detail_rows(archive(spark, tables)), "delivery-details")
    return wickets.bowler_wicket_figures(rows)


def venue_win_records(spark: SparkSession, tables: str) -> DataFrame:
    """Win records per venue, team and gender, read from the archive's documents."""
    return toss.venue_win_records(stage(toss.match_fact_rows(archive(spark, tables)), "match-facts"))


def pending_revisions(spark: SparkSession, tables: str) -> DataFrame:
    return loading.pending_revisions(docs.file_metadata(_valid(spark, tables)), ledger(spark, tables))


def first_documents(members: DataFrame) -> DataFrame:
    """Valid documents with all details, one per file number (its first
    member). Parsed once and staged; members that repeat a file number are
    few, so they are taken out instead of looking up the ones that stay."""
    documents = stage(valid_members(parse_members(members, details=True)), "documents")
    repeats = loading.duplicate_members(documents).select("member_ordinal")
    return documents.join(repeats, "member_ordinal", "left_anti")


def match_scorecards(spark: SparkSession, tables: str) -> DataFrame:
    """The batting card of every innings in the archive."""
    return careers.scorecards(ball_rows(first_documents(archive(spark, tables))))


def player_career_records(spark: SparkSession, tables: str) -> DataFrame:
    """Batting and bowling careers per person, namesakes apart."""
    return careers.career_records(ball_rows(first_documents(archive(spark, tables))))


def player_team_history(spark: SparkSession, tables: str) -> DataFrame:
    """Each player's spells with their teams over time."""
    return careers.team_history(first_documents(archive(spark, tables)))


def audit_stored_matches(spark: SparkSession, tables: str) -> DataFrame:
    """What the stored tables lack or hold beyond the archive's documents of
    the same revision."""
    documents = stage(_valid(spark, tables), "documents")
    chosen = loading.members_of_stored_revisions(docs.file_metadata(documents), ledger(spark, tables))
    documents = documents.join(chosen, ["file_number", "member_ordinal"], "left_semi")
    return audit.audit_matches(documents, matches(spark, tables), deliveries(spark, tables))


def chase_chances(spark: SparkSession, tables: str) -> DataFrame:
    """How likely later chases are to reach their target, after every over."""
    return forecasts.chase_chances(stage(forecasts.chase_situations(first_documents(archive(spark, tables))), "chases"))


def player_run_values(spark: SparkSession, tables: str) -> DataFrame:
    """What batters and bowlers add to the runs that a side can expect."""
    return run_values.player_run_values(stage(run_values.ball_states(ball_rows(first_documents(archive(spark, tables)))), "states"))
