"""Report jobs: each reads the stored tables from a tables folder and
returns the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.operators import batting, forecasts, quality, ratings, teams
from scorebook.operators.streaks import longest_winning_streaks as _streaks
from scorebook.operators.approximate import (
    approx_distinct_batters_per_year as _approx_distinct,
    approx_strike_rate_quantiles as _approx_quantiles,
    approx_top_strike_rate_batters as _approx_top,
)
from scorebook.operators.links import player_links
from scorebook.plans.staging import stage
from scorebook.sources.tables import deliveries, ledger, matches, players


# Team records ---------------------------------------------------------------

def team_win_records(spark: SparkSession, tables: str) -> DataFrame:
    return teams.team_win_records(matches(spark, tables))


def top_win_pct_teams(spark: SparkSession, tables: str, year: int = 2019) -> DataFrame:
    return teams.top_win_pct_teams(matches(spark, tables), year)


def distinct_team_years(spark: SparkSession, tables: str) -> DataFrame:
    return teams.distinct_team_years(matches(spark, tables))


def decided_matches(spark: SparkSession, tables: str) -> DataFrame:
    return teams.decided_matches(matches(spark, tables))


def team_match_results(spark: SparkSession, tables: str) -> DataFrame:
    return teams.team_match_results(matches(spark, tables))


def games_played_per_team_year(spark: SparkSession, tables: str) -> DataFrame:
    return teams.games_played_per_team_year(matches(spark, tables))


def games_won_per_team_year(spark: SparkSession, tables: str) -> DataFrame:
    return teams.games_won_per_team_year(matches(spark, tables))


def rank_teams_by_win_pct(spark: SparkSession, tables: str) -> DataFrame:
    return teams.rank_teams_by_win_pct(matches(spark, tables))


def win_pct_leaders_all_years(spark: SparkSession, tables: str) -> DataFrame:
    return teams.win_pct_leaders_all_years(matches(spark, tables))


def head_to_head_records(spark: SparkSession, tables: str) -> DataFrame:
    return teams.head_to_head_records(matches(spark, tables))


def team_win_records_by_season(spark: SparkSession, tables: str) -> DataFrame:
    return teams.team_win_records_by_season(matches(spark, tables))


def team_career_win_records(spark: SparkSession, tables: str) -> DataFrame:
    return teams.team_career_win_records(matches(spark, tables))


def longest_winning_streaks(spark: SparkSession, tables: str) -> DataFrame:
    return _streaks(matches(spark, tables))


# Batting and bowling ----------------------------------------------------------

def batter_match_totals(spark: SparkSession, tables: str) -> DataFrame:
    return batting.batter_match_totals(deliveries(spark, tables))


def batter_year_totals(spark: SparkSession, tables: str) -> DataFrame:
    return batting.batter_year_totals(matches(spark, tables), deliveries(spark, tables))


def strike_rate_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return batting.strike_rate_percentiles(matches(spark, tables), deliveries(spark, tables))


def top_strike_rate_batters(spark: SparkSession, tables: str, year: int = 2019,
                            fraction: float = 0.05) -> DataFrame:
    return batting.top_strike_rate_batters(matches(spark, tables), deliveries(spark, tables),
                                           year, fraction)


def top_strike_rate_batters_all_years(spark: SparkSession, tables: str,
                                      fraction: float = 0.05) -> DataFrame:
    return batting.top_strike_rate_batters_all_years(
        matches(spark, tables), deliveries(spark, tables), fraction)


def batter_career_totals(spark: SparkSession, tables: str) -> DataFrame:
    return batting.batter_career_totals(matches(spark, tables), deliveries(spark, tables))


def bowler_year_figures(spark: SparkSession, tables: str) -> DataFrame:
    return batting.bowler_year_figures(matches(spark, tables), deliveries(spark, tables))


def batting_partnerships(spark: SparkSession, tables: str) -> DataFrame:
    return batting.batting_partnerships(deliveries(spark, tables))


def over_run_totals(spark: SparkSession, tables: str) -> DataFrame:
    return batting.over_run_totals(deliveries(spark, tables))


def match_team_totals(spark: SparkSession, tables: str) -> DataFrame:
    return batting.match_team_totals(deliveries(spark, tables))


def batter_bowler_matchups(spark: SparkSession, tables: str) -> DataFrame:
    return batting.batter_bowler_matchups(matches(spark, tables), deliveries(spark, tables))


def top_run_scorers_by_year(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return batting.top_run_scorers_by_year(matches(spark, tables), deliveries(spark, tables), k)


def player_match_counts_by_year(spark: SparkSession, tables: str) -> DataFrame:
    return batting.player_match_counts_by_year(matches(spark, tables), deliveries(spark, tables))


def approx_top_strike_rate_batters(spark: SparkSession, tables: str,
                                   fraction: float = 0.05) -> DataFrame:
    return _approx_top(matches(spark, tables), deliveries(spark, tables), fraction)


def approx_distinct_batters_per_year(spark: SparkSession, tables: str) -> DataFrame:
    return _approx_distinct(matches(spark, tables), deliveries(spark, tables))


def approx_strike_rate_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    return _approx_quantiles(matches(spark, tables), deliveries(spark, tables))


# Data quality -----------------------------------------------------------------

def yearly_match_summary(spark: SparkSession, tables: str) -> DataFrame:
    return quality.yearly_match_summary(matches(spark, tables), deliveries(spark, tables))


def check_delivery_runs(spark: SparkSession, tables: str) -> DataFrame:
    return quality.check_delivery_runs(deliveries(spark, tables))


def matches_without_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return quality.matches_without_deliveries(matches(spark, tables), deliveries(spark, tables))


def orphan_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return quality.orphan_deliveries(matches(spark, tables), deliveries(spark, tables))


def ledger_match_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    return quality.ledger_match_reconciliation(ledger(spark, tables), matches(spark, tables))


def check_table_keys(spark: SparkSession, tables: str) -> DataFrame:
    return quality.check_table_keys({
        "file_processed": ledger(spark, tables),
        "match_outcome": matches(spark, tables),
        "players": players(spark, tables),
    })


def namesake_players(spark: SparkSession, tables: str) -> DataFrame:
    return quality.namesake_players(players(spark, tables))


def link_stored_players(spark: SparkSession, tables: str) -> DataFrame:
    """Write the links between names in stored deliveries and player ids as a
    table below the checkpoint folder, and return it."""
    return stage(player_links(matches(spark, tables), deliveries(spark, tables), players(spark, tables)), "player-links")


def adjusted_scoring_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Scoring rates of batters and bowlers, corrected for whom they faced."""
    return ratings.adjusted_scoring_rates(matches(spark, tables), deliveries(spark, tables))


def team_strength_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Teams rated by their results and the strength of their opponents."""
    return ratings.team_strengths(matches(spark, tables))


def projected_innings_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Final totals of later sides, projected from their first 20 overs."""
    return forecasts.projected_totals(matches(spark, tables), deliveries(spark, tables))


def match_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    """Winners of later matches, forecast from earlier ones."""
    return forecasts.match_forecasts(matches(spark, tables))
