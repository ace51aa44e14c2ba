"""Batting and bowling figures from the delivery table.

Deliveries are first reduced per match and player (map-side partial
aggregation shrinks the largest table roughly thirty-fold before any
shuffle), and only those per-match totals are joined to the match table for
year and gender. Adaptive execution turns the join into a broadcast when the
match side proves small.

Rules shared by the figures:

* Every delivery row counts, repeats and wides included; runs off the bat
  only, NULL runs ignored (a sum over only NULLs is NULL).
* Names group exactly, so namesakes of one gender merge.
* Deliveries whose match is missing from the match table drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import match_year, runs_per_six, strike_rate, year_range
from scorebook.operators.ranking import percent_rank_desc


def match_attributes(matches: DataFrame) -> DataFrame:
    """file_number with match_year and gender: the dimension joined to
    per-match totals."""
    return matches.select("file_number", match_year("match_date").alias("match_year"), "gender")


def batter_match_totals(innings: DataFrame) -> DataFrame:
    """Deliveries faced and runs off the bat per match and batter name."""
    return innings.groupBy("file_number", "batter").agg(
        F.count(F.lit(1)).alias("delivery_cnt"),
        F.sum("batter_runs").alias("total_batter_runs"))


def batter_year_totals(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Deliveries, runs off the bat and strike rate per match year, batter
    and gender, over all years."""
    per_match = batter_match_totals(innings).join(match_attributes(matches), "file_number")
    return (per_match
            .groupBy("match_year", "batter", "gender")
            .agg(F.sum("delivery_cnt").alias("delivery_cnt"),
                 F.sum("total_batter_runs").alias("total_batter_runs"))
            .withColumn("strike_rate", strike_rate("total_batter_runs", "delivery_cnt")))


def add_strike_rate_percentile(batter_years: DataFrame, buckets: int | None = None) -> DataFrame:
    """Add ``strike_rate_pctl`` = (rank - 1) / (n - 1) within (year, gender),
    rank by strike rate descending, ties sharing the lowest rank, NULLs last;
    0 for a partition of one row.

    A (year, gender) group holds one row per batter name, so by default it
    is ranked with one window. ``buckets`` splits each group's ranking over
    that many value ranges instead, for groups too large for one task.
    """
    return percent_rank_desc(batter_years, ["match_year", "gender"], "strike_rate",
                             "strike_rate_pctl", buckets)


def strike_rate_percentiles(matches: DataFrame, innings: DataFrame,
                            buckets: int | None = None) -> DataFrame:
    """Every batter-year with its relative strike-rate rank."""
    return add_strike_rate_percentile(batter_year_totals(matches, innings), buckets)


_BATTER_YEAR_COLUMNS = ["match_year", "batter", "gender", "delivery_cnt",
                        "total_batter_runs", "strike_rate"]


def restrict_to_matches(innings: DataFrame, matches: DataFrame) -> DataFrame:
    """Deliveries of the given matches only."""
    return innings.join(matches.select("file_number"), "file_number", "left_semi")


def top_strike_rate_batters(matches: DataFrame, innings: DataFrame,
                            year: int = 2019, fraction: float = 0.05,
                            buckets: int | None = None) -> DataFrame:
    """The top ``fraction`` of one year's batters by strike rate per gender,
    ties at the cut kept; sorted by gender (NULL first), then percentile."""
    year_matches = matches.where(year_range(year))
    ranked = strike_rate_percentiles(year_matches, restrict_to_matches(innings, year_matches), buckets)
    return (ranked.where(F.col("strike_rate_pctl") <= fraction)
            .orderBy(F.col("gender").asc_nulls_first(), F.col("strike_rate_pctl").asc())
            .select(*_BATTER_YEAR_COLUMNS))


def top_strike_rate_batters_all_years(matches: DataFrame, innings: DataFrame,
                                      fraction: float = 0.05,
                                      buckets: int | None = None) -> DataFrame:
    """The top ``fraction`` of batters by strike rate of every year and gender."""
    ranked = strike_rate_percentiles(matches, innings, buckets)
    return (ranked.where(F.col("strike_rate_pctl") <= fraction)
            .orderBy(F.col("match_year").asc(), F.col("gender").asc_nulls_first(),
                     F.col("strike_rate_pctl").asc())
            .select(*_BATTER_YEAR_COLUMNS))


def batter_career_totals(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Career matches, deliveries, runs and strike rate per batter and gender.

    After the per-match reduction each row is one (match, batter), so
    counting rows counts distinct matches without a distinct aggregate.
    """
    per_match = batter_match_totals(innings).join(
        matches.select("file_number", "gender"), "file_number")
    return (per_match.groupBy("batter", "gender")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum("delivery_cnt").alias("delivery_cnt"),
                 F.sum("total_batter_runs").alias("total_batter_runs"))
            .withColumn("strike_rate", strike_rate("total_batter_runs", "delivery_cnt")))


def bowler_year_figures(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Deliveries bowled, runs conceded and runs per six deliveries per match
    year, bowler and gender."""
    per_match = innings.groupBy("file_number", "bowler").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("total_runs").alias("runs_conceded"))
    return (per_match.join(match_attributes(matches), "file_number")
            .groupBy("match_year", "bowler", "gender")
            .agg(F.sum("deliveries").alias("deliveries"),
                 F.sum("runs_conceded").alias("runs_conceded"))
            .withColumn("runs_per_six", runs_per_six("runs_conceded", "deliveries")))


def batter_bowler_matchups(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Deliveries, runs off the bat and matches for every batter against every
    bowler, per gender."""
    per_match = innings.groupBy("file_number", "batter", "bowler").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("batter_runs").alias("batter_runs"))
    return (per_match.join(matches.select("file_number", "gender"), "file_number")
            .groupBy("batter", "bowler", "gender")
            .agg(F.sum("deliveries").alias("deliveries"),
                 F.sum("batter_runs").alias("batter_runs"),
                 F.count(F.lit(1)).alias("matches")))


def batting_partnerships(innings: DataFrame) -> DataFrame:
    """Runs and deliveries per unordered pair of batters at the crease
    together, per match and batting team."""
    pairs = (innings
             .where(F.col("batter").isNotNull() & F.col("non_striker").isNotNull()
                    & (F.col("batter") != F.col("non_striker")))
             .select("file_number", "team", "total_runs",
                     F.least("batter", "non_striker").alias("player_a"),
                     F.greatest("batter", "non_striker").alias("player_b")))
    return pairs.groupBy("file_number", "team", "player_a", "player_b").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("total_runs").alias("runs"))


def over_run_totals(innings: DataFrame) -> DataFrame:
    """Runs and deliveries per over of each batting team in each match, with
    the running total after each over. A NULL over counts only for itself."""
    per_over = innings.groupBy("file_number", "team", "over").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.coalesce(F.sum("total_runs"), F.lit(0)).cast("bigint").alias("runs"))
    w = (Window.partitionBy("file_number", "team")
         .orderBy(F.col("over").asc_nulls_last())
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = F.sum(F.when(F.col("over").isNotNull(), F.col("runs"))).over(w)
    return per_over.withColumn(
        "cumulative_runs",
        F.when(F.col("over").isNull(), F.col("runs")).otherwise(running).cast("bigint"))


def match_team_totals(innings: DataFrame) -> DataFrame:
    """Runs, runs off the bat, extras, deliveries and overs per batting team
    per match. Overs are counted after a per-over reduction, so no distinct
    aggregate is needed."""
    per_over = innings.groupBy("file_number", "team", "over").agg(
        F.sum("total_runs").alias("total_runs"),
        F.sum("batter_runs").alias("batter_runs"),
        F.sum("extras_runs").alias("extras_runs"),
        F.count(F.lit(1)).alias("deliveries"))
    zero = F.lit(0).cast("bigint")
    return per_over.groupBy("file_number", "team").agg(
        F.coalesce(F.sum("total_runs"), zero).alias("total_runs"),
        F.coalesce(F.sum("batter_runs"), zero).alias("batter_runs"),
        F.coalesce(F.sum("extras_runs"), zero).alias("extras_runs"),
        F.sum("deliveries").alias("deliveries"),
        F.count("over").alias("overs"))


def top_run_scorers_by_year(matches: DataFrame, innings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading run scorers per match year and gender, ties at the
    cut kept (rank with gaps, NULL runs last)."""
    w = Window.partitionBy("match_year", "gender").orderBy(F.col("total_batter_runs").desc_nulls_last())
    return (batter_year_totals(matches, innings)
            .withColumn("runs_rank", F.rank().over(w))
            .where(F.col("runs_rank") <= k)
            .select("match_year", "batter", "gender", "total_batter_runs",
                    "delivery_cnt", "runs_rank"))


def player_match_counts_by_year(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Matches per year and gender in which each name batted, bowled or stood
    at the non-striker's end."""
    appearances = (innings
                   .select("file_number",
                           F.explode(F.array_distinct(F.array("batter", "bowler", "non_striker")))
                           .alias("name"))
                   .where(F.col("name").isNotNull())
                   .distinct())
    return (appearances.join(match_attributes(matches), "file_number")
            .groupBy("match_year", "gender", "name")
            .agg(F.count(F.lit(1)).alias("matches")))


# Reference SQL (DuckDB) over tables registered as views under their names.

BATTER_CAREER_TOTALS_SQL = """
SELECT i.batter, m.gender, CAST(count(DISTINCT i.file_number) AS BIGINT) AS matches,
       CAST(count(*) AS BIGINT) AS delivery_cnt, CAST(sum(i.batter_runs) AS BIGINT) AS total_batter_runs,
       CAST(sum(i.batter_runs) AS BIGINT) * 100.0::DOUBLE / count(*) AS strike_rate
FROM innings i JOIN match_outcome m ON i.file_number = m.file_number
GROUP BY 1, 2
"""

BOWLER_YEAR_FIGURES_SQL = """
SELECT CAST(year(m.match_date) AS BIGINT) AS match_year, i.bowler, m.gender,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(i.total_runs) AS BIGINT) AS runs_conceded,
       CAST(sum(i.total_runs) AS BIGINT) * 6.0::DOUBLE / count(*) AS runs_per_six
FROM innings i JOIN match_outcome m ON i.file_number = m.file_number
GROUP BY 1, 2, 3
"""

BATTER_BOWLER_MATCHUPS_SQL = """
SELECT i.batter, i.bowler, m.gender, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(sum(i.batter_runs) AS BIGINT) AS batter_runs, CAST(count(DISTINCT i.file_number) AS BIGINT) AS matches
FROM innings i JOIN match_outcome m ON i.file_number = m.file_number
GROUP BY 1, 2, 3
"""

BATTING_PARTNERSHIPS_SQL = """
SELECT file_number, team, least(batter, non_striker) AS player_a, greatest(batter, non_striker) AS player_b,
       CAST(count(*) AS BIGINT) AS deliveries, CAST(sum(total_runs) AS BIGINT) AS runs
FROM innings
WHERE batter IS NOT NULL AND non_striker IS NOT NULL AND batter <> non_striker
GROUP BY 1, 2, 3, 4
"""

OVER_RUN_TOTALS_SQL = """
WITH per_over AS (
  SELECT file_number, team, "over", CAST(count(*) AS BIGINT) AS deliveries,
         CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS runs
  FROM innings GROUP BY 1, 2, 3
)
SELECT a.file_number, a.team, a."over", a.deliveries, a.runs,
       CASE WHEN a."over" IS NULL THEN a.runs ELSE
         (SELECT CAST(sum(b.runs) AS BIGINT) FROM per_over b
          WHERE b.file_number = a.file_number AND b.team IS NOT DISTINCT FROM a.team AND b."over" <= a."over")
       END AS cumulative_runs
FROM per_over a
"""

MATCH_TEAM_TOTALS_SQL = """
SELECT file_number, team,
       CAST(coalesce(sum(total_runs), 0) AS BIGINT) AS total_runs,
       CAST(coalesce(sum(batter_runs), 0) AS BIGINT) AS batter_runs,
       CAST(coalesce(sum(extras_runs), 0) AS BIGINT) AS extras_runs,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT "over") AS BIGINT) AS overs
FROM innings GROUP BY 1, 2
"""

PLAYER_MATCH_COUNTS_BY_YEAR_SQL = """
WITH names AS (
  SELECT file_number, batter AS name FROM innings
  UNION SELECT file_number, bowler FROM innings
  UNION SELECT file_number, non_striker FROM innings
)
SELECT CAST(year(m.match_date) AS BIGINT) AS match_year, m.gender, n.name, CAST(count(DISTINCT n.file_number) AS BIGINT) AS matches
FROM names n JOIN match_outcome m ON n.file_number = m.file_number
WHERE n.name IS NOT NULL
GROUP BY 1, 2, 3
"""
