"""Longest winning streak of each team, per gender, over all its matches.

A streak is a run of consecutive wins in match order (date, then file
number); a loss or an undecided match ends it.

A window over each team's whole history would put every match of a team in
one task, and one team may play a fifth of all matches. The streak is
instead found in two phases:

1. Matches are cut into calendar buckets (a month by default). Within each
   (team, gender, bucket) a small window numbers the wins between non-wins,
   and one grouping gives the bucket's wins before its first non-win
   (prefix), after its last non-win (suffix), its longest inner run and
   whether it held wins only.
2. Per (team, gender) only the bucket summaries remain - a few hundred rows
   for decades of matches. A run crossing buckets is a suffix, then whole
   all-win buckets, then the next prefix; numbering buckets by the count of
   non-all-win buckets so far groups each such chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_summaries(results: DataFrame, granularity: str) -> DataFrame:
    keys = ["team", "gender", "bucket"]
    rows = results.select(
        "team", "gender", "match_date", "file_number",
        F.date_trunc(granularity, F.col("match_date")).alias("bucket"),
        (F.col("result") == "won").alias("won"))
    in_bucket = Window.partitionBy(*keys).orderBy("match_date", "file_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    islands = rows.withColumn("island", F.sum(F.when(~F.col("won"), 1).otherwise(0)).over(in_bucket))
    per_island = islands.groupBy(*keys, "island").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("won"), 1)).alias("run"))
    return per_island.groupBy(*keys).agg(
        F.sum("n").alias("matches"),
        F.sum("run").alias("wins"),
        F.max("island").alias("non_wins"),
        F.max("run").alias("best"),
        F.sum(F.when(F.col("island") == 0, F.col("run")).otherwise(0)).alias("prefix"),
        F.max(F.struct("island", "run")).getField("run").alias("suffix"))


def longest_winning_streaks(matches: DataFrame, granularity: str = "month") -> DataFrame:
    """Per (team, gender): matches, wins and the longest run of consecutive
    wins in match order."""
    teams_of_match = F.array_distinct(F.filter(F.array("team_1", "team_2"), lambda t: t.isNotNull()))
    results = (matches.select("file_number", "match_date", "gender", "winner",
                              F.explode(teams_of_match).alias("team"))
               .withColumn("result", F.when(F.col("winner") == F.col("team"), "won").otherwise("other")))
    buckets = _bucket_summaries(results, granularity).withColumn(
        "all_won", F.col("non_wins") == 0)
    series = Window.partitionBy("team", "gender").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumn("chain", F.sum(F.when(~F.col("all_won"), 1).otherwise(0)).over(series))
    # Each chain: the suffix of its opening bucket, its all-win buckets, and
    # the prefix of the bucket that opens the next chain.
    chains = buckets.groupBy("team", "gender", "chain").agg(
        F.sum(F.when(~F.col("all_won"), F.col("suffix")).otherwise(0)).alias("opening"),
        F.sum(F.when(F.col("all_won"), F.col("matches")).otherwise(0)).alias("middle"))
    closers = (buckets.where(~F.col("all_won"))
               .select("team", "gender", (F.col("chain") - 1).alias("chain"),
                       F.col("prefix").alias("closing")))
    cond = ((chains.team == closers.team) & chains.gender.eqNullSafe(closers.gender)
            & (chains.chain == closers.chain))
    chain_runs = (chains.join(closers, cond, "left")
                  .select(chains.team, chains.gender,
                          (F.col("opening") + F.col("middle") + F.coalesce("closing", F.lit(0)))
                          .alias("run")))
    longest_chain = chain_runs.groupBy("team", "gender").agg(F.max("run").alias("chain_best"))
    totals = buckets.groupBy("team", "gender").agg(
        F.sum("matches").alias("matches"), F.sum("wins").alias("wins"),
        F.max("best").alias("bucket_best"))
    joined = totals.join(longest_chain, (totals.team == longest_chain.team)
                         & totals.gender.eqNullSafe(longest_chain.gender), "left")
    return joined.select(
        totals.team, totals.gender,
        F.col("matches").cast("bigint").alias("matches"),
        F.col("wins").cast("bigint").alias("wins"),
        F.greatest("bucket_best", F.coalesce("chain_best", F.lit(0))).cast("bigint")
        .alias("longest_win_streak"))


# Reference SQL (DuckDB): the same streaks with one window per team.
LONGEST_WINNING_STREAKS_SQL = """
WITH sides AS (
  SELECT file_number, match_date, gender, team_1 AS team, winner FROM match_outcome WHERE team_1 IS NOT NULL
  UNION ALL
  SELECT file_number, match_date, gender, team_2, winner FROM match_outcome
  WHERE team_2 IS NOT NULL AND team_2 IS DISTINCT FROM team_1
),
ordered AS (
  SELECT *, coalesce(winner = team, false) AS won,
         sum(CASE WHEN coalesce(winner = team, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY team, gender ORDER BY match_date, file_number ROWS UNBOUNDED PRECEDING) AS island
  FROM sides
),
runs AS (
  SELECT team, gender, island, count(*) AS n, count(*) FILTER (WHERE won) AS run
  FROM ordered GROUP BY team, gender, island
)
SELECT team, gender, CAST(sum(n) AS BIGINT) AS matches, CAST(sum(run) AS BIGINT) AS wins,
       CAST(max(run) AS BIGINT) AS longest_win_streak
FROM runs GROUP BY team, gender
"""
