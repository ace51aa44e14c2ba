"""Data-quality checks over the stored tables.

Each check reduces its inputs before joining them (distinct keys or per-key
counts), so joins and anti-joins shuffle key columns only, never whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import match_year
from scorebook.sources.schemas import TABLE_KEYS

_DELIVERY_COLUMNS = ["file_number", "team", "over", "delivery", "batter", "bowler",
                     "non_striker", "batter_runs", "extras_runs", "total_runs"]


def check_delivery_runs(innings: DataFrame) -> DataFrame:
    """Distinct delivery rows whose run columns are missing or whose total is
    not runs off the bat plus extras, with how many copies the table holds."""
    runs = [F.col(c) for c in ("batter_runs", "extras_runs", "total_runs")]
    missing = runs[0].isNull() | runs[1].isNull() | runs[2].isNull()
    mismatch = runs[2] != runs[0] + runs[1]
    flagged = innings.where(missing | mismatch)
    return (flagged.groupBy(*innings.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(*_DELIVERY_COLUMNS,
                    F.when(missing, "missing").otherwise("mismatch").alias("problem"),
                    "copies"))


def matches_without_deliveries(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Stored matches that have no delivery rows."""
    with_deliveries = innings.select("file_number").distinct()
    return (matches.join(with_deliveries, "file_number", "left_anti")
            .select("file_number", "match_date", "gender", "team_1", "team_2", "winner"))


def orphan_deliveries(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Delivery counts per file number that has no match row."""
    counts = innings.groupBy("file_number").agg(F.count(F.lit(1)).alias("deliveries"))
    return counts.join(matches.select("file_number"), "file_number", "left_anti")


def ledger_match_reconciliation(ledger: DataFrame, matches: DataFrame) -> DataFrame:
    """File numbers recorded in only one of the ledger and the match table."""
    in_ledger = (ledger.where(F.col("file_number").isNotNull())
                 .select("file_number").distinct().withColumn("in_ledger", F.lit(True)))
    in_matches = (matches.where(F.col("file_number").isNotNull())
                  .select("file_number").distinct().withColumn("in_matches", F.lit(True)))
    both = in_ledger.join(in_matches, "file_number", "full_outer")
    return (both.where(F.col("in_ledger").isNull() | F.col("in_matches").isNull())
            .select("file_number",
                    F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
                    F.coalesce("in_matches", F.lit(False)).alias("in_matches")))


def key_problems(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """NULL or repeated values of one key column."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    return (counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("key_value"),
                    "row_count"))


def check_table_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key problems of the ledger, match and player tables, one row per table
    and offending key value."""
    parts = [key_problems(tables[name], name, key) for name, key in TABLE_KEYS.items()]
    return reduce(DataFrame.unionByName, parts)


def namesake_players(players: DataFrame) -> DataFrame:
    """(name, gender) pairs held by two or more distinct player ids."""
    ids = (players.where(F.col("id").isNotNull())
           .select("name", "gender", "id").distinct())
    return (ids.groupBy("name", "gender")
            .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n") >= 2)
            .select("name", "gender", "ids"))


def yearly_match_summary(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Per match year and gender: matches, decided matches, distinct teams and
    delivery rows recorded."""
    m = matches.select("file_number", match_year("match_date").alias("match_year"),
                       "gender", "winner", "team_1", "team_2")
    per_match = innings.groupBy("file_number").agg(F.count(F.lit(1)).alias("n"))
    counts = (m.join(per_match, "file_number", "left")
              .groupBy("match_year", "gender")
              .agg(F.count(F.lit(1)).alias("matches"),
                   F.count("winner").alias("decided_matches"),
                   F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("deliveries")))
    teams = (m.select("match_year", "gender", F.explode(F.array("team_1", "team_2")).alias("team"))
             .where(F.col("team").isNotNull())
             .distinct()
             .groupBy("match_year", "gender")
             .agg(F.count(F.lit(1)).alias("teams")))
    joined = counts.join(teams, (counts.match_year == teams.match_year)
                         & counts.gender.eqNullSafe(teams.gender), "left")
    return joined.select(counts.match_year, counts.gender, "matches", "decided_matches",
                         F.coalesce(teams.teams, F.lit(0).cast("bigint")).alias("teams"),
                         "deliveries")


# Reference SQL (DuckDB) over tables registered as views under their names.

CHECK_DELIVERY_RUNS_SQL = """
SELECT file_number, team, "over", delivery, batter, bowler, non_striker, batter_runs, extras_runs, total_runs,
       CASE WHEN batter_runs IS NULL OR extras_runs IS NULL OR total_runs IS NULL THEN 'missing' ELSE 'mismatch' END AS problem,
       CAST(count(*) AS BIGINT) AS copies
FROM innings
WHERE batter_runs IS NULL OR extras_runs IS NULL OR total_runs IS NULL OR total_runs <> batter_runs + extras_runs
GROUP BY file_number, team, "over", delivery, batter, bowler, non_striker, extras_type, extras_count,
         wicket_type, wicket_player, wicket_fielder, batter_runs, extras_runs, total_runs,
         create_dt_tm, updt_cnt, updt_dt_tm
"""

MATCHES_WITHOUT_DELIVERIES_SQL = """
SELECT file_number, match_date, gender, team_1, team_2, winner FROM match_outcome m
WHERE NOT EXISTS (SELECT 1 FROM innings i WHERE i.file_number = m.file_number)
"""

ORPHAN_DELIVERIES_SQL = """
SELECT file_number, CAST(count(*) AS BIGINT) AS deliveries FROM innings i
WHERE NOT EXISTS (SELECT 1 FROM match_outcome m WHERE m.file_number = i.file_number)
GROUP BY 1
"""

LEDGER_MATCH_RECONCILIATION_SQL = """
WITH l AS (SELECT DISTINCT file_number FROM file_processed WHERE file_number IS NOT NULL),
     m AS (SELECT DISTINCT file_number FROM match_outcome WHERE file_number IS NOT NULL)
SELECT coalesce(l.file_number, m.file_number) AS file_number,
       l.file_number IS NOT NULL AS in_ledger, m.file_number IS NOT NULL AS in_matches
FROM l FULL OUTER JOIN m ON l.file_number = m.file_number
WHERE l.file_number IS NULL OR m.file_number IS NULL
"""

CHECK_TABLE_KEYS_SQL = """
SELECT 'file_processed' AS table_name, CAST(file_number AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM file_processed GROUP BY file_number HAVING file_number IS NULL OR count(*) > 1
UNION ALL
SELECT 'match_outcome', CAST(file_number AS VARCHAR), CAST(count(*) AS BIGINT)
FROM match_outcome GROUP BY file_number HAVING file_number IS NULL OR count(*) > 1
UNION ALL
SELECT 'players', id, CAST(count(*) AS BIGINT)
FROM players GROUP BY id HAVING id IS NULL OR count(*) > 1
"""

NAMESAKE_PLAYERS_SQL = """
SELECT name, gender, list_sort(list(DISTINCT id)) AS ids
FROM players WHERE id IS NOT NULL
GROUP BY name, gender HAVING count(DISTINCT id) >= 2
"""

YEARLY_MATCH_SUMMARY_SQL = """
WITH per_match AS (SELECT file_number, count(*) AS n FROM innings GROUP BY 1),
m AS (SELECT *, CAST(year(match_date) AS BIGINT) AS match_year FROM match_outcome),
teams AS (
  SELECT match_year, gender, count(DISTINCT team) AS teams FROM (
    SELECT match_year, gender, team_1 AS team FROM m UNION ALL SELECT match_year, gender, team_2 FROM m
  ) GROUP BY 1, 2
),
counts AS (
  SELECT m.match_year, m.gender, count(*) AS matches, count(m.winner) AS decided_matches,
         coalesce(sum(p.n), 0) AS deliveries
  FROM m LEFT JOIN per_match p ON m.file_number = p.file_number
  GROUP BY 1, 2
)
SELECT c.match_year, c.gender, CAST(c.matches AS BIGINT) AS matches,
       CAST(c.decided_matches AS BIGINT) AS decided_matches,
       CAST(coalesce(t.teams, 0) AS BIGINT) AS teams, CAST(c.deliveries AS BIGINT) AS deliveries
FROM counts c LEFT JOIN teams t ON c.match_year = t.match_year AND c.gender IS NOT DISTINCT FROM t.gender
"""
