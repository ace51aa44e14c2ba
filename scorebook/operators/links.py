"""Link the names in stored deliveries to player ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def player_links(matches: DataFrame, innings: DataFrame, players: DataFrame) -> DataFrame:
    """One row per file, team and name at the crease or bowling, with the
    number of candidate ids and the id if one can be told.

    Candidates are players of that name whose gender fits the match's; a NULL
    gender fits any. Of several candidates, the one stored for this team
    counts. A bowler belongs to the match's other team, NULL if there isn't
    exactly one. Deliveries are reduced to distinct names before any join, and
    each name meets one row of namesakes.
    """
    roles = F.array(*[F.struct(F.col(who).alias("name"), F.lit(who == "bowler").alias("bowls"))
                      for who in ("batter", "non_striker", "bowler")])
    named = (innings.select("file_number", F.col("team").alias("batting"), F.inline(roles))
             .where("name is not null").distinct())
    teams = F.array_distinct(F.array_compact(F.array("team_1", "team_2")))
    sides = matches.select("file_number", "gender", teams.alias("teams"))
    others = F.filter("teams", lambda team: team != F.col("batting"))
    team = F.when(~F.col("bowls"), F.col("batting")).when(F.size(others) == 1, F.get(others, 0))
    people = (named.join(sides, "file_number", "left")
              .select("file_number", team.alias("team"), "name", "gender").distinct())

    namesakes = (players.where("id is not null and name is not null").groupBy("name")
                 .agg(F.collect_set(F.struct("id", F.col("gender").alias("sex"), F.col("team").alias("side"))).alias("namesakes")))
    fitting = F.filter("namesakes", lambda p: F.coalesce(p["sex"] == F.col("gender"), F.lit(True)))
    ids = lambda entries: F.array_distinct(F.transform(entries, lambda p: p["id"]))
    of_team = F.filter("fitting", lambda p: p["side"] == F.col("team"))
    only = lambda found: F.when(F.size(found) == 1, F.get(found, 0))
    linked = people.join(namesakes, "name", "left").withColumn("fitting", fitting)
    return linked.select(
        "file_number", "team", "name", F.coalesce(F.size(ids("fitting")), F.lit(0)).cast("bigint").alias("candidates"),
        F.coalesce(only(ids("fitting")), only(ids(of_team))).alias("player_id"))


# Reference SQL (DuckDB) for the links, over match_outcome, innings and players.
PLAYER_LINKS_SQL = """
WITH named AS (
    SELECT file_number, team AS batting, batter AS name, false AS bowls FROM innings
    UNION SELECT file_number, team, non_striker, false FROM innings
    UNION SELECT file_number, team, bowler, true FROM innings
), people AS (
    SELECT DISTINCT n.file_number, n.name, m.gender,
           CASE WHEN NOT bowls THEN batting WHEN len(others) = 1 THEN others[1] END AS team
    FROM named n LEFT JOIN match_outcome m USING (file_number),
         LATERAL (SELECT list_distinct(list_filter([team_1, team_2], lambda t: t <> batting)) AS others)
    WHERE n.name IS NOT NULL
)
SELECT p.file_number, p.team, p.name, count(DISTINCT c.id) AS candidates,
       CASE WHEN count(DISTINCT c.id) = 1 THEN min(c.id)
            WHEN count(DISTINCT c.id) FILTER (c.team = p.team) = 1
            THEN min(c.id) FILTER (c.team = p.team) END AS player_id
FROM people p LEFT JOIN players c
  ON c.name = p.name AND c.id IS NOT NULL AND coalesce(c.gender = p.gender, true)
GROUP BY p.file_number, p.team, p.name
"""
