"""Match facts the stored tables do not keep - the toss and the venue - read
from the archive's documents.

Each report takes one match per file number (its first valid member, as the
load keeps it).

* Toss results per year, gender and the toss winner's decision: does
  winning the toss win the match?
* Win records per venue, team and gender, with the rules of the yearly
  records (teams from all matches, only decided matches played).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.functions import first_match_date, match_year, win_pct
from scorebook.operators.loading import first_valid_ordinals
from scorebook.operators.teams import win_records
from scorebook.sources.documents import parse_members

def match_fact_rows(archive: DataFrame) -> DataFrame:
    """Per JSON member, in one parse: keys, rejection reason, first date,
    gender, first two teams, winner, the toss and the venue."""
    parsed = parse_members(archive, details=True)
    info = F.col("doc.info")
    return parsed.select(
        "member_ordinal", "file_number", "reason",
        first_match_date(info["dates"]).alias("match_date"),
        info["gender"].alias("gender"),
        F.get(info["teams"], 0).alias("team_1"),
        F.get(info["teams"], 1).alias("team_2"),
        info["outcome"]["winner"].alias("winner"),
        info["toss"].alias("toss"),
        info["venue"].alias("venue"))


def first_members(rows: DataFrame) -> DataFrame:
    """Valid rows of the first valid member of each file number."""
    first = first_valid_ordinals(rows).withColumnRenamed("first_member_ordinal", "member_ordinal")
    return rows.where(F.col("reason").isNull()).join(first, ["file_number", "member_ordinal"], "left_semi")


def venue_win_records(rows: DataFrame) -> DataFrame:
    """Games won and win share per venue, team and gender over
    ``match_fact_rows``; a NULL venue is its own group and counts no game."""
    return (win_records(first_members(rows), ["venue"])
            .select("venue", "team", "gender", "games_won", "win_pct"))


def toss_decision_outcomes(rows: DataFrame) -> DataFrame:
    """Per (match_year, gender, decision) over ``match_fact_rows``: matches, decided
    matches, matches the toss winner won, and that share of decided matches
    (half up, four places; NULL with none decided)."""
    kept = first_members(rows)
    won = F.col("winner") == F.col("toss.winner")
    return (kept.groupBy(match_year("match_date").alias("match_year"), "gender",
                         F.col("toss.decision").alias("decision"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count("winner").alias("decided"),
                 F.count(F.when(won, 1)).alias("toss_winner_won"))
            .withColumn("toss_win_share", win_pct("toss_winner_won", "decided")))
