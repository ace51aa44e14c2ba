"""Bowling wickets and legal balls per year, read from the archive's
documents (the stored delivery table keeps no wicket or extras details).

One match per file number (its first valid member, as the load keeps it).
Per delivery, the extras object says whether the ball was a wide or a
no-ball, and the wickets list names who was out and how.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import first_match_date, match_year
from scorebook.operators.toss import first_members
from scorebook.sources.documents import parse_members

# Dismissal kinds credited to the bowler under the Laws of Cricket; run outs,
# retirements, obstruction, handling the ball and timed out are not.
BOWLER_CREDITED_KINDS = ["bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"]

# Extras that do not count as a legal ball bowled.
NOT_LEGAL_BALL_EXTRAS = ["wides", "noballs"]


def is_legal(ball: Column) -> Column:
    """Whether a delivery of a document is neither a wide nor a no-ball."""
    kinds = F.coalesce(F.map_keys(ball["extras"]), F.array().cast("array<string>"))
    return ~F.arrays_overlap(kinds, F.lit(NOT_LEGAL_BALL_EXTRAS))


def delivery_detail_rows(archive: DataFrame) -> DataFrame:
    """Per JSON member, in one parse: keys, rejection reason, first date,
    gender and, per delivery, the bowler, whether the ball was legal, and
    the wickets credited to the bowler and in all."""
    parsed = parse_members(archive, details=True)
    flat = F.flatten(F.transform(
        "doc.innings",
        lambda inn: F.flatten(F.transform(
            inn["overs"],
            lambda ov: F.transform(
                ov["deliveries"],
                lambda d: F.struct(
                    d["bowler"].alias("bowler"),
                    is_legal(d).alias("legal"),
                    F.coalesce(F.size(F.filter(d["wickets"], lambda w: w["kind"].isin(BOWLER_CREDITED_KINDS))),
                               F.lit(0)).alias("credited"),
                    F.coalesce(F.size(d["wickets"]), F.lit(0)).alias("dismissals")))))))
    return parsed.select(
        "member_ordinal", "file_number", "reason",
        first_match_date(F.col("doc.info.dates")).alias("match_date"),
        F.col("doc.info.gender").alias("gender"),
        F.coalesce(flat, F.array().cast(
            "array<struct<bowler:string,legal:boolean,credited:int,dismissals:int>>")).alias("balls"))


def bowler_wicket_figures(rows: DataFrame) -> DataFrame:
    """Per (match_year, bowler, gender): deliveries, legal balls, wickets
    credited to the bowler, all dismissals off their bowling and balls per
    wicket (NULL without a wicket)."""
    kept = first_members(rows)
    balls = kept.select(match_year("match_date").alias("match_year"), "gender",
                        F.inline("balls"))
    figures = balls.groupBy("match_year", "bowler", "gender").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("legal"), 1)).alias("legal_balls"),
        F.sum("credited").cast("bigint").alias("wickets"),
        F.sum("dismissals").cast("bigint").alias("dismissals"))
    return figures.withColumn(
        "balls_per_wicket", F.try_divide(F.col("legal_balls").cast("double"), F.col("wickets")))
