"""Reports on people, read from the documents' deliveries and rosters:
batting cards, careers and spells with teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.functions import first_match_date
from scorebook.operators.balls import extra_runs, has_extra, is_dismissal
from scorebook.operators.documents import roster_registry_players
from scorebook.operators.wickets import BOWLER_CREDITED_KINDS, NOT_LEGAL_BALL_EXTRAS


def scorecards(balls: DataFrame) -> DataFrame:
    """The batting card of every innings over ``ball_rows``.

    One row per innings and name that was at the crease, in order of first
    appearance (a delivery's batter before the non-striker). Runs, balls and
    boundaries are combined before the shuffle, so a long innings costs no
    more than a short one.
    """
    innings, runs = ["file_number", "innings_number", "team"], F.coalesce("batter_runs", F.lit(0))

    def at_crease(name: str, end: int) -> F.Column:
        bats = F.lit(end == 0)
        return F.struct(
            F.col(name).alias("name"), F.struct("place", F.lit(end).alias("end")).alias("seen"),
            F.when(bats, runs).otherwise(0).alias("runs"), (bats & ~has_extra("wides")).alias("faced"),
            (bats & (runs == 4)).alias("four"), (bats & (runs == 6)).alias("six"),
            F.lit(None).cast("struct<place:struct<over:int,ball:int>,entry:int,kind:string,bowler:string>").alias("out"))

    def dismissed(wicket: F.Column, entry: F.Column) -> F.Column:
        return F.struct(
            wicket["name"].alias("name"), F.lit(None).cast("struct<place:struct<over:int,ball:int>,end:int>").alias("seen"),
            F.lit(0).cast("bigint").alias("runs"), F.lit(False).alias("faced"), F.lit(False).alias("four"), F.lit(False).alias("six"),
            F.struct("place", entry.alias("entry"), wicket["kind"].alias("kind"), F.col("bowler").alias("bowler")).alias("out"))

    people = F.concat(F.array(at_crease("batter", 0), at_crease("non_striker", 1)), F.transform("wickets", dismissed))
    card = (balls.select(*innings, F.inline(people)).where("name is not null")
            .groupBy(*innings, "name").agg(
                F.min("seen").alias("seen"), F.sum("runs").alias("runs"), F.count_if("faced").alias("balls_faced"),
                F.count_if("four").alias("fours"), F.count_if("six").alias("sixes"), F.max("out").alias("out"))
            .where("seen is not null"))
    position = F.row_number().over(Window.partitionBy("file_number", "innings_number").orderBy("seen"))
    return card.select("file_number", "innings_number", "name", "team", position.cast("bigint").alias("batting_position"),
                       "runs", "balls_faced", "fours", "sixes",
                       F.col("out.kind").alias("dismissal"), F.col("out.bowler").alias("dismissal_bowler"))


def career_records(balls: DataFrame) -> DataFrame:
    """Batting and bowling career of each player id over ``ball_rows``.

    Deliveries are combined per person and innings first, which gives the
    highest score; a person is then a few thousand rows at most.
    """
    def part(who: str, **values: F.Column) -> F.Column:
        counted = {"runs": None, "faced": 0, "bowled": 0, "conceded": 0, "wickets": 0, "dismissals": 0} | values
        return F.struct(F.col(who).alias("id"), F.lit(True).alias("played"), *[
            (value if isinstance(value, F.Column) else F.lit(value)).cast("bigint").alias(name) for name, value in counted.items()])

    conceded = F.coalesce("batter_runs", F.lit(0)) + extra_runs("wides") + extra_runs("noballs")
    credited = F.size(F.filter("wickets", lambda w: w["kind"].isin(BOWLER_CREDITED_KINDS)))
    parts = F.array(
        part("batter_id", runs=F.coalesce("batter_runs", F.lit(0)), faced=(~has_extra("wides"))),
        part("non_striker_id"),
        part("bowler_id", bowled=~has_extra(*NOT_LEGAL_BALL_EXTRAS), conceded=conceded, wickets=credited))
    zero = F.lit(0).cast("bigint")
    outs = F.transform(F.filter("wickets", lambda w: is_dismissal(w["kind"])), lambda w: F.struct(
        w["id"].alias("id"), F.lit(False).alias("played"), F.lit(None).cast("bigint").alias("runs"), zero.alias("faced"),
        zero.alias("bowled"), zero.alias("conceded"), zero.alias("wickets"), F.lit(1).cast("bigint").alias("dismissals")))
    sums = ["runs", "faced", "bowled", "conceded", "wickets", "dismissals"]
    per_innings = (balls.select("file_number", "innings_number", F.inline(F.concat(parts, outs))).where("id is not null")
                   .groupBy("id", "file_number", "innings_number")
                   .agg(F.max("played").alias("played"), *[F.sum(name).alias(name) for name in sums]))
    total = (per_innings.groupBy("id").agg(
        F.count_distinct(F.when(F.col("played"), F.col("file_number"))).alias("matches"),
        F.max("runs").alias("highest_score"), *[F.coalesce(F.sum(name), zero).alias(name) for name in sums])
        .where("matches > 0"))
    average = lambda runs, outs: F.try_divide(F.col(runs).cast("double"), F.col(outs))
    return total.select(
        "id", "matches", "runs", F.col("faced").alias("balls_faced"), "highest_score", "dismissals",
        average("runs", "dismissals").alias("batting_average"), F.col("bowled").alias("balls_bowled"),
        F.col("conceded").alias("runs_conceded"), "wickets", average("conceded", "wickets").alias("bowling_average"))


def team_history(documents: DataFrame) -> DataFrame:
    """Each player's spells with their teams, in order of time.

    A spell is an unbroken run of matches listed for one team; a return to a
    former team starts a new one. A person's matches are sorted in one task;
    they are a few thousand at most.
    """
    dates = documents.select("file_number", first_match_date("doc.info.dates").alias("match_date"))
    listed = (roster_registry_players(documents).where("id is not null")
              .groupBy("id", "file_number", "team").agg(F.min("team_position").alias("team_position"))
              .join(dates, "file_number"))
    in_order = Window.partitionBy("id").orderBy("match_date", "file_number", "team_position")
    starts = F.coalesce(F.lag("team").over(in_order) != F.col("team"), F.lit(True))
    spells = (listed.withColumn("starts", starts.cast("bigint"))
              .withColumn("spell", F.sum("starts").over(in_order)))
    return (spells.groupBy("id", "spell", "team")
            .agg(F.min("match_date").alias("from_date"), F.max("match_date").alias("to_date"), F.count(F.lit(1)).alias("matches"))
            .select("id", "spell", "team", "from_date", "to_date", "matches"))
