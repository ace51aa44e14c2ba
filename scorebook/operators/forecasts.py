"""Forecasts learned from earlier matches and set against later ones."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import first_match_date
from scorebook.operators.balls import is_dismissal
from scorebook.operators.ratings import team_strengths
from scorebook.operators.regression import fitted
from scorebook.sources.documents import computed_once

SPLIT = datetime.date(2022, 1, 1)


def projected_totals(matches: DataFrame, innings: DataFrame, split: datetime.date = SPLIT) -> DataFrame:
    """Final totals of the sides of later matches, projected from their first
    20 overs.

    The projection is the straight line that fits the sides of matches before
    ``split`` best. Sides that never came to over 20 are left out. Without
    earlier sides there is nothing to learn from, and the result is empty.
    """
    runs = F.coalesce("total_runs", F.lit(0))
    sides = (innings.where("file_number is not null and team is not null").groupBy("file_number", "team")
             .agg(F.sum(F.when(F.col("over").between(0, 19), runs).otherwise(0)).alias("runs_after_20"),
                  F.sum(runs).alias("final_total"), F.max("over").alias("last_over"))
             .where("last_over >= 20").join(matches.select("file_number", "match_date"), "file_number"))
    line = fitted(sides.where(F.col("match_date") < split), ["runs_after_20"], "final_total")
    later = sides.where(F.col("match_date") >= split if line is not None else F.lit(False))
    return later.select("file_number", "team", "runs_after_20", (F.lit(0.0) if line is None else line).alias("projected_total"), "final_total")


def chase_situations(documents: DataFrame) -> DataFrame:
    """Where each chase stands after every over but the last, until the target
    is reached: overs_bowled, runs_needed, wickets_lost, and whether the side
    gets there.

    Worked out inside each document, without a shuffle.
    """
    total = lambda balls: F.aggregate(balls, F.lit(0).cast("bigint"), lambda n, d: n + F.coalesce(d["runs"]["total"], F.lit(0)))
    lost = lambda balls: F.aggregate(balls, F.lit(0).cast("bigint"), lambda n, d: n + F.coalesce(F.size(
        F.filter(d["wickets"], lambda w: is_dismissal(w["kind"]))), F.lit(0)))
    runs_of = lambda innings: F.aggregate(F.transform(innings["overs"], lambda o: total(o["deliveries"])), F.lit(0).cast("bigint"), lambda a, b: a + b)
    chased = documents.where(F.size("doc.innings") >= 2)
    first, second = F.get("doc.innings", 0), F.get("doc.innings", 1)
    overs = F.transform(second["overs"], lambda o: F.struct(total(o["deliveries"]).alias("runs"), lost(o["deliveries"]).alias("lost")))
    chased = computed_once(chased.withColumn("match_date", first_match_date("doc.info.dates")), ["file_number", "match_date"],
                           (runs_of(first) + 1).alias("target"), runs_of(second).alias("made"), overs.alias("overs"))
    so_far = lambda part, place: F.aggregate(F.slice("overs", F.lit(1), place + 1), F.lit(0).cast("bigint"), lambda n, o: n + o[part])
    situations = F.transform("overs", lambda _, place: F.struct(
        (place + 1).cast("bigint").alias("overs_bowled"), (F.col("target") - so_far("runs", place)).alias("runs_needed"),
        so_far("lost", place).alias("wickets_lost")))
    return (chased.select("file_number", "match_date", (F.col("made") >= F.col("target")).alias("reached"), F.size("overs").alias("last"),
                          F.inline(situations)).where("runs_needed > 0 and overs_bowled < last").drop("last"))


def chase_chances(situations: DataFrame, split: datetime.date = SPLIT) -> DataFrame:
    """The chance of each later chase to reach its target, after every over.

    The linear function of overs, runs needed and wickets that fits earlier
    chases best, kept between 0 and 1; that can only bring it closer to what
    happens. Without earlier chases every chance is even.
    """
    learned = fitted(situations.where(F.col("match_date") < split).withColumn("came", F.col("reached").cast("int")),
                     ["overs_bowled", "runs_needed", "wickets_lost"], "came")
    chance = F.lit(0.5) if learned is None else F.least(F.greatest(learned, F.lit(0.0)), F.lit(1.0))
    return situations.where(F.col("match_date") >= split).select(
        "file_number", "overs_bowled", "runs_needed", "wickets_lost", chance.alias("chance"), "reached")


def _with_chances(games: DataFrame, earlier: DataFrame) -> DataFrame:
    """``games`` with ``chance``, that of team_1 by the strengths that results
    of ``earlier`` matches give; a team without one has strength 1."""
    strengths = team_strengths(earlier)
    for side in ("1", "2"):
        own = strengths.select(F.col("gender").alias("of"), F.col("team").alias(f"team_{side}"), F.col("strength").alias(f"strength_{side}"))
        games = games.join(own, (games[f"team_{side}"] == own[f"team_{side}"]) & games["gender"].eqNullSafe(own["of"]), "left").drop(
            own["of"], own[f"team_{side}"])
    first, second = (F.coalesce(f"strength_{side}", F.lit(1.0)) for side in ("1", "2"))
    return games.withColumn("chance", first / (first + second))


def match_forecasts(matches: DataFrame, split: datetime.date = SPLIT, trial_years: int = 3) -> DataFrame:
    """Forecast the winner of each match from ``split`` on by the strengths
    that earlier results give both teams.

    Strengths can overstate differences, or there may be none. How much they
    say is measured on the last ``trial_years`` before ``split``, forecast
    from the matches before these, and all chances are drawn to one half
    accordingly.
    """
    won: Column = F.when(F.col("winner") == F.col("team_1"), True).when(F.col("winner") == F.col("team_2"), False)
    games = matches.where("team_1 <> team_2").select("file_number", "match_date", "gender", "team_1", "team_2", "winner", won.alias("team_1_won"))
    trial_from = split.replace(year=split.year - trial_years)
    before = lambda day: games.where(F.col("match_date") < day)
    trial = _with_chances(before(split).where((F.col("match_date") >= trial_from) & F.col("team_1_won").isNotNull()), before(trial_from))
    said, happened = F.col("chance") - 0.5, F.col("team_1_won").cast("int") - 0.5
    told = trial.agg(F.try_divide(F.sum(said * happened), F.sum(said * said))).first()[0]
    trust = min(max(told or 0.0, 0.0), 1.0)
    later = _with_chances(games.where(F.col("match_date") >= split), before(split))
    return later.select("file_number", "team_1", "team_2", (0.5 + trust * said).alias("team_1_chance"), "team_1_won")
