"""How much players change the runs that a side can expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.operators.balls import is_dismissal

STATE = ["gender", "over", "lost"]


def ball_states(balls: DataFrame) -> DataFrame:
    """Deliveries of first and second innings with their state (gender, over,
    wickets lost before), the next delivery's, and the runs from here to the
    innings' end."""
    innings = Window.partitionBy("file_number", "innings_number")
    before = innings.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    runs, outs = F.coalesce("total_runs", F.lit(0)), F.size(F.filter("wickets", lambda w: is_dismissal(w["kind"])))
    placed = balls.where("innings_number <= 2").select(
        "batter_id", "bowler_id", "gender", "over", "place", "file_number", "innings_number", runs.alias("runs"),
        F.coalesce(F.sum(outs).over(before), F.lit(0)).alias("lost"),
        (F.sum(runs).over(innings) - F.coalesce(F.sum(runs).over(before), F.lit(0))).alias("to_come"))
    return placed.select("batter_id", "bowler_id", "runs", "to_come", F.struct(*STATE).alias("state"),
                         F.lead(F.struct(*STATE)).over(innings.orderBy("place")).alias("next"))


def player_run_values(states: DataFrame) -> DataFrame:
    """Value of each player id over ``ball_states`` (read twice).

    A delivery is worth its runs plus what the side can expect after it, less
    what it could expect before. Each player's deliveries are counted by state
    first, so expectations join counts, not deliveries.
    """
    expected = (states.select("state.*", "to_come").groupBy(*STATE).agg(F.avg("to_come").alias("expected"))
                .select(*[F.col(name).alias(f"{name}_") for name in STATE], "expected"))
    people = F.array(F.struct(F.lit(True).alias("bats"), F.col("batter_id").alias("id")), F.struct(F.lit(False).alias("bats"), F.col("bowler_id").alias("id")))
    counted = lambda state, sign, runs, balls: F.struct(F.col(state).alias("state"), F.lit(sign).alias("times"), runs.alias("runs"), F.lit(balls).alias("balls"))
    moments = F.array(counted("state", -1, F.col("runs"), 1), counted("next", 1, F.lit(0).cast("bigint"), 0))
    rows = (states.select(F.inline(people), moments.alias("moments")).where("id is not null")
            .select("id", "bats", F.inline("moments")).where("state is not null").select("id", "bats", "state.*", "times", "runs", "balls")
            .groupBy("id", "bats", *STATE).agg(*[F.sum(name).alias(name) for name in ("times", "runs", "balls")]))
    same = [F.col(name).eqNullSafe(F.col(f"{name}_")) for name in STATE]
    valued = rows.join(expected, same).withColumn("value", F.col("runs") + F.col("times") * F.col("expected"))
    of = lambda bats, column: F.coalesce(F.sum(F.when(F.col("bats") == bats, F.col(column))), F.lit(0))
    return valued.groupBy("id").agg(
        of(True, "balls").alias("balls_batted"), F.round(of(True, "value").cast("double"), 6).alias("batting_value"),
        of(False, "balls").alias("balls_bowled"), F.round(0.0 - of(False, "value"), 6).alias("bowling_value"))
