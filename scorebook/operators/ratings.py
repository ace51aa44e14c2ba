"""Ratings that take into account whom a team or player met."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.operators.solver import solve
from scorebook.plans.staging import stage


def _node(*columns: Column | str) -> Column:
    """A text that names one unknown; NULLs are told apart from texts."""
    return F.to_json(F.struct(*columns))


def adjusted_scoring_rates(matches: DataFrame, innings: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Runs per 100 deliveries of each batter and bowler, corrected for whom
    they faced.

    Each gender's runs per delivery are explained by a mean, a number for the
    batter and one for the bowler, by least squares with ``penalty`` times the
    squares of these numbers added; someone with few deliveries stays near the
    mean. Deliveries are first reduced to one row per match and pair, then per
    gender and pair, so a bowler in a third of all deliveries is one row per
    opponent.
    """
    faced = innings.where("batter is not null and bowler is not null and batter_runs is not null")
    per_match = faced.groupBy("file_number", "batter", "bowler").agg(F.count(F.lit(1)).alias("balls"), F.sum("batter_runs").alias("runs"))
    pairs = stage(per_match.join(matches.select("file_number", "gender"), "file_number").groupBy("gender", "batter", "bowler")
                  .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")), "pairs")
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("name")) for role in ("batter", "bowler")])
    people = stage(pairs.select("gender", "balls", "runs", F.inline(roles)).groupBy("gender", "role", "name")
                   .agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs")), "people")
    whole = (people.where("role = 'batter'").groupBy("gender").agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
             .select("gender", "balls", (F.col("runs") / F.col("balls")).alias("mean")))
    means = whole.select(F.col("gender").alias("of"), "mean")

    # Unknowns are differences from each gender's plain mean, the mean's own
    # included; it is the node without a role.
    own, hub = _node("gender", "role", "name"), _node("gender")
    people = people.join(means, F.col("gender").eqNullSafe(F.col("of"))).drop("of")
    nodes = people.select(own.alias("node"), (F.col("balls") + penalty).alias("diagonal"), (F.col("runs") - F.col("balls") * F.col("mean")).alias("right"))
    nodes = nodes.unionByName(whole.select(hub.alias("node"), F.col("balls").cast("double").alias("diagonal"), F.lit(0.0).alias("right")))
    ends = lambda a, b: F.array(F.struct(a.alias("node"), b.alias("other")), F.struct(b.alias("node"), a.alias("other")))
    batter, bowler = (_node("gender", F.lit(role).alias("role"), F.col(role).alias("name")) for role in ("batter", "bowler"))
    weight = F.col("balls").cast("double").alias("weight")
    edges = pairs.select(F.inline(ends(batter, bowler)), weight).unionByName(people.select(F.inline(ends(own, hub)), weight))
    solved = solve(nodes, edges, tolerance=1e-5)
    shift = solved.select(F.col("node").alias("hub"), F.col("value").alias("shift"))
    rate = 100 * (F.col("mean") + F.col("shift") + F.col("value"))
    return (people.withColumns({"node": own, "hub": hub}).join(solved, "node").join(shift, "hub")
            .select("gender", "role", "name", F.col("balls").alias("deliveries"), rate.alias("runs_per_100")))


def meetings(matches: DataFrame) -> DataFrame:
    """Matches between each team and each opponent it met, from its side:
    gender, team, opponent, matches and wins. Only matches that one of two
    different teams won count."""
    won = matches.where("team_1 <> team_2 and winner in (team_1, team_2)")
    sides = F.array(*[F.struct(F.col(a).alias("team"), F.col(b).alias("opponent")) for a, b in (("team_1", "team_2"), ("team_2", "team_1"))])
    return (won.select("gender", "winner", F.inline(sides)).groupBy("gender", "team", "opponent")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(F.col("winner") == F.col("team")).alias("wins")))


def team_strengths(matches: DataFrame, rounds: int = 50) -> DataFrame:
    """Strength of each team by its results and its opponents' strengths.

    A team of strength s beats one of strength o with the chance s / (s + o);
    the strengths are the likeliest ones, with a win and a loss against a side
    of strength 1 added for each team. Newton's method finds their logarithms:
    each round solves the linear equations of a better guess. Matches are
    reduced to one row per pair of teams first.
    """
    met = stage(meetings(matches).select("*", _node("gender", "team").alias("node"),
                                         _node("gender", F.col("opponent").alias("team")).alias("other")), "meetings")
    teams = met.groupBy("node", "gender", "team").agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
    guess = stage(teams.withColumn("level", F.log((F.col("wins") + 1) / (F.col("matches") - F.col("wins") + 1))), "strengths")
    chance = lambda level: 1 / (1 + F.exp(-level))
    for _ in range(rounds):
        levels = guess.select("node", "level")
        expected = chance(F.col("level") - F.col("other_level"))
        pairs = (met.select("node", "other", "matches").join(levels, "node")
                 .join(levels.select(F.col("node").alias("other"), F.col("level").alias("other_level")), "other")
                 .select("node", "other", (F.col("matches") * expected).alias("expected"),
                         (F.col("matches") * expected * (1 - expected)).alias("weight")))
        pairs = stage(pairs, "expected")
        own = chance(F.col("level"))
        nodes = guess.join(pairs.groupBy("node").agg(F.sum("expected").alias("expected"), F.sum("weight").alias("weight")), "node").select(
            "node", (F.col("weight") + 2 * own * (1 - own)).alias("diagonal"), (F.col("wins") + 1 - F.col("expected") - 2 * own).alias("right"))
        change = solve(nodes, pairs.select("node", "other", (-F.col("weight")).alias("weight")), tolerance=1e-5)
        largest = change.agg(F.max(F.abs("value"))).first()[0] or 0.0
        # A long way is gone in short steps, where the guess still holds.
        share = min(1.0, 2.0 / largest) if largest else 1.0
        guess = stage(guess.join(change, "node").withColumn("level", F.col("level") + share * F.col("value")).drop("value"), "strengths")
        if largest < 1e-3:
            return guess.select("gender", "team", "matches", "wins", F.exp("level").alias("strength"))
    raise ArithmeticError(f"no strengths within {rounds} rounds")
