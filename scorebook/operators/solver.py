"""Solve large sparse systems of linear equations with joins.

A symmetric positive definite system is held as a graph: a node per unknown
with its diagonal coefficient and right side, an edge per other coefficient.
Conjugate gradients need one product of matrix and vector a step, which is a
join along the edges and a grouping; only a few sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.plans.staging import stage


def solve(nodes: DataFrame, edges: DataFrame, tolerance: float, steps: int = 500) -> DataFrame:
    """(node, value) with every equation met within ``tolerance``.

    ``nodes``: (node, diagonal, right), ``edges``: (node, other, weight) in both
    directions. Together the squared errors of all equations stay below the
    squared tolerance, so no value is off by more than the tolerance over the
    system's smallest eigenvalue. Raises ArithmeticError if ``steps`` are not
    enough.
    """
    edges = stage(edges.select("node", "other", "weight"), "edges")
    # error: what an equation lacks; direction: where to look for the solution.
    state = nodes.select("node", "diagonal", F.lit(0.0).alias("value"), F.col("right").cast("double").alias("error"),
                         (F.col("right") / F.col("diagonal")).alias("direction"))
    for _ in range(steps):
        directions = state.select(F.col("node").alias("other"), "direction")
        along = edges.join(directions, "other").groupBy("node").agg(F.sum(F.col("weight") * F.col("direction")).alias("along"))
        product = F.col("diagonal") * F.col("direction") + F.coalesce("along", F.lit(0.0))
        state = stage(state.join(along, "node", "left").withColumn("product", product).drop("along"), "solver")
        total = lambda a, b: F.sum(F.col(a) * F.col(b))
        weighted = lambda a, b: F.sum(F.col(a) * F.col(b) / F.col("diagonal"))
        sums = state.agg(total("error", "error").alias("errors"), total("direction", "product").alias("bend"),
                         weighted("error", "error").alias("size"), weighted("error", "product").alias("mixed"),
                         weighted("product", "product").alias("square")).first()
        if not sums.errors or sums.errors <= tolerance ** 2:
            return state.select("node", "value")
        step = sums.size / sums.bend
        kept = max(sums.size - 2 * step * sums.mixed + step * step * sums.square, 0.0) / sums.size
        error = F.col("error") - step * F.col("product")
        state = state.select("node", "diagonal", (F.col("value") + step * F.col("direction")).alias("value"), error.alias("error"),
                             (error / F.col("diagonal") + kept * F.col("direction")).alias("direction"))
    raise ArithmeticError(f"no solution within {steps} steps")
