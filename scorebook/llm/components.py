"""Connected components of a graph, as joins and groupings of its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.plans.staging import stage


FREQUENT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with the one row that ``groups`` has for their ``key``.

    ``groups`` says in ``members`` how many rows a key has; all keys together
    have ``total`` rows or fewer. At most ``FREQUENT`` keys can have a share of
    one in ``FREQUENT``: these are broadcast, so their rows stay where they are.
    Only the rows of other keys are exchanged.
    """
    share = F.col("members") * FREQUENT
    frequent = F.broadcast(groups.where(share >= total))
    others = rows.join(frequent.select(key), key, "left_anti").join(groups.where(share < total), key)
    return rows.join(frequent, key).unionByName(others)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (left, right).

    A component is named by its smallest node. Each round links every
    neighbour of a node to the smallest node around it, first the larger
    neighbours, then the others; the number of edges never grows, and about
    log(n) rounds leave one star for each component. Edges with a null end
    or both ends equal are ignored. Minima combine before each exchange, and
    the edges of a node with very many neighbours stay spread over all tasks;
    every round is written to the shared checkpoint folder.
    """
    edges = stage(edges.select(F.greatest("left", "right").alias("node"), F.least("left", "right").alias("root"))
                  .where("left is not null and right is not null and left <> right").distinct(), "edges")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("smallest"), F.count(F.lit(1)).alias("members"))
        larger = (join_groups(both, smallest, "node", 2 * before[0]).where("other > node")
                  .select(F.col("other").alias("node"), F.least("smallest", "node").alias("root")).distinct())
        smallest = larger.groupBy("node").agg(F.min("root").alias("smallest"), F.count(F.lit(1)).alias("members"))
        others = (join_groups(larger, smallest, "node", before[0]).where("root <> smallest")
                  .select(F.col("root").alias("node"), F.col("smallest").alias("root")))
        edges = stage(others.union(smallest.drop("members")).distinct(), "edges")
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select("root").distinct()
    return edges.union(roots.select("root", "root")).toDF("node", "component")


def _signature(edges: DataFrame) -> tuple[int, int | None]:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
