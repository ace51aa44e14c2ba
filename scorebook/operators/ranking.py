"""Exact descending percent rank, with an option that never sorts a whole
group in one task.

``percent_rank`` over a window sorts each group in a single task. When a
group may hold a large share of all rows, ``buckets`` switches to a split
computation with the same result:

1. Rows are reduced to distinct values per group with their counts, so a
   value shared by many rows is one row from here on.
2. A quantile summary per group cuts its distinct values into about
   ``buckets`` ranges; equal values always fall in the same range.
3. Per (group, range), the rows of all higher ranges are summed over a
   window of at most ``buckets`` rows, and the rows of higher values inside
   the range come from a window over that range only.
4. rank = 1 + rows with a higher value; NULLs rank after every number;
   percent rank = (rank - 1) / (n - 1), and 0 for a group of one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Quantile-summary accuracy used to place range boundaries.
_ACCURACY = 10_000


def _on(columns: list[str]):
    """Null-safe equality of ``columns`` with their ``_k_`` copies."""
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = term if cond is None else cond & term
    return cond


def _keyed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"_k_{c}") for c in columns],
                     *[c for c in df.columns if c not in columns])


def percent_rank_desc(df: DataFrame, by: list[str], value: str, out: str,
                      buckets: int | None = None) -> DataFrame:
    """Add ``out``: the percent rank of ``value`` within ``by``, highest
    first, ties sharing the lowest rank, NULLs last."""
    if not buckets:
        w = Window.partitionBy(*by).orderBy(F.col(value).desc_nulls_last())
        return df.withColumn(out, F.percent_rank().over(w))

    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c"))
    rated = counts.where(F.col(value).isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = rated.groupBy(*by).agg(F.percentile_approx(value, probs, _ACCURACY).alias("_bounds"))
    placed_bounds = _keyed(bounds, by)
    placed = (rated.join(placed_bounds, _on(by))
              .select(*by, value, "_c",
                      F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_bucket")))

    per_bucket = placed.groupBy(*by, "_bucket").agg(F.sum("_c").alias("_bc"))
    higher_buckets = Window.partitionBy(*by).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn(
        "_above_bucket", F.coalesce(F.sum("_bc").over(higher_buckets), F.lit(0)))

    higher_values = Window.partitionBy(*by, "_bucket").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    within = placed.withColumn("_above_in", F.coalesce(F.sum("_c").over(higher_values), F.lit(0)))
    keyed_buckets = _keyed(per_bucket, by + ["_bucket"])
    ranks = (within.join(keyed_buckets, _on(by + ["_bucket"]))
             .select(*by, value, (F.lit(1) + F.col("_above_bucket") + F.col("_above_in")).alias("_rank")))

    totals = _keyed(counts.groupBy(*by).agg(
        F.sum("_c").alias("_n"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_c")).otherwise(0)).alias("_nn")), by)
    keyed_ranks = _keyed(ranks, by + [value])
    joined = (df.join(keyed_ranks, _on(by + [value]), "left")
              .drop(*[f"_k_{c}" for c in by + [value]])
              .join(totals, _on(by)))
    rank = F.when(F.col(value).isNull(), F.col("_nn") + 1).otherwise(F.col("_rank"))
    pctl = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise((rank - 1) / (F.col("_n") - 1))
    return joined.select(*df.columns, pctl.cast("double").alias(out))
