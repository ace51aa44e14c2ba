"""One-pass approximate batting figures.

Exact percentiles need every batter-year of a (year, gender) partition sorted
in one task. These versions use mergeable sketches instead: HyperLogLog++ for
distinct counts and Spark's quantile summaries for percentiles, both
aggregated partially on the map side, so no partition has to be gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.batting import batter_year_totals, match_attributes

# Quantile-summary accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def approx_top_strike_rate_batters(matches: DataFrame, innings: DataFrame,
                                   fraction: float = 0.05) -> DataFrame:
    """About the top ``fraction`` of batters by strike rate per year and gender.

    A row's exact percentile is (rank - 1) / (n - 1) with rank counted from
    the highest rate, so it is within the top fraction exactly when its rate
    is at least the ascending (1 - fraction) quantile, up to one row at the
    cut. The quantile comes from a mergeable summary per (year, gender);
    rows are kept by comparing with it, with no window over the partition.
    """
    totals = batter_year_totals(matches, innings)
    # Batters without a rate rank below every other, and count, but are never returned.
    ranked = totals.withColumn("ranked_rate", F.coalesce("strike_rate", F.lit(-1.0)))
    cuts = (ranked.groupBy("match_year", "gender")
            .agg(F.percentile_approx("ranked_rate", 1.0 - fraction, ACCURACY).alias("cut"))
            .select(F.col("match_year").alias("cut_year"), F.col("gender").alias("cut_gender"), "cut"))
    cond = (F.col("match_year") == F.col("cut_year")) & F.col("gender").eqNullSafe(F.col("cut_gender"))
    joined = ranked.join(cuts, cond)
    return (joined.where((F.col("ranked_rate") >= F.col("cut")) & F.col("strike_rate").isNotNull())
            .select("match_year", "batter", "gender", "delivery_cnt",
                    "total_batter_runs", "strike_rate"))


def approx_distinct_batters_per_year(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Estimated distinct batter names per match year and gender (HyperLogLog++,
    1% relative standard deviation). Deliveries are reduced to distinct
    (match, batter) pairs before the join."""
    pairs = innings.select("file_number", "batter").distinct()
    return (pairs.join(match_attributes(matches), "file_number")
            .groupBy("match_year", "gender")
            .agg(F.approx_count_distinct("batter", rsd=0.01).alias("batters")))


def approx_strike_rate_quantiles(matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile strike rate of batters per
    match year and gender; each value is one of the partition's rates."""
    rated = batter_year_totals(matches, innings).where(F.col("strike_rate").isNotNull())
    q = F.percentile_approx("strike_rate", [0.5, 0.9, 0.99], ACCURACY)
    return (rated.groupBy("match_year", "gender").agg(q.alias("q"))
            .select("match_year", "gender",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
