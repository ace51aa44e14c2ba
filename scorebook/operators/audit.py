"""Compare stored match rows and deliveries with their documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.documents import delivery_rows, match_rows
from scorebook.sources.schemas import MATCH_DATA_COLUMNS

DELIVERY_COLUMNS = ["file_number", "team", "over", "delivery", "batter", "bowler", "non_striker",
                    "batter_runs", "extras_runs", "total_runs"]


def audit_matches(documents: DataFrame, matches: DataFrame, innings: DataFrame) -> DataFrame:
    """Per document (one per file number): whether its match row is stored as
    it says, and how many of its deliveries are missing or extra.

    Deliveries are compared as they are counted, repeats and NULLs included:
    both sides are reduced to signed counts per combination of values in one
    grouping, without a join of deliveries.
    """
    files = documents.select("file_number")
    data = [name for name in MATCH_DATA_COLUMNS if name != "file_number"]
    told = match_rows(documents).select("file_number", F.struct(*data).alias("told"))
    kept = matches.select("file_number", F.struct(*data).alias("kept"))
    match_row = (F.when(F.col("kept").isNull(), "missing")
                 .when(F.col("told").eqNullSafe(F.col("kept")), "equal").otherwise("different"))
    rows = told.join(kept, "file_number", "left").select("file_number", match_row.alias("match_row"))

    signed = [(delivery_rows(documents), 1), (innings.join(files, "file_number", "left_semi"), -1)]
    counts = [table.select(*DELIVERY_COLUMNS, F.lit(sign).alias("count")) for table, sign in signed]
    # A file without deliveries on either side still has a row.
    nothing = [F.lit(None).alias(name) for name in DELIVERY_COLUMNS[1:]]
    counts.append(files.select("file_number", *nothing, F.lit(0).alias("count")))
    differing = reduce(DataFrame.union, counts).groupBy(*DELIVERY_COLUMNS).agg(F.sum("count").alias("count"))
    found = differing.groupBy("file_number").agg(
        F.sum(F.greatest("count", F.lit(0))).alias("missing_deliveries"),
        F.sum(F.greatest(-F.col("count"), F.lit(0))).alias("extra_deliveries"))
    return rows.join(found, "file_number").select("file_number", "match_row", "missing_deliveries", "extra_deliveries")
