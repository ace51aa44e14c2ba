"""Undo all loads since a given time, such as those of a faulty archive.

A load stamps every row it adds with its own time, so the rows to remove are
those created since. One commit record hides them in all four tables at once;
rows created earlier stay as they are, and a later load takes the removed
files again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.load_jobs import seeded_warehouse
from scorebook.plans.staging import stage
from scorebook.sources.warehouse import Warehouse, new_load_id

SINCE = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)


def undo_loads(warehouse: Warehouse, since: datetime.datetime) -> DataFrame:
    """Remove all rows created at or after ``since`` from the four tables.

    Returns what was removed per file: file_number, ledger_removed,
    match_removed and deliveries_removed. Without such rows nothing changes.
    """
    created = F.col("create_dt_tm") >= F.lit(since)
    counted = None
    for table in ("file_processed", "match_outcome", "innings"):
        rows = warehouse.read(table).where(created).select("file_number", F.lit(table).alias("table"))
        counted = rows if counted is None else counted.unionByName(rows)
    of = lambda table: F.count_if(F.col("table") == table)
    # Written down first, because the rows are gone afterwards.
    removed = stage(counted.groupBy("file_number").agg(
        (of("file_processed") > 0).alias("ledger_removed"), (of("match_outcome") > 0).alias("match_removed"),
        of("innings").alias("deliveries_removed")), "removed")
    if not removed.isEmpty() or not warehouse.read("players").where(created).isEmpty():
        warehouse.commit(new_load_id(), [], kind="undo", undone_since=since.isoformat())
    return removed


def roll_back_loads(spark: SparkSession, tables: str, since: datetime.datetime = SINCE) -> DataFrame:
    """Undo the loads since a time in a warehouse holding a folder's tables."""
    return undo_loads(seeded_warehouse(spark, tables), since)
