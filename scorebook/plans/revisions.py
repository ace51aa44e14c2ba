"""Apply newer revisions of already loaded match files.

The load never replaces a known file, even when the archive holds a higher
``meta.revision`` of it. This job does: per known file it takes the valid
member with the greatest revision above the ledger's (ties to the largest
ordinal) and replaces the file's ledger row, match row and all delivery rows
with that document's, as one committed warehouse load. The replaced file
numbers are recorded with the load, and readers drop the older rows of those
files, so each file changes fully or not at all. Replaced rows keep their
creation time, get a new update time and an update count one higher.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import documents as docs
from scorebook.operators import loading
from scorebook.session import new_scratch_dir
from scorebook.sources.documents import parse_members, valid_members
from scorebook.sources.schemas import MATCH_DATA_COLUMNS
from scorebook.sources.warehouse import Warehouse


def _audit_of(rows: DataFrame) -> DataFrame:
    """Per file number: first creation time and highest update count."""
    return rows.groupBy("file_number").agg(
        F.min("create_dt_tm").alias("_created"), F.max("updt_cnt").alias("_count"))


def replace_audit(new_rows: DataFrame, old: DataFrame, now: datetime.datetime,
                  columns: list[str]) -> DataFrame:
    """``new_rows`` with the audit columns of replaced rows: the file's
    creation time, an update count one higher, and ``now`` as update time."""
    ts = F.lit(now).cast("timestamp")
    joined = new_rows.join(_audit_of(old), "file_number", "left")
    return joined.select(
        *columns,
        F.coalesce("_created", ts).alias("create_dt_tm"),
        F.coalesce(F.col("_count") + 1, F.lit(0)).cast("bigint").alias("updt_cnt"),
        ts.alias("updt_dt_tm"))


def apply_revisions(spark: SparkSession, archive: DataFrame, warehouse: Warehouse,
                    now: datetime.datetime | None = None) -> dict | None:
    """Replace known files by their newest higher revision in ``archive``.

    Returns the commit record, or None when no file has a newer revision.
    """
    now = now or datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)
    staged_path = new_scratch_dir(spark, "revisions")
    valid_members(parse_members(archive)).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    ledger = warehouse.read("file_processed")
    pending = loading.pending_revisions(docs.file_metadata(staged), ledger)
    chosen = loading.newest_revisions(pending)
    chosen_path = f"{staged_path}-chosen"
    chosen.write.parquet(chosen_path)
    chosen = spark.read.parquet(chosen_path)
    if chosen.isEmpty():
        return None

    revised = staged.join(chosen, ["member_ordinal", "file_number"], "left_semi")
    files = chosen.select("file_number")

    def old_rows(table: str) -> DataFrame:
        return warehouse.read(table).join(files, "file_number", "left_semi")

    meta = docs.file_metadata(revised).drop("member_ordinal")
    ledger_rows = replace_audit(meta, old_rows("file_processed"), now,
                                ["file_number", "data_version", "created", "revision"])
    names = old_rows("file_processed").groupBy("file_number").agg(F.max("file_full_name").alias("file_full_name"))
    ledger_rows = ledger_rows.join(names, "file_number", "left")
    match_rows = replace_audit(docs.match_rows(revised).drop("member_ordinal"),
                                old_rows("match_outcome"), now, MATCH_DATA_COLUMNS)
    delivery_cols = ["file_number", "team", "over", "delivery", "batter", "bowler",
                     "non_striker", "batter_runs", "extras_runs", "total_runs"]
    delivery_rows = replace_audit(docs.delivery_rows(revised).drop("member_ordinal"),
                                   old_rows("innings"), now, delivery_cols)
    for c in ("extras_type", "wicket_type", "wicket_player", "wicket_fielder"):
        delivery_rows = delivery_rows.withColumn(c, F.lit(None).cast("string"))
    delivery_rows = delivery_rows.withColumn("extras_count", F.lit(None).cast("bigint"))

    return warehouse.write_load(
        {"file_processed": ledger_rows, "match_outcome": match_rows,
         "innings": delivery_rows, "_replaced": files},
        kind="revision")


def apply_revised_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the revisions in a tables folder's archive to a warehouse seeded
    from the folder; returns the whole match table after the merge."""
    from scorebook.plans.load_jobs import seeded_warehouse
    from scorebook.sources.tables import archive

    wh = seeded_warehouse(spark, tables)
    apply_revisions(spark, archive(spark, tables), wh)
    return wh.read("match_outcome").select(*MATCH_DATA_COLUMNS, "updt_cnt")
