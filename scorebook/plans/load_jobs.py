"""Load jobs over a tables folder: the folder's stored tables are attached
(not copied) to a fresh warehouse below the session's checkpoint folder, its
archive is loaded there, and the job returns what the load decided or
appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.plans.load import ArchiveLoadError, LoadReport, load_archive
from scorebook.session import new_scratch_dir
from scorebook.sources.schemas import MATCH_DATA_COLUMNS
from scorebook.sources.tables import archive
from scorebook.sources.warehouse import Warehouse


def seeded_warehouse(spark: SparkSession, tables: str) -> Warehouse:
    """A new warehouse holding the stored tables of ``tables``, attached in
    place (nothing is copied; new loads write to the warehouse only)."""
    wh = Warehouse(spark, new_scratch_dir(spark, "warehouse"))
    wh.attach_tables(tables)
    return wh


def run_load(spark: SparkSession, tables: str, on_error: str) -> LoadReport:
    """Load the folder's archive into a warehouse seeded from the folder.
    A stopping load that meets a bad member returns its report."""
    wh = seeded_warehouse(spark, tables)
    try:
        return load_archive(spark, archive(spark, tables), wh, on_error=on_error)
    except ArchiveLoadError as stopped:
        return stopped.report


def load_match_archive(spark: SparkSession, tables: str) -> DataFrame:
    return run_load(spark, tables, "stop").member_statuses()


def load_match_archive_skip_bad(spark: SparkSession, tables: str) -> DataFrame:
    return run_load(spark, tables, "skip").member_statuses()


def insert_new_players_first_wins(spark: SparkSession, tables: str) -> DataFrame:
    return run_load(spark, tables, "skip").appended("players").select("id", "name", "gender", "team")


def insert_new_matches(spark: SparkSession, tables: str) -> DataFrame:
    return run_load(spark, tables, "skip").appended("match_outcome").select(*MATCH_DATA_COLUMNS)


def apply_column_defaults(spark: SparkSession, tables: str) -> DataFrame:
    return run_load(spark, tables, "skip").appended("match_outcome")


def append_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    return run_load(spark, tables, "skip").appended("innings")


def record_processed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Per valid member, whether its ledger row was written (accepted) or its
    file number conflicts with the ledger or an earlier member."""
    report = run_load(spark, tables, "skip")
    return (report.statuses.where(F.col("reason").isNull())
            .select("member_ordinal", "file_number",
                    (F.col("status") == "loaded").alias("accepted")))
