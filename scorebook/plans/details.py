"""Fill the extras and wicket columns of stored deliveries.

The load leaves these columns empty. This job reads them from the archive's
documents: for every file in the ledger whose stored revision the archive
holds, all delivery rows are replaced with complete ones, as one committed
load. Readers drop the older rows of these files, so each file changes fully
or not at all, and running the job again gives the same rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import documents as docs
from scorebook.operators import loading
from scorebook.operators.balls import ball_rows, detailed_rows
from scorebook.plans.load import load_archive
from scorebook.plans.load_jobs import seeded_warehouse
from scorebook.plans.revisions import replace_audit
from scorebook.plans.staging import stage
from scorebook.sources import tables as stored
from scorebook.sources.documents import parse_members, valid_members
from scorebook.sources.schemas import INNINGS
from scorebook.sources.warehouse import LOAD_ID, Warehouse


def fill_details(archive: DataFrame, warehouse: Warehouse, now: datetime.datetime | None = None) -> DataFrame:
    """Replace the deliveries of files whose stored revision ``archive`` holds
    by complete rows; returns the rows written."""
    now = now or datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)
    documents = stage(valid_members(parse_members(archive, details=True)), "documents")
    chosen = stage(loading.members_of_stored_revisions(
        docs.file_metadata(documents), warehouse.read("file_processed")), "chosen")
    files = chosen.select("file_number")
    balls = ball_rows(documents.join(chosen, ["file_number", "member_ordinal"], "left_semi"))
    old = warehouse.read("innings").join(files, "file_number", "left_semi")
    data = [name for name in INNINGS.names if name not in ("create_dt_tm", "updt_dt_tm", "updt_cnt")]
    load = warehouse.write_load({"innings": replace_audit(detailed_rows(balls), old, now, data), "_replaced": files},
                                kind="details", replaces=["innings"])
    written = warehouse.read("innings", with_load_id=True).where(F.col(LOAD_ID) == load["load_id"])
    return written.select(*data)


def fill_delivery_details(spark: SparkSession, tables: str) -> DataFrame:
    """Load a folder's archive, skipping bad members, then fill the extras and
    wickets of every delivery that the archive's documents know."""
    warehouse = seeded_warehouse(spark, tables)
    archive = stored.archive(spark, tables)
    load_archive(spark, archive, warehouse, on_error="skip")
    return fill_details(archive, warehouse)
