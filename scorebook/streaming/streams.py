"""Structured Streaming versions of the load and of two running reports.

* :func:`start_member_load` - archive members arriving as a stream are
  loaded per micro-batch with the skip-bad rules. Each micro-batch is one
  load run named after the stream and its batch id; a batch replayed after a
  restart resumes that run (its saved plan, its committed chunks), so no row
  is written twice and none is lost.
* :func:`start_quarantine` - members failing the document checks go to a
  quarantine table through the file sink, whose log makes writes exactly once.
* :func:`start_win_records` and :func:`start_arrivals_by_day` - stateful
  aggregations kept in the checkpoint's state store. They have no watermark
  on purpose: late rows (old years, old days) must still count, and the state
  holds one small row per (year, team, gender) or per day, which stays small.
  Each micro-batch writes the complete current result as a snapshot named by
  batch id, so a replayed batch rewrites the same snapshot.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scorebook.functions import is_json_member, match_year, utc_day, win_pct
from scorebook.operators.teams import team_sides
from scorebook.plans.load import load_archive, run_statuses
from scorebook.sources.documents import parse_members, rejected_members
from scorebook.sources.warehouse import Warehouse


def start_member_load(members: DataFrame, warehouse: Warehouse, checkpoint: str,
                      name: str = "member-stream", trigger: dict | None = None) -> StreamingQuery:
    """Load streamed archive members into ``warehouse``, one run per batch.

    A batch's run id joins ``name``, the checkpoint location and the batch
    id: a batch replayed from this checkpoint resumes its own run, while a
    stream started over with a new checkpoint never meets an old run.
    """
    spark = members.sparkSession
    stream_key = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:12]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_archive(spark, batch, warehouse, on_error="skip",
                     run_id=f"{name}-{stream_key}-{batch_id:012d}")

    return (members.writeStream.foreachBatch(load_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def member_load_statuses(spark: SparkSession, warehouse: Warehouse,
                         name: str = "member-stream") -> DataFrame:
    """Statuses decided by every batch run of a member stream so far."""
    return run_statuses(spark, warehouse, f"{name}-")


def start_quarantine(members: DataFrame, out: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append members that fail the document checks, with their reason."""
    rejected = rejected_members(parse_members(members))
    return (rejected.writeStream.format("parquet")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def _snapshot_sink(out: str):
    """Each batch writes its complete result to a new folder named by batch
    id; a replayed batch writes another folder for the same id, and readers
    take the newest finished one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")
    return write


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The result of the highest batch id whose snapshot finished writing."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(out)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    finished = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{out}/{name}/_SUCCESS")):
            finished.append((name.split("-")[0], status.getModificationTime(), name))
    return spark.read.parquet(f"{out}/{max(finished)[2]}")


def start_win_records(matches: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Maintain per (year, team, gender) counts from streamed match rows."""
    sides = team_sides(matches.withColumn("match_year", match_year("match_date")), ["match_year"])
    counts = (sides.groupBy("match_year", "team", "gender")
              .agg(F.max("takes_part").alias("takes_part"),
                   F.sum("played").alias("games_played"),
                   F.count("won").alias("games_won")))
    return (counts.writeStream.outputMode("complete")
            .foreachBatch(_snapshot_sink(out))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def win_records_result(spark: SparkSession, out: str) -> DataFrame:
    """The maintained win records: teams that took part, with wins and share."""
    counts = latest_snapshot(spark, out)
    return (counts.where(F.col("takes_part"))
            .select("match_year", "team", "gender", "games_won",
                    win_pct("games_won", "games_played").alias("win_pct")))


def start_arrivals_by_day(members: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Maintain member counts and bytes per UTC day of modification."""
    counts = (members.groupBy(utc_day("modified_at").alias("arrival_day"))
              .agg(F.count(F.lit(1)).alias("members"),
                   F.count(F.when(is_json_member("member_name"), 1)).alias("json_members"),
                   F.sum(F.octet_length("content").cast("bigint")).alias("content_bytes")))
    return (counts.writeStream.outputMode("complete")
            .foreachBatch(_snapshot_sink(out))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())
