"""Load an archive of match documents into a warehouse.

The load runs in two phases.

**Plan.** Members are parsed once and the parsed documents are staged as a
Parquet table in the run folder (nested columns, so each later step reads
only the fields it needs). From a narrow projection of the staged table the
load decides each member's status, the new match rows and the new players
(first in archive, then document order). The plan is written to the run
folder before anything is appended, so the decisions never change once made.

**Commit.** Loaded members are written in chunks of member ordinals. Each
chunk appends ledger, match, delivery and player rows as one warehouse load
and commits it. A run that stops (process killed, task lost for good) is
resumed by calling the load again with the same ``run_id``: the saved plan is
reused and chunks already committed are skipped, so the tables end as after
one uninterrupted run. Files that another load has taken in meanwhile are not
written again; they become duplicates. Two loads must not run at the same time.

Modes follow the two ways the load can meet a member it cannot take:
``stop`` loads the members before the first such member and then raises
:class:`ArchiveLoadError`; ``skip`` loads every loadable member and reports
the others as ``invalid`` or ``duplicate``.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.operators import documents as docs
from scorebook.operators import loading
from scorebook.sources.documents import parse_members
from scorebook.sources.schemas import MATCH_DATA_COLUMNS
from scorebook.sources.warehouse import LOAD_ID, Warehouse, run_concurrently


class ArchiveLoadError(RuntimeError):
    """A stopping load met a member it cannot load. Earlier members are loaded."""

    def __init__(self, report: "LoadReport", member_ordinal: int):
        super().__init__(f"member {member_ordinal} cannot be loaded; the load stopped there")
        self.report = report
        self.member_ordinal = member_ordinal


@dataclass
class LoadReport:
    warehouse: Warehouse
    run_id: str
    run_dir: str
    statuses: DataFrame          # member_ordinal, member_name, file_number, reason, status
    committed_chunks: list[int]
    load_time: datetime.datetime

    def member_statuses(self) -> DataFrame:
        return self.statuses.select("member_ordinal", "file_number", "status")

    def appended(self, table: str) -> DataFrame:
        """Rows this run appended to a table (or helper dataset)."""
        loads = [c["load_id"] for c in self.warehouse.commits() if c.get("run_id") == self.run_id]
        return (self.warehouse.read(table, with_load_id=True)
                .where(F.col("load_id").isin(loads)).drop("load_id"))

    def rejected(self) -> DataFrame:
        return (self.statuses.where(F.col("reason").isNotNull())
                .select("member_ordinal", "member_name", "reason"))


def with_audit(df: DataFrame, load_time: datetime.datetime) -> DataFrame:
    """Fill the columns a load omits: one load time in both audit timestamps
    and an update count of 0. Data columns keep their values, NULL included."""
    ts = F.lit(load_time).cast("timestamp")
    return df.withColumns({"create_dt_tm": ts, "updt_dt_tm": ts, "updt_cnt": F.lit(0).cast("bigint")})


def complete_rows(df: DataFrame, schema, load_time: datetime.datetime) -> DataFrame:
    """Rows in a table's full declared schema: given columns as they are,
    audit columns from the load, every other column NULL."""
    df = with_audit(df, load_time)
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


class _Run:
    """Files of one load run inside the warehouse."""

    def __init__(self, wh: Warehouse, run_id: str):
        self.wh = wh
        self.run_id = run_id
        self.rel = f"_runs/{run_id}"
        self.dir = f"{wh.root}/{self.rel}"

    def path(self, part: str) -> str:
        return f"{self.dir}/{part}"

    def plan_ready(self) -> bool:
        return self.wh._exists(f"{self.rel}/plan.json")

    def plan_info(self) -> dict:
        return json.loads(self.wh._read_text(f"{self.rel}/plan.json"))

    def read(self, part: str) -> DataFrame:
        return self.wh.spark.read.parquet(self.path(part))


def _stage_and_plan(spark: SparkSession, archive: DataFrame, wh: Warehouse, run: _Run,
                    on_error: str, commit_every: int | None,
                    load_time: datetime.datetime) -> None:
    attempt = uuid.uuid4().hex[:8]
    # Parse once; the staged table cuts lineage and is shared by all writes.
    staged_path = run.path(f"staged-{attempt}")
    parse_members(archive).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    members = staged.select("member_ordinal", "member_name", "file_number", "reason")

    statuses = loading.skip_bad_statuses(members, wh.read("file_processed"))
    statuses_path = run.path(f"statuses-{attempt}")
    if on_error == "stop":
        skip_path = run.path(f"skip-statuses-{attempt}")
        statuses.write.parquet(skip_path)
        skip = spark.read.parquet(skip_path)
        statuses = loading.stop_statuses(skip, loading.first_failure_ordinal(skip))
    chunk = (F.floor(F.col("member_ordinal") / commit_every) if commit_every else F.lit(0))
    statuses.withColumn("chunk", chunk.cast("bigint")).write.parquet(statuses_path)
    statuses = spark.read.parquet(statuses_path)

    loaded = _loaded_documents(staged, statuses, _chunk_stats(statuses))
    matches = loading.new_matches(docs.match_rows(loaded), wh.read("match_outcome"))
    matches_path = run.path(f"new-matches-{attempt}")
    players = loading.new_players_first_wins(docs.roster_registry_players(loaded), wh.read("players"))
    players_path = run.path(f"new-players-{attempt}")
    run_concurrently([(lambda df, path: df.write.parquet(path), (matches, matches_path)),
                      (lambda df, path: df.write.parquet(path), (players, players_path))])

    info = {"attempt": attempt, "staged": staged_path, "statuses": statuses_path,
            "matches": matches_path, "players": players_path, "on_error": on_error,
            "commit_every": commit_every, "load_time": load_time.isoformat()}
    wh._write_atomic(f"{run.rel}/plan.json", json.dumps(info))


@dataclass
class _ChunkStats:
    lo: int                 # smallest ordinal of the chunk (any status)
    hi: int                 # largest ordinal of the chunk (any status)
    loaded: int             # valid members that load
    other: int              # valid members that do not load


def _chunk_stats(statuses: DataFrame) -> dict[int, _ChunkStats]:
    """Per chunk, its ordinal range and counts, in one small grouped query
    (one row per chunk)."""
    valid = F.col("reason").isNull()
    is_loaded = F.col("status") == loading.LOADED
    rows = statuses.groupBy("chunk").agg(
        F.min("member_ordinal").alias("lo"), F.max("member_ordinal").alias("hi"),
        F.count(F.when(valid & is_loaded, 1)).alias("loaded"),
        F.count(F.when(valid & ~is_loaded, 1)).alias("other")).collect()
    return {r["chunk"]: _ChunkStats(r["lo"], r["hi"], r["loaded"], r["other"]) for r in rows}


def _loaded_documents(staged: DataFrame, statuses: DataFrame, stats: dict[int, _ChunkStats],
                      chunk: int | None = None) -> DataFrame:
    """Staged documents of loaded members (of one chunk, if given)."""
    valid = staged.where(F.col("reason").isNull())
    if chunk is not None:
        statuses = statuses.where(F.col("chunk") == chunk)
        part = stats[chunk]
        valid = valid.where(F.col("member_ordinal").between(part.lo, part.hi))
    loaded = statuses.where(F.col("status") == loading.LOADED).select("member_ordinal")
    return valid.join(loaded, "member_ordinal", "left_semi")


def _without_files_loaded_since(run: _Run, statuses: DataFrame) -> DataFrame:
    """The planned statuses, with files that other loads have taken in since
    then as duplicates. Written down, because the ledger grows during the run."""
    own = [c["load_id"] for c in run.wh.commits() if c.get("run_id") == run.run_id]
    others = run.wh.read("file_processed", with_load_id=True).where(~F.col(LOAD_ID).isin(own))
    taken = F.col("known") & (F.col("status") == loading.LOADED)
    path = run.path(f"resumed-statuses-{uuid.uuid4().hex[:8]}")
    (statuses.join(loading.known_file_numbers(others), "file_number", "left")
     .withColumn("status", F.when(taken, loading.DUPLICATE).otherwise(F.col("status")))
     .select(statuses.columns).write.parquet(path))
    return run.wh.spark.read.parquet(path)


def load_archive(spark: SparkSession, archive: DataFrame, warehouse: Warehouse,
                 on_error: str = "stop", run_id: str | None = None,
                 commit_every: int | None = None,
                 load_time: datetime.datetime | None = None,
                 on_commit: Callable[[int], None] | None = None) -> LoadReport:
    """Load the JSON members of ``archive`` (member_ordinal, member_name,
    content) into ``warehouse``.

    ``run_id`` names the run; calling again with the same id resumes it.
    ``commit_every`` commits per range of that many member ordinals (one
    commit when None). ``on_commit`` is called with each chunk committed.
    """
    if on_error not in ("stop", "skip"):
        raise ValueError("on_error must be 'stop' or 'skip'")
    warehouse.create_tables()
    run = _Run(warehouse, run_id or uuid.uuid4().hex)
    resumed = run.plan_ready()
    if not resumed:
        load_time = load_time or datetime.datetime.now(datetime.timezone.utc).replace(microsecond=0)
        _stage_and_plan(spark, archive, warehouse, run, on_error, commit_every, load_time)
    plan = run.plan_info()
    load_time = datetime.datetime.fromisoformat(plan["load_time"])
    staged = run.read(plan["staged"].rsplit("/", 1)[1])
    statuses = run.read(plan["statuses"].rsplit("/", 1)[1])
    new_matches = run.read(plan["matches"].rsplit("/", 1)[1])
    new_players = run.read(plan["players"].rsplit("/", 1)[1])
    if resumed:
        statuses = _without_files_loaded_since(run, statuses)
        still_loaded = statuses.where(F.col("status") == loading.LOADED).select("member_ordinal")
        new_matches = loading.new_matches(new_matches, warehouse.read("match_outcome")).join(
            still_loaded, "member_ordinal", "left_semi")
        new_players = new_players.join(warehouse.read("players").select("id"), "id", "left_anti").join(
            still_loaded, "member_ordinal", "left_semi")

    done = {c["chunk"] for c in warehouse.commits() if c.get("run_id") == run.run_id}
    stats = _chunk_stats(statuses)
    for chunk in sorted(c for c, part in stats.items() if part.loaded):
        if chunk in done:
            continue
        loaded = _loaded_documents(staged, statuses, stats, chunk)
        # Chunks are contiguous ordinal ranges, so a range selects a chunk's rows.
        lo, hi = stats[chunk].lo, stats[chunk].hi
        schema = warehouse.schema
        frames = {
            "innings": complete_rows(docs.delivery_rows(loaded), schema("innings"), load_time),
            "match_outcome": complete_rows(
                new_matches.where(F.col("member_ordinal").between(lo, hi))
                .select(*MATCH_DATA_COLUMNS),
                schema("match_outcome"), load_time),
            "players": complete_rows(
                new_players.where(F.col("member_ordinal").between(lo, hi)),
                schema("players"), load_time),
            # The ledger row is what makes a member count as loaded.
            "file_processed": complete_rows(docs.file_metadata(loaded), schema("file_processed"),
                                            load_time),
        }
        warehouse.write_load(frames, kind="archive", run_id=run.run_id, chunk=chunk)
        done.add(chunk)
        if on_commit is not None:
            on_commit(chunk)

    report = LoadReport(warehouse, run.run_id, run.dir, statuses, sorted(done), load_time)
    if on_error == "stop":
        failed = statuses.where(F.col("status") == loading.FAILED).select("member_ordinal").first()
        if failed is not None:
            raise ArchiveLoadError(report, failed[0])
    return report


def run_statuses(spark: SparkSession, warehouse: Warehouse, prefix: str) -> DataFrame:
    """Member statuses planned by every run whose id starts with ``prefix``."""
    paths = []
    for run_id in warehouse._list("_runs"):
        run = _Run(warehouse, run_id)
        if run_id.startswith(prefix) and run.plan_ready():
            paths.append(run.plan_info()["statuses"])
    if not paths:
        return spark.createDataFrame([], "member_ordinal bigint, file_number bigint, status string")
    return spark.read.parquet(*paths).select("member_ordinal", "file_number", "status")
