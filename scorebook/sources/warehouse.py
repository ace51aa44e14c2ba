"""A folder of the four match tables with all-or-nothing loads.

Plain Parquet has no transactions, yet a load appends to four tables and a
crash must not leave half of it visible. Each load therefore writes its rows
under its own ``load_id=<id>`` partition of every table it touches, and only
then writes one small commit record (``_commits/<id>.json``) by an atomic
rename. Readers take the committed load ids and read only those partitions
(partition pruning at the scan), so an unfinished load stays invisible and
can be retried under a new id; its files are left where they are.

A load that revises files also writes the revised file numbers to
``_replaced``; readers drop rows of those files that earlier loads wrote
(merge on read), so a revision changes a file's ledger, match and delivery
rows together. A load may also replace the files' rows of some tables only.

Loads are undone in the same way: a commit record names a time, and readers
drop the rows that earlier loads created since then. Nothing is rewritten, and
all tables change with that one record.

Layout::

    <root>/_tables/<table>.json           table created, with its schema
    <root>/<table>/load_id=<id>/*.parquet rows of one load
    <root>/_replaced/load_id=<id>/        file numbers a load revised
    <root>/_commits/<id>.json             commit record, written last

Stored tables elsewhere can be attached in place: the commit record then
names their Parquet paths instead of partitions, and nothing is copied.
"""

from __future__ import annotations

import datetime
import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.sources import schemas
from scorebook.sources.tables import read_table, table_path

LOAD_ID = "load_id"

# Helper datasets kept beside the tables, with their schemas.
REPLACED = T.StructType([T.StructField("file_number", T.LongType())])
_HELPERS = {"_replaced": REPLACED}

# Tables whose rows a load replaces for the files in ``_replaced``, unless it
# names others.
_REVISED = ["file_processed", "match_outcome", "innings"]

# Filesystems where a rename is a copy, and a single object write is atomic.
_OBJECT_STORES = {"s3", "s3a", "s3n", "gs", "abfs", "abfss", "wasb", "wasbs", "oss", "cos"}


def run_concurrently(calls, max_workers: int = 8) -> list:
    """Run ``(function, args)`` pairs as concurrent Spark jobs; results in
    order. The first failure is raised after all calls have finished."""
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(calls)))) as pool:
        futures = [pool.submit(fn, *args) for fn, args in calls]
        wait(futures)
        return [f.result() for f in futures]


def new_load_id() -> str:
    """Load ids sort in the order loads were started."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """The four tables below ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._jvm = jvm
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration())
        self._commit_cache: dict[str, dict] = {}

    # -- small metadata files -------------------------------------------------

    def _path(self, rel: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{rel}")

    def _exists(self, rel: str) -> bool:
        return self._fs.exists(self._path(rel))

    def _write_atomic(self, rel: str, text: str) -> None:
        """Publish a small file all at once: on object stores one object
        write (visible only when complete), elsewhere a temporary file
        renamed into place. An existing file is never replaced."""
        data = bytearray(text.encode("utf-8"))
        if self._fs.getScheme() in _OBJECT_STORES:
            out = self._fs.create(self._path(rel), False)
            out.write(data)
            out.close()
            return
        tmp = self._path(f"{rel}.{uuid.uuid4().hex}.tmp")
        out = self._fs.create(tmp, False)
        out.write(data)
        out.close()
        if not self._fs.rename(tmp, self._path(rel)):
            raise RuntimeError(f"could not publish {rel}")

    def _read_text(self, rel: str) -> str:
        stream = self._fs.open(self._path(rel))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _list(self, rel: str) -> list[str]:
        if not self._exists(rel):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(rel))]

    # -- tables ---------------------------------------------------------------

    def table_exists(self, name: str) -> bool:
        return self._exists(f"_tables/{name}.json")

    def schema(self, name: str) -> T.StructType:
        if self.table_exists(name):
            return T.StructType.fromJson(json.loads(self._read_text(f"_tables/{name}.json")))
        return schemas.TABLES[name]

    def create_tables(self, names: list[str] | None = None) -> list[str]:
        """Create each missing table (of ``names``, if given) empty with its
        declared schema; existing tables keep their rows and schema. Returns
        the tables created."""
        created = []
        for name in names or schemas.TABLES:
            if not self.table_exists(name):
                self._write_atomic(f"_tables/{name}.json", schemas.TABLES[name].json())
                created.append(name)
        return created

    def describe(self) -> DataFrame:
        """One row per column of each existing table: name, position, type."""
        rows = []
        for name in schemas.TABLES:
            if self.table_exists(name):
                for i, f in enumerate(self.schema(name).fields):
                    rows.append((name, f.name, i + 1, f.dataType.simpleString().lower()))
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, ordinal_position int, data_type string")

    # -- commits --------------------------------------------------------------

    def commits(self) -> list[dict]:
        """Commit records of all finished loads, oldest first. Records never
        change once published, so only new ones are read."""
        names = sorted(n for n in self._list("_commits") if n.endswith(".json"))
        for n in names:
            if n not in self._commit_cache:
                self._commit_cache[n] = json.loads(self._read_text(f"_commits/{n}"))
        return [self._commit_cache[n] for n in names]

    def commit(self, load_id: str, written: list[str], **info) -> dict:
        record = {"load_id": load_id, "tables": written,
                  "committed_at": datetime.datetime.now(datetime.timezone.utc).isoformat(), **info}
        self._write_atomic(f"_commits/{load_id}.json", json.dumps(record))
        return record

    def write_load(self, frames: dict[str, DataFrame], load_id: str | None = None,
                   **info) -> dict:
        """Write one load: every frame under its table's ``load_id`` partition,
        then the commit record. Frames may be helper datasets (``_replaced``). Empty frames write nothing."""
        load_id = load_id or new_load_id()

        def write(name: str, df: DataFrame) -> str | None:
            if name in schemas.TABLES:
                df = df.select(*self.schema(name).fieldNames())
            rel = f"{name}/{LOAD_ID}={load_id}"
            df.write.mode("errorifexists").parquet(f"{self.root}/{rel}")
            return name if any(n.endswith(".parquet") for n in self._list(rel)) else None

        # Nothing is visible before the commit record, so the tables are
        # written as concurrent jobs sharing the executors.
        written = [n for n in run_concurrently([(write, (name, df)) for name, df in frames.items()])
                   if n is not None]
        return self.commit(load_id, written, **info)

    def _read_dataset(self, name: str, schema: T.StructType, loads: list[str]) -> DataFrame:
        full = T.StructType(schema.fields + [T.StructField(LOAD_ID, T.StringType())])
        if not loads:
            return self.spark.createDataFrame([], full)
        paths = [f"{self.root}/{name}/{LOAD_ID}={lid}" for lid in loads]
        return (self.spark.read.schema(full)
                .option("basePath", f"{self.root}/{name}")
                .parquet(*paths))

    def read(self, name: str, with_load_id: bool = False) -> DataFrame:
        """Committed rows of a table (or helper dataset)."""
        commits = self.commits()
        schema = _HELPERS.get(name) or self.schema(name)
        superseded = {lid for c in commits for lid in c.get("supersedes", {}).get(name, [])}
        loads = [c["load_id"] for c in commits
                 if name in c["tables"] and "attached" not in c and c["load_id"] not in superseded]
        df = self._read_dataset(name, schema, loads)
        for c in commits:
            path = c.get("attached", {}).get(name)
            if path:
                attached = (self.spark.read.schema(schema).parquet(path)
                            .withColumn(LOAD_ID, F.lit(c["load_id"])))
                df = df.unionByName(attached)
        for c in commits:
            if "undone_since" in c and name in schemas.TABLES:
                since = F.lit(datetime.datetime.fromisoformat(c["undone_since"]))
                df = df.where((F.col("create_dt_tm") < since) | (F.col(LOAD_ID) > c["load_id"]))
        replacing = [c["load_id"] for c in commits
                     if "_replaced" in c["tables"] and name in c.get("replaces", _REVISED)]
        if replacing:
            tomb = (self._read_dataset("_replaced", REPLACED, replacing)
                    .groupBy("file_number").agg(F.max(LOAD_ID).alias("_replaced_by")))
            df = (df.join(tomb, "file_number", "left")
                  .where(F.col("_replaced_by").isNull() | (F.col(LOAD_ID) >= F.col("_replaced_by")))
                  .drop("_replaced_by")
                  .select(*schema.fieldNames(), LOAD_ID))
        return df if with_load_id else df.drop(LOAD_ID)

    def compact(self, names: list[str] | None = None, target_bytes: int = 256 * 1024 * 1024) -> dict | None:
        """Rewrite each table's own loads as one load and supersede them.

        Many small loads (commit chunks, stream micro-batches) leave many
        small files; compaction rewrites the rows that readers currently see
        in files of about ``target_bytes``, clustered and sorted by file
        number so that file statistics prune lookups by match. Attached
        tables are not copied, and rows that a later revision replaced are
        dropped. Returns the commit record, or None when there is nothing to
        compact.
        """
        commits = self.commits()
        frames, supersedes = {}, {}
        for name in names or list(schemas.TABLES):
            superseded = {lid for c in commits for lid in c.get("supersedes", {}).get(name, [])}
            own = [c["load_id"] for c in commits
                   if name in c["tables"] and "attached" not in c and c["load_id"] not in superseded]
            if len(own) < 2:
                continue
            rows = self.read(name, with_load_id=True).where(F.col(LOAD_ID).isin(own)).drop(LOAD_ID)
            size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            parts = max(1, -(-size // target_bytes))
            key = "file_number" if "file_number" in rows.columns else "id"
            frames[name] = rows.repartition(parts, key).sortWithinPartitions(key)
            supersedes[name] = own
        if not frames:
            return None
        return self.write_load(frames, kind="compact", supersedes=supersedes)

    def import_tables(self, folder: str, names: list[str] | None = None) -> dict:
        """Copy stored tables from a tables folder in as one committed load."""
        self.create_tables(names)
        frames = {n: read_table(self.spark, folder, n) for n in (names or list(schemas.TABLES))}
        return self.write_load(frames, kind="import", source=folder)

    def attach_tables(self, folder: str, names: list[str] | None = None) -> dict:
        """Adopt stored tables where they lie, as one committed load.

        Nothing is copied: the commit record names each table's Parquet path
        in the tables folder, and readers read it beside the warehouse's own
        loads. The attached files must not change afterwards; new rows go to
        the warehouse, never to the attached folder.
        """
        self.create_tables(names)
        names = names or list(schemas.TABLES)
        attached = {n: table_path(folder, n) for n in names}
        return self.commit(new_load_id(), names, kind="attach", attached=attached)
