"""Read a ZIP archive of match documents as a DataFrame of members.

Spark has no ZIP reader (its JSON reader silently yields NULL rows for a ZIP,
and the binary-file source reads a whole file into one row). Here the driver
only counts the members, from the archive's central directory; the member
ordinals are split into ranges and each task opens the archive itself and
reads its own range, so member bytes go straight from storage to executors.
The path must be readable from every executor (a shared mount, or any
filesystem URI that Arrow can open, such as ``s3://`` or ``hdfs://``).

Members come out in archive order, numbered by their position in the central
directory, with the modification time the archive records (taken as UTC).
"""

from __future__ import annotations

import datetime
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorebook.sources.schemas import ARCHIVE_MEMBERS

# Output batches stay small: members are whole documents.
_ROWS_PER_BATCH = 64

_ARROW_SCHEMA = pa.schema([
    pa.field("member_ordinal", pa.int64()),
    pa.field("member_name", pa.string()),
    pa.field("modified_at", pa.timestamp("us", tz="UTC")),
    pa.field("content", pa.binary()),
])


def _open(path: str):
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path) if "://" in path \
        else (pafs.LocalFileSystem(), path)
    return filesystem.open_input_file(inner)


def member_count(path: str) -> int:
    """Number of members listed in the archive's central directory."""
    with _open(path) as f, zipfile.ZipFile(f) as zf:
        return len(zf.infolist())


def _reader(path: str):
    def read(batches):
        with _open(path) as f, zipfile.ZipFile(f) as zf:
            infos = zf.infolist()
            for batch in batches:
                ordinals = batch.column("id").to_pylist()
                for start in range(0, len(ordinals), _ROWS_PER_BATCH):
                    rows = {"member_ordinal": [], "member_name": [], "modified_at": [], "content": []}
                    for i in ordinals[start:start + _ROWS_PER_BATCH]:
                        info = infos[i]
                        rows["member_ordinal"].append(i)
                        rows["member_name"].append(info.filename)
                        # A member without a date has month and day 0.
                        rows["modified_at"].append(datetime.datetime(
                            *info.date_time, tzinfo=datetime.timezone.utc) if info.date_time[1] else None)
                        rows["content"].append(zf.read(info))
                    yield pa.RecordBatch.from_pydict(rows, schema=_ARROW_SCHEMA)
    return read


def read_zip_archive(spark: SparkSession, path: str, members_per_task: int = 256) -> DataFrame:
    """One row per member of the ZIP at ``path``: member_ordinal, member_name,
    modified_at and content (the raw bytes)."""
    n = member_count(path)
    tasks = max(1, -(-n // members_per_task))
    ids = spark.range(0, n, 1, tasks)
    return ids.mapInArrow(_reader(path), ARCHIVE_MEMBERS)

