"""Stage an intermediate result as a table in the shared checkpoint folder.

A plan that reads one expensive input in two branches (say, parsed
documents feeding both a grouping and the rows it is joined back to) would
compute that input twice. Writing it once below ``spark.checkpoint.dir``
cuts the lineage: both branches read the written table, and a lost executor
costs a re-read, not a re-parse.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scorebook.session import new_scratch_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send rows to Python workers a few megabytes at a time.

    Spark's default fills batches with up to 64 MB of long texts, which the
    executor and the worker of every running task hold, each more than once.
    A limit that the session sets itself stays.
    """
    own = spark.conf.get(BATCH_BYTES, None) is None
    if own:
        spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        if own:
            spark.conf.unset(BATCH_BYTES)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    path = new_scratch_dir(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    # With the schema given, reading needs no job to find it.
    return df.sparkSession.read.schema(df.schema).parquet(path)
