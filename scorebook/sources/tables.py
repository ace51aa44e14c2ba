"""Readers for a folder of stored tables.

A tables folder holds one Parquet dataset per table at ``<folder>/<name>.parquet``
(a file or a directory). Tables with a declared schema are read with it, so a
column that is missing or mistyped fails at the scan instead of far downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scorebook.sources import schemas

_DECLARED = {**schemas.TABLES, "archive_members": schemas.ARCHIVE_MEMBERS}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a tables folder with its declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(folder, name))


def matches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "match_outcome")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "innings")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_processed")


def players(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "players")


def archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "archive_members")
