"""Rewrite the match and delivery tables partitioned by match year.

With ``match_year`` stored as a partition column, a year filter prunes whole
directories at planning time instead of reading every file. Deliveries take
the year of their match (NULL when the match is missing) through a join on
file number.

Before writing, Spark rebalances the rows by year: it splits a year that holds
much data over many tasks and lets one task write several small years, so the
number of files follows the size of the data. Each file is sorted by file number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import match_year
from scorebook.session import new_scratch_dir
from scorebook.sources.tables import deliveries, matches


def _write_by_year(df: DataFrame, path: str) -> None:
    (df.hint("rebalance", F.col("match_year"))
     .sortWithinPartitions("match_year", "file_number")
     .write.partitionBy("match_year").parquet(path))


def partition_by_year(spark: SparkSession, match_table: DataFrame, innings: DataFrame,
                      out_root: str) -> DataFrame:
    """Write both tables below ``out_root`` with every row kept and a
    ``match_year`` partition; returns rows written per table and year."""
    m = match_table.withColumn("match_year", match_year("match_date"))
    years = m.select("file_number", "match_year").distinct()
    d = innings.join(years, "file_number", "left")
    _write_by_year(m, f"{out_root}/match_outcome")
    _write_by_year(d, f"{out_root}/innings")
    counts = []
    for name in ("match_outcome", "innings"):
        written = spark.read.parquet(f"{out_root}/{name}")
        counts.append(written.groupBy("match_year").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"),
                              F.col("match_year").cast("bigint").alias("match_year"), "row_count"))
    return counts[0].unionByName(counts[1])


def read_year(spark: SparkSession, out_root: str, table: str, year: int) -> DataFrame:
    """One year of a year-partitioned table; only that year's files are read."""
    return spark.read.parquet(f"{out_root}/{table}").where(F.col("match_year") == year)


def year_tables(spark: SparkSession, out_root: str, year: int) -> tuple[DataFrame, DataFrame]:
    """Matches and deliveries of one year from the year-partitioned layout,
    in their stored columns. Single-year reports run on these read only that
    year's files of both tables."""
    m = read_year(spark, out_root, "match_outcome", year).drop("match_year")
    d = read_year(spark, out_root, "innings", year).drop("match_year")
    return m, d


def partition_tables_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Rewrite a tables folder's match and delivery tables by year into a new
    folder below the checkpoint root; returns the rows written per year."""
    out_root = new_scratch_dir(spark, "by-year")
    return partition_by_year(spark, matches(spark, tables), deliveries(spark, tables), out_root)
