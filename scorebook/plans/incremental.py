"""Keep a stored win-record report current after a load, recomputing only
the years that the new matches touch.

Win records of one year depend only on that year's matches, so a touched year
is replaced as a whole (rows that disappear included) and the others stay as
they were written. Each refresh writes its years to a folder of its own;
readers take every year from its newest refresh, so a refresh that stops
halfway changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.functions import match_year, year_range
from scorebook.operators.teams import team_win_records, win_records, with_match_year
from scorebook.sources.warehouse import new_load_id

REPORT_COLUMNS = ["match_year", "team", "gender", "games_won", "win_pct"]
_SCHEMA = "team string, gender string, games_won bigint, win_pct double, refresh string, match_year bigint"


def touched_years(new_matches: DataFrame) -> list[int]:
    """Distinct match years of new matches (a short list: one per calendar year)."""
    rows = new_matches.select(match_year("match_date").alias("y")).distinct().collect()
    return sorted(r.y for r in rows if r.y is not None)


def _write(records: DataFrame, path: str) -> None:
    records.select(*REPORT_COLUMNS).write.partitionBy("match_year").parquet(f"{path}/refresh={new_load_id()}")


def store_report(matches: DataFrame, path: str) -> None:
    """Write the win records of all years."""
    _write(team_win_records(matches), path)


def refresh_report(path: str, all_matches: DataFrame, new_matches: DataFrame) -> None:
    """Replace the years of ``new_matches``, recomputed from ``all_matches``
    (which already include the new rows)."""
    years = touched_years(new_matches)
    if years:
        touched = all_matches.where(reduce(lambda a, b: a | b, map(year_range, years)))
        _write(win_records(with_match_year(touched), ["match_year"]), path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored report, each year as last refreshed."""
    rows = spark.read.schema(_SCHEMA).parquet(path)
    newest = rows.groupBy("match_year").agg(F.max("refresh").alias("refresh"))
    return rows.join(newest, ["match_year", "refresh"], "left_semi").select(*REPORT_COLUMNS)
