"""Scalar column expressions."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_year(date: ColumnOrName = "match_date") -> Column:
    """Calendar year of a match date, as BIGINT."""
    return F.year(_col(date)).cast("bigint")


def year_range(year: int, date: ColumnOrName = "match_date") -> Column:
    """``year(date) = year`` written as a date range.

    A range on the stored column reaches the Parquet scan as pushed filters
    (row-group skipping), which a computed ``year(...)`` does not.
    """
    start = datetime.date(year, 1, 1)
    end = datetime.date(year + 1, 1, 1)
    d = _col(date)
    return (d >= F.lit(start)) & (d < F.lit(end))


def is_json_member(name: ColumnOrName = "member_name") -> Column:
    """The load takes members whose name contains ``.json`` (case-sensitive),
    so ``7.json.bak`` is taken and ``8.JSON`` is not."""
    return _col(name).contains(".json")


def file_number_from_name(name: ColumnOrName = "member_name") -> Column:
    """The integer before the first ``.`` of a member name.

    Only ASCII digits are accepted (leading zeros allowed, so ``007.json``
    gives 7); anything else, such as ``dir/9.json``, or a value that does not
    fit BIGINT gives NULL.
    """
    prefix = F.substring_index(_col(name), ".", 1)
    return F.when(prefix.rlike(r"^[0-9]+\z"), prefix.try_cast("bigint"))


def iso_date(text: ColumnOrName) -> Column:
    """A strict ``YYYY-MM-DD`` date, or NULL (``2019-1-5`` is not one)."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def first_match_date(dates: ColumnOrName = "info.dates") -> Column:
    """The first date of a match's date list; later dates are ignored."""
    return iso_date(F.get(_col(dates), 0))


def outcome_margin(by: ColumnOrName = "info.outcome.by") -> tuple[Column, Column]:
    """Key and value of the first entry of the margin object, in document
    order; both NULL when the object is absent. Later entries are ignored."""
    first = F.get(F.map_entries(_col(by)), 0)
    return first.getField("key"), first.getField("value")


def win_pct(won: ColumnOrName = "games_won",
            played: ColumnOrName = "games_played") -> Column:
    """Wins over decided games, rounded half up to four places (a DOUBLE).

    NULL when no game was decided.
    """
    return F.round(F.try_divide(_col(won).cast("double"), _col(played)), 4)


def strike_rate(runs: ColumnOrName = "total_batter_runs",
                balls: ColumnOrName = "delivery_cnt") -> Column:
    """Runs per 100 deliveries, unrounded; multiplied before dividing."""
    return _col(runs).cast("double") * F.lit(100.0) / _col(balls)


def runs_per_six(runs: ColumnOrName = "runs_conceded",
                 balls: ColumnOrName = "deliveries") -> Column:
    """Runs per six deliveries, unrounded."""
    return _col(runs).cast("double") * F.lit(6.0) / _col(balls)


def utc_day(ts: ColumnOrName) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
