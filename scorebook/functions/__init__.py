"""Column expressions shared by the operators. All are native Spark
expressions, so they stay inside whole-stage code generation."""

from scorebook.functions.columns import (
    file_number_from_name,
    first_match_date,
    is_json_member,
    iso_date,
    match_year,
    outcome_margin,
    runs_per_six,
    strike_rate,
    utc_day,
    win_pct,
    year_range,
)

__all__ = [
    "file_number_from_name",
    "first_match_date",
    "is_json_member",
    "iso_date",
    "match_year",
    "outcome_margin",
    "runs_per_six",
    "strike_rate",
    "utc_day",
    "win_pct",
    "year_range",
]
