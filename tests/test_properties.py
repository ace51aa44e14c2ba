"""Properties of the win records on random small match tables."""

from __future__ import annotations

import datetime
from hypothesis import strategies as st

STAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
TEAMS = st.sampled_from(["A", "B", "C", "a", "A ", None])
match = st.tuples(
    st.sampled_from([datetime.date(2018, 3, 1), datetime.date(2019, 7, 9), datetime.date(2019, 12, 31)]),
    st.sampled_from(["male", "female", None]),
    TEAMS, TEAMS,
    st.one_of(st.none(), TEAMS),
)


def expected(rows):
    """Win records read directly from the rules."""
    keys = set()
    for d, g, t1, t2, _ in rows:
        keys.add((d.year, t1, g))
        keys.add((d.year, t2, g))
    out = {}
    for y, t, g in keys:
        played = sum(1 for d, gg, t1, t2, w in rows
                     if w is not None and d.year == y and g is not None and gg == g
                     and t is not None and (t == t1 or t == t2))
        won = sum(1 for d, gg, _, _, w in rows
                  if w is not None and d.year == y and g is not None and gg == g and w == t)
        pct = None if played == 0 else int((won * 20000 + played) // (2 * played)) / 10000
        out[(y, t, g)] = (won, pct)
    return out


def test_shuffle_partitions_change_nothing(spark, sf01):
    from scorebook.plans import reports
    base = sorted(map(tuple, reports.batter_year_totals(spark, sf01).collect()), key=repr)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for n in ("1", "3", "29"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            assert sorted(map(tuple, reports.batter_year_totals(spark, sf01).collect()), key=repr) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
