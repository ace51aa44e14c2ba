"""Team and batting records against the rules, counted in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from scorebook.plans import reports


def table(folder, name, *columns):
    return pq.read_table(f"{folder}/{name}.parquet", columns=list(columns)).to_pylist()


def team_records(matches, period):
    """(period, team, gender) -> (played, won, share). Unknown periods, teams
    and genders took part but played and won nothing."""
    played, won, seen = Counter(), Counter(), set()
    for m in matches:
        when = period(m)
        teams = {m["team_1"], m["team_2"]}
        seen |= {(when, team, m["gender"]) for team in teams}
        if m["winner"] is not None and when is not None and m["gender"] is not None:
            played.update((when, team, m["gender"]) for team in teams if team is not None)
            won[when, m["winner"], m["gender"]] += 1
    half_up = lambda part, whole: (part * 20000 + whole) // (2 * whole) / 10000 if whole else None
    return {key: (played[key] or None, won[key], half_up(won[key], played[key])) for key in seen}


def ranked(values):
    """Rank from the highest value down, None last, ties alike."""
    order = sorted(values, key=lambda v: (v is None, -(v or 0)))
    return {v: order.index(v) for v in set(values)}


def batter_years(folder):
    """(year, batter, gender) -> (deliveries, runs, rate, percentile, runs rank)."""
    matches = {m["file_number"]: (m["match_date"].year, m["gender"])
               for m in table(folder, "match_outcome", "file_number", "match_date", "gender")}
    faced, runs = Counter(), defaultdict(lambda: None)
    for d in table(folder, "innings", "file_number", "batter", "batter_runs"):
        if d["file_number"] in matches:
            year, gender = matches[d["file_number"]]
            key = year, d["batter"], gender
            faced[key] += 1
            if d["batter_runs"] is not None:
                runs[key] = (runs[key] or 0) + d["batter_runs"]
    rate = {key: None if runs[key] is None else runs[key] * 100 / n for key, n in faced.items()}
    groups = defaultdict(list)
    for key in faced:
        groups[key[0], key[2]].append(key)
    found = {}
    for keys in groups.values():
        by_rate, by_runs = ranked([rate[k] for k in keys]), ranked([runs[k] for k in keys])
        for k in keys:
            found[k] = (faced[k], runs[k], rate[k], by_rate[rate[k]] / max(len(keys) - 1, 1), by_runs[runs[k]] + 1)
    return found


def same(df, expected):
    tidy = lambda rows: sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=repr)
    assert tidy(df.collect()) == tidy(expected)


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_team_records(spark, request, name):
    folder = request.getfixturevalue(name)
    matches = table(folder, "match_outcome", "match_date", "season", "gender", "team_1", "team_2", "winner")
    years = team_records(matches, lambda m: m["match_date"].year)
    same(reports.team_win_records(spark, folder), [(*k, won, share) for k, (_, won, share) in years.items()])
    same(reports.games_played_per_team_year(spark, folder), [(*k, played) for k, (played, *_) in years.items()])
    same(reports.distinct_team_years(spark, folder), years)
    seasons = team_records(matches, lambda m: m["season"])
    same(reports.team_win_records_by_season(spark, folder), [(*k, won, share) for k, (_, won, share) in seasons.items()])
    career = team_records(matches, lambda m: "all")
    same(reports.team_career_win_records(spark, folder), [(*k[1:], *v) for k, v in career.items()])
    won = Counter((m["match_date"].year, m["winner"], m["gender"]) for m in matches if m["winner"] is not None)
    same(reports.games_won_per_team_year(spark, folder), [(*k, n) for k, n in won.items()])
    groups = defaultdict(list)
    for (year, _, gender), (_, _, share) in years.items():
        groups[year, gender].append(share)
    ranks = {key: ranked(shares) for key, shares in groups.items()}
    rows = [(*k, won, share, ranks[k[0], k[2]][share] + 1) for k, (_, won, share) in years.items()]
    same(reports.rank_teams_by_win_pct(spark, folder), rows)
    same(reports.win_pct_leaders_all_years(spark, folder), [row for row in rows if row[-1] == 1])
    same(reports.top_win_pct_teams(spark, folder), [row for row in rows if row[-1] == 1 and row[0] == 2019])


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_batting_records(spark, request, name):
    folder = request.getfixturevalue(name)
    years = batter_years(folder)
    same(reports.batter_year_totals(spark, folder), [(*k, *v[:3]) for k, v in years.items()])
    same(reports.strike_rate_percentiles(spark, folder), [(*k, *v[:4]) for k, v in years.items()])
    top = [(*k, *v[:3]) for k, v in years.items() if v[3] <= 0.05]
    same(reports.top_strike_rate_batters_all_years(spark, folder), top)
    same(reports.top_strike_rate_batters(spark, folder), [row for row in top if row[0] == 2019])
    same(reports.top_run_scorers_by_year(spark, folder).select(
        "match_year", "batter", "gender", "total_batter_runs", "runs_rank"),
        [(*k, v[1], v[4]) for k, v in years.items() if v[4] <= 10])
