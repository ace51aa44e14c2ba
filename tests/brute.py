"""Plain-Python readings of an archive, used as a brute-force check of the
Spark jobs on small inputs."""

from __future__ import annotations

import datetime
import json
import re
from decimal import Decimal
from functools import lru_cache

import pyarrow.parquet as pq


@lru_cache
def members(folder: str) -> list[dict]:
    t = pq.read_table(f"{folder}/archive_members.parquet").to_pylist()
    return sorted(t, key=lambda r: r["member_ordinal"])


def file_number(name: str):
    prefix = name.split(".")[0]
    if re.fullmatch(r"[0-9]+", prefix):
        v = int(prefix)
        if v < 2 ** 63:
            return v
    return None


def _date(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        return None
    try:
        return datetime.date.fromisoformat(text)
    except ValueError:
        return None


def _pairs_hook(pairs):
    # Keep every entry in document order; dictionaries are built from it later.
    return _Obj(pairs)


class _Obj(list):
    """A JSON object as its list of (key, value) entries."""

    def get(self, key, default=None):
        found = [v for k, v in self if k == key]
        return found[-1] if found else default

    def entries(self):
        """Entries with repeated keys merged: first position, last value."""
        first, last = {}, {}
        for i, (k, v) in enumerate(self):
            first.setdefault(k, i)
            last[k] = v
        return [(k, last[k], first[k]) for k in sorted(first, key=first.get)]


def parse(content: bytes):
    """The parsed document, or None when it is not UTF-8 JSON of one object."""
    try:
        text = content.decode("utf-8")
        doc = json.loads(text, object_pairs_hook=_pairs_hook)
    except (UnicodeDecodeError, ValueError):
        return None
    return doc if isinstance(doc, _Obj) else None


def is_text(v) -> bool:
    return not isinstance(v, list)


def is_whole(v) -> bool:
    if v is None:
        return True
    if isinstance(v, (bool, list)):
        return False
    try:
        number = Decimal(str(v))
    except ArithmeticError:
        return False
    return number.is_finite() and number == int(number) and -2 ** 63 <= number < 2 ** 63


def is_valid(m: dict) -> bool:
    if file_number(m["member_name"]) is None:
        return False
    doc = parse(m["content"])
    if doc is None:
        return False
    meta, info, innings = doc.get("meta"), doc.get("info"), doc.get("innings")
    if not isinstance(meta, _Obj) or not isinstance(info, _Obj):
        return False
    reg = info.get("registry")
    people = reg.get("people") if isinstance(reg, _Obj) else None
    if not isinstance(people, _Obj):
        return False
    players = info.get("players")
    if people and not (isinstance(players, _Obj) and all(isinstance(v, list) for _, v in players)):
        return False
    outcome = info.get("outcome")
    if not isinstance(outcome, _Obj):
        return False
    by = outcome.get("by")
    if by is not None and (not isinstance(by, _Obj) or len(by) == 0):
        return False
    dates = info.get("dates")
    if not isinstance(dates, list) or not dates or _date(dates[0]) is None:
        return False
    teams = info.get("teams")
    if not isinstance(teams, list) or len(teams) < 2:
        return False
    if not isinstance(innings, list):
        return False
    texts = [meta.get("data_version"), *map(info.get, ("match_type", "season", "gender")), *teams[:2],
             outcome.get("winner"), *(v for _, v in people)]
    if people:
        texts += [name for _, names in players for name in names]
    numbers = [meta.get("revision"), info.get("match_type_number"), by[0][1] if by else None]
    for inn in innings:
        if not isinstance(inn, _Obj) or not isinstance(inn.get("overs"), list):
            return False
        for ov in inn.get("overs"):
            if not isinstance(ov, _Obj) or not isinstance(ov.get("deliveries"), list):
                return False
            for d in ov.get("deliveries"):
                if not isinstance(d, _Obj) or not isinstance(d.get("runs"), _Obj):
                    return False
                texts += map(d.get, ("batter", "bowler", "non_striker"))
                numbers += map(d.get("runs").get, ("batter", "extras", "total"))
            numbers.append(ov.get("over"))
        texts.append(inn.get("team"))
    return all(map(is_text, texts)) and all(map(is_whole, numbers))


@lru_cache
def valid_docs(folder: str) -> list[tuple[dict, _Obj]]:
    out = []
    for m in members(folder):
        if ".json" in m["member_name"] and is_valid(m):
            out.append((m, parse(m["content"])))
    return out


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def deliveries(folder: str) -> list[tuple]:
    rows = []
    for m, doc in valid_docs(folder):
        fn = file_number(m["member_name"])
        for inn in doc.get("innings"):
            for ov in inn.get("overs"):
                for k, d in enumerate(ov.get("deliveries")):
                    runs = d.get("runs")
                    rows.append((m["member_ordinal"], fn, inn.get("team"), ov.get("over"), k,
                                 d.get("batter"), d.get("bowler"), d.get("non_striker"),
                                 runs.get("batter"), runs.get("extras"), runs.get("total")))
    return rows


def match_rows(folder: str) -> list[tuple]:
    rows = []
    for m, doc in valid_docs(folder):
        info = doc.get("info")
        outcome = info.get("outcome")
        by = outcome.get("by")
        otype, oby = (by[0][0], by[0][1]) if by else (None, None)
        teams = info.get("teams")
        rows.append((m["member_ordinal"], file_number(m["member_name"]), info.get("match_type"),
                     info.get("match_type_number"), _text(info.get("season")),
                     _date(info.get("dates")[0]), info.get("gender"), teams[0], teams[1],
                     outcome.get("winner"), otype, oby))
    return rows


def registry(folder: str) -> list[tuple]:
    rows = []
    for m, doc in valid_docs(folder):
        people = doc.get("info").get("registry").get("people")
        for name, pid, pos in people.entries():
            rows.append((m["member_ordinal"], file_number(m["member_name"]), name, pid, pos))
    return rows


def rosters(folder: str) -> list[tuple]:
    rows = []
    for m, doc in valid_docs(folder):
        players = doc.get("info").get("players") or _Obj()
        for team, names, tpos in players.entries():
            for pos, name in enumerate(names):
                rows.append((m["member_ordinal"], file_number(m["member_name"]), team, tpos, name, pos))
    return rows


def roster_registry(folder: str) -> list[tuple]:
    reg = {}
    for o, fn, name, pid, pos in registry(folder):
        reg[(o, name)] = (pid, pos)
    genders = {m["member_ordinal"]: doc.get("info").get("gender") for m, doc in valid_docs(folder)}
    rows = []
    for o, fn, team, tpos, name, pos in rosters(folder):
        if (o, name) in reg:
            pid, rpos = reg[(o, name)]
            rows.append((o, fn, pid, name, team, genders[o], rpos, tpos, pos))
    return rows


def simulate_load(folder: str, stop: bool) -> dict:
    """Member statuses and appended rows of one load, member by member."""
    ledger = {r["file_number"] for r in pq.read_table(f"{folder}/file_processed.parquet").to_pylist()}
    stored_matches = {r["file_number"] for r in pq.read_table(f"{folder}/match_outcome.parquet").to_pylist()}
    stored_ids = {r["id"] for r in pq.read_table(f"{folder}/players.parquet").to_pylist()
                  if r["id"] is not None}
    valid = {m["member_ordinal"] for m, _ in valid_docs(folder)}
    statuses, seen, stopped = {}, set(ledger), False
    for m in members(folder):
        if ".json" not in m["member_name"]:
            continue
        o, fn = m["member_ordinal"], file_number(m["member_name"])
        if stopped:
            statuses[o] = (fn, "not_reached")
            continue
        if o not in valid:
            status = "invalid"
        elif fn in seen:
            status = "duplicate"
        else:
            status = "loaded"
        if o in valid:
            seen.add(fn)
        if stop and status != "loaded":
            status, stopped = "failed", True
        statuses[o] = (fn, status)
    loaded = {o for o, (_, s) in statuses.items() if s == "loaded"}
    deliveries_ = [r[1:] for r in deliveries(folder) if r[0] in loaded]
    matches_ = [r[1:] for r in match_rows(folder) if r[0] in loaded and r[1] not in stored_matches]
    players_, taken = [], set(stored_ids)
    for r in sorted((r for r in roster_registry(folder) if r[0] in loaded),
                    key=lambda r: (r[0], r[6], r[7], r[8])):
        o, fn, pid, name, team, gender = r[:6]
        if pid is None:
            players_.append((pid, name, gender, team))
        elif pid not in taken:
            taken.add(pid)
            players_.append((pid, name, gender, team))
    return {"statuses": [(o, fn, s) for o, (fn, s) in statuses.items()],
            "innings": deliveries_, "match_outcome": matches_, "players": players_,
            "loaded": loaded}


def toss_outcomes(folder: str) -> list[tuple]:
    """(year, gender, decision) -> matches, decided, toss winner won, share."""
    seen, groups = set(), {}
    for m, doc in valid_docs(folder):
        fn = file_number(m["member_name"])
        if fn in seen:
            continue
        seen.add(fn)
        info = doc.get("info")
        toss = info.get("toss")
        decision = toss.get("decision") if isinstance(toss, _Obj) else None
        toss_winner = toss.get("winner") if isinstance(toss, _Obj) else None
        winner = info.get("outcome").get("winner")
        key = (_date(info.get("dates")[0]).year, info.get("gender"), decision)
        g = groups.setdefault(key, [0, 0, 0])
        g[0] += 1
        g[1] += winner is not None
        g[2] += winner is not None and winner == toss_winner
    out = []
    for (y, gender, decision), (n, d, w) in groups.items():
        share = None if d == 0 else ((w * 20000 + d) // (2 * d)) / 10000
        out.append((y, gender, decision, n, d, w, share))
    return out


def venue_records(folder: str) -> list[tuple]:
    """(venue, team, gender) -> games won and win share, read directly."""
    seen, rows = set(), []
    for m, doc in valid_docs(folder):
        fn = file_number(m["member_name"])
        if fn in seen:
            continue
        seen.add(fn)
        info = doc.get("info")
        teams = info.get("teams")
        rows.append((info.get("venue"), info.get("gender"), teams[0], teams[1],
                     info.get("outcome").get("winner")))
    keys = {(v, t, g) for v, g, t1, t2, _ in rows for t in (t1, t2)}
    out = []
    for v, t, g in keys:
        played = sum(1 for vv, gg, t1, t2, w in rows
                     if w is not None and v is not None and vv == v and g is not None and gg == g
                     and t is not None and (t == t1 or t == t2))
        won = sum(1 for vv, gg, _, _, w in rows
                  if w is not None and v is not None and vv == v and g is not None and gg == g and w == t)
        pct = None if played == 0 else ((won * 20000 + played) // (2 * played)) / 10000
        out.append((v, t, g, won, pct))
    return out


BOWLER_KINDS = {"bowled", "caught", "caught and bowled", "lbw", "stumped", "hit wicket"}


def wicket_figures(folder: str) -> list[tuple]:
    """(year, bowler, gender) -> deliveries, legal balls, wickets, dismissals."""
    seen, acc = set(), {}
    for m, doc in valid_docs(folder):
        fn = file_number(m["member_name"])
        if fn in seen:
            continue
        seen.add(fn)
        info = doc.get("info")
        year = _date(info.get("dates")[0]).year
        for inn in doc.get("innings"):
            for ov in inn.get("overs"):
                for d in ov.get("deliveries"):
                    extras = d.get("extras")
                    keys = [k for k, _ in extras] if isinstance(extras, _Obj) else []
                    wk = d.get("wickets")
                    wk = wk if isinstance(wk, list) else []
                    a = acc.setdefault((year, d.get("bowler"), info.get("gender")), [0, 0, 0, 0])
                    a[0] += 1
                    a[1] += not any(k in ("wides", "noballs") for k in keys)
                    a[2] += sum(1 for w in wk if isinstance(w, _Obj) and w.get("kind") in BOWLER_KINDS)
                    a[3] += len(wk)
    return [(y, b, g, n, legal, w, dis, (legal / w) if w else None)
            for (y, b, g), (n, legal, w, dis) in acc.items()]


def first_docs(folder: str) -> list[tuple[int, _Obj]]:
    """(file number, document) of the first valid member of each file."""
    found = {}
    for m, doc in valid_docs(folder):
        found.setdefault(file_number(m["member_name"]), doc)
    return list(found.items())


def balls(doc: _Obj):
    """(innings number, team, over, position, delivery) in document order."""
    for n, inn in enumerate(doc.get("innings"), 1):
        for ov in inn.get("overs"):
            for k, d in enumerate(ov.get("deliveries")):
                yield n, inn.get("team"), ov.get("over"), k, d


def extras(d: _Obj) -> dict:
    return dict(d.get("extras") or [])


def wickets(d: _Obj) -> list:
    return d.get("wickets") or []


def ids(doc: _Obj) -> dict:
    return dict(doc.get("info").get("registry").get("people"))
