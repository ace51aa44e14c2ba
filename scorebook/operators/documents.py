"""Rows built from parsed match documents.

Each document is unnested within its own row: nested ``transform`` calls
build one array of flat structs per document and a single ``inline`` turns it
into rows, so no step shuffles and no large row is copied per output row.

JSON objects whose keys are data (the registry of people, the team rosters)
may repeat a key. A repeated key counts once, with its last value and the
position of its first appearance, as a JSON object read into a dictionary
would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import first_match_date, iso_date, outcome_margin


def _dedup_entries(entries: Column, key: str) -> Column:
    """Keep the first occurrence of each ``key`` (its position), with the
    value fields of the last occurrence. Cheap when keys are unique."""
    def last_of(x):
        return F.element_at(F.filter(entries, lambda y: y[key] == x[key]), -1)

    def first_only(x):
        return ~F.exists(entries, lambda y: (y[key] == x[key]) & (y["position"] < x["position"]))

    deduped = F.transform(
        F.filter(entries, first_only),
        lambda x: last_of(x).withField("position", x["position"]))
    unique = F.size(F.array_distinct(F.transform(entries, lambda x: x[key]))) == F.size(entries)
    return F.when(unique, entries).otherwise(deduped)


def registry_entries(doc: Column = None) -> Column:
    """Array of (name, id, position) from ``info.registry.people``."""
    doc = F.col("doc") if doc is None else doc
    entries = F.transform(
        F.map_entries(doc["info"]["registry"]["people"]),
        lambda e, i: F.struct(e["key"].alias("name"), e["value"].alias("id"), i.alias("position")))
    return _dedup_entries(entries, "name")


def roster_teams(doc: Column = None) -> Column:
    """Array of (team, names, position) from ``info.players``."""
    doc = F.col("doc") if doc is None else doc
    entries = F.transform(
        F.map_entries(doc["info"]["players"]),
        lambda e, i: F.struct(e["key"].alias("team"), e["value"].alias("names"), i.alias("position")))
    return _dedup_entries(entries, "team")


def file_metadata(valid: DataFrame) -> DataFrame:
    """The ledger row of each valid document, from its meta section."""
    meta = F.col("doc.meta")
    return valid.select(
        "member_ordinal", "file_number",
        meta["data_version"].alias("data_version"),
        iso_date(meta["created"]).alias("created"),
        meta["revision"].alias("revision"))


def match_rows(valid: DataFrame) -> DataFrame:
    """The match row of each valid document: first date, first two teams,
    winner and first margin entry."""
    info = F.col("doc.info")
    outcome_type, outcome_by = outcome_margin(info["outcome"]["by"])
    return valid.select(
        "member_ordinal", "file_number",
        info["match_type"].alias("match_type"),
        info["match_type_number"].alias("match_type_number"),
        info["season"].alias("season"),
        first_match_date(info["dates"]).alias("match_date"),
        info["gender"].alias("gender"),
        F.get(info["teams"], 0).alias("team_1"),
        F.get(info["teams"], 1).alias("team_2"),
        info["outcome"]["winner"].alias("winner"),
        outcome_type.alias("outcome_type"),
        outcome_by.alias("outcome_by"))


def delivery_rows(valid: DataFrame) -> DataFrame:
    """One row per delivery of every over of every innings, with its 0-based
    position within the over. Nothing is deduplicated."""
    flat = F.flatten(F.transform(
        "doc.innings",
        lambda inn: F.flatten(F.transform(
            inn["overs"],
            lambda ov: F.transform(
                ov["deliveries"],
                lambda d, k: F.struct(
                    inn["team"].alias("team"),
                    ov["over"].alias("over"),
                    k.cast("bigint").alias("delivery"),
                    d["batter"].alias("batter"),
                    d["bowler"].alias("bowler"),
                    d["non_striker"].alias("non_striker"),
                    d["runs"]["batter"].alias("batter_runs"),
                    d["runs"]["extras"].alias("extras_runs"),
                    d["runs"]["total"].alias("total_runs")))))))
    return valid.select("member_ordinal", "file_number", F.inline(flat))


def registry_rows(valid: DataFrame) -> DataFrame:
    """One row per distinct registered name: name, id and position."""
    return valid.select("member_ordinal", "file_number",
                        F.inline(registry_entries()).alias("name", "id", "position"))


def _roster_structs(lookup: Column = None) -> Column:
    def member(t, n, p):
        fields = [t["team"].alias("team"), t["position"].alias("team_position"),
                  n.alias("name"), p.alias("position")]
        if lookup is not None:
            fields.append(F.try_element_at(lookup, n).alias("registered"))
        return F.struct(*fields)
    return F.flatten(F.transform(
        roster_teams(), lambda t: F.transform(t["names"], lambda n, p: member(t, n, p))))


def roster_rows(valid: DataFrame) -> DataFrame:
    """One row per name in each team list: team, team position, name and its
    position in the list. A name listed twice gives two rows."""
    return valid.select("member_ordinal", "file_number", F.inline(_roster_structs()))


def roster_registry_players(valid: DataFrame) -> DataFrame:
    """Roster entries paired with the registry entry of the same name, within
    one document: id, name, team, the match's gender and the positions that
    order first-wins. People in only one of the two give no row."""
    registry = F.map_from_entries(F.transform(
        registry_entries(),
        lambda r: F.struct(r["name"], F.struct(r["id"].alias("id"), r["position"].alias("position")))))
    rows = valid.select("member_ordinal", "file_number",
                        F.col("doc.info.gender").alias("gender"),
                        F.inline(F.filter(_roster_structs(registry),
                                          lambda x: x["registered"].isNotNull())))
    return rows.select(
        "member_ordinal", "file_number",
        F.col("registered.id").alias("id"), "name", "team", "gender",
        F.col("registered.position").alias("registry_position"),
        "team_position", "position")


FIRST_WINS_ORDER = ["member_ordinal", "registry_position", "team_position", "position"]


def players_with_several_teams(pairs: DataFrame) -> DataFrame:
    """Ids listed for two or more distinct teams, with every team and the
    team the first-wins load keeps.

    Pairs are first reduced to one row per (id, team) with its earliest
    position, so the final grouping holds at most one row per team.
    """
    order = F.struct(*FIRST_WINS_ORDER)
    per_team = (pairs.where(F.col("id").isNotNull())
                .groupBy("id", "team").agg(F.min(order).alias("first_seen")))
    return (per_team.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_list("team")).alias("teams"),
                 F.min_by("team", "first_seen").alias("first_team"))
            .where(F.col("n") >= 2)
            .select("id", "teams", "first_team"))


def registry_id_name_conflicts(registry: DataFrame) -> DataFrame:
    """Ids registered under two or more distinct names, with the names and the
    number of documents registering the id."""
    entries = registry.where(F.col("id").isNotNull())
    names = (entries.select("id", "name").distinct()
             .groupBy("id").agg(F.count(F.lit(1)).alias("n"),
                                F.array_sort(F.collect_list("name")).alias("names"))
             .where(F.col("n") >= 2))
    documents = (entries.select("id", "member_ordinal").distinct()
                 .groupBy("id").agg(F.count(F.lit(1)).alias("documents")))
    return names.join(documents, "id").select("id", "names", "documents")
