"""Deliveries of match documents with all their details and their place.

Unlike the stored deliveries, these rows know their innings (a super over
stands apart), the order of overs, extras and wickets. Names can be resolved
to player ids through the registry of their own document, which keeps
namesakes apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.functions import first_match_date
from scorebook.operators.documents import registry_entries
from scorebook.sources.documents import computed_once

# Ways to leave the field that are no dismissal.
RETIREMENTS = ["retired hurt", "retired not out"]


def ball_rows(documents: DataFrame) -> DataFrame:
    """One row per delivery of documents read with details.

    ``place`` (over's place in the innings, ball's place in the over) orders
    an innings. ``wickets`` lists (name, id, kind, fielder), empty without
    one. The ids are those of the document's registry, NULL for a name that
    it doesn't hold. Absent runs stay NULL.
    """
    ids = F.map_from_entries(F.transform(registry_entries(), lambda r: F.struct(r["name"], r["id"])))
    documents = computed_once(documents, ["file_number", "doc"], ids.alias("ids"))
    id_of = lambda name: F.try_element_at("ids", name)
    no_wickets = F.array().cast("array<struct<name:string,id:string,kind:string,fielder:string>>")

    def ball(innings: Column, number: Column, over: Column, place: Column, d: Column, position: Column) -> Column:
        wickets = F.transform(d["wickets"], lambda w: F.struct(
            w["player_out"].alias("name"), id_of(w["player_out"]).alias("id"), w["kind"].alias("kind"),
            F.get(w["fielders"], 0)["name"].alias("fielder")))
        return F.struct(
            (number + 1).cast("bigint").alias("innings_number"), innings["team"].alias("team"),
            over["over"].alias("over"), position.cast("bigint").alias("delivery"),
            F.struct(place.alias("over"), position.alias("ball")).alias("place"),
            d["batter"].alias("batter"), id_of(d["batter"]).alias("batter_id"),
            d["bowler"].alias("bowler"), id_of(d["bowler"]).alias("bowler_id"),
            d["non_striker"].alias("non_striker"), id_of(d["non_striker"]).alias("non_striker_id"),
            d["runs"]["batter"].alias("batter_runs"), d["runs"]["extras"].alias("extras_runs"),
            d["runs"]["total"].alias("total_runs"), d["extras"].alias("extras"),
            F.coalesce(wickets, no_wickets).alias("wickets"))

    balls = F.flatten(F.transform("doc.innings", lambda innings, number: F.flatten(F.transform(
        innings["overs"], lambda over, place: F.transform(
            over["deliveries"], lambda d, position: ball(innings, number, over, place, d, position))))))
    return documents.select("file_number", first_match_date("doc.info.dates").alias("match_date"),
                            F.col("doc.info.gender").alias("gender"), F.inline(balls))


def extra_runs(kind: str) -> Column:
    """Runs of one kind of extras on a delivery, 0 without it."""
    return F.coalesce(F.try_element_at("extras", F.lit(kind)), F.lit(0))


def has_extra(*kinds: str) -> Column:
    """Whether a delivery has extras of one of the kinds."""
    return F.coalesce(F.arrays_overlap(F.map_keys("extras"), F.array(*map(F.lit, kinds))), F.lit(False))


def is_dismissal(kind: Column) -> Column:
    """Whether a wicket entry ends the batter's innings for good."""
    return ~F.coalesce(kind.isin(RETIREMENTS), F.lit(False))


def detailed_rows(balls: DataFrame) -> DataFrame:
    """Deliveries with the stored table's columns for extras and wickets
    filled: the first entry of each, in document order."""
    extra, wicket = F.get(F.map_entries("extras"), 0), F.get("wickets", 0)
    return balls.select(
        "file_number", "team", "over", "delivery", "batter", "bowler", "non_striker",
        extra["key"].alias("extras_type"), extra["value"].alias("extras_count"),
        wicket["kind"].alias("wicket_type"), wicket["name"].alias("wicket_player"),
        wicket["fielder"].alias("wicket_fielder"), "batter_runs", "extras_runs", "total_runs")
