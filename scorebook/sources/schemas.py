"""Declared schemas of the stored tables and the read schema of match documents.

Column names, order and types of the four tables follow the layout that
earlier loads left behind, so that new loads append to them unchanged.
Nothing is inferred: inference over documents would turn every registered
player name into a struct field.
"""

from __future__ import annotations

from pyspark.sql import types as T

_AUDIT = [
    T.StructField("create_dt_tm", T.TimestampType()),
    T.StructField("updt_cnt", T.LongType()),
    T.StructField("updt_dt_tm", T.TimestampType()),
]

# Load ledger: one row per loaded match file.
FILE_PROCESSED = T.StructType([
    T.StructField("file_full_name", T.StringType()),
    T.StructField("file_number", T.LongType()),
    T.StructField("data_version", T.StringType()),
    T.StructField("created", T.DateType()),
    T.StructField("revision", T.LongType()),
    *_AUDIT,
])

# Players: one row per person met in a roster and a registry.
PLAYERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("team", T.StringType()),
    *_AUDIT,
])

MATCH_DATA_COLUMNS = [
    "file_number", "match_type", "match_type_number", "season", "match_date",
    "gender", "team_1", "team_2", "winner", "outcome_type", "outcome_by",
]

# Matches: one row per loaded match.
MATCH_OUTCOME = T.StructType([
    T.StructField("file_number", T.LongType()),
    T.StructField("match_type", T.StringType()),
    T.StructField("match_type_number", T.LongType()),
    T.StructField("season", T.StringType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("gender", T.StringType()),
    T.StructField("team_1", T.StringType()),
    T.StructField("team_2", T.StringType()),
    T.StructField("winner", T.StringType()),
    T.StructField("outcome_type", T.StringType()),
    T.StructField("outcome_by", T.LongType()),
    *_AUDIT,
])

# Deliveries: one row per ball bowled. The table has no key.
INNINGS = T.StructType([
    T.StructField("file_number", T.LongType()),
    T.StructField("team", T.StringType()),
    T.StructField("over", T.LongType()),
    T.StructField("delivery", T.LongType()),
    T.StructField("batter", T.StringType()),
    T.StructField("bowler", T.StringType()),
    T.StructField("non_striker", T.StringType()),
    T.StructField("extras_type", T.StringType()),
    T.StructField("extras_count", T.LongType()),
    T.StructField("wicket_type", T.StringType()),
    T.StructField("wicket_player", T.StringType()),
    T.StructField("wicket_fielder", T.StringType()),
    T.StructField("batter_runs", T.LongType()),
    T.StructField("extras_runs", T.LongType()),
    T.StructField("total_runs", T.LongType()),
    *_AUDIT,
])

# The declared tables, in creation order.
TABLES = {
    "file_processed": FILE_PROCESSED,
    "players": PLAYERS,
    "match_outcome": MATCH_OUTCOME,
    "innings": INNINGS,
}

# Key column of each keyed table.
TABLE_KEYS = {
    "file_processed": "file_number",
    "match_outcome": "file_number",
    "players": "id",
}

# An archive as a table: one row per member, in archive order by ordinal.
ARCHIVE_MEMBERS = T.StructType([
    T.StructField("member_ordinal", T.LongType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

CORRUPT_RECORD = "_corrupt_record"


def document_schema(details: bool = False) -> T.StructType:
    """Read schema of one match document.

    Only fields a job reads are declared; every other field is ignored by the
    parser. Objects whose keys are data (team rosters, the registry, margins,
    extras) are maps, which keep document order. ``details`` adds the fields
    that the stored tables do not keep or leave empty: toss, venue, extras and
    wickets.
    """
    text, whole = "string", "bigint"
    match, ball = {}, {}
    if details:
        match = {"toss": {"winner": text, "decision": text}, "venue": text}
        ball = {"extras": T.MapType(T.StringType(), T.LongType()),
                "wickets": [{"player_out": text, "kind": text, "fielders": [{"name": text}]}]}
    return _type_of({
        "meta": {"data_version": text, "created": text, "revision": whole},
        "info": {
            "match_type": text, "match_type_number": whole, "season": text, "gender": text,
            "dates": [text], "teams": [text],
            "outcome": {"winner": text, "by": T.MapType(T.StringType(), T.LongType())},
            "players": T.MapType(T.StringType(), T.ArrayType(T.StringType())),
            "registry": {"people": T.MapType(T.StringType(), T.StringType())},
            **match},
        "innings": [{
            "team": text,
            "overs": [{
                "over": whole,
                "deliveries": [{
                    "batter": text, "bowler": text, "non_striker": text,
                    "runs": {"batter": whole, "extras": whole, "total": whole},
                    **ball}]}]}],
    })


def _type_of(shape) -> T.DataType:
    """Dictionaries become structs, one-element lists arrays."""
    if isinstance(shape, dict):
        return T.StructType([T.StructField(name, _type_of(field)) for name, field in shape.items()])
    if isinstance(shape, list):
        return T.ArrayType(_type_of(shape[0]))
    return shape if isinstance(shape, T.DataType) else {"string": T.StringType(), "bigint": T.LongType()}[shape]
