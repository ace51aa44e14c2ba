"""Decisions of an archive load: which members load, which repeat a known
file number, which players and matches are new.

All decisions are joins and groupings keyed by file number or player id.
Groupings pre-aggregate on the map side (``min``/``min_by``), so a file
number or id repeated in a third of all rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.documents import FIRST_WINS_ORDER

LOADED, DUPLICATE, INVALID = "loaded", "duplicate", "invalid"
FAILED, NOT_REACHED = "failed", "not_reached"


def known_file_numbers(ledger: DataFrame) -> DataFrame:
    """Distinct file numbers of the ledger, flagged ``known``."""
    return (ledger.where(F.col("file_number").isNotNull())
            .select("file_number").distinct()
            .withColumn("known", F.lit(True)))


def first_valid_ordinals(members: DataFrame) -> DataFrame:
    """Smallest ordinal among valid members per file number."""
    return (members.where(F.col("reason").isNull())
            .groupBy("file_number")
            .agg(F.min("member_ordinal").alias("first_member_ordinal")))


def duplicate_members(members: DataFrame) -> DataFrame:
    """Valid members whose file number an earlier valid member carries."""
    valid = members.where(F.col("reason").isNull()).select("member_ordinal", "member_name", "file_number")
    return (valid.join(first_valid_ordinals(members), "file_number")
            .where(F.col("member_ordinal") > F.col("first_member_ordinal"))
            .select("member_ordinal", "member_name", "file_number", "first_member_ordinal"))


def skip_bad_statuses(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status of every JSON member when bad members are skipped:
    ``invalid`` (fails a document check), ``duplicate`` (file number known to
    the ledger or carried by an earlier valid member) or ``loaded``."""
    keys = members.select("member_ordinal", "member_name", "file_number", "reason")
    joined = (keys.join(first_valid_ordinals(members), "file_number", "left")
              .join(known_file_numbers(ledger), "file_number", "left"))
    status = (F.when(F.col("reason").isNotNull(), INVALID)
              .when(F.col("known") | (F.col("member_ordinal") > F.col("first_member_ordinal")), DUPLICATE)
              .otherwise(LOADED))
    return joined.select("member_ordinal", "member_name", "file_number", "reason",
                         status.alias("status"))


def stop_statuses(skip_bad: DataFrame, first_failure: int | None) -> DataFrame:
    """Statuses when the load stops at the first member that cannot load:
    members before it ``loaded``, it ``failed``, the rest ``not_reached``."""
    if first_failure is None:
        return skip_bad.withColumn("status", F.lit(LOADED))
    ordinal = F.col("member_ordinal")
    return skip_bad.withColumn(
        "status",
        F.when(ordinal < first_failure, LOADED).when(ordinal == first_failure, FAILED)
        .otherwise(NOT_REACHED))


def first_failure_ordinal(skip_bad: DataFrame) -> int | None:
    """Ordinal of the first member a stopping load cannot take (one scalar)."""
    row = skip_bad.where(F.col("status") != LOADED).agg(F.min("member_ordinal")).first()
    return row[0]


def pending_revisions(valid_metadata: DataFrame, ledger: DataFrame) -> DataFrame:
    """Valid members carrying a higher revision of a file in the ledger."""
    stored = (ledger.where(F.col("file_number").isNotNull())
              .select("file_number", F.col("revision").alias("stored_revision"))
              .distinct())
    return (valid_metadata.select("member_ordinal", "file_number", F.col("revision").alias("new_revision"))
            .join(stored, "file_number")
            .where(F.col("new_revision") > F.col("stored_revision"))
            .select("member_ordinal", "file_number", "stored_revision", "new_revision"))


def newest_revisions(pending: DataFrame) -> DataFrame:
    """Per file number, the pending member with the greatest revision; ties
    go to the largest ordinal."""
    return (pending.groupBy("file_number")
            .agg(F.max_by("member_ordinal", F.struct("new_revision", "member_ordinal"))
                 .alias("member_ordinal")))


def members_of_stored_revisions(valid_metadata: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per file in the ledger, the first valid member with the revision that
    is stored (NULL equals NULL): file_number and member_ordinal."""
    stored = ledger.select("file_number", F.col("revision").alias("stored_revision")).distinct()
    return (valid_metadata.join(stored, "file_number")
            .where(F.col("revision").eqNullSafe(F.col("stored_revision")))
            .groupBy("file_number").agg(F.min("member_ordinal").alias("member_ordinal")))


def new_players_first_wins(candidates: DataFrame, players: DataFrame) -> DataFrame:
    """Players to add: per id not yet stored, the first candidate in archive
    then document order. Candidates with a NULL id never conflict and are
    all added. Keeps ``member_ordinal`` of the winning candidate."""
    order = F.struct(*FIRST_WINS_ORDER)
    first = (candidates.where(F.col("id").isNotNull())
             .groupBy("id")
             .agg(F.min_by(F.struct("name", "gender", "team", "member_ordinal"), order).alias("p"))
             .select("id", "p.name", "p.gender", "p.team", "p.member_ordinal"))
    stored = players.where(F.col("id").isNotNull()).select("id").distinct()
    fresh = first.join(stored, "id", "left_anti")
    nulls = (candidates.where(F.col("id").isNull())
             .select("id", "name", "gender", "team", "member_ordinal"))
    return fresh.unionByName(nulls)


def new_matches(match_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Match rows whose file number is not yet stored."""
    stored = matches.select("file_number").distinct()
    return match_rows.join(stored, "file_number", "left_anti")
