"""Archive members as match documents: naming rules, parsing and validation.

Every step here is a per-row column expression, so parsing runs in parallel
on executors with no shuffle: the bytes are checked as UTF-8, parsed with
``from_json`` against the declared document schema (unknown fields are
skipped by the parser), and checked for the fields the load needs. Each
rejected member gets the first failed check as its reason.

The declared types take most documents as they are. A document that does not
fit them is read once more with the JSON type of every value kept, because a
whole number may also be written ``2.0`` or ``"2"``, and because a text field
must not hold an object or a list.
"""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorebook.functions import file_number_from_name, first_match_date, is_json_member
from scorebook.sources.schemas import CORRUPT_RECORD, document_schema

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD,
                  "allowSingleQuotes": "false"}


def list_members(archive: DataFrame) -> DataFrame:
    """Every member with whether the load takes it, its file number and its
    size in bytes."""
    return archive.select(
        "member_ordinal", "member_name",
        is_json_member("member_name").alias("is_json"),
        file_number_from_name("member_name").alias("file_number"),
        F.octet_length("content").cast("bigint").alias("content_bytes"))


def _any(tests: list[Column]) -> Column:
    """Whether one of the tests is true; a NULL test is false."""
    return reduce(lambda a, b: a | b, [F.coalesce(test, F.lit(False)) for test in tests])


def _text_values(doc: Column) -> list[Column]:
    """Values of a document outside its innings that become text columns."""
    info = doc["info"]
    return [doc["meta"]["data_version"], info["match_type"], info["season"], info["gender"],
            info["outcome"]["winner"], F.get(info["teams"], 0), F.get(info["teams"], 1)]


def _any_text(doc: Column, test) -> Column:
    """Whether ``test`` holds for a value that becomes a text column."""
    info = doc["info"]
    people = info["registry"]["people"]
    names = F.flatten(F.map_values(info["players"]))
    return _any([
        *map(test, _text_values(doc)),
        F.exists(F.map_values(people), test),
        (F.size(people) > 0) & F.exists(names, test),
        F.exists(doc["innings"], lambda i: _any([test(i["team"]), F.exists(i["overs"], lambda o: F.exists(
            o["deliveries"], lambda d: _any([test(d["batter"]), test(d["bowler"]), test(d["non_striker"])])))]))])


def _with_variants(declared: T.DataType) -> T.DataType:
    """The same schema with every single value as a variant."""
    if isinstance(declared, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in declared.fields])
    if isinstance(declared, T.ArrayType):
        return T.ArrayType(_with_variants(declared.elementType))
    if isinstance(declared, T.MapType):
        return T.MapType(T.StringType(), _with_variants(declared.valueType))
    return T.VariantType()


def _holds_others(value: Column) -> Column:
    """Whether a variant is an object or a list."""
    return F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")


def _whole_number(value: Column) -> Column:
    """A variant as BIGINT if it is a whole number, also one written ``2.0``
    or ``"2"``; NULL otherwise."""
    number = F.try_variant_get(value, "$", "string").try_cast("decimal(38,18)")
    return F.when((number == F.floor(number)) & (F.schema_of_variant(value) != "BOOLEAN"), number.try_cast("bigint"))


def _no_whole_number(value: Column) -> Column:
    return value.isNotNull() & ~F.is_variant_null(value) & _whole_number(value).isNull()


def _declared(value: Column, declared: T.DataType) -> Column:
    """A value read with variants, in the declared type."""
    if isinstance(declared, T.StructType):
        fields = [_declared(value[f.name], f.dataType).alias(f.name) for f in declared.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(declared, T.ArrayType):
        return F.transform(value, lambda item: _declared(item, declared.elementType))
    if isinstance(declared, T.MapType):
        return F.transform_values(value, lambda _, item: _declared(item, declared.valueType))
    return _whole_number(value) if isinstance(declared, T.LongType) else F.try_variant_get(value, "$", "string")


def _read_again(text: Column, schema: T.StructType) -> Column:
    """(doc, wrong) of a text whose values do not all fit the declared types.

    ``wrong`` says that a value cannot become its column. Toss, venue, extras
    and wickets play no part in it; what does not fit there is NULL.
    """
    def checked(doc: Column) -> Column:
        info = doc["info"]
        margin = F.get(F.map_values(info["outcome"]["by"]), 0)
        wrong = _any([
            _any_text(doc, _holds_others),
            *map(_no_whole_number, [doc["meta"]["revision"], info["match_type_number"], margin]),
            F.exists(doc["innings"], lambda i: F.exists(i["overs"], lambda o: _any([
                _no_whole_number(o["over"]),
                F.exists(o["deliveries"], lambda d: _any([
                    _no_whole_number(d["runs"][part]) for part in ("batter", "extras", "total")]))]))),
            # A margin that is there but no object reads as NULL.
            info["outcome"]["by"].isNull() & F.get_json_object(text, "$.info.outcome.by").isNotNull()])
        return F.struct(_declared(doc, schema).alias("doc"), wrong.alias("wrong"))

    return F.get(F.transform(F.array(F.from_json(text, _with_variants(schema))), checked), 0)


def rejection_reason(doc: Column, wrong: Column, text: Column, file_number: Column) -> Column:
    """Free-text name of the first failed check, or NULL for a loadable document."""
    info = doc["info"]
    people = info["registry"]["people"]
    players = info["players"]
    by = info["outcome"]["by"]
    unparsed = (~text.rlike(r"\}\s*$")
                # A list around one object has one entry; the parser alone
                # takes the first object and ignores what follows.
                | (F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(0)) != 1))
    overs = lambda test: F.exists(doc["innings"], lambda i: F.exists(i["overs"], test))
    checks = [
        (file_number.isNull(), "file number in the member name is not an integer"),
        (text.isNull(), "content is not valid UTF-8"),
        (unparsed, "content is not one JSON object"),
        (doc["meta"].isNull(), "meta object is missing"),
        (people.isNull(), "info.registry.people object is missing"),
        ((F.size(people) > 0)
         & (players.isNull() | F.exists(F.map_values(players), lambda names: names.isNull())),
         "info.players object of lists is missing"),
        (info["outcome"].isNull(), "info.outcome object is missing"),
        (by.isNotNull() & (F.size(by) == 0), "info.outcome.by is empty"),
        (first_match_date(info["dates"]).isNull(), "info.dates[0] is not a YYYY-MM-DD date"),
        (F.coalesce(F.size(info["teams"]), F.lit(0)) < 2, "info.teams has fewer than two entries"),
        (doc["innings"].isNull(), "innings list is missing"),
        (F.exists(doc["innings"], lambda i: i.isNull() | i["overs"].isNull()),
         "an innings has no overs list"),
        (overs(lambda o: o.isNull() | o["deliveries"].isNull()), "an over has no deliveries list"),
        (overs(lambda o: F.exists(o["deliveries"], lambda d: d.isNull() | d["runs"].isNull())),
         "a delivery has no runs object"),
        (wrong, "a value has a JSON type that its column cannot hold"),
    ]
    return F.coalesce(*[F.when(failed, F.lit(message)) for failed, message in checks])


def parse_members(archive: DataFrame, details: bool = False) -> DataFrame:
    """Parse the JSON members of an archive.

    Returns one row per member whose name contains ``.json``: member_ordinal,
    member_name, file_number, doc (the parsed document) and reason (NULL when
    the document can be loaded). ``details`` also reads toss, venue, extras
    and wickets, which play no part in validation.
    """
    first, read, reason = _steps(details)
    keys = ["member_ordinal", "member_name", "file_number"]
    members = (_spread(archive.where(is_json_member("member_name")))
               .select(*keys[:2],
                       file_number_from_name("member_name").alias("file_number"),
                       F.try_validate_utf8(F.col("content").cast("string")).alias("text")))
    parsed = computed_once(computed_once(members, [*keys, "text"], first), [*keys, "text"], read)
    return computed_once(parsed, keys, F.col("read.doc").alias("doc"), reason)


@lru_cache
def _steps(details: bool) -> tuple[Column, Column, Column]:
    """The first reading of ``text``, the checked reading and the reason for a
    rejection. Kept, because building these long expressions takes a second."""
    schema = document_schema(details)
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT_RECORD, T.StringType())])
    first = F.from_json("text", with_corrupt, _PARSE_OPTIONS).alias("doc")
    # Text that holds an object or a list begins with its bracket.
    bracket = lambda value: F.substring(value, 1, 1).isin("{", "[")
    unfit = F.col("doc").isNull() | F.col(f"doc.{CORRUPT_RECORD}").isNotNull() | _any_text(F.col("doc"), bracket)
    fitted = F.struct(F.struct(*[F.col(f"doc.{name}").alias(name) for name in schema.names]).alias("doc"),
                      F.lit(False).alias("wrong"))
    read = F.when(unfit, _read_again(F.col("text"), schema)).otherwise(fitted).alias("read")
    reason = rejection_reason(F.col("read.doc"), F.col("read.wrong"), F.col("text"), F.col("file_number"))
    return first, read, reason.alias("reason")


def _spread(members: DataFrame) -> DataFrame:
    """Spread members over the cores when they arrive in fewer partitions.

    Parsing is CPU-bound and a Parquet row group of large documents is read
    by one task; a large archive already arrives in many partitions and is
    left as it is.
    """
    if members.isStreaming:
        return members
    cores = members.sparkSession.sparkContext.defaultParallelism
    if members.rdd.getNumPartitions() < cores:
        return members.repartition(cores)
    return members


def computed_once(df: DataFrame, keep: list[str], *columns: Column) -> DataFrame:
    """Add ``columns`` so that each is evaluated once per row.

    The optimizer would otherwise inline an expression into every later
    reference (a filter on the rejection reason would parse the document
    once per field it checks). A one-element ``inline`` is a generator, which
    projections are not merged into and filters on its output are not pushed
    below, so later steps read the computed values.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def rejected_members(parsed: DataFrame) -> DataFrame:
    """Members that cannot be loaded on their own merits, with the reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("member_ordinal", "member_name", "reason"))


def valid_members(parsed: DataFrame) -> DataFrame:
    """Members whose document passes every check."""
    return parsed.where(F.col("reason").isNull())


# Reference SQL (DuckDB) for the member listing, over ``archive_members``.
LIST_ARCHIVE_MEMBERS_SQL = """
SELECT member_ordinal, member_name,
       contains(member_name, '.json') AS is_json,
       CASE WHEN regexp_matches(split_part(member_name, '.', 1), '^[0-9]+$')
            THEN TRY_CAST(split_part(member_name, '.', 1) AS BIGINT) END AS file_number,
       CAST(octet_length(content) AS BIGINT) AS content_bytes
FROM archive_members
"""
