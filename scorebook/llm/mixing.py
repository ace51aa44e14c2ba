"""Mix sources to target weights and put documents into training order.

Each source gets a target number of words and a schedule: its share of the
mix over training time, from 0 to 1. The integral of the schedule is the part
of the target that training has asked for by a given time. Documents of a
source queue up in an order that is random but fixed; a document is due at
the time when the integral reaches the words queued before it. The inverse of
the integral gives that time in closed form, and sorting by it interleaves all
sources. A source whose target exceeds its size starts over from its first
document.

Queues are summed in ``BUCKETS`` parts per source, so a source with a third
of all documents spreads over as many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.columns import carried, with_carried
from scorebook.llm.words import SPACES, WORD
from scorebook.plans.staging import stage

BUCKETS = 1024

# Weight of a source and its relative rates at equal steps of training time.
# Heavy sources come early, light ones late.
CURRICULUM = ((5.0, (1.5, 1.0, 0.5)), (2.0, (1.0, 1.0, 1.0)), (1.0, (0.5, 1.0, 1.5)))


def integral(rates: Sequence[float]) -> list[float]:
    """What a schedule with these rates has asked for at each step, 1 at last."""
    areas = [0.0]
    for first, second in zip(rates, rates[1:]):
        areas.append(areas[-1] + (first + second) / 2)
    return [area / areas[-1] for area in areas]


def due_time(part: Column, rates: Column, reached: Column) -> Column:
    """The time at which a schedule has asked for this part of its target.

    Rates are linear between steps, so their integral is quadratic there.
    """
    steps = F.size(reached) - 1
    step = F.least(F.size(F.filter(reached, lambda area: area <= part)), steps)
    first, second = F.get(rates, step - 1), F.get(rates, step)
    # The integral of the rates over all steps is the unit of ``reached``.
    total = F.aggregate(rates, F.lit(0.0), lambda a, b: a + b) - (F.get(rates, F.lit(0)) + F.get(rates, steps)) / 2
    rest = (part - F.get(reached, step - 1)) * total
    root = first + F.sqrt(F.greatest(first * first + 2 * rest * (second - first), F.lit(0.0)))
    return (step - 1 + F.coalesce(2 * rest / F.nullif(root, F.lit(0.0)), F.lit(0.0))) / steps


def source_targets(sizes: DataFrame, share: float, most: float,
                   curriculum: Sequence[tuple[float, Sequence[float]]]) -> DataFrame:
    """Targets of (source_key, source, source_size), one row for each source.

    Sources share ``share`` times all words by weight. None gets over ``most``
    times its size; what it leaves goes to the others by weight. That gives
    ``level * weight`` to every source under its limit, with one level for all.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    entry = F.get(F.array(*(F.struct(
        F.lit(float(weight)).alias("weight"), F.array(*map(F.lit, map(float, rates))).alias("rates"),
        F.array(*map(F.lit, integral(rates))).alias("reached")) for weight, rates in curriculum)),
        turn % len(curriculum))
    limited = sizes.select("source_key", "source_size", turn.alias("turn"), entry.alias("entry")).select(
        "source_key", "source_size", "turn", "entry.*", (F.col("source_size") * float(most)).alias("limit"))
    # Sources reach their limit in order of limit / weight.
    order = Window.orderBy(F.col("limit") / F.col("weight"), "turn")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    levelled = limited.withColumn("level", level)
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct(
        F.col("limit") / F.col("weight"), "turn", "level"))).over(everything)["level"]
    return levelled.select("source_key", "source_size", "rates", "reached", F.least(
        "limit", F.coalesce(open_level * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(documents: DataFrame, share: float = 1.5, most: float = 2.0,
                curriculum: Sequence[tuple[float, Sequence[float]]] = CURRICULUM) -> DataFrame:
    """Decide how often and when the mix takes each document.

    Sources, ordered by code point with null last, take the entries of
    ``curriculum`` in turn. Adds ``size`` (words), ``source_size``, ``target``
    (words its source gives to the mix), ``copies`` (for each time the document
    is taken, when and how many of its words) and ``taken`` (their sum). Only
    the last document of a source is cut, where the target ends. ``documents``
    needs ``doc_id``, ``text`` and ``source``; other columns stay, and one that
    has the name of an added column is replaced. Null and empty texts have no
    words and are never taken. Reruns agree. An empty table gives an empty
    result.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.xxhash64("doc_id", "text")
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    bucket = F.pmod(F.shiftright(place, 54), F.lit(BUCKETS))
    sized = carried(documents, "source", key.alias("source_key"), bucket.alias("bucket"),
                    place.alias("place"), size.alias("size"))

    buckets = stage(sized.groupBy("source_key", "bucket").agg(
        F.min("source").alias("source"), F.sum("size").alias("bucket_size")), "sizes")
    sources = buckets.groupBy("source_key").agg(F.min("source").alias("source"), F.sum("bucket_size").alias("source_size"))
    earlier = Window.partitionBy("source_key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    queued = (buckets.withColumn("ahead", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
              .join(source_targets(sources, share, most, curriculum), "source_key")
              .select("source_key", "bucket", "ahead", "source_size", "target", "rates", "reached"))

    own = Window.partitionBy("source_key", "bucket").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.drop("source").withColumn("inside", F.sum("size").over(own) - F.col("size"))
              .join(queued, ["source_key", "bucket"]))
    goal, begin = F.round("target").cast("long"), F.col("ahead") + F.col("inside")
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(goal / F.nullif(F.col("source_size"), F.lit(0))) - 1, F.lit(0)).cast("int"))

    def copy(number: Column) -> Column:
        start = begin + number * F.col("source_size")
        return F.struct(due_time(start / F.nullif(goal, F.lit(0)), F.col("rates"), F.col("reached")).alias("time"),
                        F.greatest(F.least(goal - start, F.col("size")), F.lit(0)).alias("words"))

    copies = F.filter(F.transform(F.coalesce(passes, F.array(F.lit(0))), copy), lambda c: c["words"] > 0)
    placed = placed.withColumn("copies", copies)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return with_carried(placed, "size", "source_size", "target", taken.alias("taken"), "copies")


def first_words(text: Column, count: Column) -> Column:
    """The text up to its ``count``-th word and the white space behind it."""
    text = F.regexp_replace(text, f"^{SPACES}", "")
    parts = F.split(text, SPACES, (count + 1).cast("int"))
    rest = F.when(F.size(parts) > count, F.length(F.element_at(parts, -1))).otherwise(0)
    return F.substring(text, F.lit(1), F.length(text) - rest)


def in_training_order(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes, sorted by its time.

    ``text`` ends where the copy does; ``copies`` gives way to ``time``.
    """
    copies = mixed.withColumn("copy", F.explode("copies")).withColumn("time", F.col("copy.time"))
    text = F.when(F.col("copy.words") < F.col("size"), first_words(F.col("text"), F.col("copy.words"))).otherwise(F.col("text"))
    return (copies.withColumn("text", text).drop("copy", "copies")
            .repartitionByRange("time", "doc_id").sortWithinPartitions("time", "doc_id"))
