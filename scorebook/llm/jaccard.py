"""Join documents whose sets of word runs are alike, pruned by Bayes' rule.

MinHash values of two documents agree with the probability of their Jaccard
similarity J. They are compared a few at a time: after ``m`` agreements in
``n`` comparisons J follows a Beta(m + 1, n - m + 1) distribution, and a pair
is dropped once P(J >= threshold) falls below ``TOLERANCE``. Pairs that stay
are verified on their whole sets.

Which pairs get compared: documents that share all MinHash values of any band
are linked, and each connected group is compared in blocks of bounded size,
so neither a bucket nor a group has to fit in one task. Where weak links chain
many documents into one group, comparing band by band takes fewer steps, and
the group is compared that way. At a similarity of 0.8 a pair shares no band
with a probability of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.columns import carried, with_carried
from scorebook.llm.components import connected_components, join_groups
from scorebook.llm.words import SPACES, Words, mixed, pieces, runs_of, words_of
from scorebook.plans.staging import stage

BANDS, ROWS = 32, 5
STEP = 16
TOLERANCE = 1e-6
BLOCK = 256
BLOCK_BYTES = 2 << 20

_FACTORS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def word_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words and their bounds by document.

    A shorter document has one run, its whole text.
    """
    hashes, whole = runs_of(words, length)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < length))
    for document in short:
        first, last = words.bounds[document], words.bounds[document + 1]
        own = np.array([last - first], dtype=np.uint64)
        for place in range(first, last):
            own = mixed(own * np.uint64(3) + words.hashes[place:place + 1])
        hashes[first], whole[first] = own[0], True
    counts = np.where(sizes >= length, sizes - length + 1, np.minimum(sizes, 1))
    return hashes[whole], np.concatenate([[0], np.cumsum(counts)])


def min_hashes(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of MinHash values for each document; each has a run at least."""
    return np.stack([np.minimum.reduceat(runs * factor, bounds[:-1]) for factor in _FACTORS], axis=1)


def band_names(hashes: np.ndarray) -> np.ndarray:
    """One number for the MinHash values of each band."""
    names = np.zeros((len(hashes), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        names = mixed(names * np.uint64(3) + hashes[:, row::ROWS])
    return names


def fewest_matches(threshold: float) -> dict[int, int]:
    """After so many comparisons, the fewest agreements that keep a pair."""
    fewest = {}
    for compared in range(STEP, BANDS * ROWS + 1, STEP):
        # P(J >= t) under Beta(m + 1, n - m + 1) is P(Binomial(n + 1, t) <= m).
        below, matches = 0.0, -1
        while below < TOLERANCE:
            matches += 1
            below += (comb(compared + 1, matches) * threshold ** matches
                      * (1 - threshold) ** (compared + 1 - matches))
        fewest[compared] = matches
    return fewest


def _verified(runs: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray,
              threshold: float) -> np.ndarray:
    """Which pairs (left sorted) reach the threshold on their whole sets."""
    _, runs = np.unique(runs, return_inverse=True)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    pairs = np.unique(document * (runs.max() + 1) + runs)
    document, runs = np.divmod(pairs, runs.max() + 1)
    bounds = np.searchsorted(document, np.arange(len(bounds)))
    sizes = np.diff(bounds)
    held = np.zeros(runs.max() + 1, dtype=bool)
    common = np.empty(len(left), dtype=np.int64)
    first = np.flatnonzero(np.diff(left, prepend=-1))
    for begin, end in zip(first, [*first[1:], len(left)]):
        own = runs[bounds[left[begin]]:bounds[left[begin] + 1]]
        held[own] = True
        for at in range(begin, end):
            common[at] = np.count_nonzero(held[runs[bounds[right[at]]:bounds[right[at] + 1]]])
        held[own] = False
    return common / (sizes[left] + sizes[right] - common) >= threshold


def similar_pairs(texts: pa.Array, side: np.ndarray, length: int, threshold: float,
                  band: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs among texts of one side, or between side 0 and side 1.

    With a ``band``, only those for which it is the first band that they share.
    """
    runs, bounds = word_runs(words_of(texts), length)
    hashes = min_hashes(runs, bounds)
    left, right = np.triu_indices(len(texts), 1)
    if side.any() and not side.all():
        across = side[left] != side[right]
        left, right = left[across], right[across]
    matches = np.zeros(len(left), dtype=np.int64)
    for compared, fewest in fewest_matches(threshold).items():
        part = hashes[:, compared - STEP:compared]
        matches += np.count_nonzero(part[left] == part[right], axis=1)
        keep = matches >= fewest
        left, right, matches = left[keep], right[keep], matches[keep]
    if band >= 0:
        names = band_names(hashes)[:, :band + 1]
        shared = names[left] == names[right]
        keep = shared[:, band] & ~shared[:, :band].any(axis=1)
        left, right = left[keep], right[keep]
    if len(left):
        keep = _verified(runs, bounds, left, right, threshold)
        left, right = left[keep], right[keep]
    return left, right


def _roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first member of each member's connected group."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def groups_to_compare(texts: DataFrame) -> DataFrame:
    """Say which texts meet: all pairs of one ``group`` and ``band`` are compared.

    ``texts`` has a ``content`` (unique), its ``bytes`` and its ``bands``. Returns
    content, group, band and ``blocks``, the number of parts of bounded size that
    a group is cut into. Each text travels once for every block of its groups. A
    connected group is compared as a whole (band -1) unless its texts travel
    less when they only meet those with which they share a band.
    """
    def blocks(members: str) -> Column:
        return F.ceil(F.greatest(F.col(members) / BLOCK, F.col("bytes") / BLOCK_BYTES))

    banded = texts.select("content", "bytes", F.posexplode("bands").alias("band", "name"))
    hubs = banded.groupBy("name").agg(
        F.min("content").alias("hub"), F.count(F.lit(1)).alias("members"), F.sum("bytes").alias("bytes"))
    hubs = hubs.where("members > 1").select("name", "hub", "members", blocks("members").alias("blocks"))
    shared = stage(join_groups(banded.drop("bytes"), hubs, "name", BANDS * texts.count()), "shared-bands")

    connected = connected_components(shared.select(F.col("content").alias("left"), F.col("hub").alias("right")))
    travels = shared.groupBy("content").agg(F.sum("blocks").alias("travels"))
    members = stage(connected.withColumnRenamed("node", "content").join(travels, "content")
                    .join(texts.select("content", "bytes"), "content"), "groups")
    whole = members.groupBy("component").agg(
        F.count(F.lit(1)).alias("members"), F.sum("bytes").alias("bytes"), F.sum("travels").alias("travels"))
    whole = whole.select("component", "members", blocks("members").alias("blocks"),
                         (F.col("travels") < F.col("members") * blocks("members")).alias("by_band"))
    members = join_groups(members.select("content", "component"), whole, "component", members.count())
    by_band = members.where("by_band").select("content").join(shared, "content")
    return members.where("not by_band").select(
        "content", F.col("component").alias("group"), F.lit(-1).alias("band"), "blocks").union(
        by_band.select("content", F.col("name").alias("group"), "band", "blocks"))


def join_similar_documents(documents: DataFrame, threshold: float = 0.8, length: int = 5) -> DataFrame:
    """Link documents whose sets of ``length``-word runs are similar enough.

    Adds ``class_id``, the smallest ``doc_id`` among all documents that a chain
    of links reaches, and ``n_links``, the number of other documents linked
    directly, exact copies included. ``documents`` needs ``doc_id`` and
    ``text``; other columns stay, and one that has the name of an added column
    is replaced. A text of fewer words counts as one run. A null text or one
    without words links to nothing and is its own class. A null ``doc_id`` is
    allowed but never names a class that has another. An empty table gives an
    empty result.
    """
    text = F.when(F.length(F.regexp_replace("text", SPACES, "")) > 0, F.col("text"))
    own = documents.select("doc_id", text.alias("text")).where("text is not null").select(
        "doc_id", F.xxhash64("text").alias("content"), "text")

    def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                keys = band_names(min_hashes(*word_runs(words_of(piece.column("text")), length)))
                bands = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, BANDS), pa.int32()), pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), piece.column("content"), bands,
                     pc.binary_length(piece.column("text")).cast(pa.int64())], ["doc_id", "content", "bands", "bytes"])

    doc_id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = stage(own.mapInArrow(band_keys, f"doc_id {doc_id_type}, content bigint, bands array<bigint>, bytes bigint"), "bands")
    # One entry for each different text; only these are compared.
    texts = stage(keyed.groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"),
        F.first("bytes").alias("bytes")), "texts")

    named = texts.drop("bands", "bytes")
    # Texts join last, by id and content, so a large group spreads out.
    members = groups_to_compare(texts).join(named, "content").withColumnRenamed("content", "same").join(
        own, (F.col("same") == F.col("content")) & own["doc_id"].eqNullSafe(F.col("first_id")))
    blocked = members.withColumn("block", F.pmod(F.xxhash64("content"), "blocks"))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", "band", "content", "copies", "text", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"), (F.col("block") > F.col("other")).cast("int").alias("side"))

    def linked(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, band, low, high = (part.as_py() for part in key)
        if low != high and len(table.column("side").unique()) == 1:
            # The other block is empty, and this one is compared with itself elsewhere.
            table = table.slice(0, 0)
        _, kept = np.unique(table.column("content").to_numpy(), return_index=True)
        table = table.take(pa.array(kept)).combine_chunks()
        content, copies = table.column("content").to_numpy(), table.column("copies").to_numpy()
        left, right = similar_pairs(
            table.column("text").chunk(0), table.column("side").to_numpy(), length, threshold, band)
        links = (np.bincount(left, copies[right], len(content)) + np.bincount(right, copies[left], len(content)))
        return pa.table({"content": content, "links": links.astype(np.int64),
                         "root": content[_roots(len(content), left, right)]})

    links = stage(blocked.groupBy("group", "band", "low", "high").applyInArrow(
        linked, "content bigint, links bigint, root bigint"), "links")
    classes = connected_components(links.select(F.col("content").alias("left"), F.col("root").alias("right")))
    counted = links.groupBy("content").agg(F.sum("links").alias("links"))
    named = (named.join(counted, "content", "left")
             .join(classes.withColumnRenamed("node", "content"), "content", "left")
             .withColumn("component", F.coalesce("component", "content")))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = named.join(firsts, "component").select(
        "content", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worked = carried(documents, F.col("doc_id"), F.when(text.isNotNull(), F.xxhash64("text")).alias("content"))
    return with_carried(worked.join(named, "content", "left"),
                        F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
