"""Rank whole texts for short queries, in integers, over strata of length.

A document's score depends on its length only through a whole number, its
normaliser. Documents with the same one form a stratum. Within a stratum the
postings of a term are kept by the number of its occurrences, so the impact
of each number is computed once and holds for every document with it. The
largest impacts of a query's terms bound a whole stratum; strata are visited
from the highest bound down, until no bound reaches the results found so far.

Every task indexes the documents that it reads, a few megabytes at a time, and
asks all queries of a block. Texts are never shuffled; only results are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.search import term_counts
from scorebook.llm.words import text_bytes, text_pieces

# Texts indexed together, and terms of the queries asked together.
INDEX_BYTES, QUERY_TERMS = 8 << 20, 1 << 20
# Parts of the length that count for the normaliser, in percent.
LENGTH_SHARE, SATURATION, SCALE = 25, 12, 1_000_000_000

# ASCII letters in lower case and digits stay, other ASCII separates terms.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 0x20
_FOLDED[ord("A"):ord("Z") + 1] += 32


def folded(texts: pa.Array) -> pa.Array:
    """The same texts with terms in lower case and a space for each separator."""
    data, offsets = text_bytes(texts)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_FOLDED[data])])


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each begin up to its end, and how many each gives."""
    sizes = end - begin
    return np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes), sizes


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = reduce(np.logical_or, [column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


class Query(NamedTuple):
    item_id: int
    terms: np.ndarray
    counts: np.ndarray


class Statistics(NamedTuple):
    """Of all documents: how many have terms, how many terms they have, and
    the weight of each of the queries' terms."""

    documents: int
    length: int
    terms: np.ndarray
    weights: np.ndarray

    def normalisers(self, lengths: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * self.documents // max(self.length, 1)


class StratifiedIndex:
    """Some documents, by normaliser, term and number of occurrences."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, count: np.ndarray, normalisers: np.ndarray):
        strata, stratum_of = np.unique(normalisers, return_inverse=True)
        stratum = stratum_of[document]
        order = np.lexsort((document, count, stratum, term))
        self.ids, self.strata = ids, len(strata)
        self.documents, term, stratum, count = document[order], term[order], stratum[order], count[order]
        # One impact for all documents of a stratum with as many occurrences.
        group = _changes(term, stratum, count)
        self.group_begin = np.append(group, len(term))
        term, stratum, count = term[group], stratum[group], count[group]
        self.impacts = SCALE * count // (1000 * count + SATURATION * strata[stratum])
        # An entry is a term in a stratum; its last impact is the largest.
        entry = _changes(term, stratum)
        self.entry_begin, self.entry_stratum = np.append(entry, len(term)), stratum[entry]
        self.largest = self.impacts[self.entry_begin[1:] - 1]
        self.terms, first = np.unique(term[entry], return_index=True)
        self.term_begin = np.append(first, len(entry))

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that can be among the ``k`` best
        and score ``least`` or more."""
        at = np.searchsorted(self.terms, terms)
        held = at < len(self.terms)
        held[held] = self.terms[at[held]] == terms[held]
        entries, sizes = _ranges(self.term_begin[at[held]], self.term_begin[at[held] + 1])
        weights, strata = np.repeat(weights[held], sizes), self.entry_stratum[entries]
        # Sums of whole numbers below 2**53 are exact in doubles.
        bounds = np.bincount(strata, weights * self.largest[entries], self.strata)
        in_order = np.argsort(-bounds, kind="stable")
        scores, visited, step = np.zeros(len(self.ids)), 0, 4
        while visited < self.strata and bounds[in_order[visited]] >= max(least, 1):
            chosen = np.zeros(self.strata, dtype=bool)
            chosen[in_order[visited:visited + step]] = True
            here = chosen[strata] & (bounds[strata] >= least)
            groups, own = _ranges(self.entry_begin[entries[here]], self.entry_begin[entries[here] + 1])
            given = np.repeat(weights[here], own) * self.impacts[groups]
            postings, own = _ranges(self.group_begin[groups], self.group_begin[groups + 1])
            scores += np.bincount(self.documents[postings], np.repeat(given, own), len(self.ids))
            visited, step = visited + step, 2 * step
            if len(scores) > k:
                least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        found = np.flatnonzero(scores >= max(least, 1))
        return self.ids[found], scores[found].astype(np.int64)


def _counted(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, place in ``terms``, occurrences) for the sorted ``terms`` and
    the length of each document."""
    document, term, count, lengths = term_counts(folded(texts))
    at = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
    asked = terms[at] == term if len(terms) else np.zeros(len(term), dtype=bool)
    return document[asked], at[asked], count[asked], lengths


def _query_blocks(queries: DataFrame, item: str) -> Iterator[list[Query]]:
    """The queries with their terms, at most ``QUERY_TERMS`` terms at a time
    (or one query)."""
    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for piece in text_pieces(batch.column("text")):
                query, term, count, _ = term_counts(folded(piece))
                cuts = pa.array(np.searchsorted(query, np.arange(len(piece) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(piece)), pa.ListArray.from_arrays(cuts, pa.array(term.view(np.int64))),
                     pa.ListArray.from_arrays(cuts, pa.array(count.astype(np.int64)))], ["item_id", "terms", "counts"])
                at += len(piece)

    rows = (queries.select(F.col(f"`{item}`").cast("bigint").alias("item_id"), "text").where("item_id is not null")
            .mapInArrow(terms_of, "item_id bigint, terms array<bigint>, counts array<bigint>"))
    block, held = [], 0
    for row in rows.toLocalIterator():
        if block and held + len(row.terms) > QUERY_TERMS:
            yield block
            block, held = [], 0
        block.append(Query(row.item_id, np.array(row.terms, dtype=np.int64).view(np.uint64), np.array(row.counts, dtype=np.int64)))
        held += len(row.terms)
    if block:
        yield block


def _statistics(documents: DataFrame, terms: np.ndarray) -> Statistics:
    """Count all documents and, for the queries' terms, those that hold them."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        holding, whole, length = np.zeros(len(terms), dtype=np.int64), 0, 0
        for batch in batches:
            for piece in text_pieces(batch.column("text")):
                _, term, _, lengths = _counted(piece, terms)
                holding += np.bincount(term, minlength=len(terms))
                whole, length = whole + np.count_nonzero(lengths), length + int(lengths.sum())
        held = np.flatnonzero(holding)
        numbers = [np.append(held, -1), np.append(holding[held], whole), np.append(np.zeros(len(held), dtype=np.int64), length)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, numbers)), ["term", "documents", "length"])

    found = (documents.select("text").mapInArrow(count, "term bigint, documents bigint, length bigint")
             .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")))
    holding, whole, length = np.zeros(len(terms), dtype=np.int64), 0, 0
    for row in found.toLocalIterator():
        if row.term < 0:
            whole, length = row.documents, row.length
        else:
            holding[row.term] = row.documents
    weights = [math.floor(1000 * math.log((2 * whole + 2) / (2 * n + 1))) for n in holding.tolist()]
    return Statistics(whole, length, terms, np.array(weights, dtype=np.int64))


def _ranked(documents: DataFrame, queries: list[Query], k: int) -> DataFrame:
    """The best documents of each task for a block of queries."""
    terms = np.unique(np.concatenate([query.terms for query in queries]))
    statistics = _statistics(documents, terms)
    places = [np.searchsorted(terms, query.terms) for query in queries]
    asked = [(query.item_id, at, statistics.weights[at] * query.counts) for query, at in zip(queries, places)]
    shared = documents.sparkSession.sparkContext.broadcast((statistics, asked))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        statistics, asked = shared.value
        none = np.array([], dtype=np.int64)
        found = [(none, none) for _ in asked]
        waiting, held, before = [], 0, 0

        def ask() -> None:
            index = StratifiedIndex(*map(np.concatenate, zip(*waiting)))
            for number, (_, terms, weights) in enumerate(asked):
                ids, scores = found[number]
                own_ids, own_scores = index.best(terms, weights, k, scores[-1] if len(scores) == k else 0)
                if len(own_ids):
                    ids, scores = np.concatenate([ids, own_ids]), np.concatenate([scores, own_scores])
                    order = np.lexsort((ids, -scores))[:k]
                    found[number] = ids[order], scores[order]

        for batch in batches:
            at = 0
            for piece in text_pieces(batch.column("text")):
                document, term, count, lengths = _counted(piece, statistics.terms)
                ids = batch.column("doc_id").slice(at, len(piece)).to_numpy()
                waiting.append((ids, document + before, term, count, statistics.normalisers(lengths)))
                at, before, held = at + len(piece), before + len(piece), held + piece.nbytes
                if held >= INDEX_BYTES:
                    ask()
                    waiting, held, before = [], 0, 0
        if waiting:
            ask()
        ids, scores = map(np.concatenate, zip(*found))
        items = np.repeat([item_id for item_id, _, _ in asked], [len(own) for own, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())],
                                         ["item_id", "doc_id", "score"])

    return documents.mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20, item: str = "item_id") -> DataFrame:
    """The ``k`` highest-scoring documents of each query, best first.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` the column
    ``item`` and ``text``; other columns are ignored. Returns (item_id, rank,
    doc_id, score); equal scores rank by id, and documents that score 0 are no
    result. A query's repeated terms count each time. Null and empty texts
    have no terms: they find nothing, are not found and don't count as
    documents. Rows without id are neither. Rows that repeat an id are ranked
    each. An empty table gives no results.

    Queries are asked in blocks of bounded size, each in two passes over the
    documents: one counts, one ranks.
    """
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    blocks = [_ranked(documents, block, k) for block in _query_blocks(queries, item)]
    if not blocks:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, blocks).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
