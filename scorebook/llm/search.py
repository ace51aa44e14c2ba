"""Exact BM25 search: a matrix product for frequent terms, postings for others.

Statistics (document frequencies, number and mean length of documents) are
counted over all documents. A shard's documents stream past its queries, a few
thousand at a time. Terms that many queries hold make up most of the work, and
one matrix product in single precision covers them; other terms add to it from
their postings. Only documents that can still be among the best of a query,
allowing for rounding, are then scored in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorebook.llm.words import mixed, pieces, words_of
from scorebook.plans.staging import stage

K1, B = 1.2, 0.75
INDEX_BYTES, QUERY_BYTES = 8 << 20, 64 << 20
# Documents and queries that are compared at a time, and postings added at once.
DOCUMENT_BLOCK, QUERY_TILE, POSTINGS = 4096, 256, 1 << 16
# A term is frequent if this share of the queries holds it; at most so many are.
FREQUENT_SHARE, FREQUENT_TERMS = 0.04, 1024
# Sums of so many products in single precision are off by less than this share.
ROUNDING = 2e-4


def terms(text: str) -> Column:
    """A text as lower-case runs of letters and digits with spaces between."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, count) for each different term of each document, in
    this order, and the number of terms of each document."""
    words = words_of(texts)
    document = words.documents()
    order = np.lexsort((words.hashes, document))
    document, term = document[order], words.hashes[order]
    new = np.ones(len(term), dtype=bool)
    new[1:] = (term[1:] != term[:-1]) | (document[1:] != document[:-1])
    begin = np.flatnonzero(new)
    return document[begin], term[begin], np.diff(begin, append=len(term)), np.diff(words.bounds)


class Queries:
    """Queries with numbered terms, and the best documents so far for each.

    ``number`` and ``weight`` have the terms of query ``q`` at
    ``bounds[q]:bounds[q + 1]``, in ascending order.
    """

    def __init__(self, ids: list[int], terms: list[np.ndarray], weights: list[np.ndarray], k: int):
        self.ids, self.k = np.array(ids, dtype=np.int64), k
        self.bounds = np.concatenate([[0], np.cumsum([len(own) for own in terms])])
        self.terms = np.unique(np.concatenate(terms))
        self.number = np.concatenate([np.searchsorted(self.terms, own).astype(np.int32) for own in terms])
        self.weight = np.concatenate(weights)
        held = np.bincount(self.number, minlength=len(self.terms))
        frequent = np.argsort(-held, kind="stable")[:FREQUENT_TERMS]
        frequent = frequent[held[frequent] >= FREQUENT_SHARE * len(ids)]
        # The column of each frequent term in the matrix; -1 for other terms.
        self.column = np.full(len(self.terms), -1, dtype=np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(ids), len(frequent)), dtype=np.float32)
        for query, (first, last) in enumerate(zip(self.bounds, self.bounds[1:])):
            column = self.column[self.number[first:last]]
            self.matrix[query, column[column >= 0]] = self.weight[first:last][column >= 0]
        self.found = np.zeros((len(ids), k), dtype=np.int64)
        self.scores = np.zeros((len(ids), k))

    def search(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, count: np.ndarray,
               lengths: np.ndarray, mean_length: float) -> None:
        """Take in documents, given by their ids, term counts and lengths."""
        # Texts with the same term counts are scored once, for their smallest ids.
        sums = np.concatenate([[0], np.cumsum(mixed(mixed(term.view(np.uint64)) + count.astype(np.uint64)))]).astype(np.uint64)
        bounds = np.searchsorted(document, np.arange(len(ids) + 1))
        _, first, text = np.unique(sums[bounds[1:]] - sums[bounds[:-1]], return_index=True, return_inverse=True)
        order = np.lexsort((ids, text))
        copies = np.searchsorted(text[order], np.arange(len(first) + 1))
        ids = ids[order]

        scores = count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[document] / mean_length))
        known, place = np.unique(term, return_inverse=True)
        number = np.minimum(np.searchsorted(self.terms, known), len(self.terms) - 1)
        number = np.where(self.terms[number] == known, number, -1)[place]
        keep = (number >= 0) & (first[text] == np.arange(len(text)))[document]
        document, number, scores = text[document[keep]], number[keep], scores[keep]
        order = np.lexsort((number, document))
        block = _Documents(self, document[order], number[order], scores[order], len(first))
        for start in range(0, len(self.ids), QUERY_TILE):
            query, near, score = block.best(slice(start, min(start + QUERY_TILE, len(self.ids))))
            own, sizes = _ranges(copies[near], np.minimum(copies[near + 1], copies[near] + self.k))
            self._keep(np.repeat(query, sizes), ids[own], np.repeat(score, sizes))

    def _keep(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge newly found documents with the best so far, ties to the smaller id."""
        changed = np.unique(query)
        query = np.concatenate([query, np.repeat(changed, self.k)])
        ids = np.concatenate([ids, self.found[changed].ravel()])
        scores = np.concatenate([scores, self.scores[changed].ravel()])
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.found[query[best], rank[best]] = ids[best]
        self.scores[query[best], rank[best]] = scores[best]


class _Documents:
    """Different texts: their terms in order, the same by term, and a matrix."""

    def __init__(self, queries: Queries, document: np.ndarray, number: np.ndarray, scores: np.ndarray, count: int):
        self.queries, self.count = queries, count
        self.number, self.scores = number, scores
        self.bounds = np.searchsorted(document, np.arange(count + 1))
        column = queries.column[number]
        frequent = column >= 0
        self.matrix = np.zeros((queries.matrix.shape[1], count), dtype=np.float32)
        self.matrix[column[frequent], document[frequent]] = scores[frequent]
        document, number, scores = document[~frequent], number[~frequent], scores[~frequent]
        order = np.argsort(number, kind="stable")
        self.posted, self.posted_scores = document[order], scores[order].astype(np.float32)
        self.sizes = np.bincount(number, minlength=len(queries.terms))
        self.ends = np.cumsum(self.sizes)
        # Weights of one query at a time, by term.
        self.weights = np.zeros(len(queries.terms))

    def best(self, tile: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, document, score) of all that can be among the best so far."""
        queries, k = self.queries, self.queries.k
        close = queries.matrix[tile] @ self.matrix
        flat = close.reshape(-1)
        bounds = queries.bounds[tile.start:tile.stop + 1]
        number, weight = queries.number[bounds[0]:bounds[-1]], queries.weight[bounds[0]:bounds[-1]]
        row = np.repeat(np.arange(len(close)), np.diff(bounds))
        held = np.flatnonzero(self.sizes[number])
        sizes, ends = self.sizes[number[held]], self.ends[number[held]]
        starts, weights = row[held] * self.count, weight[held].astype(np.float32)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // POSTINGS, prepend=-1, append=-1))
        for first, last in zip(cuts, cuts[1:]):
            part = slice(first, last)
            posted, _ = _ranges(ends[part] - sizes[part], ends[part])
            np.add.at(flat, self.posted[posted] + np.repeat(starts[part], sizes[part]),
                      self.posted_scores[posted] * np.repeat(weights[part], sizes[part]))

        least = queries.scores[tile, -1].copy()
        few = np.flatnonzero(least == 0)
        if len(few) and self.count > k:
            least[few] = np.partition(close[few], self.count - k, axis=1)[:, self.count - k]
        least = np.maximum(least * (1 - ROUNDING), np.finfo(np.float32).tiny).astype(np.float32)
        near_row, near = np.divmod(np.flatnonzero(close >= least[:, None]), self.count)
        return near_row + tile.start, near, self._exact(near_row + tile.start, near)

    def _exact(self, query: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Scores in double precision, summed in the order of the terms."""
        queries, scores = self.queries, np.zeros(len(near))
        cuts = np.flatnonzero(np.diff(query, prepend=-1, append=-1))
        for first, last in zip(cuts, cuts[1:]):
            own = slice(*queries.bounds[query[first]:query[first] + 2])
            self.weights[queries.number[own]] = queries.weight[own]
            posted, sizes = _ranges(self.bounds[near[first:last]], self.bounds[near[first:last] + 1])
            products = self.weights[self.number[posted]] * self.scores[posted]
            scores[first:last] = np.bincount(np.repeat(np.arange(last - first), sizes), products, last - first)
            self.weights[queries.number[own]] = 0
        return scores


class ShardSearch:
    """Search the documents of a shard as they come, after all its queries."""

    def __init__(self, k: int, mean_length: float, index_bytes: int):
        self.k, self.mean_length, self.index_bytes = k, mean_length, index_bytes
        self.asked: tuple[list, list, list] = [], [], []
        self.queries: Queries | None = None
        # Documents are counted as they come, so that no text waits.
        self.waiting: list[tuple[np.ndarray, ...]] = []
        self.waiting_documents = 0
        self.waiting_bytes = 0

    def add(self, rows: pa.RecordBatch) -> None:
        """Take in queries (rows with terms) or documents (rows with a text)."""
        asked = rows.filter(rows.column("terms").is_valid())
        for query_id, term, weight in zip(asked.column("doc_id").to_pylist(), asked.column("terms"), asked.column("weights")):
            for known, new in zip(self.asked, (query_id, term.values.to_numpy().copy(), weight.values.to_numpy().copy())):
                known.append(new)
        for piece in pieces(rows.filter(rows.column("text").is_valid())):
            for first in range(0, len(piece), DOCUMENT_BLOCK):
                part = piece.slice(first, DOCUMENT_BLOCK)
                if self.waiting_bytes >= self.index_bytes or self.waiting_documents + len(part) > DOCUMENT_BLOCK:
                    self.search_waiting()
                document, term, count, lengths = term_counts(part.column("text"))
                self.waiting.append((part.column("doc_id").to_numpy(), document + self.waiting_documents,
                                     term.view(np.int64), count, lengths))
                self.waiting_documents += len(part)
                self.waiting_bytes += part.column("text").nbytes

    def search_waiting(self) -> None:
        """Compare the documents that wait with every query."""
        if self.asked[0] and not self.queries:
            self.queries = Queries(*self.asked, self.k)
            self.asked = [], [], []
        if self.waiting and self.queries:
            counted = [np.concatenate(column) for column in zip(*self.waiting)]
            if len(counted[1]):
                self.queries.search(*counted, self.mean_length)
        self.waiting, self.waiting_documents, self.waiting_bytes = [], 0, 0

    def results(self) -> Iterator[pa.RecordBatch]:
        self.search_waiting()
        if self.queries:
            query, rank = np.nonzero(self.queries.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.queries.ids[query]), pa.array(self.queries.found[query, rank]),
                 pa.array(self.queries.scores[query, rank])], ["query_id", "doc_id", "score"])


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each begin up to its end, and how many each gives."""
    sizes = end - begin
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(begin - before, sizes), sizes


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10,
                     shards: int | None = None) -> DataFrame:
    """The ``k`` documents with the highest BM25 score for each query text.

    Both tables need ``doc_id`` and ``text``; other columns are ignored.
    Returns (query_id, rank, doc_id, score), best first, ties to the smaller
    id. All terms of a query count, each as often as it occurs there; a query
    that is a document of the table finds itself too. Documents that share no
    term with a query are no result, so null and empty texts neither find nor
    are found; rows without id take no part. An empty table gives no results.

    Each shard of the documents is one task for every ``QUERY_BYTES`` of query
    texts. Its memory does not grow with the shard, so ``shards`` only sets
    how many tasks share the work (default: one for each core).
    """
    clean = documents.where("doc_id is not null").select("doc_id", terms("text").alias("text"))
    asked = queries.where("doc_id is not null").select("doc_id", terms("text").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for piece in pieces(batch):
                _, term, _, lengths = term_counts(piece.column("text"))
                term, documents = np.unique(term, return_counts=True)
                found.append((term, documents))
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([np.count_nonzero(lengths)]),
                                                  pa.array([lengths.sum()])], ["term", "documents", "terms"])
            if not found:
                continue
            term, place = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
            total = np.bincount(place, np.concatenate([n for _, n in found]), len(term)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(total),
                                              pa.array(total)], ["term", "documents", "terms"])

    def query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                document, term, count, _ = term_counts(piece.column("text"))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(pa.array(document)),
                                                  pa.array(term.view(np.int64)), pa.array(count)],
                                                 ["doc_id", "term", "count"])

    schema = "term bigint, documents bigint, terms bigint"
    statistics = stage(clean.mapInArrow(counted, schema).groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("terms").alias("terms")), "terms")
    whole = statistics.where("term is null").first()
    n_documents, n_terms = (whole["documents"], whole["terms"]) if whole else (0, 0)
    mean_length = n_terms / max(n_documents, 1)
    query_bytes = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rarity = F.log1p((n_documents - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
    weighted = (asked.mapInArrow(query_terms, "doc_id bigint, term bigint, count bigint").join(statistics, "term")
                .groupBy("doc_id").agg(F.sort_array(F.collect_list(
                    F.struct("term", (rarity * F.col("count")).alias("weight")))).alias("terms"))
                .select("doc_id", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = ShardSearch(k, mean_length, INDEX_BYTES)
        for batch in batches:
            shard.add(batch)
        yield from shard.results()

    # A part is one shard of the documents and one block of the queries, and one task.
    shards, blocks = shards or documents.sparkSession.sparkContext.defaultParallelism, 1 + query_bytes // QUERY_BYTES
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = clean.where("text is not null").select((own(shards) * blocks).alias("start"), every(blocks).alias("part"), "doc_id", "text")
    posed = weighted.select(own(blocks).alias("start"), every(shards).alias("part"), "doc_id", "terms", "weights")
    rows = (dealt.withColumn("part", F.col("start") + F.col("part")).drop("start")
            .unionByName(posed.withColumn("part", F.col("start") + F.col("part") * blocks).drop("start"), allowMissingColumns=True))
    found = stage(rows.repartitionById(shards * blocks, F.col("part").cast("int")).sortWithinPartitions(F.col("terms").isNull())
                  .mapInArrow(search, "query_id bigint, doc_id bigint, score double"), "found")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))
