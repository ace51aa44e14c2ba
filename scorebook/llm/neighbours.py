"""Nearest vectors by inner product, found in a low-dimensional projection.

A random projection with normal coefficients is stable: the squared distance
of two projected vectors, divided by their true squared distance, follows a
chi-square distribution. Each shard keeps its projected vectors in a kd-tree.
Its leaves are visited in order of their distance to the projected query and
their vectors are verified in full. The search ends when, by that distribution,
an unseen vector nearer than the k-th found would with ``CERTAINTY`` have been
met already.

One more coordinate turns the largest inner product into the least distance:
it lifts all vectors of a shard onto one sphere.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.llm.sharding import QUERY_BLOCK, search_shards

DIMENSIONS = 8
LEAF = 64
CERTAINTY = 0.98
SHARD_BYTES = 8 << 20


def chi_square_limit(certainty: float, dimensions: int) -> float:
    """The value that a chi-square variable (even dimensions) stays below with
    the given certainty."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        above = exp(-middle / 2) * sum((middle / 2) ** i / factorial(i) for i in range(dimensions // 2))
        low, high = (middle, high) if 1 - above < certainty else (low, middle)
    return high


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """Split points at medians of their widest side until leaves are small.

    Equal points stay in the given order.
    """
    done, open_ = [], [np.arange(len(points))]
    while open_:
        own = open_.pop()
        if len(own) <= LEAF:
            done.append(own)
            continue
        inside = points[own]
        own = own[np.argsort(inside[:, np.ptp(inside, axis=0).argmax()], kind="stable")]
        open_ += [own[len(own) // 2:], own[:len(own) // 2]]
    return done


class ProjectedTree:
    """Vectors of one shard, in order of their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.radius = np.sqrt(norms.max())
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norms.max() - norms, 0))])
        self.projection = np.random.default_rng(7).standard_normal((lifted.shape[1], DIMENSIONS))
        points = lifted @ self.projection
        own = leaves(points)
        order = np.concatenate(own)
        self.ids, self.vectors, points = ids[order], vectors[order], points[order]
        self.bounds = np.cumsum([0, *map(len, own)])
        self.low = np.minimum.reduceat(points, self.bounds[:-1])
        self.high = np.maximum.reduceat(points, self.bounds[:-1])

    def nearest(self, query_id: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest but the query itself."""
        scaled = query * (self.radius / np.sqrt(query @ query))
        point = scaled @ self.projection[:-1]
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gaps = np.einsum("ij,ij->i", gaps, gaps)
        order = np.argsort(gaps, kind="stable")
        at, step, seen, products = 0, 2 + k // LEAF, [], []
        while at < len(order):
            rows = np.concatenate([np.arange(self.bounds[leaf], self.bounds[leaf + 1]) for leaf in order[at:at + step]])
            rows = rows[self.ids[rows] != query_id]
            seen.append(rows)
            products.append(self.vectors[rows] @ scaled)
            at, step = at + step, step * 2
            every = np.concatenate(products)
            if at < len(order) and len(every) >= k:
                worst = np.partition(every, len(every) - k)[len(every) - k]
                if gaps[order[at]] >= limit * max(2 * self.radius ** 2 - 2 * worst, 0):
                    break
        rows, every = np.concatenate(seen), np.concatenate(products)
        if len(every) > k:
            # Rounding may part equal vectors here; the exact scores below decide.
            worst = np.partition(every, len(every) - k)[len(every) - k]
            rows = rows[every >= worst - 1e-9 * self.radius ** 2]
        scores = (self.vectors[rows] * query).sum(axis=1)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def usable(vector: str) -> Column:
    """Whether a vector is not null, has a component other than zero and only
    finite ones."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller
    id; the score is the inner product in double precision. Rows whose id is
    the query's own are left out. Null or zero vectors, vectors with null or
    non-finite components and rows without id take no part, and a query meets
    only vectors of its own length. Fewer rows than ``k`` give fewer results;
    an empty table gives none.
    """
    limit = chi_square_limit(CERTAINTY, DIMENSIONS)
    clean = [t.where("vec_id is not null").where(usable("embedding")).select("vec_id", "embedding")
             for t in (vectors, queries)]
    size = clean[0].agg(F.sum(F.size("embedding").cast("long") * 8)).first()[0] or 0
    asked = clean[1].count()

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        ids, near, scores = [], [], []
        lengths = rows.column("embedding").combine_chunks().value_lengths().to_numpy()
        wanted = queries.column("embedding").combine_chunks().value_lengths().to_numpy()
        for length in np.intersect1d(lengths, wanted):
            same, own = rows.filter(pa.array(lengths == length)), queries.filter(pa.array(wanted == length))
            tree = ProjectedTree(same.column("vec_id").to_numpy(), _vectors(same.column("embedding")))
            for query_id, query in zip(own.column("vec_id").to_numpy(), _vectors(own.column("embedding"))):
                found, products = tree.nearest(query_id, query, k, limit)
                ids.append(np.full(len(found), query_id)), near.append(found), scores.append(products)
        none = np.array([], dtype=np.int64)
        return pa.table({"query_id": np.concatenate([none, *ids]), "vec_id": np.concatenate([none, *near]),
                         "score": np.concatenate([none.astype(float), *scores])})

    return search_shards(*clean, 1 + size // SHARD_BYTES, 1 + asked // QUERY_BLOCK, "vec_id", search,
                         "query_id bigint, vec_id bigint, score double", k)
