"""Both searches against scoring every row."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from scorebook.llm import neighbours, search
from scorebook.llm.neighbours import chi_square_limit, nearest_vectors
from scorebook.llm.search import search_documents


def test_bm25_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "INDEX_BYTES", 5_000)
    monkeypatch.setattr(search, "QUERY_BYTES", 7_000)
    draw = random.Random(2)
    vocabulary = [f"Term{int(draw.paretovariate(0.7)) % 900}" for _ in range(5000)]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randrange(1, 90))) + "." for _ in range(500)]
    texts += [texts[3], texts[3], None, "", "?!", "only here", "ONLY, here"]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(None, "only")], "doc_id bigint, text string").repartition(4)
    found = defaultdict(list)
    # Small batches, so that every shard is indexed in several parts.
    records = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "30")
    try:
        asked = documents.where("doc_id % 10 = 3 or doc_id > 499")
        results = search_documents(documents, asked, shards=3).orderBy("rank").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", records)
    for r in results:
        found[r.query_id].append((r.doc_id, r.score))
    words = [Counter(re.findall(r"[^\W_]+", (text or "").lower())) for text in texts]
    frequency = Counter(term for own in words for term in own)
    held = sum(1 for own in words if own)
    mean = sum(own.total() for own in words) / held
    for query in [*range(3, 500, 10), *range(500, len(texts))]:
        expected = []
        for number, own in enumerate(words):
            score = sum(times * math.log1p((held - frequency[t] + 0.5) / (frequency[t] + 0.5)) * own[t] * 2.2
                        / (own[t] + 1.2 * (0.25 + 0.75 * own.total() / mean)) for t, times in words[query].items() if t in own)
            if score:
                expected.append((-round(score, 9), number))
        expected = sorted(expected)[:10]
        assert [(-round(score, 9), number) for number, score in found[query]] == expected


def test_frequent_and_rare_terms_add_up(monkeypatch):
    for name, value in {"FREQUENT_TERMS": 5, "QUERY_TILE": 7, "POSTINGS": 40}.items():
        monkeypatch.setattr(search, name, value)
    draw = np.random.default_rng(4)
    counts = draw.poisson(1 / np.arange(1, 61), (300, 60))
    counts[200:260] = counts[7]
    lengths, weights = counts.sum(axis=1), np.log1p(np.arange(1, 61))
    queries = search.Queries(list(range(40)), [np.flatnonzero(own) for own in counts[:40]],
                             [(own * weights)[own > 0] for own in counts[:40]], 10)
    assert queries.matrix.shape == (40, 5)
    for first in (0, 150):
        part = counts[first:first + 150]
        document, term = np.nonzero(part)
        queries.search(np.arange(first, first + 150), document, term, part[document, term], lengths[first:first + 150], lengths.mean())
    saturated = counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())[:, None])
    for query in range(40):
        scores = saturated @ (counts[query] * weights)
        best = sorted((-round(score, 9), i) for i, score in enumerate(scores) if score > 0)[:10]
        assert [(-round(s, 9), i) for s, i in zip(queries.scores[query], queries.found[query]) if s] == best


def test_bm25_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert search_documents(empty, empty).count() == 0


def test_neighbours_reach_their_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 500_000)
    draw = np.random.default_rng(1)
    vectors = (draw.standard_normal((40, 48))[draw.integers(0, 40, 4000)] + 0.5 * draw.standard_normal((4000, 48))).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, [0.0] * 48), (5040, [None] + [1.0] * 47), (5060, [float("nan")] * 48),
           (5080, [float("inf")] * 48), (None, [1.0] * 48), (5100, []), (5120, [1.0, 2.0]), (5121, [3.0, 4.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").repartition(3)
    found = defaultdict(list)
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert found.pop(5120) == [(5121, 11.0)]
    assert set(found) == set(range(0, 4000, 20))
    exact, hits = vectors.astype(np.float64), 0
    for query, own in found.items():
        products = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(4000), -products)) if i != query][:20]
        hits += len(set(order) & {i for i, _ in own})
        assert len(own) == 20 and own == sorted(own, key=lambda x: (-x[1], x[0]))
        assert all(abs(products[i] - score) < 1e-12 for i, score in own)
    assert hits >= 0.9 * 20 * len(found)
    assert [i for i, _ in found[100]] == list(range(101, 121))


def test_neighbours_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert nearest_vectors(empty, empty).count() == 0


def test_chi_square_limit():
    assert abs(chi_square_limit(0.95, 8) - 15.507) < 0.001
