"""Fingerprints that the queries report, against plain Python on small tables."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from scorebook.llm import queries


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_infilling_restores_every_document(spark, tables):
    texts = sorted((r["doc_id"], len(r["text"] or ""), digest(r["text"] or "")) for r in pq.read_table(f"{tables}/documents.parquet").to_pylist())
    found = queries.infilling_documents(spark, tables).collect()
    assert sorted((r.doc_id, r.n, r.restored_sha256) for r in found) == texts
    assert all((r.prefix_chars is None) == (r.form == "plain") for r in found)


def test_conversation_fingerprints(spark, tables):
    turns = defaultdict(list)
    for r in pq.read_table(f"{tables}/conversations.parquet").to_pylist():
        turns[r["conv_id"]].append((r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or ""))
    found = queries.conversation_fingerprints(spark.read.parquet(f"{tables}/conversations.parquet")).collect()
    assert len(found) == len(turns)
    for r in found:
        own = [turn[2:] for turn in sorted(turns[r.conv_id])]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(learned), digest(learned))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))


def test_encoded_documents_decode_to_their_text(spark, tables):
    texts = sorted((r["doc_id"], digest(r["text"] or "")) for r in pq.read_table(f"{tables}/documents.parquet").to_pylist())
    assert sorted((r.doc_id, r.decoded_sha256) for r in queries.encoded_documents(spark, tables).collect()) == texts


def test_ranked_documents_are_ordered(spark, tables):
    found = defaultdict(list)
    for r in queries.ranked_documents(spark, tables).orderBy("item_id", "rank").collect():
        found[r.item_id].append((-r.score, r.doc_id))
    assert found and all(own == sorted(own) and len(own) <= 20 for own in found.values())
