"""Ranked documents against scoring every document. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

from scorebook.llm import ranking
from scorebook.llm.ranking import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "INDEX_BYTES", 20_000)
    monkeypatch.setattr(ranking, "QUERY_TERMS", 200)
    draw = random.Random(4)
    words = [draw.choice(["Term{}", "été{}", "É{}x", "{}"]).format(int(draw.paretovariate(0.7)) % 700) for _ in range(4000)]
    joined = lambda n: "".join(word + draw.choice([" ", ", ", "\x00", "_", "-\n"]) for word in draw.choices(words, k=n))
    texts = [joined(int(draw.paretovariate(0.8)) % 400) for _ in range(900)]
    texts += [texts[5], texts[5], None, "", "?!", "common " * 30_000, "common", "Common common"]
    asked = [joined(draw.randrange(1, 40)) for _ in range(25)] + ["common", "common COMMON", None, "", "nowhere", texts[5]]
    documents = spark.createDataFrame([*enumerate(texts), (None, "common")], "doc_id bigint, text string").repartition(4)
    queries = spark.createDataFrame([*enumerate(asked), (None, "common")], "item_id bigint, text string").repartition(3)
    found = defaultdict(list)
    for row in rank_documents(documents, queries).orderBy("item_id", "rank").collect():
        assert row.rank == len(found[row.item_id]) + 1
        found[row.item_id].append((row.doc_id, row.score))

    held = [terms(text) for text in texts]
    count, length = sum(map(bool, held)), sum(own.total() for own in held)
    frequency = Counter(term for own in held for term in own)
    for item, text in enumerate(asked):
        expected = []
        for number, own in enumerate(held):
            m = 75 + 25 * own.total() * count // length
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 12 * m)) for t, n in terms(text).items() if t in own)
            if score > 0:
                expected.append((-score, number))
        assert found[item] == [(number, -score) for score, number in sorted(expected)[:20]]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert rank_documents(documents, queries).count() == 0
    assert rank_documents(documents, queries.where("false")).count() == 0
