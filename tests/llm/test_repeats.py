"""Removal of repeated passages against a brute-force count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from scorebook.llm.repeats import _addressed, remove_repeated_passages

SCHEMA = "doc_id bigint, text string, row string, places string"


def by_brute_force(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept.append([x for i, x in enumerate(w) if i not in gone])
    return kept


@pytest.mark.parametrize("window, vocabulary", [(35, 4000), (35, 3), (21, 40)])
def test_equals_brute_force(spark, window, vocabulary):
    # Made-up words; passages of window - 1, window and more words are planted.
    draw = random.Random(window * vocabulary)
    some = lambda n: [f"w{draw.randrange(vocabulary)}é" for _ in range(n)]
    passages = [some(n) for n in (window - 1, window, window + 1, 3 * window)]
    texts = [None, "", "  \n ", "one two"]
    for _ in range(60):
        parts = some(draw.randrange(0, 80)) + draw.choice(passages) + some(draw.randrange(0, 80))
        texts.append(draw.choice([" ", "\n", " \t"]).join(parts) + draw.choice(["", " "]))
    texts += [" ".join(["same"] * 100), " ".join(["same"] * (window + 1)), texts[10], texts[10]]
    rows = [(i, text, "own", None) for i, text in enumerate(texts)] + [(4, texts[4], "own", "again")]
    result = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), window)
    assert result.columns == ["doc_id", "text", "row", "places", "n_words", "n_removed", "kept_text"]
    expected = by_brute_force([r[1] for r in rows], window)
    found = {(r.doc_id, r.places): r for r in result.collect()}
    assert len(found) == len(rows)
    for row, kept in zip(rows, expected):
        got = found[row[0], row[3]]
        assert re.findall(r"[^\x20\x09-\x0D]+", got.kept_text) == kept
        assert got.n_words - got.n_removed == len(kept)


def test_long_words_with_one_polynomial_are_no_repeat(spark):
    # Made-up words: this pattern and its mirror image have equal polynomials whatever the base.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    mirrored = pattern.translate(str.maketrans("ab", "ba"))
    around = [f"w{i}" for i in range(34)]
    texts = [" ".join(around[:17] + [word] + around[17:]) for word in (pattern, mirrored)]
    rows = [(i, text, "", "") for i, text in enumerate(texts)]
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.n_words, r.n_removed) for r in found] == [(35, 0)] * 2
    again = remove_repeated_passages(spark.createDataFrame([*rows, (2, texts[0], "", "")], SCHEMA)).collect()
    assert {r.doc_id: r.n_removed for r in again} == {0: 35, 1: 0, 2: 35}


def test_windows_with_one_key_are_told_apart_by_their_second_hash():
    def shard(second):
        batch, = _addressed(np.array([7], np.uint64), np.array([second], np.uint64), np.array([1]), np.array([0]), 128)
        return batch.column("shard").to_pylist()
    assert shard(1 << 62) == shard(1 << 62) != shard(1 << 63)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
