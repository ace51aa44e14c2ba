"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa

from scorebook.llm import jaccard
from scorebook.llm.components import connected_components, join_groups
from scorebook.llm.jaccard import band_names, fewest_matches, groups_to_compare, join_similar_documents, min_hashes, word_runs
from scorebook.llm.words import words_of

SCHEMA = "doc_id bigint, text string, content string, n_links string"


def runs(text, length=5):
    words = (text or "").split()
    return {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


def by_brute_force(texts, threshold=0.8):
    sets = [runs(text) for text in texts]
    links = [set() for _ in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) / len(a | b) >= threshold:
                links[i].add(j), links[j].add(i)
    classes = list(range(len(texts)))
    for _ in texts:
        classes = [min([classes[i], *(classes[j] for j in links[i])]) for i in range(len(texts))]
    return classes, [len(x) for x in links]


def test_equals_all_pairs(spark, monkeypatch):
    # Small blocks, so that one group is compared across many of them.
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    draw = random.Random(5)
    word = lambda: f"w{draw.randrange(3000)}"
    texts = [None, "", " \n", "one two", "one two", "one  two", "two one"]
    for base in range(12):
        words = [word() for _ in range(draw.randrange(30, 400))]
        for _ in range(draw.choice([1, 2, 30])):
            near = list(words)
            for _ in range(draw.choice([0, 1, 2, len(words) // 40, len(words) // 10])):
                near[draw.randrange(len(near))] = word()
            texts.append(" ".join(near))
    rows = [(i, text, "own", "own") for i, text in enumerate(texts)]
    result = join_similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert result.columns == ["doc_id", "text", "content", "class_id", "n_links"]
    found = {r.doc_id: (r.class_id, r.n_links) for r in result.collect()}
    classes, links = by_brute_force(texts)
    assert found == {i: (classes[i], links[i]) for i in range(len(texts))}


def test_blocks_without_texts_add_no_links(spark, monkeypatch):
    # Each pair of near copies gets a few blocks, and often both texts are in the same one.
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 600)
    texts = [" ".join(f"w{pair}x{i}" for i in range(100)) + end for pair in range(20) for end in ("", " more")]
    found = join_similar_documents(spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i - i % 2, 1) for i in range(40)}


def chain_of_texts(count, length=120, step=20):
    """Made-up texts that each share most words with the next one, and every tenth one twice with a small change."""
    words = [f"w{i}" for i in range(count * step + length)]
    texts = [" ".join(words[i * step:i * step + length]) for i in range(count)]
    return texts + [text + " more" for text in texts[::10]]


def test_a_chain_of_weak_links_is_compared_band_by_band(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 8)
    texts = chain_of_texts(600)
    names = band_names(min_hashes(*word_runs(words_of(pa.array(texts)), 5)))
    rows = [(i, len(text), bands) for i, (text, bands) in enumerate(zip(texts, names.view("int64").tolist()))]
    groups = groups_to_compare(spark.createDataFrame(rows, "content bigint, bytes bigint, bands array<bigint>")).collect()
    # Pairs that share a band meet, and a text travels a few times instead of once for every block.
    met = {}
    for row in groups:
        met.setdefault((row.group, row.band), set()).add(row.content)
    bands = {}
    for text, own in enumerate(names.tolist()):
        for name in own:
            bands.setdefault(name, set()).add(text)
    assert all(any(texts_of <= together for together in met.values()) for texts_of in bands.values() if len(texts_of) > 1)
    assert any(row.band >= 0 for row in groups)
    assert sum(row.blocks for row in groups) < 33 * len(texts) < len(texts) ** 2 / 8

    found = join_similar_documents(spark.createDataFrame([(i, text, "", "") for i, text in enumerate(texts)], SCHEMA)).collect()
    classes, links = by_brute_force(texts)
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (classes[i], links[i]) for i in range(len(texts))}
    assert sum(links) == 120


def test_joins_of_frequent_and_rare_keys(spark, monkeypatch):
    rows = spark.createDataFrame([(i % 7 if i % 2 else 100, i) for i in range(400)], "key int, value int")
    groups = spark.createDataFrame([(100, 200, "often"), *((i, 29, "seldom") for i in range(5))], "key int, members int, name string")
    for frequent in (1, 4, 1000):
        monkeypatch.setattr("scorebook.llm.components.FREQUENT", frequent)
        found = join_groups(rows, groups, "key", 400).select("key", "value", "name").collect()
        assert sorted(map(tuple, found)) == sorted(
            (key, value, "often" if key == 100 else "seldom") for key, value in map(tuple, rows.collect()) if key not in (5, 6))


def test_rows_without_id_and_repeated_rows(spark):
    text = "a text of more than five words that repeats"
    rows = [(None, text, None, None), (3, text, None, None), (3, text, None, None), (None, None, None, None)]
    found = join_similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.class_id, r.n_links) for r in found if r.text) == [(3, 2)] * 3
    assert [(r.class_id, r.n_links) for r in found if not r.text] == [(None, 0)]


def test_empty_table(spark):
    assert join_similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pruning_bounds_are_loose_enough():
    fewest = fewest_matches(0.8)
    assert all(matches < 0.8 * compared for compared, matches in fewest.items())
    assert fewest[160] > 90


def test_components_of_chains_stars_and_loops(spark):
    edges = ([(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 300), (None, 5)]
             + [(200, 201), (201, 200), (202, 201)])
    found = connected_components(spark.createDataFrame(edges, "left bigint, right bigint"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}
    assert dict(map(tuple, found.collect())) == expected
