"""The mix against targets shared out step by step and a numeric schedule."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from pyspark.sql import functions as F

from scorebook.llm.mixing import CURRICULUM, due_time, in_training_order, integral, mix_sources

SCHEMA = "doc_id bigint, text string, source string, bucket string, taken string"


def shared_out(sizes, share=1.5, most=2.0):
    """Share out by weight, clip, and share the excess again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: CURRICULUM[i % 3][0] for i, s in enumerate(order)}
    targets, rest = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    for _ in range(200):
        open_ = [s for s in order if targets[s] < most * sizes[s]]
        if not open_ or rest < 1e-9:
            break
        part, given = rest / sum(weights[s] for s in open_), rest
        for s in open_:
            more = min(part * weights[s], most * sizes[s] - targets[s])
            targets[s] += more
            given -= more
        rest = given
    return targets


@pytest.mark.parametrize("names", [["a"], ["a", "b", "B", "é", None, "zz", "hot", "empty"]])
def test_targets_and_taken_words(spark, names):
    draw = random.Random(len(names))
    rows = []
    for i in range(600):
        source = "hot" if "hot" in names and i % 3 else draw.choice(names)
        words = 0 if source == "empty" else draw.randrange(0, 50)
        rows.append((i, draw.choice([" ", "\n"]).join(["word"] * words) if i % 50 else None, source, "own", None))
    rows += [rows[5], rows[5]]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert mixed.columns == ["doc_id", "text", "source", "bucket", "size", "source_size", "target", "taken", "copies"]
    found, sizes, taken = mixed.collect(), defaultdict(int), defaultdict(int)
    assert len(found) == len(rows)
    for r in found:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    targets = shared_out(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    ordered = in_training_order(mixed).collect()
    assert [r.time for r in ordered] == sorted(r.time for r in ordered)
    assert sum(len(r.text.split()) for r in ordered) == sum(taken.values())
    again = mix_sources(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5))
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


@pytest.mark.parametrize("rates", [(1.0, 1.0), (1.5, 1.0, 0.5), (0.0, 2.0, 0.0, 1.0)])
def test_due_time_inverts_the_integral(spark, rates):
    def asked(time):
        steps = len(rates) - 1
        value = lambda t: rates[min(int(t * steps), steps - 1)] + (t * steps - min(int(t * steps), steps - 1)) * (
            rates[min(int(t * steps), steps - 1) + 1] - rates[min(int(t * steps), steps - 1)])
        points = [time * (i + 0.5) / 4000 for i in range(4000)]
        return sum(map(value, points)) * time / 4000
    lists = [F.array(*map(F.lit, values)) for values in (rates, integral(rates))]
    parts = spark.range(0, 10).select((F.col("id") / 10).alias("part"))
    for part, time in parts.select("part", due_time(F.col("part"), *lists)).collect():
        assert abs(asked(time) / asked(1.0) - part) < 1e-3


def test_empty_table(spark):
    mixed = mix_sources(spark.createDataFrame([], SCHEMA))
    assert mixed.count() == 0 and in_training_order(mixed).count() == 0
