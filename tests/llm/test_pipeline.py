"""All stages of the corpus pipeline, on made-up documents written as a table."""

from __future__ import annotations

import random

import pyarrow as pa

import corpus_pipeline
from scorebook.plans.staging import BATCH_BYTES, stage

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_takes_effect(spark, tmp_path):
    draw = random.Random(3)
    some = lambda count: " ".join(f"word{draw.choice('abcdefgh')}{draw.randrange(5000)}" for _ in range(count))
    passage = some(60)
    texts = [some(150) for _ in range(20)]
    texts += [texts[0], texts[1] + " more", f"{some(100)} {passage}", f"{passage} {some(100)}", "12 34 .", "", None]
    rows = [(i, text, "en", f"source{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()

    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "identify languages", "join near copies", "remove repeated passages", "mix sources", "encode"]
    kept = {row.doc_id: row for row in found}
    # Copies (20, 21) and texts without letters (24 to 26) go; the mix may leave out others.
    assert kept and set(kept) <= {*range(20), 22, 23}
    for row in found:
        expected = texts[row.doc_id].replace(passage, "").split()
        assert row.decodes and row.token_ids
        assert row.n_chars == len(row.text)
        assert row.text.split() and set(row.text.split()) <= set(expected)


def test_staged_texts_reach_workers_in_small_batches(spark):
    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('long text ', 50000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["bytes"])

    found = [row.bytes for row in stage(texts.mapInArrow(sizes, "bytes bigint"), "sizes").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 8_000_000
    assert spark.conf.get(BATCH_BYTES, None) is None
