"""Formatted conversations read back exactly. All turns are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scorebook.llm.chat import PART, Flattener, format_conversations, learned_texts, read_turns, text_part


def read_back(turns):
    found = format_conversations(turns)
    return {r.conv_id: r for r in found.select(
        "*", read_turns("formatted").alias("turns"), learned_texts("formatted", "mask").alias("learned")).collect()}


def test_texts_read_back_whatever_they_hold(spark):
    draw = random.Random(3)
    pieces = ["<", "|", "\\", "\n", "<|im_end|>\n", "<|im_start|>assistant\n", "<|", "a", "é🙂", "$1", "<\\|", " "]
    rows = [(conv, turn, draw.choice(["user", "assistant", "system"]), "".join(draw.choices(pieces, k=draw.randrange(12))))
            for conv in range(60) for turn in range(draw.randrange(1, 7))]
    rows += [(100, 1, "assistant", None), (100, 0, None, ""), (100, None, "two words\n<|", "x"), (None, 0, "assistant", "no id"),
             (101, 5, "assistant", "same"), (101, 5, "assistant", "same"), (102, 0, "assistant", "<|im_end|>" * 50_000 + "\\" * 50_000)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    found = read_back(table.withColumn("parts", text_part("text")))
    assert set(found) == {row[0] for row in rows}
    for conv, row in found.items():
        own = [(t, r or "", x or "") for c, t, r, x in rows if c == conv]
        own.sort(key=lambda t: (t[0] is not None, t[0] or 0))
        assert [(t.role, t.text) for t in row.turns] == [t[1:] for t in own]
        assert row.learned == [text for _, role, text in own if role == "assistant"]
        assert row.formatted.count("<|im_start|>") == row.formatted.count("<|im_end|>") == len(own)
        assert sum(run.length for run in row.mask) == len(row.formatted)


def test_parts_become_placeholders_in_order(spark):
    rows = [(1, 0, "user", [("text", "see <|image|> ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
                            ("document", None, "b.pdf", None, None, None, 3), ("text", None, None, None, None, None, None)]),
            (1, 1, "assistant", [("audio", None, "c.wav", None, None, 1.5, None), ("image", None, None, None, None, None, None)]),
            (1, 2, "user", None), (1, 3, "user", [])]
    table = spark.createDataFrame(rows, f"conv_id bigint, turn bigint, role string, parts array<{PART}>")
    row = format_conversations(table, Flattener(patch=28, audio_tokens_a_second=10, tokens_a_page=100)).first()
    assert row.formatted == ("<|im_start|>user\nsee <\\|image|> <|image|><|document|><|im_end|>\n"
                             "<|im_start|>assistant\n<|audio|><|image|><|im_end|>\n" + "<|im_start|>user\n<|im_end|>\n" * 2)
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 3), ("document", "b.pdf", 300), ("audio", "c.wav", 15), ("image", None, 1)]


def test_an_empty_table(spark):
    table = spark.createDataFrame([], f"conv_id bigint, turn bigint, role string, parts array<{PART}>")
    assert format_conversations(table).select(F.size(read_turns("formatted"))).count() == 0
