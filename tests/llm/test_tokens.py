"""Encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from scorebook.llm.tokens import Vocabulary, decode, encode

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def made_up_texts():
    draw = random.Random(11)
    alphabets = ["abcdefghijklmnop  ", "the of and ing ion er ", "aab ", "é ñüß€漢字🙂 ", "0123 .,!?-'\"\n\t ", "=- ", "'s't're'll d"]
    texts = ["".join(draw.choice(draw.choice(alphabets)) for _ in range(draw.randrange(80))) for _ in range(600)]
    texts += ["".join(draw.choice(alphabet) for _ in range(60)) for alphabet in alphabets for _ in range(60)]
    texts += ["".join(chr(draw.choice([draw.randrange(1, 0x250), draw.randrange(0x2000, 0x3100), 0x1C, 0x85, 0x200B]))
                      for _ in range(30)) for _ in range(200)]
    return [*texts, "", " ", "a" * 5000, "=" * 3001, " " * 700 + "x", "a<|endoftext|>b <|endoftext|>", "<|endoftext|",
            "internationalisation counterrevolutionaries unbelievably"]


def test_equals_the_library_and_decodes(spark, vocabulary, library):
    texts = made_up_texts()
    rows = [(i, text) for i, text in enumerate(texts)] + [(-1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = table.select("doc_id", "text", encode(spark, "text", vocabulary).alias("tokens")).select("doc_id", "text", "tokens.*")
    found = tokens.withColumn("back", decode(spark, "ids", vocabulary)).collect()
    assert all(row.back == row.decoded for row in found)
    for row in found:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected, row.text
        assert row.back == library.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_merging_equals_the_library(vocabulary, library):
    for text in ["abababab", "aaaaaaa", "thththe", "ionionsing", "unhappinesses"]:
        assert vocabulary.merged(text.encode()) == library.encode(text, add_special_tokens=False).ids


def test_compatible_pairs_equal_merging(vocabulary):
    draw = np.random.default_rng(3)
    stable = np.array(sorted(vocabulary.numbers.values()))
    left, right = draw.choice(stable, 4000), draw.choice(stable[:3000], 4000)
    found = vocabulary.compatible(left, right)
    for a, b, intact in zip(left.tolist(), right.tolist(), found):
        assert intact == (vocabulary.merged(vocabulary.contents[a] + vocabulary.contents[b]) == [a, b])


def test_null_ids_stay_null(spark, vocabulary):
    table = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r[0] for r in table.select(decode(spark, "ids", vocabulary)).collect()] == [None, ""]
