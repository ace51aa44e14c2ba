"""Cuts against slicing in Python, and exact restoring. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from scorebook.llm.infilling import CHARACTER, LINE, WORD, Boundaries, WaveletMatrix, infill, restored


def made_up_texts():
    draw = random.Random(5)
    letters = ["a", "B", " ", "\n", "é", "漢", "🙂", "<", ">", "P", "\t", "\x00"]
    return ["", "x", "\n\n", "🙂" * 70, "<P>", "see <M> here", "<<S", *("".join(draw.choices(letters, k=draw.randrange(200))) for _ in range(300)),
            "long é " * 200_000]


def test_ranks_equal_counting():
    classes = np.random.default_rng(1).choice([0, 1, 3, 5, 7], 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(classes), np.arange(1001)
    for wanted in range(8):
        assert matrix.rank(wanted, places).tolist() == [0, *np.cumsum(classes == wanted)]


def test_units_and_cuts_equal_slicing():
    texts = made_up_texts()[:-1]
    begins = {CHARACTER: lambda t: range(len(t)),
              WORD: lambda t: [m.start() for m in re.finditer(r"[^ \t-\r]+", t)],
              LINE: lambda t: [i for i in range(len(t)) if i == 0 or t[i - 1] == "\n"]}
    for unit, starts in begins.items():
        bounds = Boundaries(pa.array(texts), unit)
        expected = [list(starts(text)) for text in texts]
        assert bounds.units().tolist() == list(map(len, expected))
        for share in (0, 0.4, 1):
            units = np.array([int(share * len(own)) for own in expected])
            places = bounds.after(units) - bounds.offsets[:-1]
            for text, own, n, place in zip(texts, expected, units, places):
                behind = 0 if n == 0 else len(text) if n == len(own) else own[n]
                assert text.encode()[:place].decode() == text[:behind]


def test_forms_cuts_and_restoring(spark):
    texts = made_up_texts()
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(None, "no id", "kept"), (-7, None, "kept"), (3, texts[3], "kept")]
    found = infill(spark.createDataFrame(rows, "doc_id bigint, text string, form string").repartition(3))
    assert found.columns == ["doc_id", "text", "form", "output", "units", "prefix_units", "middle_units"]
    found = found.withColumn("restored", restored("output", "form")).collect()
    assert len(found) == len(rows)
    for row in found:
        text = row.text or ""
        assert row.restored == text and row.units == len(text)
        digest = hashlib.sha256(f"1:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        a, b, c, d = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        first, last = sorted([a % (len(text) + 1), b % (len(text) + 1)])
        prefix, middle, suffix = text[:first], text[first:last], text[last:]
        if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
            assert (row.form, row.output, row.prefix_units, row.middle_units) == ("plain", text, None, None)
        elif d % 100 < 20:
            assert (row.form, row.output) == ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            assert (row.form, row.output) == ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        if row.form != "plain":
            assert (row.prefix_units, row.middle_units) == (len(prefix), len(middle))
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_an_empty_table(spark):
    assert infill(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
