"""Language identification and quality scores on held-out made-up texts."""

from __future__ import annotations

import random

import pytest

from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from scorebook.llm import language
from scorebook.llm.language import fit_languages, identify_languages
from scorebook.llm.quality import fit_quality, quality_score

WORDS = {"en": "the of and to in that with from this which their would about there",
         "de": "der die und von nicht mit einem auch werden über zwischen schon wieder",
         "fr": "le les des une dans pour être avec sur très après même leur où"}


def made_up(draw, language, count):
    return " ".join(draw.choices(WORDS[language].split(), k=count))


@pytest.fixture(scope="module")
def documents(spark):
    draw, rows = random.Random(9), []
    for i in range(300):
        language = draw.choice(list(WORDS))
        # Every tenth declaration is wrong or missing.
        said = language if i % 10 else draw.choice(["en", "de-AT", None])
        rows.append((i, made_up(draw, language, draw.randrange(8, 60)), said, f"www.site{i % 7}.{language}", language, "old"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, truth string, language string")


def test_languages(spark, documents):
    model = fit_languages(documents)
    assert model.languages == ["de", "en", "fr"]
    result = identify_languages(documents, model)
    assert result.columns == ["doc_id", "text", "lang", "source", "truth", "language", "confidence"]
    assert result.where("language <=> truth").count() == 300
    # Short or blank texts: the host and the declaration decide, or nothing does.
    odd = [(1, "x", None, "www.site1.fr", "fr"), (2, "x", "de", None, "de"), (3, None, "de", "www.site1.de", None),
           (4, " 12 !?", "de", "www.site1.de", None), (5, "the which would " * 20_000, "fr", "new.site.fr", "en"),
           (6, "der nicht", "xx", "www.site1.de", "de")]
    hosts = documents.select("doc_id", "text", "lang", "source", "truth")
    table = hosts.union(spark.createDataFrame([(i - 10, *row) for i, *row in odd], hosts.schema))
    found = identify_languages(table, model).where("doc_id < 0").orderBy("doc_id").collect()
    assert [r.language for r in found] == [row[-1] for row in odd]


def test_counting_languages_of_hosts_judges_each_text_once(spark, documents, monkeypatch):
    counted, priors = [], language.host_priors
    monkeypatch.setattr(language, "host_priors", lambda counts, n: counted.append(counts) or priors(counts, n))
    blank = (-1, " 12 !?", "de", "blank.site.de", "de", "old")
    table = spark.createDataFrame([*documents.collect(), blank], documents.schema)
    identify_languages(table, fit_languages(documents))
    plan = counted[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert sum(sum(row.counts) for row in counted[0].collect()) == 300
    assert counted[0].where("host = 'blank.site.de'").count() == 0


def test_languages_without_documents(spark, documents):
    none = documents.limit(0)
    assert identify_languages(none, fit_languages(documents)).count() == 0
    unknown = identify_languages(documents, fit_languages(none))
    assert unknown.where("language is null").count() == 300


def test_languages_of_few_documents(spark, documents):
    rare = "och det att som inte med för den på är av till han var ett"
    few = spark.createDataFrame([(1000, rare, "sv", "www.site.se", "sv")], documents.drop("language").schema)
    table = documents.drop("language").union(few)
    model = fit_languages(table)
    assert model.languages == ["de", "en", "fr", "sv"]
    assert identify_languages(table, model).where("language <=> truth").count() == 301


def test_small_or_undeclared_tables_keep_their_texts(spark):
    rows = [(1, WORDS["en"], "en", None), (2, WORDS["de"], "de", None), (3, "12 !?", "en", None), (4, None, "de", None),
            (5, "où", "fr", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    kept = keep_known_languages(spark, table, "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "de", 5: "fr"}
    undeclared = table.withColumn("lang", F.lit(None).cast("string"))
    kept = keep_known_languages(spark, undeclared, "")
    assert kept.columns == table.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: None, 2: None, 5: None}


def test_quality_of_unseen_texts(spark):
    draw, rows = random.Random(8), []
    for i in range(600):
        text, good = made_up(draw, draw.choice(list(WORDS)), draw.randrange(5, 80)), i % 4 > 0
        if not good:
            text = draw.choice([text.upper(), text.replace(" ", "!! "), " ".join(w for w in text.split() for _ in range(9))])
        rows.append((i, text, int(good)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = fit_quality(table, table.where("doc_id < 400"))
    scored = table.withColumn("score", quality_score(table, "text", model))
    assert scored.where("doc_id >= 400 and (score >= 0.5) = (quality = 1)").count() >= 194
    odd = spark.createDataFrame([(None,), ("",), ("a",), ("the and " * 100_000,)], "text string")
    assert all(0 <= r.score <= 1 for r in odd.select(quality_score(odd, "text", model).alias("score")).collect())


def test_quality_without_both_classes(spark):
    table = spark.createDataFrame([(1, "a text", 1), (2, "other", 1), (3, "x", None), (4, "x", 7)], "doc_id long, text string, quality int")
    for labels, expected in ((table, 2.5 / 3), (table.limit(0), 0.5)):
        score = quality_score(table, "text", fit_quality(table, labels))
        assert abs(table.select(F.max(score)).first()[0] - expected) < 1e-9
