"""Identify languages by fusing several kinds of evidence with Bayes' rule.

The chance of each language given a document is proportional to the product of

* the likelihood of its text under byte n-gram models, one for each language,
* the likelihood of the language that its markup or metadata declares, and
* a prior from its host. Hosts have few documents, so their language counts
  are smoothed towards those of their domain, these towards those of the
  address suffix, and these towards all documents.

The models are fitted on a sample of documents with a declared language, at
most ``SAMPLE`` of each; the priors count all documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scorebook.llm.columns import carried, with_carried
from scorebook.llm.words import WORK_BYTES, by_pieces, text_bytes, text_pieces
from scorebook.plans.staging import stage

SAMPLE = 400
NGRAM, BUCKETS = 4, 1 << 16
DECLARED_RIGHT = 0.9
SMOOTHING = 10.0
LEAST_CONFIDENCE = 0.5

# Bytes that are no part of a letter count as spaces, capitals as small letters.
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


class LanguageModel(NamedTuple):
    """``scores[l]`` has the log-likelihood of each n-gram in language ``l``."""

    languages: list[str]
    scores: np.ndarray


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all n-grams but blank ones, and their bounds by text."""
    data, offsets = text_bytes(texts)
    letters = _LETTERS[data].astype(np.uint32)
    count = max(len(letters) - NGRAM + 1, 0)
    codes = np.zeros(count, dtype=np.uint32)
    for i in range(NGRAM):
        codes |= letters[i:i + count] << np.uint32(8 * i)
    inside = np.ones(count, dtype=bool)
    for i in range(1, NGRAM):
        edges = offsets[1:-1] - i
        inside[edges[(edges >= 0) & (edges < count)]] = False
    inside &= (codes & np.uint32(0xFFFF00)) != np.uint32(0x202000)
    bounds = np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, count)]
    return codes[inside] * np.uint32(2654435761) >> np.uint32(16), bounds


def declared_language(column: str) -> Column:
    """The main part of a language tag: en for en-US."""
    return F.nullif(F.lower(F.trim(F.regexp_extract(column, r"^\s*([A-Za-z]+)", 1))), F.lit(""))


def fit_languages(documents: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit a model for each language that any document declares.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``. At most ``sample``
    documents of each language count, chosen by a hash of their id.
    """
    declared = documents.where("text is not null and doc_id is not null").select(
        "doc_id", declared_language("lang").alias("language")).where("language is not null")
    order = Window.partitionBy("language").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = declared.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample).drop("rank")

    def counted(table: pa.Table) -> pa.Table:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for chunk in table.column("text").chunks:
            for piece in text_pieces(chunk, WORK_BYTES):
                counts += np.bincount(_ngrams(piece)[0], minlength=BUCKETS)
        return pa.table({"language": table.column("language").slice(0, 1), "counts": pa.array([counts], pa.list_(pa.int64()))})

    # Spark knows the size of a written table, so texts needn't be exchanged.
    found = (documents.select("doc_id", "text").join(stage(chosen, "language-sample"), "doc_id").groupBy("language")
             .applyInArrow(counted, "language string, counts array<bigint>")
             .orderBy("language").collect())
    counts = np.array([row.counts for row in found], dtype=float).reshape(-1, BUCKETS) + 0.5
    return LanguageModel([row.language for row in found], np.log(counts / counts.sum(axis=1, keepdims=True)))


def text_likelihoods(documents: DataFrame, text: str, model: LanguageModel) -> Column:
    """Log-likelihood of a text in each language; null without letters.

    Each letter is in ``NGRAM`` n-grams, so the sum is divided by that. A text
    too short for an n-gram favours no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model.scores)

    def of_piece(texts: pa.Array) -> pa.Array:
        codes, bounds = _ngrams(texts)
        data, offsets = text_bytes(texts)
        letters = np.concatenate([[0], np.cumsum(_LETTERS[data] != 0x20)])[offsets]
        held, lettered = bounds[1:] > bounds[:-1], letters[1:] > letters[:-1]
        sums = np.zeros((len(texts), len(shared.value)))
        for language, scores in enumerate(shared.value):
            if held.any():
                sums[held, language] = np.add.reduceat(scores[codes], bounds[:-1][held]) / NGRAM
        return pa.array([own if some else None for own, some in zip(sums, lettered)], pa.list_(pa.float64()))

    @F.arrow_udf(ArrayType(DoubleType()))
    def likelihoods(texts: pa.Array) -> pa.Array:
        return by_pieces(of_piece, texts)

    return likelihoods(text)


def host_priors(counts: DataFrame, languages: int) -> DataFrame:
    """Smoothed log-priors (host, prior) from (host, counts), one row per host."""
    levels = counts.withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0)).withColumn(
        "suffix", F.substring_index("host", ".", -1))

    def summed(table: DataFrame, *keys: str) -> DataFrame:
        return table.groupBy(*keys).agg(F.array(*(F.sum(F.get("counts", F.lit(i))) for i in range(languages))).alias("counts"))

    def smoothed(upper: Column) -> Column:
        total = F.aggregate("counts", F.lit(0.0), lambda a, b: a + b)
        return F.zip_with("counts", upper, lambda own, above: (own + SMOOTHING * above) / (total + SMOOTHING))

    domains = summed(levels, "suffix", "domain")
    suffixes = summed(domains, "suffix")
    everything = summed(suffixes).select(smoothed(F.array_repeat(F.lit(1 / languages), languages)).alias("above"))
    suffixes = suffixes.join(everything).select("suffix", smoothed(F.col("above")).alias("above"))
    domains = domains.join(suffixes, "suffix").select("domain", smoothed(F.col("above")).alias("above"))
    return levels.join(domains, "domain").select("host", F.transform(smoothed(F.col("above")), lambda share: F.log(share)).alias("prior"))


def identify_languages(documents: DataFrame, model: LanguageModel, declared: str = "lang", host: str = "source") -> DataFrame:
    """Add ``language`` and ``confidence``, the chance that it is right.

    ``documents`` needs ``text`` and the columns named by ``declared`` and
    ``host``; other columns stay, and one that has the name of an added column
    is replaced. A text without letters, or whose best language has a chance
    below ``LEAST_CONFIDENCE``, is rejected: its language is null. A null or
    unknown declaration says nothing, and documents without host share one
    prior. An empty table or a model without languages identifies none.
    """
    languages = model.languages
    if not languages:
        return with_carried(carried(documents), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"))
    names = F.array(*map(F.lit, languages))
    said = declared_language(declared)
    wrong = (1 - DECLARED_RIGHT) / max(len(languages) - 1, 1)
    evidence = F.when(F.array_contains(names, said), F.transform(names, lambda name: F.when(
        name == said, F.lit(float(np.log(DECLARED_RIGHT)))).otherwise(F.lit(float(np.log(wrong)))))).otherwise(
        F.array_repeat(F.lit(0.0), len(languages)))
    plus = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)

    def judged(table: DataFrame, text: str) -> DataFrame:
        return (table.withColumn("likelihoods", text_likelihoods(documents, text, model))
                .withColumn("evidence", plus("likelihoods", "declared")))

    hosts = F.coalesce(F.lower(host), F.lit("")).alias("host")
    best = F.array_position("evidence", F.array_max("evidence")) - 1
    # Texts without letters have no best language and add nothing. Dropping them
    # before the sums would judge every text twice, in two Python workers at once.
    counts = (judged(documents.select("text", hosts, evidence.alias("declared")), "text")
              .groupBy("host").agg(F.array(*(F.sum((best == i).cast("double")) for i in range(len(languages)))).alias("counts"))
              .where(F.get("counts", F.lit(0)).isNotNull()))
    priors = stage(host_priors(counts, len(languages)), "host-priors")

    fused = (judged(carried(documents, hosts, evidence.alias("declared")), "carried.text").join(priors, "host", "left")
             .withColumn("evidence", plus("evidence", "prior")).withColumn("top", F.array_max("evidence")))
    chance = 1 / F.aggregate("evidence", F.lit(0.0), lambda total, x: total + F.exp(x - F.col("top")))
    fused = fused.withColumn("confidence", F.coalesce(chance, F.lit(0.0)))
    language = F.when(F.col("confidence") >= LEAST_CONFIDENCE, F.get(names, (F.array_position("evidence", F.col("top")) - 1).cast("int")))
    return with_carried(fused, language.alias("language"), "confidence")
