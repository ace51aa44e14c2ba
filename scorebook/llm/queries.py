"""Each operator applied to the tables of a folder, with production settings.

All tables are read whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.chat import format_conversations, learned_texts, read_turns, text_part
from scorebook.llm.extraction import extract_main_text
from scorebook.llm.infilling import infill, restored
from scorebook.llm.jaccard import join_similar_documents
from scorebook.llm.language import fit_languages, identify_languages
from scorebook.llm.mixing import mix_sources
from scorebook.llm.neighbours import nearest_vectors
from scorebook.llm.quality import fit_quality, quality_score
from scorebook.llm.ranking import rank_documents
from scorebook.llm.repeats import remove_repeated_passages
from scorebook.llm.search import search_documents
from scorebook.llm.tokens import Vocabulary, encode
from scorebook.llm.urls import Rule, alias_links, judge_urls
from scorebook.llm.words import SPACES
from scorebook.sources.tables import table_path

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times all words takes, in
    training order; documents that it does not take come last."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return (mixed.select("doc_id", "size", "source_size", "target", "taken", F.get("copies", F.lit(0))["time"].alias("time"))
            .orderBy(F.asc_nulls_last("time"), "doc_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length."""
    pages = extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document is in, and how many other
    documents share four fifths of its five-word runs."""
    joined = join_similar_documents(_table(spark, folder, "documents").select("doc_id", "text"))
    return joined.select("doc_id", "class_id", "n_links")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels; the
    others are held out."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_quality(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(documents, "text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and fingerprint of each document's tokens, and the fingerprint
    of what they decode to."""
    tokens = encode(spark, "text", byte_vocabulary())
    decoded = _table(spark, folder, "documents").select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match every hundredth document best."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return search_documents(documents, documents.where("doc_id % 100 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, null where none is likely enough."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return identify_languages(documents, fit_languages(documents)).select("doc_id", "lang", "language", "confidence")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each web page, from its text, its html lang attribute
    and its host, with models learned from the documents."""
    pages = _table(spark, folder, "pages")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1)
    host = F.regexp_extract("url", r"://([^/?#:]*)", 1)
    pages = pages.select("page_id", "url", text.alias("text"), declared.alias("lang"), host.alias("source"))
    model = fit_languages(_table(spark, folder, "documents"))
    return identify_languages(pages, model).select("page_id", "url", "lang", "language", "confidence")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the crawl rules allow or block each page's URL or an alias."""
    pages = _table(spark, folder, "pages")
    judged = judge_urls(pages.select("page_id", "url"), alias_links(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 35 words or more that
    occur elsewhere: word counts and a fingerprint of the words left."""
    kept = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("kept_text", SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for infilling, with fingerprints of what is
    written and of the text read back from it."""
    cut = infill(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                      F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored("output", "form"), 256).alias("restored_sha256"))


def conversation_fingerprints(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) for training, and read
    turns and learned texts back: their number, lengths and fingerprints."""
    formatted = format_conversations(turns.withColumn("parts", text_part("text")))
    read = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), read_turns("formatted").alias("turns"),
                            F.array_join(learned_texts("formatted", "mask"), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
