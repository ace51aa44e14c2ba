"""Turn raw documents into training tokens, one stage at a time.

Each stage takes (spark, documents, folder of tables) and returns a table that
is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.llm.jaccard import join_similar_documents
from scorebook.llm.language import fit_languages, identify_languages
from scorebook.llm.mixing import in_training_order, mix_sources
from scorebook.llm.queries import byte_vocabulary
from scorebook.llm.repeats import remove_repeated_passages
from scorebook.llm.tokens import encode
from scorebook.plans.staging import stage
from scorebook.sources.tables import table_path


def keep_known_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents without an identifiable language; ``lang`` becomes the
    identified one. If no document declares a language, there is nothing to
    learn from: all texts with letters stay, as they are."""
    model = fit_languages(documents)
    if not model.languages:
        return documents.where(F.col("text").rlike(r"[A-Za-z]|[^\x00-\x7F]"))
    identified = identify_languages(documents, model).where("language is not null")
    return identified.withColumn("lang", F.col("language")).select(documents.columns)


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by id, of each class of near copies.

    Null and empty texts are copies of nothing and stay.
    """
    return join_similar_documents(documents).where("doc_id <=> class_id").select(documents.columns)


def drop_repeated_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere out of the texts.

    All documents stay; a null text, or one that only repeats others, becomes empty.
    """
    kept = remove_repeated_passages(documents).withColumn("text", F.col("kept_text"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def mix_into_training_order(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Repeat and order documents as the source mix takes them.

    Null and empty texts have no words to give and are not taken.
    """
    mixed = in_training_order(mix_sources(documents))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(documents.columns)


def encode_texts(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Add token ids, and whether they decode to the text again.

    A null text counts as empty and has no ids.
    """
    encoded = documents.withColumn("tokens", encode(spark, "text", byte_vocabulary()))
    decodes = F.col("tokens.decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumn("token_ids", F.col("tokens.ids")).withColumn("decodes", decodes).drop("tokens")


STAGES = [
    ("identify languages", keep_known_languages),
    ("join near copies", keep_one_of_each_class),
    ("remove repeated passages", drop_repeated_passages),
    ("mix sources", mix_into_training_order),
    ("encode", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    for name, function in STAGES[:-1]:
        documents = stage(function(spark, documents, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, folder)
