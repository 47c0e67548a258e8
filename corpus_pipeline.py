"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, stored as Parquet, and returns a DataFrame. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language, packing, queries, secrets, simhash, toxicity
from starmart.session import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the usual threshold."""
    model = queries.toxicity_model(spark, sf_dir)
    return toxicity.score_documents(docs, model).filter(F.col("toxicity") < queries.TOXIC_FROM).select(*COLUMNS)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language: with a letter, and scored like other texts of the known languages.

    Without texts of known language to learn from, all documents stay.
    """
    model = queries.language_model(spark, sf_dir)
    if not model.languages:
        return docs.select(*COLUMNS)
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= queries.language_floor(spark, sf_dir, model))
    return language.identify(docs, model).filter(known).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_per_group(docs, shingle=4, max_bits=4).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` following the new text."""
    return (secrets.redact(docs).withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast("long")))
            .select(*COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each piece of each document and its place in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.END_OF_TEXT,
                                  queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each one returns for the next."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
