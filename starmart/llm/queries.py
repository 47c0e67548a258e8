"""Corpus queries over a folder of tables: each applies one operator to a whole table.

Every function takes (spark, base_path). Tokenizer files are read from the folder that the environment
variable TOKENIZER_DIR names, on the driver and on executors alike.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (benchmark_overlap, bpe, collocations, language, licenses, packing, quality, samples, secrets,
                          similar_vectors, simhash, token_counts, toxicity, whitening)

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
TOXIC_FROM = 0.7
TOXIC_SAMPLE = 1500         # labelled documents per class that the toxicity model learns from
LANGUAGE_SAMPLE = 400       # documents per language that the language model learns from


def table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of a document, by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, base_path: str) -> toxicity.ToxicityModel:
    """Learned from labelled documents outside fold 1 of 3."""
    labels = table(spark, base_path, "labels").filter(fold(F.col("doc_id"), 3) != 1)
    return toxicity.fit(samples.labelled_sample(table(spark, base_path, "documents"), labels, TOXIC_SAMPLE, label_col="toxic"))


def language_model(spark: SparkSession, base_path: str) -> language.LanguageModel:
    """Learned from documents of known language outside fold 0 of 5."""
    docs = table(spark, base_path, "documents")
    return language.fit(samples.labelled_sample(docs, docs.filter(fold(F.col("doc_id"), 5) != 0), LANGUAGE_SAMPLE, label_col="lang"))


def language_floor(spark: SparkSession, base_path: str, model: language.LanguageModel) -> float:
    """The least usual score of a text in a known language, from all documents of known language in fold 0 of 5."""
    docs = table(spark, base_path, "documents")
    held_out = docs.filter((fold(F.col("doc_id"), 5) == 0) & F.col("lang").isNotNull() & (F.length("text") > 0))
    return language.least_usual_score(language.identify(held_out.select("text"), model))


def packed_sequences(spark: SparkSession, base_path: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.token_pieces(table(spark, base_path, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                  END_OF_TEXT, SEQUENCE_TOKENS)
    digested = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digested, SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one training sequence."""
    docs = table(spark, base_path, "documents").select("doc_id", "text")
    return (token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")))


def document_toxicity(spark: SparkSession, base_path: str) -> DataFrame:
    """Toxicity score of each document and the verdict at the usual threshold."""
    docs = table(spark, base_path, "documents").select("doc_id", "text")
    scored = toxicity.score_documents(docs, toxicity_model(spark, base_path))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_path: str) -> DataFrame:
    """Predicted language of each document."""
    docs = table(spark, base_path, "documents").select("doc_id", "text")
    found = language.identify(docs, language_model(spark, base_path))
    return found.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Near-duplicate group of each document by SimHash."""
    found = simhash.near_duplicates(table(spark, base_path, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", simhash.hex_fingerprint(F.col("fingerprint")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes that they decode to."""
    docs = table(spark, base_path, "documents").select("doc_id", "text")
    coded = bpe.round_trip(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_path: str) -> DataFrame:
    """Quality measures of each document and the verdict for its language and source."""
    docs = table(spark, base_path, "documents").select("doc_id", "text", "lang", "source")
    return quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")


def document_secrets(spark: SparkSession, base_path: str) -> DataFrame:
    """Secrets of each document: counts, a digest of the strong spans, and all spans."""
    found = secrets.summarise(secrets.scan(table(spark, base_path, "documents")))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")


def near_duplicate_embeddings(spark: SparkSession, base_path: str) -> DataFrame:
    """Near-duplicate group of each embedding by cosine similarity."""
    return similar_vectors.near_duplicate_vectors(table(spark, base_path, "embeddings"), 0.9)


def license_notices(spark: SparkSession, base_path: str) -> DataFrame:
    """License notices that each document holds."""
    return licenses.find_notices(table(spark, base_path, "documents"))


def whitened_embeddings(spark: SparkSession, base_path: str) -> DataFrame:
    """Each embedding on the four principal components of all, with unit variance."""
    found = whitening.whiten(table(spark, base_path, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def contaminated_documents(spark: SparkSession, base_path: str) -> DataFrame:
    """Words of each document that repeat ten or more words of a benchmark item, and a digest of those items' ids."""
    found = benchmark_overlap.find_passages(table(spark, base_path, "documents"), table(spark, base_path, "benchmark"), window=10)
    ids = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, base_path: str) -> DataFrame:
    """The 2,000 phrases of each language whose words attract each other most."""
    return collocations.find_collocations(table(spark, base_path, "documents"), least=100, longest=5, top=2000)
