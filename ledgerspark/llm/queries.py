"""Runnable jobs over the stored tables ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark``.

Each takes a session and the folder holding the tables, applies one operator
to the whole table and returns its result as a table of ids and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    html_text,
    lexical_search,
    mixing,
    ngram_join,
    personal_data,
    phrases,
    pivot_index,
    quality_classifier,
    quality_rules,
    repeats,
    sharding,
    suffix_tree,
)


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 16 shards whose row counts differ by one at most."""
    body = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    placed = sharding.assign_shards(rows, F.col("doc_id"), F.col("text_crc32"), F.col("size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes in which sources weigh 1, 2, 3 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sized, F.col("doc_id"), F.col("size")).select("doc_id", "source", "size", "source_size", "target", "taken")


def rule_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return quality_rules.apply_rules(docs).drop("text")


def classify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality_classifier.train(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.score_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, those of the patterns counted by kind."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = personal_data.mark_personal_data(docs, F.col("doc_id")).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"] < 4)
    return marked.select(
        "doc_id",
        *[personal_data.count_spans(F.col("spans"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS[:4]],
        F.sha2(personal_data.describe(base), 256).alias("base_sha256"),
        personal_data.describe(F.col("spans")).alias("spans"),
    )


def encode_documents(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests.

    ``ranks`` is a rank file; by default the multilingual one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = docs.select("doc_id", byte_bpe.transcoder(spark, ranks)("text").alias("coded"))
    return coded.select(
        "doc_id",
        byte_bpe.token_count(F.col("coded.ids")).alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2("coded.body", 256).alias("decoded_sha256"),
    )


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters or more of their runs of five words."""
    return ngram_join.near_copies(spark.read.parquet(f"{folder}/documents.parquet"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of the same label whose cosine is 0.93 or more."""
    return pivot_index.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return suffix_tree.score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that earlier ones hold."""
    cut = repeats.remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = html_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.collocations(spark.read.parquet(f"{folder}/documents.parquet"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
