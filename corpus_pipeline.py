"""From raw documents to token ids: a training corpus in five stages.

``python corpus_pipeline.py FOLDER`` prints how many rows the whole run yields.
``FOLDER`` holds the tables ``documents`` and ``labels``. Every stage reads what
the one before it wrote, so a run that breaks off loses one stage at most. All
stages but the last return documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``).
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import byte_bpe, mixing, ngram_join, personal_data, quality_classifier
from ledgerspark.llm.storage import save
from ledgerspark.sources.workdir import run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier finds more likely good than bad."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality_classifier.train(docs, labels, F.lit(True))
    return docs.select(*COLUMNS).where(quality_classifier.score_column(model, F.col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by id and text, so ids may repeat or be NULL. Of rows equal in both, one stays.
    """
    rows = docs.select(*COLUMNS).withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = ngram_join.near_copies(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = groups.groupBy(F.col("doc_id").alias("_row")).agg(F.min("component_id").alias("stays"), F.count("*").alias("times"))
    groups = save(groups.where("stays != _row OR times > 1"))
    once = rows.join(groups, "_row", "left_anti")
    repeated = rows.join(groups.where("stays = _row"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.union(repeated).drop("_row")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that give it away, by their kind."""
    marked = personal_data.mark_personal_data(docs.select(*COLUMNS), F.col("doc_id"))
    masked = marked.withColumn("text", F.when(F.size("spans") > 0, personal_data.mask("text", "spans")).otherwise(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring sources to their weights; a document stands in the result as often as the mix uses it."""
    sized = docs.select(*COLUMNS, mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix_sources(sized, F.col("doc_id"), F.col("size"), whole_rows=True)
    return mixing.repeat_taken(mixed).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as binary little-endian unsigned 32-bit integers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = docs.select("doc_id", "source", byte_bpe.transcoder(spark, ranks)("text").alias("coded"))
    return coded.select("doc_id", "source", byte_bpe.token_count(F.col("coded.ids")).alias("n_tokens"), F.col("coded.ids").alias("ids"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_copies", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the session's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).count())
