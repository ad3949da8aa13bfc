"""From raw documents to token ids: the steps that prepare a corpus for training.

Each step works on what the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm import bpe, decontamination, language, line_dedup, simhash
from mrrkit.sources.sinks import cut_lineage, shared_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are in one of the labelled languages."""
    network = language.train_languages(docs.where(language.teaches()))
    found = language.predict_languages(
        docs.withColumn("_text", F.col("text")), network, "_text"
    )
    kept = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= language.MIN_SCORE)
    return found.where(kept).select(*docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that many documents share; a document that loses them all stays, with an empty text."""
    kept = line_dedup.drop_common_lines(docs).select(*docs.columns)
    return kept.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text")).cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one that names the group.

    Ids may be missing or stand on different texts, so a text's hash tells such documents apart.
    """
    missing = F.col("doc_id").isNull()
    row = F.struct(missing, F.coalesce("doc_id", F.lit(0)), F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(rows, "_row").where("doc_id = component_id")
    names = groups.select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(names, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = decontamination.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(F.size("passages") == 0).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, tokenizer).drop("decoded")


STAGES = [
    ("language", known_language),
    ("line_dedup", without_common_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", uncontaminated),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through every step; each step's result is a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/mrrkit_corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
