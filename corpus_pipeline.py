"""Preparing a training corpus: filter, remove duplicates, pack.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written to shared storage
and read again as the next stage's ``docs``. ``root`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.llm import exact_dedup, near_dedup, packing, passage_dedup, quality_rules
from brecha.llm.common import documents, written
from brecha.llm.jobs import tokenizer_file

PASSAGE = 250  # bytes; fifty short words take little more


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the base checks and the learned quality rules accept."""
    rules = quality_rules.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality_rules.judge(docs, rules, "__quality_").where("__quality_kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, which are alike by 80 percent or more."""
    dropped = near_dedup.near_duplicates(docs, percent=80).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of about 50 words that occur twice; ``n_chars`` follows the text."""
    rest = passage_dedup.without_repeated_passages(docs, PASSAGE)
    return rest.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rest


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = documents(spark, root)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, root), "corpus")
    return docs
