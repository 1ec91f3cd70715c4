"""Corpus jobs ``(spark, root) -> DataFrame`` over the tables under ``root``.

They read ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding). Vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brecha.llm import (byte_bpe, exact_dedup, line_dedup, near_dedup, packing, passage_dedup, piece_encoder,
                        quality_rules, token_store, warc, whitening)
from brecha.llm.common import documents
from brecha.session import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document and whether the learned rules keep it."""
    docs = documents(spark, root).select("doc_id", "text")
    rules = quality_rules.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality_rules.judge(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level ids of every document, and what they decode to."""
    return byte_bpe.round_trip(documents(spark, root), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose shingle sets are at least 85 percent alike."""
    return near_dedup.near_duplicates(documents(spark, root))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur more than once."""
    rows = passage_dedup.drop_repeated_passages(documents(spark, root))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written to web archives and read back."""
    path = run_folder(spark, "warc")
    warc.write_pages(spark.read.parquet(f"{root}/pages.parquet"), path)
    return warc.page_report(warc.read_pages(spark, path))


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that ten or more documents share."""
    rows = line_dedup.drop_shared_lines(documents(spark, root))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Ids of every document written to a token store and read back."""
    path = run_folder(spark, "token_store")
    token_store.write_store(documents(spark, root), path, tokenizer_file("word_bpe_49k.json"))
    return token_store.read_index(spark, path)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    return whitening.whitened(spark.read.parquet(f"{root}/embeddings.parquet"))


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Sentencepiece ids of every document, and what they decode to."""
    return piece_encoder.round_trip(documents(spark, root), tokenizer_file("piece_bpe_32k.model"))
