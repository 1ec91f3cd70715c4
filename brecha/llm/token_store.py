"""A store of token ids for reading single short documents quickly.

Each document's ids are compressed on their own with a zstandard dictionary that all share.
Documents lie in ascending doc_id order in blocks; a block holds the frames back to back, the
offset of each frame, the number of ids before it in its shard, and the hash of the dictionary. Blocks are rows of a
Parquet table, so any storage Spark writes to can hold them, and a lost task is written again.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brecha.llm.common import by_size

BLOCKS = ("shard int, first long, doc_ids array<long>, offsets array<long>, counts array<long>, "
          "dictionary_hash string, frames binary")


def train_dictionary(docs: DataFrame, tokenizer_path: str, sample: int = 2_000, size: int = 65_536) -> bytes:
    """A dictionary trained on the ids of short documents, among about ``sample`` drawn by a hash of doc_id.

    The share to draw follows from the number of rows, so what reaches the driver is the same for any
    table: one text of up to 4,000 characters for each id drawn. Longer texts gain little from a
    dictionary. Too little to train on gives an empty dictionary, with which frames stand alone.
    """
    from brecha.llm.word_encoder import word_encoder

    parts = 1 << 40
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < F.lit(parts * sample // max(docs.count(), sample))
    short = docs.where(drawn & F.length("text").between(1, 4_000)).groupBy("doc_id").agg(F.min("text").alias("text"))
    texts = [r.text for r in sorted(short.collect(), key=lambda r: (r.doc_id is None, r.doc_id))]
    try:
        return zstandard.train_dictionary(size, word_encoder(tokenizer_path).encode(texts)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, block_bytes: int = 4 << 20) -> None:
    """Encode ``docs`` (null text: empty), append ``end_id`` to each and write the store to ``path``.

    Rows with one doc_id follow each other in the order of a text hash; null ids come first.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_hash string, dictionary binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def compress(batches):
        from pyspark import TaskContext

        from brecha.llm.word_encoder import ID, word_encoder

        encoder, end = word_encoder(tokenizer_path), np.array([end_id], dtype=ID).tobytes()
        frame = zstandard.ZstdCompressor(dict_data=_dictionary(dictionary)).compress
        shard, first, size, ids, counts, frames = TaskContext.get().partitionId(), 0, 0, [], [], []

        def packed():
            offsets = np.cumsum([0, *map(len, frames)]).tolist()
            row = [[shard], [first], [ids], [offsets], [counts], [name], [b"".join(frames)]]
            types = [pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)],
                                              ["shard", "first", "doc_ids", "offsets", "counts", "dictionary_hash", "frames"])

        for batch in by_size(batches, "text"):
            for doc_id, data in zip(batch.column("doc_id").to_pylist(),
                                    encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                data += end
                ids.append(doc_id)
                counts.append(len(data) // ID.itemsize)
                frames.append(frame(data))
                size += len(frames[-1])
                if size >= block_bytes:
                    yield packed()
                    first, size, ids, counts, frames = first + sum(counts), 0, [], [], []
        if ids:
            yield packed()

    (docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
     .repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
     .mapInArrow(compress, BLOCKS).write.parquet(f"{path}/blocks"))


def open_dictionary(spark: SparkSession, path: str) -> dict[str, bytes]:
    return {r[0]: bytes(r[1]) for r in spark.read.parquet(f"{path}/dictionary").collect()}


def read_document(spark: SparkSession, path: str, doc_id: int) -> list[np.ndarray]:
    """The ids of one document, from its own frame only (one array for each row with that id)."""
    dictionaries, found = open_dictionary(spark, path), []
    blocks = spark.read.parquet(f"{path}/blocks").where(F.array_contains("doc_ids", doc_id))
    at = F.explode(F.filter(F.sequence(F.lit(0), F.size("doc_ids") - 1), lambda i: F.get("doc_ids", i) == doc_id))
    rows = blocks.select("*", at.alias("at")).select("dictionary_hash", F.expr(
        "substring(frames, int(offsets[at]) + 1, int(offsets[at + 1] - offsets[at]))").alias("frame"))
    for r in rows.collect():
        opened = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionaries[r["dictionary_hash"]]))
        found.append(np.frombuffer(opened.decompress(bytes(r["frame"])), dtype="<u4"))
    return found


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every document back: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before. It adds up the ids of earlier shards, of
    the shard's earlier blocks and of the block's earlier documents. The shards' totals are one
    row for each write task, so they are summed in one task and broadcast.
    """
    dictionaries = open_dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = (blocks.select("shard", size.alias("n")).groupBy("shard").agg(F.sum("n").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))

    def check(batches):
        opened = {k: zstandard.ZstdDecompressor(dict_data=_dictionary(d)) for k, d in dictionaries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                data, offsets = row["frames"], row["offsets"]
                frame = opened[row["dictionary_hash"]].decompress
                ids = [frame(data[a:b]) for a, b in zip(offsets, offsets[1:])]
                counts = [len(x) // 4 for x in ids]
                begins = np.cumsum([row["shard_start"] + row["first"], *counts[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array([zlib.crc32(x) for x in ids], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("shard", "first", "doc_ids", "offsets", "dictionary_hash", "frames")
            .join(F.broadcast(shards), "shard")
            .mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long"))
