"""Encoding and decoding with a sentencepiece model whose pieces keep to single words.

The model turns each space into a marker and puts one before the text. When no piece holds a
marker after another character, merges never cross from a word to the next marker. A text's ids
are then the ids of its marked words in a row, and each distinct word is segmented only once.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import by_size

MARKER = "▁"
ID = np.dtype(np.int32)


class PieceEncoder:
    """Texts to ids through a table of distinct marked words.

    ``max_chars`` bounds the characters of remembered words; at the bound only those of the texts at
    hand stay. Forgetting a word only costs segmenting it again.
    """

    def __init__(self, path: str, max_chars: int = 4_000_000):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
            raise ValueError("the model has pieces that reach from one word into the next")
        if self.model.normalize(" \tAＡ ") != f"{MARKER * 2}\tAＡ{MARKER}":
            raise ValueError("the model changes texts in other ways than marking spaces")
        self.max_chars, self.chars = max_chars, 0
        # A marker alone, which the library never sees as a text of its own.
        self.lone = {" ": np.array([self.model.piece_to_id(MARKER)], dtype=ID).tobytes()}
        self.table: dict[str, bytes] = dict(self.lone)

    def _segment(self, new: list[str]) -> None:
        # The library adds the first marker itself.
        found = self.model.encode([word[1:] for word in new], num_threads=1)
        self.table.update((word, np.array(ids, dtype=ID).tobytes()) for word, ids in zip(new, found, strict=True))
        self.chars += sum(map(len, new))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        marked = re.compile(" +[^ ]*").findall
        split = [marked(" " + text.replace(MARKER, " ")) if text else [] for text in texts]
        new: set[str] = set()
        for words in split:
            new.update(filterfalse(self.table.__contains__, words))
        if self.chars + sum(map(len, new)) > self.max_chars:
            self.table = self.lone | {word: self.table[word] for word in set().union(*split) - new}
            self.chars = sum(map(len, self.table))
        self._segment(list(new))
        return [b"".join(map(self.table.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker and model file."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id and ``ids`` of each row's whole text, as the model's own library gives them.

    A null or empty text has no ids. Repeated rows each have their row.
    """
    def convert(batches):
        encoder = piece_encoder(model_path)
        for batch in by_size(batches, "text", 4 << 20):
            found = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            ends = list(accumulate((len(ids) // ID.itemsize for ids in found), initial=0))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=ID)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(convert, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with the ``text`` that the ids stand for; null ids count as none."""
    def convert(batches):
        model = piece_encoder(model_path).model
        for batch in by_size(batches, "ids", 1 << 20):
            texts = [model.decode(ids) if ids else "" for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(convert, "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each text and decode its ids: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    ``ids_sha256`` is over the decimal ids joined by commas.
    """
    return decode_pieces(encode_pieces(docs, model_path), model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
