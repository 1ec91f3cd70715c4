"""Byte-level BPE through a sentencepiece model built from a rank file.

The model is written in sentencepiece's own format straight from the vocabulary: each byte
becomes one character, a piece's score is its negative rank, and normalisation does nothing.
Merging by highest score is then merging by lowest rank.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from functools import lru_cache

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame

from brecha.llm.common import by_size

# How the vocabulary's training text was cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST_CHARACTER = 0x100  # stands for byte 0; the 256 characters from here on are all letters


def _varint(n: int) -> bytes:
    out = b""
    while n > 127:
        out += bytes([n & 127 | 128])
        n >>= 7
    return out + bytes([n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: a message or string, an integer, or a 32-bit float."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file (base64 piece, rank) in the order of their ranks."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def serialized_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose piece ids are the ranks; the unknown piece comes last."""
    unknown, bpe = 2, 2  # values of the format's piece type and model type
    out = b"".join(
        _field(1, _field(1, "".join(chr(FIRST_CHARACTER + b) for b in piece).encode()) + _field(2, float(-rank)))
        for rank, piece in enumerate(pieces))
    out += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    out += _field(2, _field(3, bpe) + _field(4, len(pieces) + 1))
    # No dummy prefix, no removal of extra spaces, no escaping of spaces.
    return out + _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))


class ByteBpe:
    """Encoder and decoder for one rank file; ``max_words`` bounds the remembered pre-tokens."""

    def __init__(self, path: str, max_words: int = 200_000):
        self.pieces = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=serialized_model(self.pieces))
        self.split = regex.compile(PATTERN).findall
        self.whole = {piece: i for i, piece in enumerate(self.pieces)}
        self.max_words = max_words
        self.known: dict[str, tuple[int, ...]] = {}

    def _learn(self, new: list[str]) -> None:
        rest = []
        for word in new:
            data = word.encode()
            if data in self.whole:  # a piece of the vocabulary stands for itself
                self.known[word] = (self.whole[data],)
            else:
                rest.append((word, data.decode("latin-1").translate(BYTE_CHARACTERS)))
        for (word, _), ids in zip(rest, self.model.encode([t for _, t in rest], num_threads=1), strict=True):
            self.known[word] = tuple(ids)

    def encode(self, text: str) -> list[int]:
        words = self.split(text)
        known = self.known
        if new := {w for w in words if w not in known}:
            if len(known) + len(new) > self.max_words:
                known.clear()
                new = set(words)
            self._learn(list(new))
        return [i for w in words for i in known[w]]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


BYTE_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder for each Python worker and rank file."""
    return ByteBpe(path)


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each text and decode its ids: n_tokens and digests of the ids and of the bytes.

    One row per row of ``docs``; null counts as empty. ``ids_sha256`` is over the decimal ids
    joined by single spaces.
    """
    def convert(batches):
        bpe = byte_bpe(ranks_path)
        for batch in by_size(batches, "text"):
            counts, ids_digests, digests = [], [], []
            for text in batch.column("text").to_pylist():
                ids = bpe.encode(text or "")
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                digests.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()),
                 pa.array(digests, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        convert, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
