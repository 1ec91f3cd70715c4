"""Packing token sequences: as few fixed-length training sequences as possible.

``pack`` starts from best-fit decreasing and, where that misses the lower bound, improves it
by bin completion: branch and bound over the undominated fillings around the largest
remaining length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import by_size

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    rooms: list[int] = []  # sorted distinct room sizes of open bins
    open_bins: dict[int, list[list[int]]] = {}
    bins = []
    for length in sorted(lengths, reverse=True):
        k = bisect_left(rooms, length)
        if k < len(rooms):
            room = rooms[k]
            target = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[k]
        else:
            room, target = capacity, []
            bins.append(target)
        target.append(length)
        if left := room - length:
            if left not in open_bins:
                open_bins[left] = []
                insort(rooms, left)
            open_bins[left].append(target)
    return bins


class Stock:
    """Lengths still to be placed: how often each is left, and those left in ascending order."""

    def __init__(self, lengths: list[int]):
        self.counts = Counter(lengths)
        self.sizes = sorted(self.counts)

    def take(self, lengths: list[int]) -> None:
        for s in lengths:
            self.counts[s] -= 1
            if not self.counts[s]:
                del self.sizes[bisect_left(self.sizes, s)]

    def put(self, lengths: list[int]) -> None:
        for s in lengths:
            if not self.counts[s]:
                insort(self.sizes, s)
            self.counts[s] += 1


def _dominated(chosen: list[int], room: int, stock: Stock) -> bool:
    """Whether an unused length could replace one or two chosen ones and fill the bin better.

    Also true when an unused length still fits in ``room``.
    """
    counts, sizes = stock.counts, stock.sizes

    def unused(low: int, high: int) -> bool:
        return any(counts[s] > chosen.count(s) for s in sizes[bisect_left(sizes, low):bisect_right(sizes, high)])

    return (unused(1, room) or any(unused(s + 1, s + room) for s in set(chosen))
            or any(unused(s, s + room) for s in {a + b for i, a in enumerate(chosen) for b in chosen[i + 1:]}))


def fillings(stock: Stock, room: int, max_waste: int, effort: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Undominated choices of lengths in ``stock`` that leave at most ``max_waste`` of ``room``.

    Yields (waste, lengths), larger lengths first. Each step takes one from ``effort[0]``, and
    the search ends when none is left. ``stock`` may change between two results if it is put
    back before the next; so thousands of open searches share one stock.
    """
    counts, sizes = stock.counts, stock.sizes
    sums = [0]  # of the smallest lengths, as far as they may not fill the room
    for s in sizes:
        if sums[-1] >= room:
            break
        sums.append(sums[-1] + s * counts[s])

    def extend(k: int, left: int, chosen: list[int]) -> Iterator[tuple[int, list[int]]]:
        effort[0] -= 1
        if left <= max_waste and not _dominated(chosen, left, stock):
            yield left, list(chosen)
        for i in range(min(k, bisect_right(sizes, left)) - 1, -1, -1):
            if effort[0] <= 0 or (i + 1 < len(sums) and left - sums[i + 1] > max_waste):
                break
            s = sizes[i]
            for n in range(min(counts[s], left // s), 0, -1):
                yield from extend(i, left - n * s, chosen + [s] * n)

    yield from extend(len(sizes), room, [])


def complete_bins(lengths: list[int], capacity: int, incumbent: list[list[int]], effort: int) -> list[list[int]]:
    """Search for fewer bins than ``incumbent`` has.

    A branch ends when its waste shows that it cannot beat the incumbent. ``effort`` bounds the
    steps of the search: with enough of it the result is optimal, else the best found.
    """
    total, best = sum(lengths), incumbent
    least, budget = -(-total // capacity), [effort]
    stock, bins, waste = Stock(lengths), [], 0
    branches: list[tuple[int, Iterator]] = []

    def slack() -> int:
        return (len(best) - 1) * capacity - total - waste

    def branch() -> None:
        largest = stock.sizes[-1]
        stock.take([largest])
        branches.append((largest, fillings(stock, capacity - largest, slack(), budget)))

    if len(best) > least:
        branch()
    while branches and budget[0] > 0 and len(best) > least:
        largest, options = branches[-1]
        if len(bins) == len(branches):  # back from below: take this branch's last filling out
            undone = bins.pop()
            stock.put(undone[1:])
            waste -= capacity - sum(undone)
        option = next(options, None)
        if option is None:
            stock.put([largest])
            branches.pop()
        elif option[0] <= slack():
            stock.take(option[1])
            bins.append([largest, *option[1]])
            waste += option[0]
            if stock.sizes:
                branch()
            else:
                best = [list(b) for b in bins]
    return best


def pack(lengths: list[int], capacity: int, effort: int = 20_000) -> list[list[int]]:
    """Lengths (each from 1 to ``capacity``) in as few bins as found."""
    bins = best_fit(lengths, capacity)
    if len(bins) > -(-sum(lengths) // capacity):
        bins = complete_bins(lengths, capacity, bins, effort)
    return bins


def pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``capacity`` ids.

    A document is its ids and ``end_id``; null counts as empty. Texts are encoded whole.
    """
    def cut(batches):
        from brecha.llm.word_encoder import ID, word_encoder

        encoder, end = word_encoder(tokenizer_path), np.array([end_id], dtype=ID).tobytes()
        step = capacity * ID.itemsize
        for batch in by_size(batches, "text"):
            out = []
            for doc_id, data in zip(batch.column("doc_id").to_pylist(),
                                    encoder.encode([t or "" for t in batch.column("text").to_pylist()])):
                data += end
                out += [(doc_id, k, at // ID.itemsize, len(part) // ID.itemsize, zlib.crc32(part))
                        for k, at in enumerate(range(0, len(data), step)) for part in [data[at:at + step]]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def packed(rows: DataFrame, groups: int, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows (doc_id, piece, length, ...).

    Rows are dealt to ``groups`` groups by a hash of their key and packed within them, which
    costs at most one partly filled sequence for each group. Rows are sorted first, so a
    task that runs again gives the same packing.
    """
    schema = pa.schema([("sequence_id", pa.int64()), ("offset", pa.int64())])

    def place(batches):
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches)) if (batches := [b for b in batches if b.num_rows]) else None
        if table is None:
            return
        table = table.sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending"),
                               ("start", "ascending"), ("ids_crc32", "ascending")])
        lengths = table.column("length").to_pylist()
        waiting: dict[int, list[int]] = {}
        for i, length in enumerate(lengths):
            waiting.setdefault(length, []).append(i)
        sequence, offset = [0] * len(lengths), [0] * len(lengths)
        first = TaskContext.get().partitionId() << 32
        for k, content in enumerate(pack(lengths, capacity)):
            at = 0
            for length in content:
                i = waiting[length].pop()
                sequence[i], offset[i] = first + k, at
                at += length
        for name, values in zip(schema.names, (sequence, offset)):
            table = table.append_column(name, pa.array(values, pa.int64()))
        yield from table.to_batches()

    out = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", sequence_id long, offset long"
    return rows.repartition(groups, F.col("doc_id"), F.col("piece")).mapInArrow(place, out)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096,
                   group_documents: int = 25_000) -> DataFrame:
    """Pack all documents: one row per piece with its place in a sequence.

    ``group_documents`` sets how many documents one task packs together. The number of groups
    follows the number of rows, so a task's memory stays the same at any size.
    """
    groups = max(1, -(-docs.select(F.lit(1)).count() // group_documents))
    return packed(pieces(docs, tokenizer_path, end_id, capacity), groups, capacity)
