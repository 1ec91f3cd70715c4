"""Removal of passages that occur more than once in a corpus, found by sorting suffixes.

Sorting every suffix of a corpus is out of reach, so suffixes are sampled by content: each
window of ``length`` bytes names the 32 bytes in it with the least hash as its anchor. Equal
windows have equal anchors at equal places. Suffixes are therefore sorted only among the
places with one anchor, together with the bytes before them, and every repeated window is
still found, to the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import by_size, written
from brecha.llm.suffix_sort import common_prefix, deep_shallow_sort

GRAM = 32
CHUNK = 1 << 20  # windows handled at once; places in a chunk fit in 21 bits
PLACE = np.uint64((1 << 21) - 1)
MOST_PLACES = 20_000  # places with one anchor that are sorted together


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all 32-byte strings, by doubling: 2, 4, ... 32 bytes."""
    h, width = data.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        h ^= h >> np.uint64(29)
        factor = factor * factor % 2**64 | 1
        width *= 2
    return h * np.uint64(0xD6E8FEB86659FD93)


def anchors(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(hash, place, first, last): an anchor and the first and last window start it stands for."""
    for start in range(0, len(text) - length + 1, CHUNK):
        data = np.frombuffer(text, dtype=np.uint8)[start:start + CHUNK + length - 1]
        hashes = _gram_hashes(data)
        # The place in the low bits makes the leftmost of equal hashes the least.
        least = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        width, span = 1, length - GRAM + 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if rest := span - width:
            least = np.minimum(least[:-rest], least[rest:])
        firsts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        lasts = np.concatenate([firsts[1:] - 1, [len(least) - 1]])
        places = (least[firsts] & PLACE).astype(np.int64)
        yield from zip(hashes[places].view(np.int64).tolist(), (places + start).tolist(),
                       (firsts + start).tolist(), (lasts + start).tolist())


def repeated_spans(contexts: list[tuple[bytes, bytes]], length: int) -> list[tuple[int, int] | None]:
    """How far each place's repeated windows reach to the left and right of its anchor.

    ``contexts`` holds the bytes before (reversed) and from each anchor on. Two places share
    a window when what they have in common on both sides adds up to ``length``. Neighbours in
    sorted order have most in common, so the search goes outwards and ends at the first hit.
    """
    sides = []
    for side in (0, 1):
        order = deep_shallow_sort([c[side] for c in contexts])
        shared = [common_prefix(contexts[a][side], contexts[b][side]) for a, b in zip(order, order[1:])]
        # The most that each place has in common with any other on this side.
        most = [0] * len(order)
        for i, left, right in zip(order, [0, *shared], [*shared, 0]):
            most[i] = max(left, right)
        sides.append((order, shared, most))

    def reach(rank: int, side: int) -> int:
        order, shared, _ = sides[side]
        own, beyond = contexts[order[rank]], sides[1 - side][2][order[rank]]
        low, high = rank - 1, rank
        left = shared[low] if low >= 0 else -1
        right = shared[high] if high < len(shared) else -1
        while (best := max(left, right)) >= 0 and best + beyond >= length:
            if left >= right:
                other, low = order[low], low - 1
                left = min(left, shared[low]) if low >= 0 else -1
            else:
                other, high = order[high + 1], high + 1
                right = min(right, shared[high]) if high < len(shared) else -1
            if best + common_prefix(own[1 - side], contexts[other][1 - side]) >= length:
                return best
        return -1

    spans: list[list[int]] = [[-1, -1] for _ in contexts]
    for side in (0, 1):
        for rank, i in enumerate(sides[side][0]):
            spans[i][side] = reach(rank, side) if side == 0 or spans[i][0] >= 0 else -1
    return [(a, b) if a >= 0 else None for a, b in spans]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (start, end) spans as one, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("key", F.unhex(F.md5(F.col("text").cast("binary"))))


def divided(contexts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Contexts of very common anchors in groups small enough to sort, and spans found on the way.

    A window holds some number of bytes before its anchor. Places that share a window with ``low``
    to ``high`` such bytes have the last ``low`` before the anchor in common, and the first
    ``length - high`` from it on. Groups by those bytes are halved in range until they are small, or until
    the bytes are the whole window, which then is repeated.
    """
    def by_bytes(before, after):
        return F.unhex(F.md5(F.concat(F.encode(F.concat(F.octet_length(before), F.lit(":")), "utf-8"), before, after)))

    contexts = written(contexts.withColumn("gram", by_bytes(F.col("before"), F.col("after"))), "passages")
    # Equal contexts are repeated as a whole; one of them stands for all from here on.
    equal = contexts.groupBy("gram").count().where("count > 1").select("gram")
    spans = contexts.join(equal, "gram").select(
        "key", (F.col("place") - F.octet_length("before")).alias("start"), (F.col("place") + F.octet_length("after")).alias("end"))
    todo = contexts.dropDuplicates(["gram"]).withColumns({"low": F.lit(0), "high": F.lit(length - GRAM)})
    groups = None
    while True:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        half = F.explode(F.array(F.struct(F.col("low"), middle.alias("high")),
                                 F.struct((middle + 1).alias("low"), F.col("high")))).alias("half")
        todo = (todo.select("key", "place", "before", "after", half).select("key", "place", "before", "after", "half.*")
                .where((F.octet_length("before") >= F.col("low")) & (F.octet_length("after") >= length - F.col("high")))
                .withColumn("gram", by_bytes(F.expr("substring(before, 1, low)"), F.expr(f"substring(after, 1, {length} - high)"))))
        todo = written(todo.join(todo.groupBy("gram").count().where("count > 1"), "gram"), "passages")
        whole = todo.where("low = high").select(
            "key", (F.col("place") - F.col("low")).alias("start"), (F.col("place") - F.col("low") + length).alias("end"))
        small = todo.where(f"low < high AND count <= {MOST_PLACES}").select("gram", "key", "place", "before", "after")
        spans, groups = spans.union(whole), groups.union(small) if groups else small
        todo = todo.where(f"low < high AND count > {MOST_PLACES}").drop("gram", "count")
        if todo.isEmpty():
            return groups, spans


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte spans to remove by text: ``key`` (MD5 of the text) and ``spans`` [(start, end), ...]."""
    def find(batches):
        for batch in by_size(batches, "text"):
            rows = [(hashlib.md5(data).digest(), *a) for data in map(str.encode, batch.column("text").to_pylist())
                    if len(data) >= length for a in anchors(data, length)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), *[pa.int64()] * 4))],
                    ["key", "gram", "place", "first", "last"])

    found = written(docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        find, "key binary, gram long, place long, first long, last long"), "passages")
    # Two different places show as two different hashes, which combine before the shuffle.
    place = F.xxhash64("key", "place")
    grams = written(found.groupBy("gram").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count(F.lit(1)).alias("n"))
                    .where("a != b").select("gram", (F.col("n") > MOST_PLACES).alias("common")), "passages")

    def cut(batches):
        last = None  # copies of a text arrive in a row; one speaks for all
        for batch in by_size(batches, "text"):
            rows = []
            for row in batch.to_pylist():
                if row["key"] == last:
                    continue
                last, data = row["key"], row["text"].encode()
                for a in row["anchors"]:
                    at = a["place"]
                    rows.append((a["gram"], last, at, data[a["first"]:at][::-1], data[at:a["last"] + length], a["common"]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.binary(), pa.bool_()))],
                    ["gram", "key", "place", "before", "after", "common"])

    def compare(batches):
        group, gram, out = {}, None, []

        def close():
            keys = list(group)
            for (key, place), span in zip(keys, repeated_spans([group[k] for k in keys], length)):
                if span:
                    out.append((key, place - span[0], place + span[1]))

        def found_spans():
            return pa.RecordBatch.from_pydict(
                {n: [r[k] for r in out] for k, n in enumerate(("key", "start", "end"))} | {n: [None] * len(out) for n in left_over},
                pa.schema([("key", pa.binary()), ("start", pa.int64()), ("end", pa.int64()), *left_over.items()]))

        left_over = {"place": pa.int64(), "before": pa.binary(), "after": pa.binary()}
        for batch in by_size(batches, "after"):
            # Places of very common anchors only pass through.
            rest = batch.filter(batch.column("common"))
            if rest.num_rows:
                none = pa.nulls(rest.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([rest.column("key"), none, none, *(rest.column(n) for n in left_over)],
                                                 ["key", "start", "end", *left_over])
                batch = batch.filter(pc.invert(batch.column("common")))
            for g, key, place, before, after in zip(*(c.to_pylist() for c in batch.columns[:5])):
                if g != gram:
                    if len(group) > 1:
                        close()
                    group, gram = {}, g
                group[key, place] = before, after
            if len(out) > 10_000:
                yield found_spans()
                out.clear()
        if len(group) > 1:
            close()
        yield found_spans()

    def compared(contexts):
        part = F.when(F.col("common"), F.xxhash64("key", "place"))
        return (contexts.select("gram", "key", "place", "before", "after", "common").repartition("gram", part)
                .sortWithinPartitions("gram").mapInArrow(
                    compare, "key binary, start long, end long, place long, before binary, after binary"))

    wanted = found.join(grams, "gram").groupBy("key").agg(
        F.collect_set(F.struct("gram", "place", "first", "last", "common")).alias("anchors"))
    contexts = _keyed(docs).join(wanted, "key").select("key", "text", "anchors").mapInArrow(
        cut, "gram long, key binary, place long, before binary, after binary, common boolean")
    first = written(compared(contexts), "passages")
    spans = first.where("start IS NOT NULL").select("key", "start", "end")
    if not grams.where("common").isEmpty():
        # Copies of a text can give a place several times, but only different places count.
        groups, more = divided(first.where("place IS NOT NULL").select("key", "place", "before", "after")
                               .dropDuplicates(["key", "place"]), length)
        spans = spans.union(compared(groups.withColumn("common", F.lit(False))).select("key", "start", "end")).union(more)
    # A text that several documents have is repeated as a whole.
    copies = (_keyed(docs).select("key", F.octet_length("text").cast("long").alias("end")).groupBy("key")
              .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("n"))
              .where((F.col("n") > 1) & (F.col("end") >= length)).select("key", F.lit(0).cast("long").alias("start"), "end"))
    return spans.union(copies).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def cut_out(data: bytes, spans) -> tuple[bytes, int]:
    """``data`` without the bytes inside ``spans``, and how many separate runs that removed."""
    kept, at, runs = [], 0, merged([(s["start"], s["end"]) for s in spans or ()])
    for start, end in runs:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]), len(runs)


def drop_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the remaining bytes ``kept``.

    Removes every byte of a ``length``-byte string that starts anywhere else too, in any
    document or the same one. Texts count as UTF-8 and null as empty; repeated rows are copies.
    """
    def remove(batches):
        for batch in by_size(batches, "text"):
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = text.encode()
                kept, runs = cut_out(data, spans)
                rows.append((len(data), len(data) - len(kept), runs, kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()),
                 *(pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.binary())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return _keyed(docs).join(repeated_passages(docs, length), "key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """All rows and columns of ``docs``, with repeated passages cut out of ``text``.

    A character that a cut divides goes too. A text that is repeated as a whole becomes empty.
    """
    def remove(batches):
        for batch in by_size(batches, "text"):
            texts = [cut_out(t.encode(), s)[0].decode(errors="ignore") if s else t for t, s in zip(
                batch.column("text").to_pylist(), batch.column("__spans").to_pylist())]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).select(names)

    names = docs.columns
    spans = repeated_passages(docs, length).select(F.col("key").alias("__key"), F.col("spans").alias("__spans"))
    key = F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
    return docs.withColumn("__key", key).join(spans, "__key", "left").drop("__key").mapInArrow(remove, docs.schema)
