"""Hard negatives for contrastive training: rows of another label that score just below a positive.

Rows are stored in the order of a Hilbert curve through the space of their vectors and cut into
blocks. A block's zone map holds the least and greatest value of each dimension. Interval arithmetic
on zone maps bounds the scores that an anchor can reach in a block, and an anchor visits only
blocks that can hold a score it looks for. The bounds are safe: no row is missed. They leave out many
blocks where vectors form tight groups, and few where vectors point everywhere alike.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brecha.llm.common import written
from brecha.llm.vectors import packed, products, scaled, unpacked, usable, widest

BLOCK = 4096  # rows with one zone map
ZONES = 64  # zone maps that are tested together
BITS = 4  # the curve's cells halve each dimension this often
LOWEST, HIGHEST = -(2**63), 2**63 - 1
ROWS = "block long, id long, label long, x binary, zone boolean"
WINDOWS = "array<struct<low: long, high: long>>"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> list[bytes]:
    """Places of cells (one row each, values below 2**bits) along the Hilbert curve, as sortable bytes.

    Undoes, from the coarsest bit to the finest, the turns that the curve takes, and numbers
    the cells by the Gray code of what is left.
    """
    x = cells.T.astype(np.uint8)
    masks = [np.uint8(1 << b) for b in range(bits - 1, -1, -1)]
    for mask in masks[:-1]:
        lower = mask - np.uint8(1)
        for i in range(len(x)):
            swapped = np.where(x[i] & mask, np.uint8(0), (x[0] ^ x[i]) & lower)
            x[0] ^= np.where(x[i] & mask, lower, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros(x.shape[1], dtype=np.uint8)
    for mask in masks[:-1]:
        turned ^= np.where(x[-1] & mask, mask - np.uint8(1), np.uint8(0))
    x ^= turned
    planes = np.concatenate([(x & mask) > 0 for mask in masks])
    return [row.tobytes() for row in np.ascontiguousarray(np.packbits(planes, axis=0).T)]


def stored_blocks(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """The rows of ``vectors`` (id, label, vector) in blocks along the curve, written to shared storage.

    Each block has one more row, marked ``zone``, whose x is the least and then the greatest value
    of each dimension.
    """
    # A few very long vectors must not push all others into one cell.
    reach = vectors.agg(F.percentile_approx(F.array_max(F.transform("vector", F.abs)), 0.9)).first()[0] or 1.0

    def place(batches):
        for batch in batches:
            x = scaled(batch.column("vector"), width, scale)
            cells = np.clip((x / (scale * reach) + 1) * 2**(BITS - 1), 0, 2**BITS - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), packed(x), pa.array(hilbert_keys(cells), pa.binary())],
                ["id", "label", "x", "place"])

    def cut(batches):
        block, held, last = TaskContext.get().partitionId() << 32, [], None

        def closed():
            x = unpacked(pa.concat_batches(held).column("x"), width)
            zone = np.concatenate([x.min(axis=0), x.max(axis=0)])
            return pa.RecordBatch.from_pylist([{"block": block, "x": zone.tobytes(), "zone": True}], names)

        for batch in batches:
            rows = list(zip(batch.column("id").to_pylist(), batch.column("x").to_pylist()))
            batch = batch.filter(pa.array([row != before for row, before in zip(rows, [last, *rows])], pa.bool_()))
            last = rows[-1] if rows else last
            while batch.num_rows:
                part = batch.slice(0, BLOCK - sum(b.num_rows for b in held))
                batch = batch.slice(part.num_rows)
                held.append(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(part.num_rows, block)), *(part.column(c) for c in ("id", "label", "x")),
                     pa.array(np.zeros(part.num_rows, dtype=bool))], schema=names)
                if sum(b.num_rows for b in held) == BLOCK:
                    yield closed()
                    block, held = block + 1, []
        if held:
            yield closed()

    names = pa.schema([("block", pa.int64()), ("id", pa.int64()), ("label", pa.int64()), ("x", pa.binary()), ("zone", pa.bool_())])
    placed = vectors.mapInArrow(place, "id long, label long, x binary, place binary")
    # Equal vectors are divided by id. Repeated rows come one after the other, and one of them stays.
    return written(placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id", "x").mapInArrow(cut, ROWS),
                   "negatives")


def meeting(held: DataFrame, visitors: DataFrame, key: str, compare, schema: str) -> DataFrame:
    """Rows of ``compare(held, visitors)`` for the rows of both sides that share a ``key``.

    One task keeps the held rows of a key, which are few, while its visitors pass in batches.
    """
    columns = [key, "id", "label", "x", "windows", "visits"]
    rows = (held.withColumns({"windows": F.lit(None).cast(WINDOWS), "visits": F.lit(False)}).select(columns)
            .union(visitors.withColumn("visits", F.lit(True)).select(columns)).repartition(key).sortWithinPartitions(key, "visits"))

    def run(batches):
        now, waiting, members = None, [], None
        for batch in batches:
            keys, visits = (batch.column(c).to_numpy(zero_copy_only=False) for c in (key, "visits"))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (visits[1:] != visits[:-1])) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if keys[start] != now:
                    now, waiting, members = keys[start], [], None
                if not visits[start]:
                    waiting.append(part)
                elif waiting:
                    members = members or pa.concat_batches(waiting)
                    for at in range(0, part.num_rows, 256):
                        yield compare(members, part.slice(at, 256))

    return rows.mapInArrow(run, schema)


def bounds(windows: pa.Array) -> np.ndarray:
    """Window bounds as an array (window, low or high, row); rows with fewer windows get empty ones."""
    rows = windows.to_pylist()
    out = np.empty((max(map(len, rows), default=0), 2, len(rows)), dtype=np.int64)
    out[:, 0], out[:, 1] = HIGHEST, LOWEST
    for i, row in enumerate(rows):
        for k, window in enumerate(row):
            out[k, :, i] = window["low"], window["high"]
    return out


def reachable_blocks(anchors: DataFrame, zones: DataFrame, width: int) -> DataFrame:
    """``anchors`` (id, label, x, home, windows) once for each ``block`` that may hold a score in a window."""
    # Groups of zone maps, all visited by every anchor.
    groups = max(1, -(-zones.count() // ZONES))
    grouped = zones.select(F.pmod(F.xxhash64("block"), F.lit(groups)).alias("group"), F.col("block").alias("id"), "label", "x")
    visitors = anchors.withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))

    def choose(members, guests):
        zone = unpacked(members.column("x"), 2 * width)
        x = unpacked(guests.column("x"), width)
        up, down = np.maximum(x, 0), np.minimum(x, 0)
        low, high = zone[:, :width], zone[:, width:]
        least, most = products(up, low) + products(down, high), products(up, high) + products(down, low)
        hit = np.zeros(least.shape, dtype=bool)
        for window_low, window_high in bounds(guests.column("windows")):
            hit |= (most >= window_low[:, None]) & (least <= window_high[:, None]) & (window_low <= window_high)[:, None]
        guest, block = np.nonzero(hit)
        return pa.RecordBatch.from_arrays(
            [members.column("id").take(pa.array(block)),
             *(guests.column(c).take(pa.array(guest)) for c in ("id", "label", "x", "windows"))],
            ["block", "id", "label", "x", "windows"])

    return meeting(grouped, visitors, "group", choose, f"block long, id long, label long, x binary, windows {WINDOWS}")


def best_in_windows(blocks: DataFrame, visits: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows in each window of the blocks visited: anchor, window, id, score.

    Higher scores come first and equal ones by smaller id. Rows have the anchor's label if
    ``same_label`` and another one if not; the anchor itself is left out.
    """
    def compare(members, guests):
        ids, labels = (members.column(c).to_numpy() for c in ("id", "label"))
        anchors = guests.column("id").to_numpy()
        scores = products(unpacked(guests.column("x"), width), unpacked(members.column("x"), width))
        allowed = (guests.column("label").to_numpy()[:, None] == labels) == same_label
        allowed &= anchors[:, None] != ids
        out = []
        for window, (low, high) in enumerate(bounds(guests.column("windows"))):
            guest, member = np.nonzero(allowed & (scores >= low[:, None]) & (scores <= high[:, None]))
            score = scores[guest, member]
            order = np.lexsort((ids[member], -score, guest))
            guest, member, score = guest[order], member[order], score[order]
            rank = np.arange(len(guest)) - np.searchsorted(guest, guest)
            best = rank < k
            out.append((anchors[guest[best]], np.full(best.sum(), window), ids[member[best]], score[best]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.empty(0, dtype=np.int64), *c]), pa.int64()) for c in (zip(*out) if out else [()] * 4)],
            ["anchor", "window", "id", "score"])

    found = meeting(blocks, visits, "block", compare, "anchor long, window long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, embedding and label, and ``is_anchor`` is a condition on vec_id. A score is the
    inner product of vectors whose entries are floor(``scale`` * entry). An anchor's positives are its
    best other rows of the same label. The negatives of a positive are the best rows of other labels
    whose score is at most the positive's and at least ``least_percent`` of it. Equal scores are ordered by
    smaller vec_id. Rows with a null id or label, and vectors with nulls, NaN or infinities, take no part.
    Short vectors count as filled up with zeros, and repeated rows count once. An anchor without
    positives, and a positive without negatives, have no rows.
    """
    used = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"))
    width = widest(used, "vector")
    stored = stored_blocks(used, width, scale)
    blocks, zones = stored.where("NOT zone"), stored.where("zone")
    anchors = blocks.where(is_anchor(F.col("id")))
    windows = lambda low, high: F.array(F.struct(low.alias("low"), high.alias("high")))

    # An anchor's own block comes first: its neighbours on the curve set what other blocks must offer.
    everything = anchors.withColumn("windows", windows(F.lit(LOWEST), F.lit(HIGHEST)))
    floors = (best_in_windows(blocks, everything, width, True, positives).where(F.col("rank") == positives)
              .select(F.col("anchor").alias("id"), F.col("score").alias("floor")))
    wanting = anchors.join(floors, "id", "left").withColumn(
        "windows", windows(F.coalesce("floor", F.lit(LOWEST)), F.lit(HIGHEST)))
    best = written(best_in_windows(blocks, reachable_blocks(wanting, zones, width), width, True, positives), "negatives")

    # One window below each positive. It is empty below zero, where the share exceeds the score.
    share = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    below = best.select(F.col("anchor").alias("id"), F.struct("rank", share.alias("low"), F.col("score").alias("high")).alias("w"))
    ranges = below.groupBy("id").agg(F.transform(F.array_sort(F.collect_list("w")), lambda w: w.dropFields("rank")).alias("windows"))
    found = best_in_windows(blocks, reachable_blocks(anchors.join(ranges, "id"), zones, width), width, False, negatives)
    of = best.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"),
                     F.col("score").alias("positive_score"))
    return found.join(of, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
