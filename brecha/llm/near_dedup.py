"""Near-duplicate detection by MinHash with tensored bands, confirmed on full shingle sets.

A band key needs several minhashes, and many bands are needed to miss little. Here each document has
two small collections of half keys, and every pair, one half from each, is a band: ``HALVES``
squared bands cost only 2 * ``HALVES`` * ``ROWS`` minhashes. Two documents of similarity 0.8 share at
least one band with probability 0.9996, and of similarity 0.85 with 0.99998. All members of a band end
up compared, unless other links connect them already: first each with the band's most central
member, then those still apart with the rest of the band.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brecha.llm.common import by_size, ranked, ranked_id, written
from brecha.llm.components import connected_components

SHINGLE, HALVES, ROWS = 5, 12, 3
MAX_BROADCAST_IDS = 1_000_000  # 8 MB of ids; more are joined by a shuffle
BLOCK = 1 << 18  # shingles of a band's members that one task holds at once


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _numbers(seed: int, n: int) -> np.ndarray:
    """``n`` odd 64-bit numbers that depend only on ``seed``."""
    return _mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


PLACES, FACTORS = _numbers(1, SHINGLE), _numbers(2, 2 * HALVES * ROWS)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles; fewer words are one shingle."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - SHINGLE + 1)
    total = np.full(n, len(words) if len(words) < SHINGLE else SHINGLE, dtype=np.uint64)
    for k in range(min(SHINGLE, len(words))):
        total += _mix(hashes[k:k + n]) * PLACES[k]
    return np.unique(_mix(total))


def half_keys(shingles: np.ndarray) -> list[int]:
    """The half keys of both collections, each a hash of ``ROWS`` minhashes."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        part = _mix(shingles[at:at + 4096])
        least = np.minimum(least, ((part[None, :] * FACTORS[:, None]) >> np.uint64(8)).min(axis=1))
    groups = _mix(least).reshape(2 * HALVES, ROWS)
    return _mix((groups * PLACES[:ROWS]).sum(axis=1)).view(np.int64).tolist()


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the shingle set, and the half keys."""
    def sign(batches):
        for batch in by_size(batches, "text"):
            counts, digests, keys = [], [], []
            for text in batch.column("text").to_pylist():
                found = shingle_hashes(words_of(text))
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                keys.append(half_keys(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "half_keys"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, half_keys array<long>")


def band_members(sets: DataFrame) -> DataFrame:
    """Members of bands with several: doc_id, n_shingles, band and the band's ``hub``.

    The hub is the most central member, the one that shares its bands with most documents.
    """
    halves = sets.select("doc_id", "n_shingles", F.posexplode("half_keys").alias("at", "half"))
    # A half key that no other document has forms no shared band.
    common = halves.groupBy("at", "half").count().where("count > 1").select("at", "half")
    of = lambda own: F.collect_list(F.when(own, F.xxhash64("at", "half")))
    pairs = halves.join(common, ["at", "half"]).groupBy("doc_id", "n_shingles").agg(
        of(F.col("at") < HALVES).alias("first"), of(F.col("at") >= HALVES).alias("second"))
    bands = F.flatten(F.transform("first", lambda a: F.transform("second", lambda b: F.xxhash64(a, b))))
    members = written(pairs.select("doc_id", "n_shingles", F.explode(bands).alias("band")), "near_dedup")
    # Bands with the same members say the same; one of them stays.
    shared = (members.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("who"))
              .where("n > 1").groupBy("n", "who").agg(F.min("band").alias("band")).select("band", "n"))
    members = members.join(shared, "band")
    central = members.groupBy("doc_id").agg(F.sum("n").alias("central"))
    hubs = (members.join(central, "doc_id").groupBy("band")
            .agg(ranked_id(F.max(ranked(F.col("central"), F.col("doc_id")))).alias("hub")))
    return members.join(hubs, "band").select("doc_id", "n_shingles", "band", "hub")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have 100 * intersection >= ``percent`` * union."""
    def compare(batches):
        def shingles(text):
            words = words_of(text)
            return set(zip(*(words[k:] for k in range(SHINGLE)))) if len(words) >= SHINGLE else {tuple(words)}

        last, of_last = None, set()  # pairs arrive with the same b in a row
        for batch in by_size(batches, "text_a"):
            links = []
            for row in batch.to_pylist():
                if row["b"] != last:
                    last, of_last = row["b"], shingles(row["text_b"])
                of_a = shingles(row["text_a"])
                both = len(of_a & of_last)
                links.append(100 * both >= percent * (len(of_a) + len(of_last) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(links))

    of = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


class Block:
    """Some members of a band, indexed by shingle, to find those that are like a given document."""

    def __init__(self, ids: list[int], components: list[int], sets: list[np.ndarray]):
        self.ids, self.components = ids, np.array(components, dtype=np.int64)
        self.sizes = np.array([len(s) for s in sets])
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        self.shingles, self.owners = every[order], np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.renamed: dict[int, int] = {}  # components that links found here have joined to others

    def _having(self, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Owners of the shingles in the runs that start at ``first``."""
        skipped = np.repeat(first - np.cumsum(counts) + counts, counts)
        return self.owners[skipped + np.arange(len(skipped))]

    def links(self, component: int, own: np.ndarray, percent: int) -> list[int]:
        """A member of each other component that has one similar to ``own``; joins those components."""
        while component in self.renamed:
            component = self.renamed[component]
        first = np.searchsorted(self.shingles, own)
        counts = np.searchsorted(self.shingles, own, side="right") - first
        # A similar set has at least percent of ``own``, so it has one of any few more than the rest.
        few = len(own) + percent * len(own) // -100 + 1
        rare = np.argsort(counts, kind="stable")[:few]
        if (self.components[self._having(first[rare], counts[rare])] == component).all():
            return []
        both = np.bincount(self._having(first, counts), minlength=len(self.ids))
        alike = np.flatnonzero((100 * both >= percent * (len(own) + self.sizes - both)) & (self.components != component))
        joined, at = np.unique(self.components[alike], return_index=True)
        for other in joined.tolist():
            self.renamed[other] = component
        self.components[np.isin(self.components, joined)] = component
        return [self.ids[i] for i in alike[at]]


def links_among(held: list[tuple], visitors: list[tuple], percent: int) -> list[tuple[int, int]]:
    """Links of ``visitors`` to the documents ``held`` in the bands they visit."""
    bands: dict[int, tuple[list, list]] = {}
    for band in {band for _, visited in visitors for band in visited}:
        bands[band] = [], []
    for side, documents in enumerate((held, visitors)):
        for member, of_member in documents:
            for band in of_member:
                if band in bands:
                    bands[band][side].append(member)
    links = []
    for members, guests in bands.values():
        if members:
            block = Block(*zip(*members))
            links += [(doc_id, other) for doc_id, component, own in guests for other in block.links(component, own, percent)]
    return links


def meeting_places(members: DataFrame) -> DataFrame:
    """Where members of bands meet: hub, band, block, doc_id, component, ``within`` and ``visited``.

    Members outside a band's largest component visit it, to be compared with every other member.
    Similar documents share many bands, mostly with one hub. So all bands of a hub meet in one place,
    where each document is held once, or each band meets apart if fewer documents move then. Large
    places are divided into blocks, and visitors come to every block.
    """
    parts = members.groupBy("hub", "band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("size"))
    bands = (parts.groupBy("hub", "band").agg(F.count(F.lit(1)).alias("parts"), F.sum("size").alias("size"),
                                            ranked_id(F.max(ranked(F.col("n"), F.col("component")))).alias("largest"))
             .where("parts > 1").select("hub", "band", "largest", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    visits = F.col("component") != F.col("largest")
    members = members.join(bands, ["hub", "band"]).withColumn("visited", F.when(visits, F.col("band")))
    around = written(members.groupBy("hub", "doc_id", "component").agg(
        F.min("n_shingles").alias("n_shingles"), F.collect_list("band").alias("within"), F.collect_list("visited").alias("visited"),
        F.sum(F.when(visits, F.col("blocks")).otherwise(1)).alias("moves")), "near_dedup")
    visitors = F.count_if(F.size("visited") > 0)
    hubs = (around.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("n"),
                                      visitors.alias("visitors"), F.sum("moves").alias("moves"))
            .select("hub", "blocks", (F.col("n") + F.col("visitors") * (F.col("blocks") - 1) > F.col("moves")).alias("apart")))
    none = F.array().cast("array<long>")
    together = around.join(hubs.where("NOT apart"), "hub").select(
        "hub", F.lit(0).cast("long").alias("band"), "blocks", "doc_id", "component", "within", "visited")
    apart = members.join(hubs.where("apart"), "hub", "left_semi").select(
        "hub", "band", "blocks", "doc_id", "component", F.array("band").alias("within"),
        F.when(visits, F.array("band")).otherwise(none).alias("visited"))
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    blocks = F.when(F.size("visited") > 0, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))
    return (together.union(apart).withColumn("block", F.explode(blocks))
            .withColumn("within", F.when(F.col("block") == own, F.col("within")).otherwise(none))
            .select("hub", "band", "block", "doc_id", "component", "within", "visited"))


def links_within_bands(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between members of a band that lie in different components.

    ``members`` has doc_id, n_shingles, band, hub and component. The hub has been compared with all
    and is left out. Each place where the others meet is held by one task.
    """
    rows = written(meeting_places(members.where("doc_id != hub")), "near_dedup")

    def hashed(batches):
        for batch in by_size(batches, "text"):
            sets = [shingle_hashes(words_of(text)).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    def compare(batches):
        def found(links):
            return pa.RecordBatch.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])

        place, held, visitors, size = None, [], [], 0
        for batch in by_size(batches, "shingles"):
            links = []
            for *at, doc_id, component, within, visited, shingles in zip(*(c.to_pylist() for c in batch.columns)):
                # Visitors from other blocks come after all that a block holds, and are compared in portions.
                if at != place or size > BLOCK and not within:
                    links += links_among(held, visitors, percent)
                    place, held, visitors, size = at, held if at == place else [], [], 0
                member = doc_id, component, np.frombuffer(shingles, dtype=np.uint64)
                if within:
                    held.append((member, within))
                if visited:
                    visitors.append((member, visited))
                    size += len(member[2])
            yield found(links)
        yield found(links_among(held, visitors, percent))

    sets = texts.join(rows.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "text").mapInArrow(
        hashed, "doc_id long, shingles binary")
    place = ["hub", "band", "block"]
    return (rows.join(sets, "doc_id").select(*place, "doc_id", "component", "within", "visited", "shingles").repartition(*place)
            .sortWithinPartitions(*place, F.size("within").desc()).mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets of
    distinct five-word shingles; fewer words count as one shingle. ``component_id`` is the
    smallest doc_id reachable over links and ``kept`` marks that document. Texts without words
    have no links. Rows that repeat a doc_id share its component; a null doc_id has none and
    its row stays.
    """
    signed = written(signatures(docs), "near_dedup")
    linked = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = linked.groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    of_class = written(linked.join(classes, "digest").select("doc_id", "class_id", "n_shingles", "half_keys"), "near_dedup")
    sets = of_class.where("doc_id = class_id").groupBy("doc_id").agg(
        F.min("n_shingles").alias("n_shingles"), F.min("half_keys").alias("half_keys"))
    members = written(band_members(sets), "near_dedup")
    pairs = written(members.where("doc_id != hub").select(
        F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct(), "near_dedup")
    involved = written(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "near_dedup")
    if involved.count() <= MAX_BROADCAST_IDS:  # then no text moves but those to compare
        involved = F.broadcast(involved)
    texts = written(docs.select("doc_id", "text").where("doc_id IS NOT NULL").join(involved, "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]), "near_dedup")
    copies = of_class.where("doc_id != class_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    reached = connected_components(confirmed(pairs, texts, percent).union(copies))
    placed = members.join(reached, members.doc_id == reached.node, "left").select(
        members["*"], F.coalesce("component", "doc_id").alias("component"))
    reached = connected_components(links_within_bands(placed, texts, percent).union(reached))
    return (signed.join(reached, signed.doc_id == reached.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
