"""Near-duplicate documents by MinHash signatures, banding, exact confirmation and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm import vectors as V
from gridledger.llm.components import connected_components, joined_components
from gridledger.llm.storage import hinted, stored

#: Two texts of similarity 0.8 share no band with a chance of (1 - 0.8 ** 6) ** 50, about 3e-7.
BANDS, ROWS = 50, 6
#: Members of a bucket that are compared in one cell, some 2 MB; larger buckets become several cells.
CELL = 2000
#: Five standard errors of a similarity of 0.8 that BANDS * ROWS minima estimate.
MARGIN = 5 * (0.8 * 0.2 / (BANDS * ROWS)) ** 0.5
#: Bits of the parity sketch of a whole set: the bits in which two sketches differ bound how many shingles the sets don't share.
PARITY_BITS = 4096

_FACTORS = V.keys(BANDS * ROWS, 101).astype(np.uint32) | np.uint32(1)
_SHIFTS = V.keys(BANDS * ROWS, 103).astype(np.uint32)
_JOIN = V.keys(ROWS, 107)

SKETCH = "doc_id long, n_shingles long, set_id long, bands array<long>, signature binary"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of `width` consecutive words; of all its words if it has fewer.

    Words are runs of non-blank bytes after lower-casing A-Z.  A text without words, or a null,
    has an empty set.
    """
    factors = V.keys(width, 109)
    for _, data, offsets in V.text_chunks(column):
        starts, stops, firsts = V.word_spans(data, offsets, V.NOT_BLANK)
        words = V.span_hashes(V.LOWER[data], starts, stops)
        runs = len(words) - width + 1
        joined = V.mix(sum((words[j : j + runs] * factors[j] for j in range(width)), np.zeros(runs, np.uint64))) if runs > 0 else words[:0]
        for first, last in zip(firsts[:-1], firsts[1:]):
            if last - first >= width:
                yield np.unique(joined[first : last - width + 1])
            elif last > first:
                yield V.mix((words[first:last] * factors[: last - first]).sum(keepdims=True) + np.uint64(last - first))
            else:
                yield words[:0]


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a sorted set; two of n different sets share one with chance n * n / 2 ** 65."""
    return int(V.mix((shingles * V.mix(shingles + np.uint64(len(shingles)))).sum(keepdims=True)).view(np.int64)[0])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each of BANDS * ROWS universal hash functions."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 1024):
        hashed = _FACTORS[:, None] * values[None, at : at + 1024] + _SHIFTS[:, None]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return lowest


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS slots, whether an odd number of shingles falls into it, packed into bytes."""
    slots = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(slots, minlength=PARITY_BITS).astype(np.uint8) & 1)


def most_differing_bits(sizes: np.ndarray, ratio: float) -> np.ndarray:
    """Bits in which the parity sketches of two sets of similarity `ratio` differ at most.

    `sizes` are the sums of both sets' sizes.  No more bits differ than shingles; of large sets
    many shingles share slots, so that the expected count and six standard errors are less.
    """
    apart = sizes * (1 - ratio) / (1 + ratio)
    load = apart / PARITY_BITS
    expected = PARITY_BITS / 2 * (1 - np.exp(-2 * load))
    variance = PARITY_BITS / 4 * (1 - np.exp(-4 * load)) - apart * np.exp(-4 * load)
    return np.minimum(apart, expected + 6 * np.sqrt(np.maximum(variance, 0))) + 1e-6


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_seeds = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            sizes, ids, bands, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                sizes.append(len(shingles))
                if len(shingles):
                    low = minima(shingles)
                    ids.append(set_key(shingles))
                    bands.append(V.mix((low.reshape(BANDS, ROWS) * _JOIN).sum(axis=1) + band_seeds).view(np.int64))
                    signatures.append(bands[-1].astype(np.uint32).tobytes() + low.astype(np.uint8).tobytes() + parities(shingles).tobytes())
                else:
                    ids.append(None)
                    bands.append(np.zeros(0, np.int64))
                    signatures.append(None)
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *bands]))),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "bands", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCH)


def _buckets(sets: DataFrame) -> DataFrame:
    """(band, set_id, leader) for every band that at least two different sets share."""
    rows = sets.select(F.explode("bands").alias("band"), "set_id")
    shared = rows.groupBy("band").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("other"))
    return rows.join(shared.where("leader < other").drop("other"), "band").distinct()


def _confirmed(pairs: DataFrame, docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) of set ids whose full sets are alike enough.

    Each set is read again from the text of one document that has it.
    """
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            rows = zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), shingle_sets(batch.column("a_text"), width), shingle_sets(batch.column("b_text"), width))
            for a, b, one, two in rows:
                both = len(np.intersect1d(one, two, assume_unique=True))
                if len(one) and len(two) and (set_key(one), set_key(two)) == (a, b) and 100 * both >= percent * (len(one) + len(two) - both):
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], ["a", "b"])

    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select(F.col("b").alias("set_id"))).distinct()
    holders = stored(sets.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")), "holders")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(hinted(holders), "doc_id").select("set_id", "text")
    texts = stored(texts, "texts")
    sides = [texts.select(F.col("set_id").alias(x), F.col("text").alias(f"{x}_text")) for x in ("a", "b")]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(confirm, "a long, b long").distinct()


class _Cell:
    """Members of a bucket that are compared with each other by signature."""

    def __init__(self, members: pa.StructArray, band: int, crossing: bool, ratio: float) -> None:
        self.ids, self.root, self.home, self.block, self.size = (members.field(i).to_numpy(zero_copy_only=False) for i in range(5))
        signatures = np.frombuffer(b"".join(members.field(5).to_pylist()), np.uint8).reshape(len(members), -1)
        first, second = 4 * BANDS, 4 * BANDS + BANDS * ROWS
        self.bands = np.ascontiguousarray(signatures[:, :first]).view(np.uint32)
        self.lowest = signatures[:, first:second]
        self.parities = np.ascontiguousarray(signatures[:, second:]).view(np.uint64)
        self.band, self.crossing, self.ratio = band & 0xFFFFFFFF, crossing, ratio

    def partners(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of `others` that may be alike to member i, and how alike they seem."""
        size = self.size
        fits = (self.root[others] != self.root[i]) & (self.home[others] | self.home[i])
        fits &= np.minimum(size[others], size[i]) >= self.ratio * np.maximum(size[others], size[i])
        if self.crossing:
            fits &= self.block[others] != self.block[i]
        others = others[fits]
        if len(others):
            others = others[self.bands[i, (self.bands[others] == self.bands[i]).argmax(axis=1)] == self.band]
            others = others[(self.lowest[others] == self.lowest[i]).mean(axis=1) >= self.ratio - MARGIN]
        differing = np.bitwise_count(self.parities[others] ^ self.parities[i]).sum(axis=1, dtype=np.int64)
        sizes = size[others] + size[i]
        near = differing <= most_differing_bits(sizes, self.ratio)
        return others[near], 1 - differing[near] / sizes[near]

    def pair(self, i: int, j: int) -> tuple[int, int]:
        return min(self.ids[i], self.ids[j]), max(self.ids[i], self.ids[j])

    def pairs(self) -> Iterator[tuple[int, int]]:
        """All pairs that may be alike."""
        for i in range(len(self.ids) - 1):
            for j in self.partners(i, np.arange(i + 1, len(self.ids)))[0]:
                yield self.pair(i, j)

    def spanning_pairs(self) -> Iterator[tuple[int, int]]:
        """The most alike pairs that join all members which chains of such pairs connect (Prim's algorithm)."""
        waiting = np.arange(1, len(self.ids))
        best, link, i = np.full(len(self.ids), -1.0), np.zeros(len(self.ids), np.int64), 0
        while len(waiting):
            others, likeness = self.partners(i, waiting)
            closer = likeness > best[others]
            best[others[closer]], link[others[closer]] = likeness[closer], i
            best[waiting[self.root[waiting] == self.root[i]]] = 2
            at = best[waiting].argmax()
            i, waiting = waiting[at], np.delete(waiting, at)
            if 0 <= best[i] <= 1:
                yield self.pair(i, link[i])


def _unlinked_pairs(buckets: DataFrame, sets: DataFrame, roots: DataFrame, percent: int, spanning: bool) -> DataFrame:
    """Pairs of sets that share a band, lie in different components so far, and may be alike by signature.

    A pair that shares several bands is looked at in the first of them.  Only sets of similar size
    can be alike, so a bucket is cut into size classes, each set visiting the next class up; what is
    still large is dealt into cells of bounded size.  With `spanning`, a cell gives only the pairs of
    its maximum spanning forest, fewer than it has members.
    """
    ratio = percent / 100
    member = buckets.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "band", "set_id", F.coalesce("root", "set_id").alias("root")
    )
    mixed = member.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    member = member.join(mixed.select("band"), "band", "left_semi").join(
        sets.select("set_id", "n_shingles", "signature").dropDuplicates(["set_id"]), "set_id"
    )
    size_class = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(1 / ratio)) + F.lit(1e-9))
    placed = member.withColumn("home", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn(
        "size_class", size_class + F.when(F.col("home"), 0).otherwise(1)
    )
    crowd = placed.groupBy("band", "size_class").agg(
        F.ceil(F.count("*") / CELL).alias("blocks"), F.count_if("home").alias("homes"), F.count("*").alias("all")
    )
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    cells = (
        placed.join(crowd.where("homes > 0 and all > 1").drop("homes", "all"), ["band", "size_class"])
        .withColumn("block", block)
        .withColumn("against", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .groupBy("band", "size_class", F.least("block", "against").alias("one"), F.greatest("block", "against").alias("two"))
        .agg(F.collect_list(F.struct("set_id", "root", "home", "block", "n_shingles", "signature")).alias("members"))
        .where("size(members) > 1")
    )
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: set[tuple[int, int]] = set()
            for band, one, two, members in zip(*(batch.column(c) for c in ("band", "one", "two", "members"))):
                cell = _Cell(members.values, band.as_py(), one != two, ratio)
                found.update(cell.spanning_pairs() if spanning else cell.pairs())
            pairs = sorted(found)
            yield pa.RecordBatch.from_arrays([pa.array([int(p[i]) for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return cells.select("band", "one", "two", "members").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of `percent` or more.

    Args:
        docs: a frame with `doc_id` and `text`; other columns are ignored.
        shingle_words: words in a shingle; a text with fewer words is one shingle.
        percent: least similarity, 80 or more: the bands are laid out for that.

    Returns:
        One row per input row: doc_id, n_shingles, component_id (the smallest doc_id that
        links lead to) and kept (doc_id = component_id).  Texts that are null, empty or blank,
        and rows without a doc_id, are linked with nothing and kept.

    Equal sets are one node from the start, so exact copies cost nothing further.  Sets that
    share a band are first compared with the band's smallest set.  What these links leave apart
    is compared by signature: first the most alike pairs that would join a bucket's members, then
    all pairs that are still apart.  Every link is confirmed on the full sets.
    """
    if percent < 80:
        raise ValueError("the bands are laid out for a similarity of 80 percent or more")
    V.use_small_batches(docs.sparkSession)
    sketches = stored(_sketches(docs, shingle_words), "sketches")
    sets = sketches.where("doc_id is not null and set_id is not null")
    buckets = stored(_buckets(sets), "buckets")
    stars = stored(buckets.where("set_id > leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct(), "stars")
    links = stored(_confirmed(stars, docs, sets, shingle_words, percent), "links")
    roots = stored(connected_components(links, "a", "b"), "roots")
    seen = stars
    for spanning in (True, False):
        likely = stored(_unlinked_pairs(buckets, sets, roots, percent, spanning), "likely")
        if likely.isEmpty():
            break
        rest = stored(likely.join(seen, ["a", "b"], "left_anti"), "rest")
        late = stored(_confirmed(rest, docs, sets, shingle_words, percent), "links")
        if not late.isEmpty():
            seen = seen.union(rest)
            roots = stored(joined_components(roots, late, "a", "b"), "roots")
    lowest = sets.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    grouped = roots.withColumnRenamed("node", "set_id").join(lowest, "set_id")
    heads = grouped.groupBy("root").agg(F.min("first_id").alias("group_id"))
    merged = grouped.join(heads, "root").select("set_id", "group_id")
    final = lowest.join(merged, "set_id", "left").select("set_id", F.coalesce("group_id", "first_id").alias("group_id"))
    component: Column = F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(final, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group; all rows of one doc_id are one document."""
    dropped = near_duplicates(docs, shingle_words, percent).where("not kept").select("doc_id").distinct()
    return docs.join(hinted(stored(dropped, "dropped")), "doc_id", "left_anti").select(*docs.columns)
