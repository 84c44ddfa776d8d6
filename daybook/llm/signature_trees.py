"""Exact Jaccard self-join of documents on word n-grams, with signature trees.

1. Route. Each set of n-grams is cut into parts by hash, a quarter more than the differences that similar
   sets can have. Two similar sets therefore agree on that surplus of parts at least, some of them perhaps
   empty. Near copies mostly have the same smallest hashes and form a kin, which shares parts with others as one, so a
   large group of them costs little here. Kins that share fewer parts with all others together are done; the rest fall
   into neighbourhoods by the parts they share. Sizes fall into ranges, each with its own number of parts.
2. Join. A neighbourhood is a tree: its nodes hold the combined token bitmaps and the size range of all
   documents below. Two trees, or a tree and itself, are descended together, and a pair of nodes is left as
   soon as their largest possible overlap is too small. What remains at the leaves is compared exactly.
3. Merge. Links within and between trees give the components.

A neighbourhood of any size is cut into blocks by document size, each with a bounded number of n-grams. Blocks
are first joined each with itself, then through one document of each, which connects a group of near copies
however many blocks it fills. Only blocks with documents that are not connected by then meet, if their sizes allow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_128_digest

from daybook.llm.buckets import bucket_count, cut, map_groups, pack_numbers, unpack_numbers
from daybook.llm.components import connected_components
from daybook.llm.texts import (
    MULTIPLIER,
    hash_all,
    map_slices,
    mix,
    schema_ddl,
    slices,
    small_enough,
    split_words,
    to_batch,
    window_hashes,
)
from daybook.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_PERCENT = 80
RANGE_RATIO = 1.5
BLOCK_SHINGLES = 1_000_000
MIXED = -1
FLUSH_KEYS = 400_000
FANOUT = 8
PAIRS_AT_ONCE = 50_000
NODE_PAIRS = 4_096
BITMAP_BITS = 1 << 27
KIN_BITS = 40
SET_COLUMNS = {"doc_id": "long", "n_shingles": "long", "needed": "long", "kin": "long", "content": "binary"}
KEY_COLUMNS = {"bucket": "long", "keys": "binary", "kins": "binary"}
EDGE_COLUMNS = {"a": "long", "b": "long"}
SHARED_COLUMNS = EDGE_COLUMNS | {"n": "long"}


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words, A-Z in lower case; a shorter text is one run."""
    hashes = hash_all(split_words(text, fold_case=True))
    return np.unique(window_hashes(hashes, min(size, len(hashes)))) if len(hashes) else np.empty(0, np.uint64)


def kin_of(shingles: np.ndarray) -> int:
    """Number that near copies mostly have in common: the smallest hash of each quarter of the hash space, made one.

    Sets that have it in common by chance are only compared once more, so it need not be long.
    """
    quarters = np.arange(4, dtype=np.uint64)
    least = shingles[np.searchsorted(shingles, quarters << np.uint64(62)) % len(shingles)]
    return int(mix(mix(least + quarters * MULTIPLIER).sum(keepdims=True))[0]) >> (64 - KIN_BITS)


def size_range(n: int) -> int:
    return int(np.log(n) / np.log(RANGE_RATIO))


def part_counts(level: int, percent: int) -> tuple[int, int]:
    """Parts for a range of sizes, and how many of them can differ between similar sets."""
    differences = 2 * (int(RANGE_RATIO ** (level + 1)) + 1) * (100 - percent) // (100 + percent)
    return differences + 1 + differences // 4, differences


def part_of(shingles: np.ndarray, parts: int) -> np.ndarray:
    return ((shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def levels_of(n: int, percent: int) -> range:
    """Size ranges in which a set of ``n`` meets similar ones: its own, and those its larger partners are in."""
    return range(size_range(n), size_range(100 * n // percent) + 1)


def needed_parts(shingles: np.ndarray, percent: int) -> int:
    """Keys that a set shares with any similar one, at the least; parts empty in both have none."""
    needed = []
    for level in levels_of(len(shingles), percent):
        parts, differences = part_counts(level, percent)
        needed.append(len(np.unique(part_of(shingles, parts))) - differences)
    return max(1, min(needed))


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts, one of which any similar set must share."""
    n, keys = len(shingles), []
    for level in levels_of(n, percent):
        parts, differences = part_counts(level, percent)
        part = part_of(shingles, parts)
        first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        named = np.add.reduceat(mix(shingles), first)
        if parts - len(first) >= parts - differences:
            # So many parts are empty that two similar sets could agree on empty ones alone.
            part = np.r_[part[first], np.setdiff1d(np.arange(parts), part)]
            named = np.r_[named, np.zeros(parts - len(first), np.uint64)]
        else:
            part = part[first]
        keys.append(mix(named * MULTIPLIER + part.astype(np.uint64) * np.uint64(64) + np.uint64(level)))
    return np.concatenate(keys)


def _share(keys: np.ndarray, kins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their smallest kin, and edges from that to the others with the number of keys."""
    order = np.lexsort((kins, keys))
    keys, kins = keys[order], kins[order]
    new = np.r_[True, keys[1:] != keys[:-1]] if len(keys) else np.empty(0, bool)
    hub = kins[np.flatnonzero(new)][np.cumsum(new) - 1] if len(keys) else kins
    others = (hub != kins) & np.r_[True, new[1:] | (kins[1:] != kins[:-1])][:len(kins)]
    edges, counts = np.unique(np.stack([hub, kins], axis=1)[others], axis=0, return_counts=True)
    return keys[new], kins[new], np.column_stack([edges, counts])


def neighbour_edges(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b, n) that connect all kins sharing a part; a frequent part costs one entry per task."""
    buckets = bucket_count(documents.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, kins, waiting = [], [], 0

        def flush() -> pa.RecordBatch:
            unique, hubs, edges = _share(np.concatenate([np.empty(0, np.uint64), *keys]),
                                         np.concatenate([np.empty(0, np.int64), *kins]))
            # Sorted keys travel as their distances, which are shorter numbers.
            rows = [(bucket, pack_numbers(np.diff(unique[at], prepend=np.uint64(0))), pack_numbers(hubs[at]))
                    for bucket, at in cut(unique, buckets)]
            # Edges found here need no bucket of their own; they travel as rows without keys.
            rows += [(k % buckets, b"", pack_numbers(edges[k:k + 50_000].ravel())) for k in range(0, len(edges), 50_000)]
            keys.clear(), kins.clear()
            return to_batch(dict(zip(KEY_COLUMNS, zip(*rows, strict=True), strict=True)) if rows else
                                {name: [] for name in KEY_COLUMNS}, KEY_COLUMNS)

        for part in slices(batches):
            for text in part["text"]:
                shingles = shingle_set(text, size)
                if len(shingles):
                    keys.append(part_keys(shingles, percent))
                    kins.append(np.full(len(keys[-1]), kin_of(shingles), np.int64))
                    waiting += len(keys[-1])
            if waiting > FLUSH_KEYS:
                yield flush()
                waiting = 0
        yield flush()

    def meet(rows: dict[str, list]) -> dict:
        found = [unpack_numbers(kins).reshape(-1, 3) for keys, kins in zip(rows["keys"], rows["kins"], strict=True) if not keys]
        sent = [(np.cumsum(unpack_numbers(keys).view(np.uint64), dtype=np.uint64), unpack_numbers(kins))
                for keys, kins in zip(rows["keys"], rows["kins"], strict=True) if keys]
        if sent:
            found.append(_share(*(np.concatenate(x) for x in zip(*sent, strict=True)))[2])
        edges = np.concatenate(found)
        return {"a": edges[:, 0], "b": edges[:, 1], "n": edges[:, 2]}

    sent = documents.where("doc_id IS NOT NULL").select("text").mapInArrow(send, schema_ddl(KEY_COLUMNS))
    return map_groups(sent, ["bucket"], meet, SHARED_COLUMNS, spread=2)


class SignatureTree:
    """Levels of nodes over a list of sets, from single documents up to one root."""

    def __init__(self, sets: list[np.ndarray], width: int) -> None:
        sizes = np.array([len(s) for s in sets])
        bits = np.empty((len(sets), width // 64), np.uint64)
        for k, shingles in enumerate(sets):
            bitmap = np.zeros(width, bool)
            bitmap[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
            bits[k] = np.packbits(bitmap).view(np.uint64)
        # Tokens of a set beyond one per bit: so much the bitmaps can understate an overlap.
        excess = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.levels = [(bits, sizes, excess)]
        while len(self.levels[-1][0]) > 1:
            bits, low, excess = self.levels[-1]
            starts = np.arange(0, len(bits), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, starts, axis=0), np.minimum.reduceat(low, starts),
                                np.maximum.reduceat(excess, starts)))
        self.largest = [sizes]
        for level in self.levels[1:]:
            self.largest.append(np.maximum.reduceat(self.largest[-1], np.arange(0, len(self.largest[-1]), FANOUT)))

    def level(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        k = min(k, len(self.levels) - 1)
        return *self.levels[k], self.largest[k]


def _possible(left: SignatureTree, right: SignatureTree, k: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of level-``k`` nodes can hold a pair of similar sets, by size and by largest possible overlap."""
    bits, low, excess, high = left.level(k)
    other_bits, other_low, other_excess, other_high = right.level(k)
    fits = (100 * high[a] >= percent * other_low[b]) & (100 * other_high[b] >= percent * low[a])
    a, b = a[fits], b[fits]
    overlap = np.empty(len(a), np.int64)
    step = max(1, PAIRS_AT_ONCE * 16 // bits.shape[1])
    for start in range(0, len(a), step):
        at = slice(start, start + step)
        overlap[at] = np.bitwise_count(bits[a[at]] & other_bits[b[at]]).sum(axis=1, dtype=np.int64)
    overlap += np.minimum(excess[a], other_excess[b])
    fits[fits] = (100 + percent) * overlap >= percent * (low[a] + other_low[b])
    return fits


def linked_pairs(sets: list[np.ndarray], split: int | None, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets: within the list, or from those before ``split`` to those after.

    Pairs that earlier links already connect are not compared again.
    """
    # Fewer bits than tokens only make the bound looser, so many sets beside a long one stay within memory.
    width = max(256, 1 << int(np.ceil(np.log2(8 * max(map(len, sets))))))
    while width > 256 and width * len(sets) > BITMAP_BITS:
        width //= 2
    left = SignatureTree(sets[:split], width)
    right = left if split is None else SignatureTree(sets[split:], width)
    shift = 0 if split is None else split
    label = np.arange(len(sets))

    def joined(k: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes hold only documents that are connected already."""
        ends = []
        for nodes, labels in ((a, label[:split]), (b, label[shift:])):
            starts = np.arange(0, len(labels), FANOUT ** k)
            ends += [np.minimum.reduceat(labels, starts)[nodes], np.maximum.reduceat(labels, starts)[nodes]]
        return np.logical_and.reduce([ends[0] == end for end in ends[1:]])

    def below(tree: SignatureTree, nodes: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        return (nodes[:, None] * FANOUT + np.arange(FANOUT), FANOUT) if k < len(tree.levels) else (nodes[:, None], 1)

    # Depth first and a few pairs at a time: waiting pairs stay few, and early links spare later comparisons.
    waiting = [(max(len(left.levels), len(right.levels)) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        k, a, b = waiting.pop()
        if len(a) > NODE_PAIRS:
            waiting.append((k, a[NODE_PAIRS:], b[NODE_PAIRS:]))
            a, b = a[:NODE_PAIRS], b[:NODE_PAIRS]
        apart = ~joined(k, a, b)
        a, b = a[apart], b[apart]
        keep = _possible(left, right, k, a, b, percent)
        a, b = a[keep], b[keep]
        if k:
            (x, n), (y, m) = below(left, a, k), below(right, b, k)
            a, b = np.repeat(x, m, axis=1).ravel(), np.tile(y, (1, n)).ravel()
            inside = (a < len(left.level(k - 1)[1])) & (b < len(right.level(k - 1)[1]))
            if split is None:
                inside &= a <= b
            if inside.any():
                waiting.append((k - 1, a[inside], b[inside]))
            continue
        b = b + shift
        while len(a):
            for x, y in zip(a[:64], b[:64], strict=True):
                if label[x] != label[y]:
                    shared = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    if 100 * shared >= percent * (len(sets[x]) + len(sets[y]) - shared):
                        label[label == label[y]] = label[x]
                        yield int(x), int(y)
            a, b = a[64:], b[64:]
            open_pairs = label[a] != label[b]
            a, b = a[open_pairs], b[open_pairs]


def split_blocks(members: DataFrame, block: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, area, lane, n, block): each area's rows in blocks by size, no two lanes in the same one."""
    sizes = members.groupBy("area", "lane", "n").agg(F.count("*").alias("same"))
    by_size = Window.partitionBy("area", "lane").orderBy("n")
    starts = sizes.withColumn("before", F.sum(F.col("same") * F.col("n")).over(by_size) - F.col("same") * F.col("n"))
    placed = members.join(starts, ["area", "lane", "n"]).select(
        "doc_id", "area", "lane", "n", (F.floor(F.col("before") / block)
                                        + F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("same") * F.col("n") / block))).alias("part"))
    numbers = placed.select("area", "lane", "part").distinct().withColumn(
        "block", F.row_number().over(Window.partitionBy("area").orderBy("lane", "part")).cast("long"))
    return placed.join(numbers, ["area", "lane", "part"]).drop("part").checkpoint()


def alone(placed: DataFrame) -> DataFrame:
    """(doc_id, area, first, second, side): every block joined with itself."""
    return placed.select("doc_id", "area", F.col("block").alias("first"), F.col("block").alias("second"), F.lit(0).alias("side"))


def pairwise(placed: DataFrame, percent: int) -> DataFrame:
    """As ``alone``, for every two blocks of an area whose sizes allow, unless they are of one lane that is connected already."""
    blocks = placed.groupBy("area", "lane", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    one, two = blocks.alias("one"), blocks.alias("two")
    pairs = (one.join(two, (F.col("one.area") == F.col("two.area")) & (F.col("one.block") < F.col("two.block"))
                      & ((F.col("one.lane") != F.col("two.lane")) | (F.col("one.lane") == MIXED))
                      & (100 * F.col("one.high") >= percent * F.col("two.low")) & (100 * F.col("two.high") >= percent * F.col("one.low")))
             .select(F.col("one.area").alias("area"), F.col("one.block").alias("first"), F.col("two.block").alias("second")))
    sides = pairs.select("*", F.explode(F.array(F.struct(F.col("first").alias("block"), F.lit(0).alias("side")),
                                                F.struct(F.col("second").alias("block"), F.lit(1).alias("side")))).alias("x"))
    return placed.join(sides.select("area", "first", "second", "x.*"), ["area", "block"]).select("doc_id", "area", "first", "second", "side")


def join_members(members: DataFrame, compare: Callable[[DataFrame], DataFrame], percent: int, block: int = BLOCK_SHINGLES) -> DataFrame:
    """Links that connect all similar documents of (doc_id, area, n); ``compare`` finds those within given pairs of blocks."""
    placed = split_blocks(members.withColumn("lane", F.lit(MIXED)), block)
    links = compare(alone(placed)).checkpoint()
    several = placed.groupBy("area").agg(F.max("block").alias("blocks")).where("blocks > 1").select("area").checkpoint()
    if several.isEmpty():
        return links

    def labelled(links: DataFrame) -> DataFrame:
        labels = connected_components(links).withColumnsRenamed({"node": "doc_id", "component": "label"})
        return (placed.join(several, "area", "left_semi").join(labels, "doc_id", "left")
                .withColumn("label", F.coalesce("label", "doc_id")).checkpoint())

    # One document stands for the largest group of each block.
    groups = labelled(links).groupBy("area", "block", "label").agg(F.count("*").alias("k"), F.min(F.struct("doc_id", "n")).alias("first"))
    chosen = groups.groupBy("area", "block").agg(F.max_by("first", F.struct("k", "label")).alias("first")).select("area", "first.*")
    chosen = split_blocks(chosen.withColumn("lane", F.lit(MIXED)), block)
    links = links.unionByName(compare(alone(chosen))).unionByName(compare(pairwise(chosen, percent))).checkpoint()

    # A group that fills a block gets blocks of its own, which need not meet each other.
    known = labelled(links)
    large = known.groupBy("area", "label").agg(F.sum("n").alias("size")).where(F.col("size") > block).select("area", "label", F.col("label").alias("lane"))
    rest = split_blocks(known.select("doc_id", "area", "n", "label").join(large, ["area", "label"], "left")
                        .withColumn("lane", F.coalesce("lane", F.lit(MIXED))).drop("label"), block)
    return links.unionByName(compare(alone(rest.where(F.col("lane") == MIXED)))).unionByName(compare(pairwise(rest, percent)))


def group_similar(documents: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT,
                  block: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Documents link when the Jaccard similarity of their sets of ``size``-word runs is at least ``percent``
    per cent; ``component_id`` is the smallest id reachable by links. Null texts and texts without words have
    no set and link with nothing. Equal texts are joined once, by one of them. Rows that repeat an id get the
    same component, a row without an id takes part only through equal texts, and other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text")

    def describe(part: dict[str, list]) -> dict:
        sets = [shingle_set(text, size) for text in part["text"]]
        return {"doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets],
                "needed": [needed_parts(s, percent) if len(s) else None for s in sets],
                "kin": [kin_of(s) if len(s) else None for s in sets],
                "content": [xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]}

    described = map_slices(documents, describe, SET_COLUMNS).checkpoint()
    firsts = (described.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content")
              .agg(F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("n_shingles", "needed", "kin")])
              .withColumnRenamed("n_shingles", "n"))
    edges = neighbour_edges(documents, size, percent).groupBy("a", "b").agg(F.sum("n").alias("n")).checkpoint()
    shared = (edges.select(F.col("a").alias("kin"), F.col("n").alias("parts"))
              .unionByName(edges.select(F.col("b").alias("kin"), F.col("n").alias("parts")))
              .groupBy("kin").agg(F.sum("parts").alias("parts")))
    kins = firsts.groupBy("kin").agg(F.count("*").alias("texts"), F.min("needed").alias("needed")).join(shared, "kin", "left")
    open_ones = (kins.select("kin", F.coalesce(F.col("parts") >= F.col("needed"), F.lit(False)).alias("reaches"), "texts")
                 .where("reaches OR texts > 1").checkpoint())
    # A key's smallest kin, in its task and over all, holds the others together even if it is done itself.
    ends = open_ones.where("reaches").select(F.col("kin").alias("b"))
    hubs = edges.join(ends, "b", "left_semi").select(F.col("a").alias("b"))
    near = edges.select("a", "b").join(ends.unionByName(hubs).distinct(), "b", "left_semi")
    areas = connected_components(near).withColumnsRenamed({"node": "kin", "component": "area"})
    placed = open_ones.join(areas, "kin", "left").select("kin", F.coalesce("area", "kin").alias("area")).checkpoint()
    members = firsts.join(small_enough(placed), "kin").select("doc_id", "area", "n").distinct()
    several = members.groupBy("area").agg(F.count("*").alias("k")).where("k > 1").select("area")

    def load(part: dict[str, list]) -> dict:
        return {name: part[name] for name in ("area", "first", "second", "side", "doc_id")} | {
            "shingles": [shingle_set(text, size).tobytes() for text in part["text"]]}

    def link(rows: dict[str, list]) -> dict:
        sets = [np.frombuffer(data, np.uint64) for data in rows["shingles"]]
        # Like sets next to each other make tight nodes; the smallest hash is a cheap sign of likeness.
        order = sorted(range(len(sets)), key=lambda k: (rows["side"][k], sets[k][0], len(sets[k]), rows["doc_id"][k]))
        ids, sets = [rows["doc_id"][k] for k in order], [sets[k] for k in order]
        split = None if rows["first"][0] == rows["second"][0] else rows["side"].count(0)
        pairs = list(linked_pairs(sets, split, percent)) if len(sets) > 1 else []
        return {"a": [ids[x] for x, _ in pairs], "b": [ids[y] for _, y in pairs]}

    def compare(tasks: DataFrame) -> DataFrame:
        loaded = map_slices(documents.join(small_enough(tasks.checkpoint()), "doc_id"), load, {
            "area": "long", "first": "long", "second": "long", "side": "int", "doc_id": "long", "shingles": "binary"})
        return map_groups(loaded, ["area", "first", "second"], link, EDGE_COLUMNS)

    links = join_members(members.join(several, "area"), compare, percent, block)
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    named = (firsts.select("content", F.col("doc_id").alias("first_id")).join(linked, "first_id", "left")
             .select("content", F.coalesce("component", "first_id").alias("component")))
    return (described.join(named, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
