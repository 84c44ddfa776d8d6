"""Find benchmark items quoted in documents, exactly or with a few edits.

An item of m characters with at most k edits still shares m - q + 1 - k*q of its character q-grams with
the place that quotes it, and those lie within k diagonals of each other. So q-grams are counted in
overlapping bands of diagonals, and only bands that reach the bound are aligned, within the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import MULTIPLIER, SLICE_ROWS, map_slices, mix
from daybook.session import ensure_checkpoint_dir

Q = 10
EDIT_RATE = 0.08
BLOCK_CHARS = 4_000_000
HITS_AT_ONCE = 2_000_000
OUTSIDE = 0x110000
COLUMNS = {"doc_id": "long", "item_id": "long", "doc_start": "long", "doc_end": "long", "edits": "long", "similarity": "double"}


def fold(text: str) -> np.ndarray:
    """Code points in lower case with all white space alike, one for each character of the text."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def qgrams(codes: np.ndarray, q: int = Q) -> np.ndarray:
    """A hash for each run of ``q`` characters, joined from runs of doubling length."""
    if len(codes) < q:
        return np.empty(0, np.uint64)
    run, size, factor = codes.astype(np.uint64) + np.uint64(1), 1, MULTIPLIER
    total, done = np.zeros(len(codes) - q + 1, np.uint64), 0
    with np.errstate(over="ignore"):
        while True:
            if q & size:
                total = total * factor + run[done:done + len(total)]
                done += size
            if done == q:
                return mix(total)
            run = run[:-size] * factor + run[size:]
            factor, size = factor * factor, size * 2


def edit_budget(length: int, rate: float = EDIT_RATE, q: int = Q) -> int:
    """Edits allowed for an item: a share of its length, but few enough that some q-gram must be shared."""
    return min(int(rate * length), (length - q) // q)


@dataclass
class ItemIndex:
    """q-grams of a block of items in sorted arrays, and a table of bits that most other q-grams miss."""

    ids: list[int]
    codes: list[np.ndarray]
    budgets: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    items: np.ndarray
    offsets: np.ndarray
    seen: np.ndarray
    shift: np.uint64
    reach: int


def index_items(items: list[tuple[int, str]]) -> ItemIndex | None:
    """Index items of at least ``Q`` characters; shorter ones cannot be found."""
    kept = [(item_id, codes) for item_id, text in items if text and len(codes := fold(text.strip())) >= Q]
    if not kept:
        return None
    grams = [qgrams(codes) for _, codes in kept]
    lengths = np.array([len(codes) for _, codes in kept])
    budgets = np.array([edit_budget(n) for n in lengths])
    joined = np.concatenate(grams)
    order = np.argsort(joined, kind="stable")
    bits = min(24, max(12, int(np.ceil(np.log2(len(joined) * 32)))))
    shift = np.uint64(64 - bits)
    seen = np.zeros(1 << bits, bool)
    seen[joined >> shift] = True
    return ItemIndex([i for i, _ in kept], [c for _, c in kept], budgets, lengths - Q + 1 - budgets * Q, joined[order],
                     np.repeat(np.arange(len(kept)), [len(g) for g in grams])[order],
                     np.concatenate([np.arange(len(g)) for g in grams])[order], seen, shift,
                     int((lengths + budgets).max()))


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, anchored: bool = False) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into a stretch of ``text`` on diagonals ``low`` to ``high``, and its end.

    The stretch may begin anywhere on these diagonals, or at 0 only if ``anchored``.
    """
    diagonals = np.arange(low, high + 1)
    steps = np.arange(len(diagonals))
    padded = np.full(len(item) + len(diagonals) + 1, 0xFFFFFFFF, np.uint32)
    begin, end = max(low, 0), min(len(text), high + len(item))
    if end > begin:
        padded[begin - low:end - low] = text[begin:end]
    far = len(item) + len(text) + 1
    cost = np.where(diagonals >= 0, diagonals if anchored else 0, far)
    for k, char in enumerate(item):
        down = np.append(cost[1:], far) + 1
        cost = np.minimum(cost + (padded[k:k + len(diagonals)] != char), down)
        cost = np.minimum.accumulate(cost - steps) + steps
    cost = np.where(diagonals + len(item) <= len(text), cost, far)
    best = int(np.argmin(cost))
    return int(cost[best]), len(item) + low + best


def first_places(codes: np.ndarray, reach: int) -> np.ndarray:
    """For each q-gram, whether it stands among other characters than at any place before, ``reach`` to either side.

    An item quoted at a place that repeats an earlier one is quoted there as well, so only these q-grams matter.
    """
    around = np.pad(codes, reach, constant_values=OUTSIDE)
    _, first = np.unique(qgrams(around, 2 * reach + Q), return_index=True)
    found = np.zeros(len(codes) - Q + 1, bool)
    found[first] = True
    return found


def count_bands(at: np.ndarray, first: np.ndarray, count: np.ndarray, index: ItemIndex) -> tuple[np.ndarray, np.ndarray]:
    """(keys, counts) of shared q-grams for each item and bin of diagonals, a bounded number of matches at a time."""
    found = []
    part = np.cumsum(count) // HITS_AT_ONCE
    for start, end in zip(edges := [0, *(np.flatnonzero(np.diff(part)) + 1), len(at)], edges[1:], strict=False):
        own = count[start:end]
        hits = np.repeat(first[start:end] - np.cumsum(own) + own, own) + np.arange(own.sum())
        items = index.items[hits]
        bins = (np.repeat(at[start:end], own) - index.offsets[hits]) // (index.budgets[items] + 1) + (1 << 31)
        found.append(np.unique((items << 33) | bins, return_counts=True))
    keys, where = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in found])).astype(np.int64)


def find_items(text: str | None, index: ItemIndex) -> list[tuple[int, int, int, int, float]]:
    """(item_id, start, end, edits, similarity) of each item quoted in a text, at its closest place."""
    codes = fold(text) if text else np.empty(0, np.uint32)
    grams = qgrams(codes)
    at = np.flatnonzero(index.seen[grams >> index.shift])
    if not len(at):
        return []
    first = np.searchsorted(index.grams, grams[at])
    count = np.searchsorted(index.grams, grams[at], "right") - first
    if count.sum() > HITS_AT_ONCE // 10:
        count[~first_places(codes, index.reach)[at]] = 0
    at, first, count = at[count > 0], first[count > 0], count[count > 0]
    if not len(at):
        return []
    keys, counts = count_bands(at, first, count, index)
    # A band is a bin and the next one, so any k + 1 neighbouring diagonals lie in one band.
    pairs = counts + np.append(np.where(keys[1:] == keys[:-1] + 1, counts[1:], 0), 0)
    keys = keys[pairs >= index.needed[keys >> 33]]
    best: dict[int, tuple[int, int, int]] = {}
    # Bands next to each other are aligned as one.
    for run in np.split(keys, np.flatnonzero(np.diff(keys) != 1) + 1) if len(keys) else []:
        item = int(run[0] >> 33)
        budget, quoted = int(index.budgets[item]), index.codes[item]
        low, high = (int(key & ((1 << 33) - 1)) - (1 << 31) for key in (run[0], run[-1]))
        edits, end = align(quoted, codes, low * (budget + 1) - budget, (high + 2) * (budget + 1) - 1 + budget)
        if edits <= budget and (item not in best or (edits, end) < best[item][:2]):
            stretch = codes[max(0, end - len(quoted) - budget):end][::-1]
            _, size = align(quoted[::-1], stretch, -budget, budget, anchored=True)
            best[item] = (edits, end, end - size)
    return [(index.ids[item], start, end, edits, 1 - edits / len(index.codes[item]))
            for item, (edits, end, start) in sorted(best.items())]


def indexed_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Broadcast]:
    """The items of (item_id, text), indexed in blocks of about ``block_chars`` characters and sent to all tasks."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("length(text) > 0")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(-(-chars // block_chars)) or 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = index_items([(row.item_id, row.text) for row in part.collect()])
        yield benchmark.sparkSession.sparkContext.broadcast(index)


def find_quoted_items(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each document of (doc_id, text) and item of (item_id, text) that it quotes.

    Case and kinds of white space do not count; at most 8 % of an item's characters may be edited.
    ``doc_start`` and ``doc_end`` are character positions in the document. Null, empty and very short
    texts quote nothing, items under ten characters are never found, repeated rows and items are each
    reported, and other columns are ignored. A large benchmark is taken in blocks of about
    ``block_chars`` characters, each sent to all tasks and held against all documents.
    """
    found = None
    for shared in indexed_blocks(benchmark, block_chars):
        def run(rows: dict[str, list], shared=shared) -> dict:
            matches = [(doc_id, *match) for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True)
                       for match in (find_items(text, shared.value) if shared.value else [])]
            return {name: [match[k] for match in matches] for k, name in enumerate(COLUMNS)}

        matched = map_slices(documents.select("doc_id", "text"), run, COLUMNS)
        found = matched if found is None else found.unionByName(matched)
    return found


def drop_quoting_documents(documents: DataFrame, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows whose text quotes no item of the benchmark, by the rules of ``find_quoted_items``.

    Each row is judged by its own text, so ids may repeat, be null or be absent; all columns stay as they are.
    Documents are never shuffled. After each block of a large benchmark the remaining ones are checkpointed,
    so that a task holds one block at a time.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    kept = None
    for shared in indexed_blocks(benchmark, block_chars):
        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, SLICE_ROWS):
                    part = batch.slice(start, SLICE_ROWS)
                    clean = [not (shared.value and find_items(text, shared.value)) for text in part.column("text").to_pylist()]
                    yield part.filter(pa.array(clean, pa.bool_()))

        rows = documents if kept is None else kept.checkpoint()
        kept = rows.mapInArrow(run, documents.schema)
    return kept
