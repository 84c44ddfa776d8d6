"""Remove word passages that stand earlier in the corpus, found by recompression.

Naming. Every text is shortened in rounds: a run of one word gets one symbol, then neighbours are joined
in pairs. Which neighbours join, and the name of what they become, depend only on the symbols themselves,
so equal passages get equal symbols inside, wherever they stand; no dictionary has to be shared. A symbol
is finished when it spans a few words. With each symbol goes the stretch of words that fixed its shape.

Search. A window whose words fix some finished symbol can only repeat if those symbols do. So symbols are
counted over the corpus first, about one for seven words. Windows that hold none, few, are counted
themselves. What is left are windows in passages that most likely repeat; these are compared by their own
hash, and the earliest place of each is kept.

Texts are handled in packs of about a million characters, which are written once. Between packs only hashes
travel, and the answers come back as one bit each.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.buckets import bucket_count, cut, map_groups, pack_numbers, unpack_numbers
from daybook.llm.texts import MULTIPLIER, covered, hash_all, map_slices, mix, schema_ddl, slices, split_words, to_batch
from daybook.session import shared_dir

WINDOW_WORDS = 20
SYMBOL_WORDS = 4
ROUNDS = 5
PACK_CHARS = 1_000_000
NOWHERE = 1 << 40
UNFIXED = np.uint64(0x5851F42D4C957F2D)
PACK_COLUMNS = {"pack": "long", "payload": "binary"}
SENT_COLUMNS = {"bucket": "long", "pack": "long", "keys": "binary", "docs": "binary", "places": "binary"}
ANSWER_COLUMNS = {"pack": "long", "bucket": "long", "bits": "binary"}
RESULT_COLUMNS = {"doc_id": "long", "n_words": "long", "n_removed": "long", "kept_sha256": "string"}
TEXT_COLUMNS = {"doc_id": "long", "text": "string"}


def recompress(words: np.ndarray, rows: np.ndarray, size: int = SYMBOL_WORDS, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Finished symbols of texts laid end to end: names, and first and past-the-last word that fixed each.

    ``words`` are hashes, ``rows`` tells whose text each belongs to. What the edge of a text has influenced
    counts as fixed by words that lie nowhere.
    """
    begin = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])])
    end = np.r_[begin[1:], len(words)]
    name, row = words[begin], rows[begin]
    runs = end - begin > 1
    name[runs] = mix(name[runs] * MULTIPLIER + (end - begin)[runs].astype(np.uint64))
    opens = np.r_[True, row[1:] != row[:-1]]
    # That a run ends where it does is known from the words next to it.
    low = np.where(opens, -NOWHERE, begin - 1)
    high = np.where(np.r_[opens[1:], True], NOWHERE, end + 1)
    for k in range(rounds):
        done = end - begin >= size
        side = (name >> np.uint64(k + 8)) & np.uint64(1) == 1
        left, right = side & ~done, ~side & ~done
        together = row[1:] == row[:-1]
        joins = np.r_[left[:-1] & right[1:] & together, False]
        joined = np.r_[False, joins[:-1]]
        next_low, next_high = np.r_[low[1:], 0], np.r_[np.where(together, high[1:], NOWHERE), NOWHERE]
        last_low = np.r_[-NOWHERE, np.where(together, low[:-1], -NOWHERE)]
        new_low = np.where(joins, np.minimum(low, next_low), np.where(right & ~joined, np.minimum(low, last_low), low))
        new_high = np.where(left, np.maximum(high, next_high), high)
        at = np.flatnonzero(joins)
        name[at] = mix(name[at] * MULTIPLIER + name[at + 1])
        end[at] = end[at + 1]
        stays = ~joined
        name, begin, end, row, low, high = (x[stays] for x in (name, begin, end, row, new_low, new_high))
    done = end - begin >= size
    return name[done], low[done], high[done]


def hashes_at(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``size`` words that begin at ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for k in range(size):
        total = total * MULTIPLIER + words[starts + k]
    return mix(total)


class Pack:
    """The texts of one pack in order of their ids, their words laid end to end, and the keys they send out."""

    def __init__(self, payload: bytes, size: int) -> None:
        rows = pa.ipc.open_stream(payload).read_all().to_pydict()
        order = sorted(range(len(rows["doc_id"])), key=lambda k: (rows["doc_id"][k] is None, rows["doc_id"][k] or 0))
        self.size = size
        self.ids = [rows["doc_id"][k] for k in order]
        self.words = [split_words(rows["text"][k]) for k in order]
        self.starts = np.cumsum([0, *map(len, self.words)])
        self.hashes = np.concatenate([np.empty(0, np.uint64), *map(hash_all, self.words)])
        self.rows = np.repeat(np.arange(len(self.words)), np.diff(self.starts))

    def windows(self) -> int:
        return max(0, len(self.hashes) - self.size + 1)

    def within(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Windows that hold at least one of the given stretches whole."""
        steps = np.zeros(len(self.hashes) + 2, np.int64)
        np.add.at(steps, np.maximum(high - self.size, 0), 1)
        np.add.at(steps, low + 1, -1)
        return np.cumsum(steps)[:self.windows()] > 0

    def symbols(self) -> None:
        """Find ``names`` with their stretches, and ``bare``: the windows that fix no symbol."""
        if not self.windows():
            self.names, self.low, self.high, self.bare = (np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64))
            self.whole = np.empty(0, bool)
            return
        names, low, high = recompress(self.hashes, self.rows)
        fits = high - low <= self.size
        self.names, self.low, self.high = names[fits], low[fits], high[fits]
        self.whole = self.rows[self.size - 1:] == self.rows[:self.windows()]
        self.bare = np.flatnonzero(self.whole & ~self.within(self.low, self.high))

    def symbol_keys(self) -> np.ndarray:
        self.symbols()
        return np.concatenate([self.names, hashes_at(self.hashes, self.bare, self.size) ^ UNFIXED])

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Windows that can repeat, given for each of ``symbol_keys`` whether it stands anywhere else."""
        alone = ~shared[:len(self.names)]
        possible = self.whole & ~self.within(self.low[alone], self.high[alone])
        possible[self.bare] = shared[len(self.names):]
        return np.flatnonzero(possible)


def write_packs(documents: DataFrame, path: str) -> None:
    """Store (doc_id, text) as rows of many documents each, compressed, under ids that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        waiting: dict[str, list] = {"doc_id": [], "text": []}
        chars = count = 0

        def flush() -> pa.RecordBatch:
            batch, sink = to_batch(waiting, TEXT_COLUMNS), pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            return to_batch({"pack": [first + count], "payload": [sink.getvalue().to_pybytes()]}, PACK_COLUMNS)

        for part in slices(batches, 32):
            for name, values in waiting.items():
                values.extend(part[name])
            chars += sum(len(text or "") for text in part["text"])
            if chars > PACK_CHARS:
                yield flush()
                waiting, chars, count = {"doc_id": [], "text": []}, 0, count + 1
        if waiting["doc_id"]:
            yield flush()

    documents.select("doc_id", "text").mapInArrow(run, schema_ddl(PACK_COLUMNS)).write.option("compression", "none").parquet(path)


def _sent(pack: int, keys: np.ndarray, buckets: int, docs: np.ndarray, places: np.ndarray) -> Iterator[tuple]:
    for bucket, at in cut(keys, buckets):
        yield bucket, pack, keys[at].tobytes(), pack_numbers(docs[at]), pack_numbers(places[at])


def _answers(decide: Callable) -> Callable[[dict[str, list]], dict]:
    """Decide on all entries of a bucket at once and hand each pack its part, a bit per entry."""
    def run(rows: dict[str, list]) -> dict:
        keys = [np.frombuffer(x, np.uint64) for x in rows["keys"]]
        sizes = np.cumsum([len(x) for x in keys])[:-1]
        docs, places = (np.concatenate([unpack_numbers(x) for x in rows[name]]) for name in ("docs", "places"))
        packs = np.repeat(np.array(rows["pack"]), [len(x) for x in keys])
        answer = np.split(decide(np.concatenate(keys), docs, places, packs), sizes)
        return {"pack": rows["pack"], "bucket": rows["bucket"], "bits": [np.packbits(x).tobytes() for x in answer]}
    return run


def _repeated(keys: np.ndarray, docs: np.ndarray, *_: np.ndarray) -> np.ndarray:
    """Keys that several packs sent, or one pack found several times (``docs`` counts them)."""
    _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
    return (times[where] > 1) | (docs > 1)


def _earliest(keys: np.ndarray, docs: np.ndarray, places: np.ndarray, packs: np.ndarray) -> np.ndarray:
    """The entry of each key with the smallest document, then the smallest place."""
    order = np.lexsort((packs, places, docs, keys))
    out = np.zeros(len(keys), bool)
    out[order[np.r_[True, keys[order][1:] != keys[order][:-1]]]] = True
    return out


def _read_bits(parts: list | None, keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bits of a pack in the order of its sorted keys."""
    found = {part["bucket"]: part["bits"] for part in parts or []}
    out = np.zeros(len(keys), bool)
    for bucket, at in cut(keys, buckets):
        out[at] = np.unpackbits(np.frombuffer(found[bucket], np.uint8), count=at.stop - at.start)
    return out


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, with_text: bool = False) -> DataFrame:
    """Take out each word that lies in a window of ``window`` words which also begins earlier in the corpus.

    Earlier means in a document with a smaller id, or before it in the same one. One row for every row of
    (doc_id, text): doc_id, n_words, n_removed and kept_sha256, the hash of the remaining words joined by
    blanks; with ``with_text`` also those words as ``text``. All windows are judged on the texts as they came.
    A null text has no words, and texts shorter than a window lose none. Rows without an id count as last;
    of rows that repeat an id one counts as first. Other columns are ignored.
    """
    spark = documents.sparkSession
    stored = f"{shared_dir(spark).rstrip('/')}/recompression-{uuid.uuid4().hex}"
    write_packs(documents, f"{stored}/packs")
    packs, buckets = spark.read.parquet(f"{stored}/packs"), bucket_count(spark)
    columns = RESULT_COLUMNS | ({"text": "string"} if with_text else {})

    def rows_of(tuples: Iterator[tuple]) -> dict:
        rows = list(tuples)
        return {name: [row[k] for row in rows] for k, name in enumerate(SENT_COLUMNS)}

    def send_symbols(part: dict[str, list]) -> dict:
        def found() -> Iterator[tuple]:
            for pack_id, payload in zip(part["pack"], part["payload"], strict=True):
                keys, times = np.unique(Pack(payload, window).symbol_keys(), return_counts=True)
                yield from _sent(pack_id, keys, buckets, np.minimum(times, 2), np.zeros(len(keys), np.int64))
        return rows_of(found())

    def candidates(payload: bytes, bits: list | None) -> tuple[Pack, np.ndarray, np.ndarray]:
        pack = Pack(payload, window)
        keys, where = np.unique(pack.symbol_keys(), return_inverse=True)
        starts = pack.candidates(_read_bits(bits, keys, buckets)[where])
        return pack, starts, hashes_at(pack.hashes, starts, window)

    def send_windows(part: dict[str, list]) -> dict:
        def found() -> Iterator[tuple]:
            for pack_id, payload, bits in zip(part["pack"], part["payload"], part["symbols"], strict=True):
                pack, starts, hashes = candidates(payload, bits)
                keys, first = np.unique(hashes, return_index=True)
                rows = pack.rows[starts[first]]
                ids = np.array([NOWHERE << 20 if x is None else x for x in pack.ids], np.int64)
                yield from _sent(pack_id, keys, buckets, ids[rows], starts[first] - pack.starts[rows])
        return rows_of(found())

    def finish(part: dict[str, list]) -> dict:
        out: dict[str, list] = {name: [] for name in columns}
        for payload, symbols, windows in zip(part["payload"], part["symbols"], part["windows"], strict=True):
            pack, starts, hashes = candidates(payload, symbols)
            keys, first = np.unique(hashes, return_index=True)
            repeats = np.ones(len(starts), bool)
            repeats[first] = ~_read_bits(windows, keys, buckets)
            gone = covered(starts[repeats], window, len(pack.hashes))
            for doc_id, words, begin in zip(pack.ids, pack.words, pack.starts[:-1], strict=True):
                stays = ~gone[begin:begin + len(words)]
                kept = b" ".join(words if stays.all() else compress(words, stays))
                row = (doc_id, len(words), len(words) - int(stays.sum()), hashlib.sha256(kept).hexdigest(), kept)
                for name, value in zip(columns, row, strict=False):
                    out[name].append(value.decode("utf-8", "replace") if name == "text" else value)
        return out

    def answered(sent: DataFrame, decide: Callable, name: str) -> DataFrame:
        bits = map_groups(sent, ["bucket"], _answers(decide), ANSWER_COLUMNS)
        bits.groupBy("pack").agg(F.collect_list(F.struct("bucket", "bits")).alias(name)).write.parquet(f"{stored}/{name}")
        return spark.read.parquet(f"{stored}/{name}")

    marked = packs.join(answered(map_slices(packs, send_symbols, SENT_COLUMNS, 8), _repeated, "symbols"), "pack", "left")
    windows = answered(map_slices(marked.select("pack", "payload", "symbols"), send_windows, SENT_COLUMNS, 8), _earliest, "windows")
    return map_slices(marked.join(windows, "pack", "left").select("payload", "symbols", "windows"), finish, columns, 1)
