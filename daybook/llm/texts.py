"""Shared helpers: documents in small slices, words, and hashes of word windows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

ARROW_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64()),
}
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLICE_ROWS = 256
BROADCAST_ROWS = 1_000_000


def schema_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns.items())


def to_batch(values: dict, columns: dict[str, str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values[name], ARROW_TYPES[kind], from_pandas=False) for name, kind in columns.items()],
        names=list(columns))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[dict[str, list]]:
    """The rows of Arrow batches as dictionaries of lists, a few rows at a time, so memory stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows).to_pydict()


def map_slices(df: DataFrame, function: Callable[[dict[str, list]], dict], columns: dict[str, str],
               rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``function`` to slices of rows; it returns the named output columns, of any equal length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, rows):
            yield to_batch(function(part), columns)
    return df.mapInArrow(run, schema_ddl(columns))


def split_words(text: str | None, fold_case: bool = False) -> list[bytes]:
    """Words of a text as UTF-8: whatever stands between ASCII white space. ``fold_case`` lower-cases A-Z only."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.lower() if fold_case else data).split()


def hash_all(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a common integer hash)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive items, empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * MULTIPLIER + hashes[k:k + count]
    return mix(total)


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Mask of ``length`` items that lie in a window of ``size`` items beginning at one of ``starts``."""
    steps = np.zeros(length + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, length), -1)
    return np.cumsum(steps[:-1]) > 0


def remainder_of(column: str, divisor: int):
    """crc32 of a key written as text, modulo ``divisor``: a stable split of rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label) of at most ``limit`` labelled documents, chosen by a hash of their id.

    The labels must hold only rows that may be learned from. The bound keeps fitting cheap and lets the
    chosen ids be sent to every task, so that the documents are read once and never shuffled.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(limit))
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def small_enough(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Marked for sending to every task if it has at most ``limit`` rows; else joined by shuffle."""
    return F.broadcast(df) if df.count() <= limit else df
