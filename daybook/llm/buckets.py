"""Shuffle many small keys cheaply: sorted 64-bit keys travel as arrays, cut into buckets by their high bits.

A row holds the keys of one sender and one bucket, so a table has few rows however many keys there are.
Senders put each of their keys in once, so a very frequent key costs one entry per sender, not one per
occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daybook.llm.texts import schema_ddl, slices, to_batch


def bucket_count(spark: SparkSession) -> int:
    """Four buckets per shuffle partition: that setting grows with the data, so a bucket's size need not."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def cut(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """(bucket, range) of the buckets that sorted ``keys`` fall into."""
    if not len(keys):
        return
    owner = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
        yield int(owner[start]), slice(start, end)


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, so that the zeros of small ones compress away."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def map_groups(df: DataFrame, keys: list[str], function: Callable[[dict[str, list]], dict], columns: dict[str, str],
               order: tuple[str, ...] = (), spread: int = 1) -> DataFrame:
    """Apply ``function`` to all rows of each group. Groups follow one another through a task, so small ones are cheap.

    ``spread`` times as many partitions as usual keep the tasks small where rows are few but large.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for part in slices(batches, 16) for row in zip(*part.values(), strict=True))
        at = [df_columns.index(key) for key in keys]
        for _, group in groupby(rows, lambda row: tuple(row[k] for k in at)):
            out = function(dict(zip(df_columns, map(list, zip(*group, strict=True)), strict=True)))
            if len(next(iter(out.values()))):
                yield to_batch(out, columns)
    df_columns = df.columns
    partitions = spread * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema_ddl(columns))
