"""How far the vocabularies of a language's sources lie apart, and which words set each source off.

Words are counted by sorting pointers. In each shard of texts every word start becomes a pointer into the texts'
own bytes; the pointers are sorted eight bytes at a time, going on only where words are still equal. What is then a
run of equal words gives its documents and its count in every source. Spark adds up the shards.

Shares are whole numbers, so results are exact: a word's share of a vocabulary is a number of billionths, and its
divergence is the squared difference of two shares over the share it is compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.llm.texts import schema_ddl, slices, to_batch
from daybook.session import ensure_checkpoint_dir

MIN_DOCUMENTS = 3
TOP_TERMS = 200
SHARD_BYTES = 8_000_000
PAIR, TERM = "pair", "term"
COUNT_COLUMNS = {"lang": "string", "source": "string", "term": "string", "n": "long", "docs": "long"}
PART_COLUMNS = {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "long"}

# Letters are A-Z, a-z and all bytes of characters beyond ASCII; only A-Z are lower-cased.
BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((BYTES >= 65) & (BYTES <= 90), BYTES + 32, BYTES).astype(np.uint8)
LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (BYTES >= 128)
FIRST_BYTES = np.array([((1 << 8 * n) - 1) << 8 * (8 - n) for n in range(9)], np.uint64)


def word_pointers(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of every word in ``data``; no word goes over the ``edges`` between texts."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = LETTER[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = ~inside
    ends[1:] &= inside[:-1]
    ends[0] = False
    cuts = edges[(edges > 0) & (edges < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]
    begins[cuts] = ends[cuts] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) - starts


def sort_pointers(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, run): the pointers in the order of their words, and where each one's run of equal words begins.

    Equal words keep their order. Each pass compares the next eight bytes, and only in runs of several words that
    have not ended; a word that ends is filled up with zeros, which no word contains.
    """
    eight = np.lib.stride_tricks.sliding_window_view(np.concatenate([data, np.zeros(8, np.uint8)]), 8)
    order, run = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    unsettled, depth = order.copy(), 0
    while len(unsettled):
        word = order[unsettled]
        key = eight[np.minimum(starts[word] + depth, len(data))].view(">u8").ravel() & FIRST_BYTES[np.clip(lengths[word] - depth, 0, 8)]
        sorting = np.lexsort((key, run[unsettled]))
        word, key, runs = word[sorting], key[sorting], run[unsettled]
        new = np.r_[True, (key[1:] != key[:-1]) | (runs[1:] != runs[:-1])]
        order[unsettled] = word
        run[unsettled] = unsettled[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        depth += 8
        unsettled = unsettled[(~new | np.r_[~new[1:], False]) & (lengths[word] >= depth)]
    return order, run


def count_shard(texts: pa.Array, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(terms, term, group, n, docs): occurrences and documents of every word in every group of texts."""
    _, offsets, characters = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = LOWER[np.frombuffer(characters or b"", np.uint8)[edges[0]:edges[-1]]]
    edges = edges - edges[0]
    starts, lengths = word_pointers(data, edges)
    if not len(starts):
        return [], *(np.empty(0, np.int64) for _ in range(4))
    order, run = sort_pointers(data, starts, lengths)
    doc = np.searchsorted(edges, starts[order], "right") - 1
    # Within a run documents come one after another, so a document's first occurrence shows.
    first_in_doc = np.r_[True, (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])]
    word, width = np.cumsum(np.r_[False, run[1:] != run[:-1]]), groups.max() + 1
    pairs, where = np.unique(word * width + groups[doc], return_inverse=True)
    named = order[np.unique(run)]
    terms = [data[s:s + n].tobytes() for s, n in zip(starts[named], lengths[named], strict=True)]
    return (terms, pairs // width, pairs % width, np.bincount(where, minlength=len(pairs)),
            np.bincount(where, first_in_doc, len(pairs)).astype(np.int64))


def count_terms(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) of every word, over all rows of (lang, source, text)."""
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = np.cumsum(pc.binary_length(batch.column(2)).to_numpy().astype(np.int64)) // SHARD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1), batch.num_rows]
            yield from (batch.slice(start, end - start) for start, end in zip(cuts, cuts[1:], strict=False) if end > start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches):
            names: dict[tuple[str, str], int] = {}
            groups = np.array([names.setdefault(name, len(names)) for name in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)], np.int64)
            terms, term, group, n, docs = count_shard(batch.column(2), groups)
            langs, sources = (pa.array([name[k] for name in names], pa.string()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(group)), sources.take(pa.array(group)), pa.array(terms, pa.binary()).cast(pa.string()).take(pa.array(term)),
                 pa.array(n, pa.int64()), pa.array(docs, pa.int64())], names=list(COUNT_COLUMNS))

    return documents.select("lang", "source", "text").mapInArrow(run, schema_ddl(COUNT_COLUMNS))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """1 + floor(1,000,000,000 * (count + 1) / total), by long division in thousands so that nothing overflows."""
    left, out = counts + 1, np.zeros(np.broadcast(counts, totals).shape, np.int64)
    for _ in range(3):
        digit, left = np.divmod(left * 1000, totals)
        out = out * 1000 + digit
    return out + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for all rows of (lang, source, text); a null in any of them is empty.

    A language keeps the words that stand in at least ``min_documents`` of its documents. Part ``pair`` compares a
    source with each other one of its language (the item) over all kept words; its value is 0 if there are none.
    Part ``term`` lists up to ``top`` kept words that the source uses more than its language does as a whole. Ranks
    count from 1 by falling value, equal ones by the bytes of the item. Each row is a document of its own, also if
    it repeats another, and other columns are ignored. An empty table gives no rows.

    The names of all sources are sent to every task. That is one short row for each, while the result has one
    for each pair.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    texts = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    # Dealt out by word alone, so that a word's sources are added up where they are gathered.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_source = (count_terms(texts).repartition(partitions, "lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = (by_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"))
            .where(F.col("docs") >= min_documents).drop("docs").checkpoint())
    words = kept.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("x")).groupBy("lang", F.col("x.sources").alias("source")).agg(F.sum("x.counts").alias("n"))
    sizes = {row.lang: row["count"] for row in kept.groupBy("lang").count().collect()}
    names = texts.select("lang", "source").distinct().checkpoint()
    totals: dict[str, dict[str, int]] = {}
    for row in names.join(words, ["lang", "source"], "left").orderBy("lang", "source").collect():
        totals.setdefault(row.lang, {})[row.source] = row.n or 0
    shared = spark.sparkContext.broadcast((totals, sizes))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = shared.value
        sums = {lang: np.zeros((len(found), len(found)), np.int64) for lang, found in totals.items()}
        places = {lang: {source: k for k, source in enumerate(found)} for lang, found in totals.items()}
        for rows in slices(batches, 4096):
            out: dict[str, list] = {name: [] for name in PART_COLUMNS}
            for lang in set(rows["lang"]):
                at = [k for k, name in enumerate(rows["lang"]) if name == lang]
                counts = np.zeros((len(at), len(totals[lang])), np.int64)
                for k, row in enumerate(at):
                    counts[k, [places[lang][source] for source in rows["sources"][row]]] = rows["counts"][row]
                everywhere = np.fromiter(totals[lang].values(), np.int64)
                p = shares(counts, everywhere + sizes[lang])
                for k in range(p.shape[1]):
                    sums[lang][:, k] += divergence(p, p[:, k:k + 1]).sum(axis=0)
                q = shares(counts.sum(axis=1), everywhere.sum() + sizes[lang])[:, None]
                values, names = divergence(p, q), list(totals[lang])
                for k, source in np.argwhere((counts > 0) & (p > q)):
                    for name, value in zip(PART_COLUMNS, (lang, names[source], TERM, rows["term"][at[k]], values[k, source]), strict=True):
                        out[name].append(value)
            yield to_batch(out, PART_COLUMNS)
        for lang, found in sums.items():
            names = np.array(list(totals[lang]), object)
            one, two = np.nonzero(found)
            yield to_batch({"lang": [lang] * len(one), "source": names[one], "part": [PAIR] * len(one), "item": names[two],
                            "value": found[one, two]}, PART_COLUMNS)

    parts = kept.mapInArrow(compare, schema_ddl(PART_COLUMNS)).checkpoint()
    place = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    summed = parts.where(F.col("part") == PAIR).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item").join(summed, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit(PAIR).alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")).withColumn("rank", place))
    return pairs.unionByName(parts.where(F.col("part") == TERM).withColumn("rank", place).where(F.col("rank") <= top))
