"""Boilerplate lines: drop what too many pages of the same host, or of many small hosts, repeat."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import MULTIPLIER, hash_all, map_slices, mix, small_enough, split_words, window_hashes
from daybook.session import ensure_checkpoint_dir

MAX_RATIO = 0.005
# Headings are short and recur by nature, so lines of up to three words must stand on more pages.
SHORT_WORDS, SHORT_FACTOR = 3, 3
# Pages can be alike just through their boilerplate. What most pages of a site hold is boilerplate all the same.
MOST, MOST_PAGES = 0.5, 20
MIN_PAGES = 3
MIN_HOSTS = 5
BROADCAST_LINES = 500_000
RUN_WORDS = 5
# Two pages count as copies when all minima of a band agree: nearly sure from 80 % alike, rare below 40 %.
BANDS, BAND_ROWS = 8, 4
SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
RUNS_AT_ONCE = 4096
PAGE_COLUMNS = {"host": "string", "page": "long", "lines": "array<long>", "bands": "array<long>"}


def _line_hashes():
    """Hashes of a text's lines in order, odd for short lines; null for blank lines, which never count."""
    def one(line: Column) -> Column:
        trimmed = F.trim(line, F.lit(" \t\r"))
        short = F.size(F.split(trimmed, "[ \t\r]+", SHORT_WORDS + 1)) <= SHORT_WORDS
        return F.when(trimmed != "", F.xxhash64(trimmed).bitwiseAND(F.lit(-2)).bitwiseOR(short.cast("long")))
    return F.transform(F.split("text", "\n", -1), one)


def _beyond(ratio: float, pages: str, total: Column) -> Column:
    """Whether a line stands on too many pages: more than ``ratio`` of them, or three times that if it is short."""
    return F.col(pages) > F.when(F.col("line") % 2 == 0, ratio).otherwise(SHORT_FACTOR * ratio) * total


def page_bands(text: str) -> np.ndarray:
    """One key for each band of a text's smallest hashes of word runs; near copies share most of them."""
    words = hash_all(split_words(text))
    runs = window_hashes(words, max(1, min(RUN_WORDS, len(words))))
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max)
    for start in range(0, len(runs), RUNS_AT_ONCE):
        np.minimum(least, (runs[start:start + RUNS_AT_ONCE, None] * SEEDS).min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for values in least.reshape(BANDS, BAND_ROWS).T:
        keys = mix(keys * MULTIPLIER + values)
    return keys.view(np.int64)


def describe_pages(documents: DataFrame) -> DataFrame:
    """(host, page, lines, bands) of every different text of a host in (host, text)."""
    def describe(part: dict[str, list]) -> dict:
        return {name: part[name] for name in ("host", "page", "lines")} | {"bands": [page_bands(text) for text in part["text"]]}

    hashed = documents.select("host", F.xxhash64("host", "text").alias("page"), "text",
                              F.array_distinct(F.filter(_line_hashes(), F.isnotnull)).alias("lines"))
    return map_slices(hashed, describe, PAGE_COLUMNS).dropDuplicates(["page"])


def first_of_copies(pages: DataFrame, *within: str) -> DataFrame:
    """(page) of the pages that are no copy or near copy of another page with the same ``within``.

    A page stands for its copies if it is the smallest in each of its bands. Every group of copies has such a
    page, as its smallest one always is.
    """
    return (pages.select(*within, "page", F.explode("bands").alias("band")).groupBy(*within, "band").agg(F.min("page").alias("page"))
            .groupBy("page").agg(F.count("*").alias("bands")).where(F.col("bands") == BANDS).select("page"))


def boilerplate_lines(documents: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
                      min_hosts: int = MIN_HOSTS) -> DataFrame:
    """(host, line, certain) of every line that stands on more than ``max_ratio`` of its host's pages, and on ``min_pages``.

    Hosts with too few pages for that ratio are also judged together: a line goes from all of them if it stands
    on more than ``max_ratio`` of their pages, and on ``min_hosts`` hosts. Copies and near copies of a page count
    once, in the line's pages and in the total, so that a text that is copied often does not turn into
    boilerplate. Only a line on more than half of a host's different pages, copies or not, is boilerplate in any
    case; ``certain`` is false if it is so by that alone. A host has few such lines, as each takes up a set share
    of all its pages' lines.
    """
    pages = describe_pages(documents).checkpoint()
    marked = pages.join(first_of_copies(pages, "host").withColumn("first", F.lit(True)), "page", "left").select("host", "lines", "first").checkpoint()
    totals = marked.groupBy("host").agg(F.count_if("first").alias("host_pages"), F.count("*").alias("all_pages")).checkpoint()
    certain = (F.col("pages") >= min_pages) & _beyond(max_ratio, "pages", F.col("host_pages"))
    on_most = (F.col("with_copies") >= MOST_PAGES) & (F.col("with_copies") > MOST * F.col("all_pages"))
    repeated = (marked.select("host", "first", F.explode("lines").alias("line"))
                .groupBy("host", "line").agg(F.count_if("first").alias("pages"), F.count("*").alias("with_copies"))
                .where(F.col("with_copies") >= min_pages).join(totals, "host").where(certain | on_most)
                .select("host", "line", certain.alias("certain")))

    few = pages.join(small_enough(totals.where(max_ratio * F.col("host_pages") < min_pages).select("host")), "host", "left_semi")
    together = few.join(first_of_copies(few), "page").select("host", "lines").checkpoint()
    shared = (together.select("host", F.explode("lines").alias("line")).groupBy("line", "host").agg(F.count("*").alias("pages"))
              .groupBy("line").agg(F.count("*").alias("hosts"), F.sum("pages").alias("pages"))
              .where((F.col("hosts") >= min_hosts) & _beyond(max_ratio, "pages", F.lit(together.count()))).select("line").checkpoint())
    spread = few.select("host", F.explode("lines").alias("line")).join(small_enough(shared), "line", "left_semi")
    return repeated.unionByName(spread.select("host", "line", F.lit(True).alias("certain"))).groupBy("host", "line").agg(F.max("certain").alias("certain"))


def drop_site_lines(documents: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO,
                    min_pages: int = MIN_PAGES, min_hosts: int = MIN_HOSTS) -> DataFrame:
    """Rewrite ``text`` without its host's boilerplate lines; all other columns stay as they are.

    Adds ``lines_total`` and ``lines_dropped``. Lines are compared without the blanks around them, and a
    line counts once per page. Pages without a host form one host of their own. A null text stays null
    with no lines; an empty one stays empty. Copies and near copies of a page count as one page. A page that
    would lose its last line only because most pages of its host hold the same ones keeps those.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    pages = documents.select(F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text").where("text IS NOT NULL")
    common = boilerplate_lines(pages, max_ratio, min_pages, min_hosts).checkpoint()
    found = common.groupBy("host").agg(F.collect_list("line").alias("__common"), F.collect_list(F.when(F.col("certain"), F.col("line"))).alias("__certain"))
    # Few lines per host, but any number of hosts: sent to every task only up to a fixed number of lines.
    if common.count() <= BROADCAST_LINES:
        found = F.broadcast(found)
    keyed = documents.withColumn("__host", F.coalesce(F.col(host).cast("string"), F.lit("")))
    joined = keyed.join(found.withColumnRenamed("host", "__host"), "__host", "left")
    lines = F.split("text", "\n", -1)

    def flags(common: str) -> Column:
        return F.transform("__hashes", lambda x: F.coalesce(F.array_contains(common, x), F.lit(False)))

    something_left = F.exists(F.arrays_zip(F.col("__hashes").alias("line"), F.col("__flags").alias("drop")), lambda x: x["line"].isNotNull() & ~x["drop"])
    unsure = F.size("__common") > F.size("__certain")
    kept = F.filter(F.arrays_zip(lines.alias("line"), F.col("__flags").alias("drop")), lambda x: ~x["drop"])
    return (joined.withColumn("__hashes", F.when(F.col("__common").isNotNull(), _line_hashes())).withColumn("__flags", flags("__common"))
            .withColumn("__flags", F.when(unsure & ~something_left, flags("__certain")).otherwise(F.col("__flags")))
            .withColumn("lines_total", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"))
            .withColumn("lines_dropped", F.greatest(F.lit(0), F.size(F.filter("__flags", lambda x: x))).cast("long"))
            .withColumn("text", F.when(F.col("lines_dropped") > 0, F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
                        .otherwise(F.col("text")))
            .drop("__host", "__common", "__certain", "__hashes", "__flags"))
