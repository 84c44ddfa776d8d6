"""Judge web addresses: listed sites by rule, all others by how their characters read.

Addresses that a rule allows or blocks teach two Markov models of characters, one for each verdict. A model
looks as far back as the corpus supports, up to ``CONTEXT`` characters, and every order is smoothed by the one
below (Witten and Bell's estimate). An address without a rule goes to the side whose model finds it likelier
per character, beyond a margin calibrated on addresses kept out of the counts.

The counts grow with the corpus and are never gathered in one place. Addresses are judged in chunks of bounded
length, and each chunk looks up only the runs of characters that occur in it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.texts import MULTIPLIER, mix, schema_ddl, slices, to_batch
from daybook.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"
CONTEXT = 6
START, END = 256, 257
SYMBOLS = 257
FOLDS = 10
CHUNK_CHARS = 200_000
BINS = 2_000
WIDEST = 10.0
COUNT_COLUMNS = {"gram": "long", "context": "long", "allowed": "long", "blocked": "long"}
ASKED_COLUMNS = {"chunk": "long", "gram": "long"}
SCORE_COLUMNS = {"address": "binary", "score": "double"}
STATISTICS = ("seen", "total", "kinds")


class Rule(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str


def _text_from_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty if there is none."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``, both empty without a ``://``."""
    rest = _text_from_scheme(F.coalesce(F.col(url), F.lit("")))
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase))
            .withColumn("path", F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)))


def rule_for(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its name and verdict; else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def address_grams(addresses: list[bytes], context: int = CONTEXT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(grams, contexts, owner): keys of the runs of 1 to ``context + 1`` characters that end at each character.

    Row k has runs of k + 1 characters; a run's context is the run without its last character. Every address
    has marks before it and one behind, so runs never reach into the next one.
    """
    pad = np.full(context, START, np.uint64)
    symbols = np.concatenate([x for address in addresses for x in (pad, np.frombuffer(address, np.uint8), np.array([END]))]).astype(np.uint64)
    owner = np.repeat(np.arange(len(addresses)), [len(address) + context + 1 for address in addresses])
    at = np.flatnonzero(symbols != START)
    total, factor = np.zeros(len(symbols), np.uint64), MULTIPLIER
    keys = np.empty((context + 2, len(symbols)), np.uint64)
    keys[0] = 0
    with np.errstate(over="ignore"):
        for k in range(context + 1):
            total[k:] += (symbols[:len(symbols) - k] + np.uint64(1)) * factor
            factor = factor * MULTIPLIER
            keys[k + 1] = mix(total + np.uint64(k))
    return keys[1:, at].view(np.int64), keys[:-1, at - 1].view(np.int64), owner[at]


def count_runs(addresses: DataFrame) -> DataFrame:
    """(gram, context, allowed, blocked) over all rows of (address, verdict)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, 4096):
            grams, contexts, owner = address_grams(rows["address"])
            keys, first, where = np.unique(grams.ravel(), return_index=True, return_inverse=True)
            allowed = np.tile(np.array([v == ALLOW for v in rows["verdict"]])[owner], len(grams))
            yield to_batch({"gram": keys, "context": contexts.ravel()[first], "allowed": np.bincount(where, allowed, len(keys)).astype(np.int64),
                            "blocked": np.bincount(where, ~allowed, len(keys)).astype(np.int64)}, COUNT_COLUMNS)

    return (addresses.select("address", "verdict").mapInArrow(run, schema_ddl(COUNT_COLUMNS))
            .groupBy("gram", "context").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))


def learn_runs(addresses: DataFrame) -> DataFrame:
    """For every run of characters, by verdict: how often it was seen, what followed it in all, and how many kinds of that."""
    counts = count_runs(addresses).checkpoint()
    follow = counts.groupBy(F.col("context").alias("gram")).agg(*(
        x for side in ("allowed", "blocked") for x in (F.sum(side).alias(f"{side}_total"), F.count_if(F.col(side) > 0).alias(f"{side}_kinds"))))
    seen = counts.select("gram", F.col("allowed").alias("allowed_seen"), F.col("blocked").alias("blocked_seen"))
    zero = {f"{side}_{name}": F.coalesce(f"{side}_{name}", F.lit(0)) for side in ("allowed", "blocked") for name in STATISTICS}
    return seen.join(follow, "gram", "full").withColumns(zero).checkpoint()


def log_ratios(addresses: list[bytes], keys: np.ndarray, statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Mean over each address's characters of log P(allowed) - log P(blocked), from the statistics of sorted ``keys``."""
    grams, contexts, owner = address_grams(addresses)

    def look_up(asked: np.ndarray, name: str) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
        return np.where(keys[at] == asked, statistics[name][at], 0)

    logs = {}
    for side in ("allowed", "blocked"):
        p = np.full(len(owner), 1 / SYMBOLS)
        for gram, context in zip(grams, contexts, strict=True):
            seen, total, kinds = (look_up(key, f"{side}_{name}") for key, name in zip((gram, context, context), STATISTICS, strict=True))
            p = np.where(total > 0, (seen + kinds * p) / np.maximum(total + kinds, 1), p)
        logs[side] = np.bincount(owner, np.log(p), len(addresses))
    return (logs["allowed"] - logs["blocked"]) / np.bincount(owner, minlength=len(addresses))


def in_chunks(addresses: DataFrame, chars: int = CHUNK_CHARS) -> DataFrame:
    """(chunk, address), about ``chars`` characters to a chunk, however the addresses are stored."""
    total = addresses.agg(F.sum(F.length("address") + 1)).first()[0] or 0
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), "address"), F.lit(-(-total // chars) or 1))
    return addresses.select(chunk.alias("chunk"), "address").repartition("chunk").checkpoint()


def score_addresses(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """(address, score) for every row."""
    chunks = in_chunks(addresses)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, 4096):
            for chunk in set(rows["chunk"]):
                grams, _, _ = address_grams([a for a, c in zip(rows["address"], rows["chunk"], strict=True) if c == chunk])
                keys = np.unique(np.r_[0, grams.ravel()])
                yield to_batch({"chunk": np.full(len(keys), chunk), "gram": keys}, ASKED_COLUMNS)

    def score(chunk: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("gram")
        keys = known.column("gram").to_numpy()
        found = {name: known.column(name).to_numpy() for name in known.column_names if name not in ("chunk", "gram")}
        addresses = chunk.column("address").to_pylist()
        ratios = log_ratios(addresses, keys, found) if len(keys) and addresses else np.zeros(len(addresses))
        return pa.table({"address": chunk.column("address"), "score": pa.array(ratios, pa.float64())})

    asked = chunks.mapInArrow(ask, schema_ddl(ASKED_COLUMNS)).distinct().join(model, "gram")
    return chunks.groupBy("chunk").cogroup(asked.groupBy("chunk")).applyInArrow(score, schema_ddl(SCORE_COLUMNS))


def best_margin(scored: DataFrame) -> float:
    """The score that best parts allowed from blocked rows of (verdict, score), each side counting half; 0 if one is missing."""
    width, most = 2 * WIDEST / BINS, BINS // 2
    place = F.least(F.greatest(F.floor(F.col("score") / width), F.lit(-most)), F.lit(most)).alias("bin")
    found = sorted(scored.groupBy(place).agg(
        F.count_if(F.col("verdict") == ALLOW).alias("allowed"), F.count_if(F.col("verdict") == BLOCK).alias("blocked")).collect())
    bins, allowed, blocked = (np.array([row[k] for row in found], float) for k in range(3))
    if not allowed.sum() or not blocked.sum():
        return 0.0
    # With the margin below bin k: allowed rows that fall short of it, and blocked rows that reach it.
    wrong = np.r_[0, np.cumsum(allowed)] / allowed.sum() + 1 - np.r_[0, np.cumsum(blocked)] / blocked.sum()
    best = int(np.argmin(wrong))
    return float((np.r_[bins[0], bins + 1][best] + np.r_[bins, bins[-1] + 1][best]) / 2 * width)


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and score to every row; all other columns stay, unless they have one of these names.

    The longest rule that fits decides; ``rule`` names it. Without one, the character models decide: ``score`` is
    the mean log-likelihood ratio per character, and the row is allowed from the calibrated margin on. A null
    address, or one without ``://``, has an empty host and path and is judged as an empty text. If the rules allow
    no address, or block none, there is nothing to compare with: scores are 0 and all other rows are allowed.
    Repeated addresses are learned from and judged once. ``rules`` is a short list; it becomes part of the query.
    Scores come back through a join on the address, so leave out wide columns that are not needed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rest = _text_from_scheme(F.coalesce(F.col(url), F.lit("")))
    marked = (with_host_and_path(pages.drop("host", "path", "rule", "verdict", "score"), url).withColumn("__rule", rule_for(rules))
              .withColumn("__address", F.concat("host", F.substring(rest, F.length("host") + 1, F.length(rest))).cast("binary")))
    addresses = marked.select(F.col("__address").alias("address"), F.col("__rule.verdict").alias("verdict")).distinct().checkpoint()
    apart, known = F.xxhash64("address") % FOLDS == 0, F.col("verdict").isNotNull()
    both = addresses.where(known).select("verdict").distinct().count() == 2
    model = learn_runs(addresses.where(known & ~apart & F.lit(both)))
    scores = score_addresses(addresses.where(~known | apart), model).checkpoint()
    margin = best_margin(scores.join(addresses.where(known & apart), "address"))
    judged = F.when(F.col("__score") >= margin, ALLOW).otherwise(BLOCK)
    return (marked.join(scores.select(F.col("address").alias("__address"), F.col("score").alias("__score")), "__address", "left")
            .withColumns({"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", judged),
                          "score": F.when(F.col("__rule").isNull(), F.col("__score"))}).drop("__rule", "__address", "__score"))
