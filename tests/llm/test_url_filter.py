"""Addresses: how they are taken apart, which rule wins, and what the character models make of the rest."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.url_filter import ALLOW, BLOCK, CONTEXT, END, START, SYMBOLS, Rule, address_grams, filter_urls, log_ratios

RULES = [Rule("net", "/", BLOCK), Rule("good.net", "/en/", ALLOW), Rule("org", "/", ALLOW)]


PARTS = [
    ("http://A.B.Net/x?y#z", "a.b.net", "/x", "net/", BLOCK),
    ("https://www.GOOD.net/en/1", "www.good.net", "/en/1", "good.net/en/", ALLOW),
    ("https://good.net/EN/1", "good.net", "/EN/1", "net/", BLOCK),
    ("https://notgood.net/en/", "notgood.net", "/en/", "net/", BLOCK),
    ("x://É.org/a://b/c", "É.org", "/a://b/c", "org/", ALLOW),
    ("http://good.net", "good.net", "", None, None),
    ("http://good.net?/en/", "good.net", "", None, None),
    ("http://magnet/", "magnet", "/", None, None),
    ("good.net/en/", "", "", None, None),
    ("://", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_parts_and_rules(spark):
    # With nothing blocked there are no two kinds to compare, so the rest is allowed.
    for rules in (RULES, [rule._replace(verdict=ALLOW) for rule in RULES]):
        found = filter_urls(spark.createDataFrame([(url, "x") for url, *_ in PARTS], "url string, host string"), rules).collect()
        assert {(row.url, row.host, row.path, row.rule) for row in found} == {row[:4] for row in PARTS}
    assert {row.verdict for row in found} == {ALLOW}


def slow_log_ratio(address: str, allowed: list[str], blocked: list[str]) -> float:
    """Witten and Bell's estimate by searching the examples for every context."""
    def marked(text: str) -> list[int]:
        return [START] * CONTEXT + list(text.encode()) + [END]

    def log_p(examples: list[str]) -> float:
        line, total = marked(address), 0.0
        for at in range(CONTEXT, len(line)):
            p = 1 / SYMBOLS
            for size in range(CONTEXT + 1):
                after = [x[k] for x in map(marked, examples) for k in range(CONTEXT, len(x)) if x[k - size:k] == line[at - size:at]]
                if after:
                    p = (after.count(line[at]) + len(set(after)) * p) / (len(after) + len(set(after)))
            total += math.log(p)
        return total
    return (log_p(allowed) - log_p(blocked)) / (len(address.encode()) + 1)


def test_log_ratio_equals_slow_count():
    allowed, blocked, asked = ["garden.org/rose", "garden.org/tree"], ["win-cash.biz/now", "cash"], ["garden.org/cash", "", "ñ", "zzz"]
    counts: dict[int, dict[str, float]] = {}
    for side, examples in (("allowed", allowed), ("blocked", blocked)):
        grams, contexts, _ = address_grams([x.encode() for x in examples])
        for gram, context in zip(grams.ravel(), contexts.ravel(), strict=True):
            for key, name, step in ((gram, "seen", 1), (context, "total", 1)):
                found = counts.setdefault(key, {})
                found[f"{side}_{name}"] = found.get(f"{side}_{name}", 0) + step
        for context in np.unique(contexts):
            counts[context][f"{side}_kinds"] = len(np.unique(grams[contexts == context]))
    keys = np.array(sorted(counts))
    statistics = {f"{side}_{name}": np.array([counts[key].get(f"{side}_{name}", 0) for key in keys])
                  for side in ("allowed", "blocked") for name in ("seen", "total", "kinds")}
    found = log_ratios([x.encode() for x in asked], keys, statistics)
    assert found == pytest.approx([slow_log_ratio(x, allowed, blocked) for x in asked])


def test_unlisted_addresses_follow_their_like(spark):
    # Made-up addresses. Half of the good and bad ones have no rule; they must be told by their words.
    rng = random.Random(3)
    good, bad = ["garden", "library", "school", "museum"], ["casino", "jackpot", "freecash", "winbig"]
    rows = [(k, f"http://{rng.choice(words)}-{rng.choice(words)}{rng.randint(1, 99)}.{top}/{rng.choice(words)}", fine)
            for k in range(1200) for words, fine in [(good, True) if k % 2 else (bad, False)] for top in [("org" if fine else "net") if k % 4 < 2 else "com"]]
    rows += rows[:50] + [(-1, None, True), (-2, "http://x.com/" + "a" * 300_000, True)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fine boolean")
    found = filter_urls(pages, RULES)
    assert found.count() == len(rows)
    unlisted = found.where("rule IS NULL AND page_id >= 0")
    assert unlisted.where((F.col("verdict") == ALLOW) == F.col("fine")).count() >= 0.98 * unlisted.count() > 580


def test_no_pages(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
