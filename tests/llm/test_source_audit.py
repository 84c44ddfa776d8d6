"""The audit of sources against exact counts in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daybook.llm import source_audit
from daybook.llm.source_audit import audit_sources, count_shard, shares

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string"


def words(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda x: x[0].lower(), word) for word in WORD.findall(text or "")]


def audit_in_memory(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        counts[lang or "", source or ""].update(words(text))
        documents[lang or ""].update(set(words(text)))
    for lang, found in documents.items():
        kept = [word for word, n in found.items() if n >= least]

        def share(own: Counter, kept=kept) -> dict[str, int]:
            total = sum(own[word] for word in kept) + len(kept)
            return {word: 1 + 10**9 * (own[word] + 1) // total for word in kept}

        own = {source: counts[name, source] for name, source in counts if name == lang}
        whole = share(sum(own.values(), Counter()))
        parts = {source: share(found) for source, found in own.items()}
        for source, p in parts.items():
            pairs = [(other, sum((p[w] - q[w]) ** 2 // q[w] for w in kept)) for other, q in parts.items() if other != source]
            terms = [(w, (p[w] - whole[w]) ** 2 // whole[w]) for w in kept if own[source][w] and p[w] > whole[w]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, k + 1) for k, (item, value) in enumerate(ranked[:top if part == "term" else None])]
    return sorted(out)


def test_random_texts(spark, monkeypatch):
    # Made-up texts; small shards, so that several meet.
    monkeypatch.setattr(source_audit, "SHARD_BYTES", 2_000)
    rng = random.Random(11)
    vocabulary = ["tree", "Tree", "treehouse", "treehouses", "tr", "é", "É", "Straße", "東京", "x" * 40, "x" * 41, "abcdefgh", "abcdefghijklmnop"]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "B", "", None]),
             rng.choice(" ,7-\n").join(rng.choices(vocabulary[:rng.randint(1, 13)], k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "silent", None), ("en", "silent", "123 ?"), ("xx", "only", "one two"), ("xx", "other", "two")]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).withColumns({"term": F.lit("x"), "n": F.lit("x")}), top=5)
    assert sorted(tuple(row) for row in found.collect()) == audit_in_memory(rows, 3, 5)


def test_texts_without_words(spark):
    found = audit_sources(spark.createDataFrame([("en", "a", ""), ("en", "b", None)], SCHEMA)).collect()
    assert sorted(tuple(row) for row in found) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("texts", [["a" * 100_000 + " b", "a" * 100_000, "a" * 99_999], ["ab", "ab", "b"], ["", "-", ""]])
def test_pointers_count_like_words(texts):
    terms, term, group, n, docs = count_shard(pa.array(["left out", *texts])[1:], np.arange(len(texts)))
    found = {(terms[t].decode(), int(g)): (int(k), int(d)) for t, g, k, d in zip(term, group, n, docs, strict=True)}
    assert found == {(word, g): (k, 1) for g, text in enumerate(texts) for word, k in Counter(words(text)).items()}
    assert terms == sorted(terms)


def test_shares_do_not_overflow():
    counts, total = [0, 5, 10**12, 10**15 - 1], 10**15
    assert shares(np.array(counts), np.array(total)).tolist() == [1 + 10**9 * (n + 1) // total for n in counts]
