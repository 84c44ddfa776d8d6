"""Operators with one right answer, against brute-force versions on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.llm import decontamination, hilbert_shards, packing, recompression, signature_trees, site_lines
from daybook.llm.components import connected_components
from daybook.session import ensure_checkpoint_dir


def merged(nodes, links):
    """Smallest reachable node by following links until nothing changes."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components(spark):
    rng = random.Random(1)
    edges = [(rng.randint(0, 200), rng.randint(0, 200)) for _ in range(150)] + [(k, k + 1) for k in range(300, 340)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = merged({n for edge in edges if edge[0] != edge[1] for n in edge}, [e for e in edges if e[0] != e[1]])
    assert found == want


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 1_000_000), (5, 80, 1_000_000), (2, 60, 500)])
def test_similar_documents(spark, size, percent, block):
    rng = random.Random(size)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([1, 2, 4, 12, 40, 150]))]
        for _ in range(10):
            copy = [f"W{rng.randint(0, 400)}" if rng.random() < 0.02 else w for w in base]
            texts.append(" ".join(copy[:len(copy) - rng.randint(0, 2)]))
    rows = list(enumerate(texts))

    def runs(text):
        words = text.lower().split()
        return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()

    sets = [runs(text) for text in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    found = signature_trees.group_similar(spark.createDataFrame(rows, "doc_id long, text string"), size, percent, block).collect()
    assert {row.doc_id: row.component_id for row in found} == merged(range(len(sets)), links)
    assert {row.doc_id: row.n_shingles for row in found} == {k: len(s) for k, s in enumerate(sets)}


def test_near_copies_are_sent_in_proportion_to_their_number(spark):
    ensure_checkpoint_dir(spark)

    def rows_sent(copies):
        # A made-up group of near copies: any two of them that meet are linked. Twenty others are like none.
        sent = []

        def compare(tasks):
            tasks = tasks.checkpoint()
            sent.append(tasks.count())
            group = Window.partitionBy("area", "first", "second")
            return (tasks.where("doc_id >= 20").withColumn("a", F.min("doc_id").over(group)).select("a", F.col("doc_id").alias("b")).where("a <> b"))

        members = spark.range(copies).selectExpr("id AS doc_id", "7L AS area", "100 + id % 20 AS n")
        links = signature_trees.join_members(members, compare, 80, block=4000)
        assert {row.component for row in connected_components(links).collect()} == {20}
        return sum(sent)

    few, many = rows_sent(600), rows_sent(2400)
    assert many < 4.5 * few


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_the_keys_they_must(percent):
    rng = np.random.default_rng(percent)
    for _ in range(4000):
        union = np.unique(rng.integers(0, 1 << 64, int(np.exp(rng.uniform(0, 7))) + 1, np.uint64))
        apart = rng.permutation(len(union))[:len(union) * (100 - percent) // 100]
        cut = rng.integers(0, len(apart) + 1)
        one, two = np.delete(union, apart[:cut]), np.delete(union, apart[cut:])
        shared = len(np.intersect1d(signature_trees.part_keys(one, percent), signature_trees.part_keys(two, percent)))
        assert shared >= max(signature_trees.needed_parts(x, percent) for x in (one, two))


def test_near_copies_are_mostly_kin():
    rng = np.random.default_rng(5)
    text = np.unique(rng.integers(0, 1 << 64, 1000, np.uint64))
    copies = [np.unique(np.r_[rng.permutation(text)[20:], rng.integers(0, 1 << 64, 20, np.uint64)]) for _ in range(200)]
    strangers = [np.unique(rng.integers(0, 1 << 64, size, np.uint64)) for size in range(1, 201)]
    assert sum(signature_trees.kin_of(copy) == signature_trees.kin_of(text) for copy in copies) > 150
    assert len({signature_trees.kin_of(other) for other in strangers}) == 200


def test_repeated_passages(spark):
    rng = random.Random(3)
    passages = [[f"p{rng.randint(0, 5)}" for _ in range(rng.randint(5, 60))] for _ in range(6)] + [["same"] * 45, ["a", "b"] * 30]
    rows = []
    for k in range(60):
        words = [w for _ in range(rng.randint(0, 5)) for w in rng.choice([*passages, [f"u{rng.randint(0, 999)}" for _ in range(9)]])]
        rows.append((k, " ".join(words)))
    rng.shuffle(rows)
    found = {row.doc_id: row for row in recompression.remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(5), with_text=True).collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        words = text.split()
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        row = found[doc_id]
        assert (row.n_words, row.n_removed, row.text) == (len(words), len(gone), kept)
        assert row.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_packing_returns_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's don't we'll", "Café café 東京 123 4.5", "<|endoftext|> x<|startoftext|>y", "a b c\x1cd\x85e", None, "",
             "long words " * 3000, "\U0001f600\U0001f600 !!??", "TAB\tand\nline"]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), length=64, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.start)
        assert b"".join(row.ids for row in pieces) == ids.tobytes()
        assert all(zlib.crc32(row.ids) == row.ids_crc32 and row.doc_tokens == len(ids) for row in pieces)
    stream = sorted((row.sequence_id, row.offset, row.length) for row in rows)
    assert all(a[0] * 64 + a[1] + a[2] == b[0] * 64 + b[1] for a, b in zip(stream, stream[1:], strict=False))


def test_word_by_word_ids_equal_those_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(8)
    # Made-up texts of characters that tokenizers treat in special ways: marks, joined accents, odd case pairs, other scripts.
    alphabet = ["a", "B", "the", "ING", "e\u0301", "É", "İ", "I\u0307", "ß", "ẞ", "ﬁ", "ſ", "K", "ª", "ñ", ".", ",", "'", "'S", "’", "-", "9", "½", "東",
                "\u200b", "\u00ad", "\u00a0", "\x85", "\x1c", " ", " ", " ", "\n", "<|endoftext|>", "\U0001f600", "\u0300", "ǅ", "µ"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(4000)]
    found = packing.encode(texts, path, {})
    whole = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    assert [x.tolist() for x in found] == [[*x.ids, packing.END_ID] for x in whole]


def edit_distance(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any stretch of ``text``."""
    row = [0] * (len(text) + 1)
    for k, char in enumerate(item, 1):
        new = [k]
        for j, other in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (char != other)))
        row = new
    return min(row)


def test_quoted_items(spark):
    rng = random.Random(4)
    letters = "abcdefgh "
    items = ["".join(rng.choices(letters, k=rng.randint(30, 120))).strip() for _ in range(12)]
    texts = []
    for k in range(80):
        quote = list(items[k % 12])
        for _ in range(rng.choice([0, 1, 3, 6, 12])):
            quote[rng.randrange(len(quote))] = rng.choice(["", "x", "yz"])
        texts.append("".join(rng.choices(letters, k=rng.randint(0, 60))) + "".join(quote).upper() + "".join(rng.choices(letters, k=rng.randint(0, 60))))
    found = {(row.doc_id, row.item_id): row for row in decontamination.find_quoted_items(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block_chars=400).collect()}
    want = {(d, i): edits for d, text in enumerate(texts) for i, item in enumerate(items)
            if (edits := edit_distance(item, text.lower())) <= decontamination.edit_budget(len(item))}
    assert {key: row.edits for key, row in found.items()} == want and len(want) > 20
    for (d, i), row in found.items():
        assert edit_distance(items[i], texts[d][row.doc_start:row.doc_end].lower()) == row.edits


@pytest.mark.parametrize("pattern", ["-", "-=", "+----"])
def test_items_in_very_long_runs(pattern):
    # Made-up items with ruled lines, as tables in plain text have them, against a text that is one long ruled line.
    items = [(k, f"total {k} " + (pattern * 40)[:20 + k % 40]) for k in range(200)] + [(200, (pattern * 40)[:40])]
    index = decontamination.index_items(items)
    text = "x" + pattern * (100_000 // len(pattern)) + "total 7 " + pattern * 60
    began = time.process_time()
    found = {item: (start, end, edits) for item, start, end, edits, _ in decontamination.find_items(text, index)}
    assert time.process_time() - began < 30
    assert found[7] == (100_001, 100_001 + len(items[7][1]), 0)
    assert found[200] == (1, 41, 0)


def test_curve_visits_every_cell_by_single_steps(spark):
    cells = spark.range(1 << 9).selectExpr("int(id % 8) AS x", "int(id / 8) % 8 AS y", "int(id / 64) AS z")
    rows = cells.select("x", "y", "z", hilbert_shards.hilbert_index([F.col(c) for c in "xyz"], 3).alias("h")).orderBy("h").collect()
    assert [row.h for row in rows] == list(range(1 << 9))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in zip(rows, rows[1:], strict=False))


def test_shards_are_even_and_gapless(spark):
    frame = spark.range(1003).selectExpr("id AS doc_id", "repeat('x', int(id % 7) * 40) AS text", "'en' AS lang",
                                         "if(id % 3 = 0, 'hot', string(id % 20)) AS source")
    rows = hilbert_shards.shard_documents(frame).collect()
    slots = {}
    for row in rows:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(16)) and {len(s) for s in slots.values()} == {62, 63}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    edges = sorted((min(r.curve_index for r in rows if r.shard == s), max(r.curve_index for r in rows if r.shard == s)) for s in slots)
    assert all(a[1] <= b[0] for a, b in zip(edges, edges[1:], strict=False))


@pytest.mark.parametrize("count", [5, 16, 157])
def test_shards_are_even_cuts_of_the_curve(spark, count):
    # Made-up rows with null and repeated texts, ids and sources.
    texts = [None, "", "größe", "same text", "x" * 5000]
    rows = [(None if k % 50 == 7 else k // 2, texts[k % 5], "en" if k % 3 else None, ("hot", None, "b")[k % 7 % 3]) for k in range(count)]
    found = hilbert_shards.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    data = [(text or "").encode() for _, text, _, _ in rows]
    assert (sorted(((row.doc_id, row.size, row.text_crc32) for row in found), key=str)
            == sorted(((row[0], len(d) + 1, zlib.crc32(d)) for row, d in zip(rows, data, strict=True)), key=str))
    placed = sorted(found, key=lambda row: (row.shard, row.slot))
    cuts = [(shard, slot) for shard in range(16) for slot in range((shard + 1) * count // 16 - shard * count // 16)]
    assert [(row.shard, row.slot) for row in placed] == cuts
    along = [(row.curve_index, row.text_crc32) for row in placed]
    assert [index for index, _ in along] == sorted(index for index, _ in along)
    # Equal texts of one cell stand next to each other.
    assert len(set(along)) == sum(a != b for a, b in zip(along, [None, *along], strict=False))


@pytest.mark.parametrize("edited", [False, True])
def test_a_page_copied_by_a_third_of_its_site_stays_readable(spark, edited):
    rng = random.Random(5)

    def lines(count):
        return [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(count)]

    story, rows = lines(12), []
    for k in range(300):
        text = list(story) if k % 3 == 0 else lines(6)
        if k % 3 == 0 and edited:
            text[rng.randrange(12)] += f" edit{k}"
        rows.append((k, "\n".join(["Home | About", *text]), "en", "news", 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = corpus_pipeline.drop_boilerplate_lines(spark, docs, "").checkpoint()
    assert {row.doc_id: row.text for row in cleaned.collect()} == {k: text.removeprefix("Home | About\n") for k, text, *_ in rows}
    kept = corpus_pipeline.keep_one_of_similar(spark, cleaned, "").select("doc_id").collect()
    assert sorted(row.doc_id for row in kept) == [0] + [k for k in range(300) if k % 3]


def test_rare_site_lines_go_from_large_and_small_sites(spark):
    rng = random.Random(6)

    def lines(count):
        return [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) for _ in range(count)]

    mirrored = lines(5)
    rows = [(["Subscribe now"] if k % 50 == 0 else []) + lines(4) + (["Said once or twice"] if k in (7, 8) else []) for k in range(700)]
    rows = [("large", text) for text in rows]
    for k in range(12):
        rows += [(f"small{k}", [*lines(4), *(["All rights reserved"] if n == 0 else [])]) for n in range(8)]
        rows.append((f"small{k}", mirrored))
    docs = spark.createDataFrame([(k, "\n".join(text), site) for k, (site, text) in enumerate(rows)], "doc_id long, text string, source string")
    found = {row.doc_id: row.text for row in site_lines.drop_site_lines(docs).collect()}
    gone = {"Subscribe now", "All rights reserved"}
    assert found == {k: "\n".join(line for line in text if line not in gone) for k, (_, text) in enumerate(rows)}


def test_site_lines_go_only_where_their_site_repeats_them(spark):
    rows = [(k, f"own line {k}\n Home | About \n\nlast {k}", "shop") for k in range(40)]
    rows += [(100 + k, "Home | About\nmore" if k == 0 else f"text {k}", "blog") for k in range(40)]
    found = {row.doc_id: row for row in site_lines.drop_site_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[3].text == "own line 3\n\nlast 3" and (found[3].lines_total, found[3].lines_dropped) == (4, 1)
    assert found[100].text == "Home | About\nmore" and found[100].lines_dropped == 0


def test_site_lines_equal_a_plain_count(spark):
    rng = random.Random(9)
    # Made-up pages that are no copies of each other: many lines of their own, and some that the site repeats more or less often.
    rows = []
    for k in range(400):
        own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(8)) for _ in range(12)]
        repeated = [f"{'a longer line that comes back' if n % 2 else 'heading'} {n}" for n in range(30) if rng.random() < n / 150]
        rows.append((k, "\n".join(rng.sample(own + repeated, len(own + repeated))), "big" if k % 4 else "other"))
    found = {row.doc_id: row.text for row in site_lines.drop_site_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_ratio=0.03).collect()}
    for site in ("big", "other"):
        pages = {k: text.split("\n") for k, text, name in rows if name == site}
        on = Counter(line for lines in pages.values() for line in set(lines))
        gone = {line for line, n in on.items() if n >= 3 and n > (0.03 if len(line.split()) > 3 else 0.09) * len(pages)}
        assert {k: found[k] for k in pages} == {k: "\n".join(line for line in lines if line not in gone) for k, lines in pages.items()}
        assert 10 < len(gone) < 28


def test_pages_alike_through_boilerplate_keep_what_is_their_own(spark):
    # Made-up site: every page has the same twenty lines and one of its own; the last holds nothing else.
    shared = [" ".join(f"menu{n}-{k}" for k in range(10)) for n in range(20)]
    own = [" ".join(f"page{k}-{n}" for n in range(12)) for k in range(200)]
    rows = [(k, "\n".join([*shared, line]), "en", "shop", 0) for k, line in enumerate(own)] + [(200, "\n".join(shared), "en", "shop", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    cleaned = corpus_pipeline.drop_boilerplate_lines(spark, docs, "").checkpoint()
    assert {row.doc_id: row.text for row in cleaned.collect()} == dict(enumerate([*own, "\n".join(shared)]))
    assert corpus_pipeline.keep_one_of_similar(spark, cleaned, "").count() == 201
