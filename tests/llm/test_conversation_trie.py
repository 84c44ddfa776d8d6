"""The prefix tree against one built in memory, and list ranking against a walk along the list."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from daybook.llm.conversation_trie import prefix_tree
from daybook.llm.list_ranking import rank_list
from daybook.session import ensure_checkpoint_dir

SCHEMA = "conv_id long, turn int, role string, text string"


def tree_in_memory(told: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in told.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for node, found in members.items():
        below = [other for other in members if other[:len(node)] == node]
        leaves = [other for other in below if not any(len(x) == len(other) + 1 and x[:-1] == other for x in below)]
        ends = sorted(conv_id for conv_id in found if len(told[conv_id]) == len(node))
        rows.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
                     sum(len(other) == len(node) + 1 for other in below), len(leaves),
                     sum((len(members[other]) - 1) * len(other[-1][1].split()) for other in below if other),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("short", [4, 10_000])
def test_random_conversations(spark, short):
    # Made-up turns with few different texts, so that many conversations begin alike.
    rng = random.Random(5)
    texts = ["yes", "no, not yet", "", "why  is\tthat so"]
    told = {conv_id: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(0, 5))] for conv_id in range(60)}
    rows = [(conv_id, turn, role, text or rng.choice(["", None])) for conv_id, turns in told.items() for turn, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(conv_id,) for conv_id in told], "conv_id long")
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA), ids, short)
    assert sorted(tuple(row) for row in found.collect()) == tree_in_memory(told)


def test_awkward_conversations(spark):
    # Made-up rows: a very long conversation and its copy but for the end, null turns, roles, texts and ids, repeated rows.
    rows = [(conv_id, turn, "user", f"turn {turn}") for conv_id in (1, 2) for turn in range(5000 + conv_id)]
    rows += [(3, None, None, None), (3, 1, "user", "turn 0"), (4, 0, None, ""), (4, 1, "user", "turn 0"), (4, 1, "user", "turn 0"), (None, 1, "user", "lost")]
    told = {1: 5001, 2: 5002, 3: 2, 4: 3}
    found = prefix_tree(spark.createDataFrame(rows, SCHEMA).withColumns({"node": F.lit("x"), "depth": F.lit("x")})).collect()
    by_node = {(row.conv_id, row.depth): row for row in found}
    assert len(found) == len(by_node) == 1 + 5002 + 3
    assert (by_node[1, 0].n_convs, by_node[1, 0].n_children, by_node[1, 0].n_leaves) == (len(told), 2, 2)
    assert by_node[1, 0].saved_tokens == 5001 * 2 + 2
    assert [by_node[2, 5002][3:7]] == [(1, 0, 1, 0)]
    assert by_node[1, 5001].ends_sha256 == hashlib.sha256(b"1").hexdigest()
    assert (by_node[3, 2].n_convs, by_node[4, 3].parent_conv_id) == (2, 3)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(empty).count() == 0
    alone = prefix_tree(empty, spark.createDataFrame([(7,), (9,), (None,)], "conv_id long")).collect()
    assert [tuple(row) for row in alone] == [(7, 0, None, 2, 0, 1, 0, hashlib.sha256(b"7,9").hexdigest())]


@pytest.mark.parametrize("size", [0, 1, 2, 500])
def test_list_ranking(spark, size):
    ensure_checkpoint_dir(spark)
    ids = random.Random(size).sample(range(10 * size + 1), size)
    links = spark.createDataFrame(list(zip(ids, [*ids[1:], -1], strict=False)), "id long, next long")
    assert dict(rank_list(links, short=20).collect()) == {name: k for k, name in enumerate(ids)}


def test_size_estimates_stay_small(spark, capsys):
    ensure_checkpoint_dir(spark)
    links = spark.range(500).selectExpr("id", "IF(id = 499, -1, id + 1) AS next")
    rank_list(links, short=20).explain("cost")
    sizes = re.findall(r"sizeInBytes=[\d.]+(?:E\+(\d+))?", capsys.readouterr().out)
    assert sizes and max(int(exponent or 0) for exponent in sizes) < 60
