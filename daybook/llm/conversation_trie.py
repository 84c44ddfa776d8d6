"""The prefix tree of a set of conversations, and what sharing common prefixes would save.

Conversations that begin with the same turns can be trained or served with those turns computed once. Each
distinct run of first turns is a node. Figures over whole subtrees come from an Euler tour: every node has an
arc in and an arc out, the list of arcs is ranked, and a subtree is what lies between a node's two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.llm.list_ranking import SHORT_LIST, rank_list
from daybook.llm.ordering import numbered, with_next
from daybook.llm.texts import schema_ddl, slices, to_batch
from daybook.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 4096
KEY = ["depth", "k1", "k2"]
DIGEST_COLUMNS = {"depth": "long", "k1": "long", "k2": "long", "ends_sha256": "string"}


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, read part by part in order, so a list of any length takes little memory."""
    key, digest = None, None
    for rows in slices(batches):
        done: dict[str, list] = {name: [] for name in DIGEST_COLUMNS}
        for *found, part in zip(*(rows[name] for name in (*KEY, "part")), strict=True):
            if found != key:
                if key:
                    for name, value in zip(DIGEST_COLUMNS, [*key, digest.hexdigest()], strict=True):
                        done[name].append(value)
                key, digest = found, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(part.encode())
        yield to_batch(done, DIGEST_COLUMNS)
    if key:
        yield to_batch({name: [value] for name, value in zip(DIGEST_COLUMNS, [*key, digest.hexdigest()], strict=True)}, DIGEST_COLUMNS)


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, k1, k2, p1, p2, words) of every run of first turns; p1 and p2 are the key of the run without its last turn.

    A key is the exclusive or of hashes of each turn with its depth, 128 bits in all. Such keys add up in any
    grouping, so a very long conversation is taken in stretches.
    """
    text, role = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", "role"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    told = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    placed = numbered(told, "conv_id", "turn", "digest").select(
        "conv_id", F.col("place").alias("depth"), F.floor(F.col("place") / STRETCH).alias("stretch"), "words",
        F.xxhash64("place", "digest").alias("h1"), F.xxhash64("digest", "place", F.lit(1)).alias("h2"))
    inside = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    keyed = placed.withColumns({"k1": F.bit_xor("h1").over(inside), "k2": F.bit_xor("h2").over(inside)}).checkpoint()
    so_far = Window.partitionBy("conv_id").orderBy("stretch")
    carried = (keyed.where(f"depth % {STRETCH} = {STRETCH - 1}")
               .select("conv_id", (F.col("stretch") + 1).alias("stretch"),
                       F.bit_xor("k1").over(so_far).alias("c1"), F.bit_xor("k2").over(so_far).alias("c2")))
    joined = keyed.join(carried, ["conv_id", "stretch"], "left").withColumns(
        {f"k{k}": F.col(f"k{k}").bitwiseXOR(F.coalesce(f"c{k}", F.lit(0))) for k in (1, 2)})
    return joined.select("conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"),
                         F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"), "words")


def _list_digests(ends: DataFrame) -> DataFrame:
    """(depth, k1, k2, ends_sha256) over the ids of the conversations that end at each node."""
    partitions = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = numbered(ends.select("conv_id", F.struct(*KEY).alias("node")), "node", "conv_id")
    parts = (listed.groupBy("node", F.floor(F.col("place") / STRETCH).alias("stretch"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part")))
    return (parts.select("node.*", "stretch", "part").repartition(partitions, *KEY).sortWithinPartitions(*KEY, "stretch")
            .mapInArrow(_digest_lists, schema_ddl(DIGEST_COLUMNS)))


def _arcs(nodes: DataFrame) -> DataFrame:
    """The nodes with their parent, their number of children, and what follows their arc in and their arc out.

    Arc 2n leads into node n and arc 2n + 1 out of it; -1 ends the tour. Children are visited by ``conv_id``.
    """
    parents = nodes.select(*KEY, F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.where("depth > 0").select("node", "conv_id", (F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2"))
    linked = below.join(parents, KEY).select("node", "conv_id", "parent", "parent_conv_id").checkpoint()
    siblings = with_next(linked, F.struct("parent", "node"), "parent", "conv_id").select(
        "node", "parent_conv_id", F.when(F.col("next.parent") == F.col("parent"), 2 * F.col("next.node"))
        .otherwise(2 * F.col("parent") + 1).alias("after_out"))
    firsts = linked.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"), F.min_by("node", "conv_id").alias("first"))
    return (nodes.join(siblings, "node", "left").join(firsts, "node", "left")
            .withColumns({"n_children": F.coalesce("n_children", F.lit(0)), "after_out": F.coalesce("after_out", F.lit(-1)),
                          "after_in": F.coalesce(2 * F.col("first"), 2 * F.col("node") + 1)}).checkpoint())


def _subtree_sums(tree: DataFrame, short: int) -> DataFrame:
    """(node, n_leaves, saved_tokens) over each node's subtree, as differences of sums along the tour."""
    arcs = tree.select(F.explode(F.array(
        F.struct((2 * F.col("node")).alias("id"), F.col("after_in").alias("next")),
        F.struct((2 * F.col("node") + 1).alias("id"), F.col("after_out").alias("next")))).alias("arc")).select("arc.*")
    own = tree.select("node", (F.col("n_children") == 0).cast("long").alias("leaves"),
                      ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    entering = F.col("id") % 2 == 0
    stops = (rank_list(arcs, short).select("id", "rank", F.shiftright("id", 1).alias("node"), F.floor(F.col("rank") / STRETCH).alias("stretch"))
             .join(own, "node").withColumns({name: F.when(entering, F.col(name)).otherwise(0) for name in ("leaves", "saved")})).checkpoint()
    inside, over = Window.partitionBy("stretch").orderBy("rank"), Window.orderBy("stretch")
    # One short row for each stretch of the tour.
    totals = stops.groupBy("stretch").agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
    before = totals.select("stretch", (F.sum("l").over(over) - F.col("l")).alias("l"), (F.sum("s").over(over) - F.col("s")).alias("s"))
    summed = stops.select("node", "id", "stretch", "leaves", "saved", F.sum("leaves").over(inside).alias("leaves_to"),
                          F.sum("saved").over(inside).alias("saved_to")).join(before, "stretch")

    def between(name: str, base: str) -> Column:
        reached = F.col(f"{name}_to") + F.col(base)
        return F.sum(F.when(entering, F.col(name) - reached).otherwise(reached))

    return summed.groupBy("node").agg(between("leaves", "l").alias("n_leaves"), between("saved", "s").alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, short: int = SHORT_LIST) -> DataFrame:
    """One row per node of the prefix tree of (conv_id, turn, role, text).

    A node of depth d stands for the conversations that begin with the same d turns, role and text alike; the root
    has depth 0. Columns: conv_id (the smallest of them), depth, parent_conv_id (that of the parent; null for the
    root), n_convs, n_children, n_leaves (of its subtree), saved_tokens (words that need no second pass if every
    node of the subtree is computed once) and ends_sha256 (hash of the ids of the conversations that end here).

    Turns are taken by ``turn``, nulls first, and equal ones in an order of their own that never changes. A null role
    or text is empty. ``conversations`` may name further conversations by ``conv_id``; those without turns end at the
    root. Rows without a conv_id are left out, repeated rows are turns like others, other columns are ignored, and
    no conversation gives no node.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    prefixes = _prefixes(turns).checkpoint()
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last"))
    if conversations is not None:
        nowhere = F.struct(*(F.lit(0).cast("long").alias(name) for name in KEY))
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), nowhere.alias("last"))
        last = last.unionByName(named).groupBy("conv_id").agg(F.max("last").alias("last"))
    ends = last.select("conv_id", "last.*").checkpoint()
    shared = prefixes.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
                                        F.max("p1").alias("p1"), F.max("p2").alias("p2"))
    none = F.lit(0).cast("long")
    root = (ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
            .withColumns({name: none for name in (*KEY, "words", "p1", "p2")}))
    nodes = shared.unionByName(root).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    tree = _arcs(nodes)
    return (tree.join(_subtree_sums(tree, short), "node").join(_list_digests(ends), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
