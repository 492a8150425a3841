"""Prefix trie of conversations: which of them begin alike, and what each shared beginning saves.

A node is a distinct sequence of first turns. Its key combines hashes of its turns
and their places, so that the keys of a conversation are running sums, taken over
bands of ``BAND`` turns and then inside each band, however long the conversation.

Sums over subtrees roll up by bands of depth. A node hands its values to its
ancestors inside its band only, at most ``BAND`` of them. The first nodes of the
bands form a tree of their own that is ``BAND`` times as flat, in which the same
step completes their totals. Each completed total then goes to the ancestors in
the band above. So the rounds grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlot.operators.indexing import contiguous_index
from motorlot.session import materialize

BAND = 8


@dataclass
class Trie:
    nodes: DataFrame  # one row per node: node (its key), conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    ends: DataFrame  # node and conv_id of every conversation: the node that it ends at


def _band(depth: str = "depth") -> Column:
    return F.floor(F.col(depth) / BAND)


def _running_keys(turns: DataFrame, last: int) -> DataFrame:
    """``turns`` (conv_id, depth, a, b) with a and b combined over all turns of the conversation up to each."""
    combined = [F.bit_xor(c).over(Window.partitionBy("conv_id", "band").orderBy("depth")).alias(c) for c in ("a", "b")]
    inside = turns.withColumn("band", _band())
    if last < BAND:
        return inside.select("conv_id", "depth", "n_bytes", *combined)
    whole = inside.groupBy("conv_id", "band").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.lit(0).cast("long").alias("n_bytes"))
    whole = _running_keys(materialize(whole.withColumnRenamed("band", "depth"), "bands"), last // BAND)
    before = whole.select("conv_id", (F.col("depth") + 1).alias("band"), F.col("a").alias("a_before"), F.col("b").alias("b_before"))
    joined = inside.select("conv_id", "band", "depth", "n_bytes", *combined).join(before, ["conv_id", "band"], "left")
    return joined.select(
        "conv_id", "depth", "n_bytes", *[F.col(c).bitwiseXOR(F.coalesce(F.col(f"{c}_before"), F.lit(0))).alias(c) for c in ("a", "b")]
    )


def _subtree_sums(places: DataFrame, nodes: DataFrame, values: list[str], last: int) -> DataFrame:
    """``values`` of each node summed over its subtree.

    ``places`` has the node of every conversation at each depth; ``nodes`` has node,
    depth, a conversation that passes through it and the values.
    """
    paths = places.groupBy("conv_id", _band().alias("band")).agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("path"))
    paths = materialize(paths.select("conv_id", "band", F.col("path.node").alias("path")), "paths")
    sums = [F.sum(v).alias(v) for v in values]
    inside = nodes.withColumn("band", _band()).join(paths, ["conv_id", "band"])
    upward = F.explode(F.slice("path", F.lit(1), F.pmod("depth", F.lit(BAND)).cast("int") + 1)).alias("node")
    inside = inside.select(upward, *values).groupBy("node").agg(*sums)
    if last < BAND:
        return inside
    inside = materialize(inside, "sums")
    first = F.pmod("depth", F.lit(BAND)) == 0
    tops = nodes.where(first).select("node", "conv_id", _band().alias("depth")).join(inside, "node")
    tops = materialize(tops, "band-tops")
    totals = _subtree_sums(places.where(first).select("conv_id", "node", _band().alias("depth")), tops, values, last // BAND)
    completed = tops.select("node", "conv_id", (F.col("depth") - 1).alias("band")).join(totals, "node")
    passed = completed.join(paths, ["conv_id", "band"]).select(F.explode("path").alias("node"), *values)
    return inside.unionByName(passed).groupBy("node").agg(*sums)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; those with the same number are
    ordered by a hash of role and text. A null role or text is empty. Turns
    without a conversation id are left out. ``conversations`` (conv_id) adds
    those without turns, which end at the root. Repeated rows are turns like
    others. Of every node: ``conv_id``, its smallest conversation, and that of
    its parent; ``n_convs``, the conversations that begin with it; ``n_children``;
    ``n_leaves``, the nodes without children in its subtree, itself included;
    ``saved_tokens``, over its subtree, what storing each last turn once saves in
    UTF-8 bytes. The root has depth 0, no text and no parent. Without any
    conversation there is no node. Other columns are passed over.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(BAND), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    placed = contiguous_index(materialize(hashed, "turns"), ["turn", "a", "b"], "depth", ["conv_id"], start=1, data_type="long")
    placed = placed.select("conv_id", "depth", "n_bytes", *[F.xxhash64("depth", c).alias(c) for c in ("a", "b")])
    ids = placed.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    zero = F.lit(0).cast("long")
    starts = ids.distinct().select("conv_id", *[zero.alias(c) for c in ("depth", "n_bytes", "a", "b")])
    placed = materialize(placed.unionByName(starts), "placed-turns")
    last = placed.agg(F.max("depth")).first()[0] or 0
    places = materialize(_running_keys(placed, last).select("conv_id", "depth", "n_bytes", F.struct("depth", "a", "b").alias("node")), "places")

    nodes = places.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    nodes = materialize(nodes.select("*", "node.depth"), "nodes")
    # A node's parent is where its smallest conversation stood one turn before.
    above = places.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    nodes = materialize(nodes.join(above, ["conv_id", "depth"], "left"), "nodes-with-parents")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    # Stored, so that the join reads plain shuffles, whose large partitions Spark can split.
    parents = materialize(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parents")
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = materialize(nodes, "nodes-with-children")
    valued = nodes.select(
        "node", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_tokens")
    )
    totals = _subtree_sums(places, valued, ["n_leaves", "saved_tokens"], last)
    nodes = nodes.join(totals, "node").join(parents, "parent", "left")
    ends = places.groupBy("conv_id").agg(F.max("node").alias("node")).select("node", "conv_id")
    return Trie(
        nodes.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        ends,
    )
