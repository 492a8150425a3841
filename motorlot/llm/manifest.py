"""Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs to it.

The rows of a group are the leaves of a tree with three nodes in a run; the
groups' top nodes are the leaves of one more tree, whose top is the root. Nodes
are handled in superblocks of ``BLOCK`` neighbours. On the way up each block is
reduced to its top node, and the tops are blocks of a tree that is ``BLOCK``
times smaller. On the way down each block meets what lies outside of it, the
proof of its top node, in a cogroup that reduces the block again, completes the
proofs of its nodes and checks them. Blocks follow the order of the rows, so that
a group with a third of all rows is as many tasks as its size asks for.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.operators.indexing import contiguous_index
from motorlot.session import materialize

ship_by_value(__name__)

RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: per field ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(digest: str, proof: str) -> str:
    """The root that a row's digest leads to with its proof.

    A proof has the runs on the way to the root, separated by slashes; in each
    an asterisk stands for the node that was computed before.
    """
    for run in proof.split("/") if proof else ():
        digest = _hash(run.replace("*", digest))
    return digest


def _reduce(nodes: list[str], block: int) -> list[list[str]]:
    """All levels of a block, from its nodes to its top node.

    Only the first block of a tree can be the only one, which ends at a single
    node; a later one has as many levels as a full block, however few its nodes.
    """
    levels = [nodes]
    while len(levels) <= LEVELS if block else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + RUN])) for k in range(0, len(below), RUN)])
    return levels


def _top(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    tree, block = key
    top = _reduce(nodes.sort_values("place")["digest"].tolist(), block)[-1][0]
    return pd.DataFrame({"tree": [tree], "place": [block], "digest": [top]})


def _prove(key: tuple, nodes: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("place")
    proofs = [outside["proof"].iloc[0]]
    for below in reversed(_reduce(nodes["digest"].tolist(), key[1])[:-1]):
        runs = []
        for k in range(len(below)):
            begin = k - k % RUN
            run = "".join(below[begin:k]) + "*" + "".join(below[k + 1 : begin + RUN])
            above = proofs[k // RUN]
            runs.append(f"{run}/{above}" if above else run)
        proofs = runs
    return pd.DataFrame(
        {
            "tree": nodes["tree"],
            "place": nodes["place"],
            "item": nodes["item"],
            "digest": nodes["digest"],
            "proof": proofs,
            "subroot": outside["subroot"].iloc[0],
            "root": outside["root"].iloc[0],
            "folded": [fold(digest, proof) for digest, proof in zip(nodes["found"], proofs)],
        }
    )


_PROVED = "tree string, place long, item string, digest string, proof string, subroot string, root string, folded string"


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tops of their blocks, of blocks of these, and so on to one node for each tree."""
    levels = [nodes]
    while len(levels) == 1 or (levels[-1].agg(F.max("place")).first()[0] or 0) > 0:
        blocks = _blocks(levels[-1].select("tree", "place", "digest")).groupBy("tree", "block")
        levels.append(materialize(blocks.applyInPandas(_top, "tree string, place long, digest string"), "manifest-tops"))
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Proofs of the lowest level's nodes from those of each tree's top node (tree, place, proof, subroot, root)."""
    for nodes in reversed(levels[:-1]):
        if "item" not in nodes.columns:
            nodes = nodes.withColumns({"item": F.lit(None).cast("string"), "found": F.col("digest")})
        outside = tops.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
        tops = _blocks(nodes).groupBy("tree", "block").cogroup(outside.groupBy("tree", "block")).applyInPandas(_prove, _PROVED)
    return tops


def prove_rows(rows: DataFrame) -> DataFrame:
    """The proof of every row: source, doc_id, leaf, subroot, root, proof and folded_root.

    ``rows`` has ``source``, the group, ``doc_id`` (long), which orders the rows
    of a group, ``leaf``, the digest of a row when the manifest was made, and
    ``found``, its digest now. The row is unchanged if ``folded_root``, computed
    from ``found`` and the proof, equals ``root``. Nulls are a group of their own
    and come first, as do null ids. Rows with the same id follow their digests, and
    repeated rows are leaves like others. Other columns are passed over; no rows
    give no proofs.
    """
    # A letter before the name keeps the null group apart from the empty name, and first.
    named = F.coalesce(F.concat(F.lit("s"), F.col("source").cast("string")), F.lit(""))
    leaves = materialize(rows.select(named.alias("tree"), "doc_id", F.col("leaf").alias("digest"), "found"), "manifest-leaves")
    leaves = contiguous_index(leaves, ["doc_id", "digest", "found"], "place", ["tree"], data_type="long")
    groups = _climb(leaves.select("tree", "place", F.col("doc_id").cast("string").alias("item"), "digest", "found"))

    subroots = contiguous_index(groups[-1].select("tree", "digest"), ["tree"], "place", data_type="long")
    subroots = subroots.select(F.lit("").alias("tree"), "place", F.col("tree").alias("item"), "digest", F.col("digest").alias("found"))
    whole = _climb(subroots)
    root = whole[-1].select("tree", "place", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    proved = _descend(whole, root)
    tops = proved.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root")

    return _descend(groups, materialize(tops, "manifest-subroots")).select(
        F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("source"),
        F.col("item").cast("long").alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        F.col("folded").alias("folded_root"),
    )
