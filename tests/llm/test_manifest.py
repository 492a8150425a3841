"""Proofs of a dataset's rows against a plain computation of the whole tree."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from motorlot.llm import manifest

SCHEMA = "doc_id long, source string, leaf string, found string, tree string, place int"


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """Top node of the leaves and each leaf's proof."""
    level, proofs, at = leaves, [[] for _ in leaves], list(range(len(leaves)))
    while len(level) > 1:
        for k, place in enumerate(at):
            begin = place - place % 3
            proofs[k].append("".join([*level[begin:place], "*", *level[place + 1 : begin + 3]]))
            at[k] = place // 3
        level = [_hash(*level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], ["/".join(p) for p in proofs]


def test_proofs_match_the_whole_tree(spark, monkeypatch):
    # Blocks of nine, so that the largest group has several levels of them.
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 9)
    sizes = {None: 1, "": 9, "a": 100, "b": 10, "é": 3}
    rows = [(k, source, _hash(f"{source}{k}"), _hash(f"{source}{k}" + "x" * (k % 7 == 0)), "other", 5) for source, n in sizes.items() for k in range(n)]
    found = manifest.prove_rows(spark.createDataFrame(rows[::-1], SCHEMA)).collect()
    assert len(found) == len(rows)

    groups = {s: _tree([r[2] for r in rows if r[1] == s]) for s in sizes}
    root, tops = _tree([groups[s][0] for s in sizes])
    above = dict(zip(sizes, tops))
    for r in found:
        proof = "/".join(p for p in (groups[r.source][1][r.doc_id], above[r.source]) if p)
        assert (r.leaf, r.subroot, r.root, r.proof) == (_hash(f"{r.source}{r.doc_id}"), groups[r.source][0], root, proof)
        assert (r.folded_root == root) == (r.doc_id % 7 != 0)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, "a", "1", "1", "", 0), (None, "a", "1", "1", "", 0), (2, "a", "2", "3", "", 0), (2, "a", "2", "2", "", 0)]
    found = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.folded_root == r.root) for r in found) == [("2", False), ("2", True), ("None", True), ("None", True)]
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0
    lone = manifest.prove_rows(spark.createDataFrame(rows[:1], SCHEMA)).first()
    assert (lone.subroot, lone.root, lone.proof) == ("1", "1", "")


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("é", None), ("", "é"), (None, "é"), ("a", "bc"), ("ab", "c")]
    frame = spark.createDataFrame(rows, "a string, b string").select(manifest.row_digest(F.col("a"), F.col("b")).alias("d"))
    expected = [_hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in row)) for row in rows]
    assert [r.d for r in frame.collect()] == expected and len(set(expected)) == len(rows)
