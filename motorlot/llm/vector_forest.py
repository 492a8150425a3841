"""Nearest vectors by cosine with a forest of sorted hash strings.

Each tree hashes a vector to a string of ``BITS`` signs of random projections and
keeps the strings sorted, so that all vectors sharing a prefix lie side by side.
A query descends to the longest prefix that any vector shares with it, then goes up
one bit at a time in all trees at once and scores the vectors that come in. It
stops once a vector as near as the worst of its best would have been missed by all
trees with a probability of at most ``MISS``: near neighbours end the search at
long prefixes, and vectors without any make it look at many.

The vectors are dealt to shards by a hash of their id; each shard is a forest of
bounded size, and every query visits every shard. The queries of a shard are
streamed past it, and only its best vectors for each query leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value

ship_by_value(__name__)

TREES, BITS = 64, 32
MISS = 0.1
# Vectors in a shard at most, about; a forest takes 1 KB a vector beside the vector itself.
SHARD_ROWS = 200_000
# Vectors hashed at once.
_CHUNK = 4096


def _stop_scores() -> np.ndarray:
    """For each prefix length, the cosine from which on at most ``MISS`` of such neighbours are in no tree's prefix."""
    one_tree = 1 - MISS ** (1 / TREES)
    return np.array([-2.0] + [math.cos(math.pi * (1 - one_tree ** (1 / n))) for n in range(1, BITS + 1)])


class Forest:
    """The sorted hash strings of all trees over some vectors, and the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Of vectors with the same id, only the smallest counts.
        order = np.lexsort((*vectors.T[::-1], ids))
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
        self.ids, self.vectors = ids[order], vectors[order]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.unit = (self.vectors / self.norms[:, None]).astype(np.float32)
        self.planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], TREES * BITS), np.float32)
        # One sorted array holds all trees: the tree's number stands before its strings.
        strings = self.strings(self.unit).T.ravel()
        places = np.argsort(strings, kind="stable")
        self.sorted, self.rows = strings[places], (places % len(self.ids)).astype(np.int32)
        self.stops = _stop_scores()

    def strings(self, unit: np.ndarray) -> np.ndarray:
        out = np.empty((len(unit), TREES), np.uint64)
        for k in range(0, len(unit), _CHUNK):
            signs = (unit[k : k + _CHUNK] @ self.planes > 0).reshape(-1, TREES, BITS)
            out[k : k + _CHUNK] = np.packbits(signs, axis=2).view(">u4")[:, :, 0]
        return out | (np.arange(TREES, dtype=np.uint64) << np.uint64(BITS))

    def _longest_prefix(self, strings: np.ndarray) -> int:
        """Bits of the longest prefix that a vector shares with the query in some tree."""
        at = np.searchsorted(self.sorted, strings)
        beside = np.stack([self.sorted[np.maximum(at - 1, 0)], self.sorted[np.minimum(at, len(self.sorted) - 1)]])
        differing = int((beside ^ strings).min())
        return max(0, BITS - differing.bit_length())

    def search(self, query_id: int, query: np.ndarray, unit: np.ndarray, strings: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``k`` nearest found, nearest first, ties to smaller ids."""
        seen = self.ids == query_id
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for length in range(self._longest_prefix(strings), -1, -1):
            rest = np.uint64((1 << (BITS - length)) - 1)
            begin = np.searchsorted(self.sorted, strings & ~rest)
            sizes = np.searchsorted(self.sorted, strings | rest, side="right") - begin
            steps = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
            reached = np.zeros(len(seen), bool)
            reached[self.rows[steps]] = True
            new = np.flatnonzero(reached & ~seen)
            seen |= reached
            rows, scores = np.append(rows, new), np.append(scores, self.unit[new] @ unit)
            if len(rows) >= k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                # Rounding must not decide between vectors that are equally near.
                near = scores >= worst - 1e-5
                rows, scores = rows[near], scores[near]
                if worst >= self.stops[length]:
                    break
        exact = (self.vectors[rows] * query).sum(axis=1) / (self.norms[rows] * np.sqrt((query**2).sum()))
        best = np.lexsort((self.ids[rows], -exact))[:k]
        return self.ids[rows[best]], exact[best]


def _answer(forest: Forest, ids: np.ndarray, queries: np.ndarray, k: int) -> pa.RecordBatch:
    unit = (queries / np.sqrt((queries**2).sum(axis=1))[:, None]).astype(np.float32)
    found = [forest.search(*query, k) for query in zip(ids.tolist(), queries, unit, forest.strings(unit))]
    sizes = [len(near) for near, _ in found]
    columns = [np.repeat(ids, sizes), np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _search(k: int):
    def run(batches):
        """In each shard its vectors come first, then the queries."""
        shard, held, forest, answered = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).cast(pa.int32()).to_numpy(zero_copy_only=False) for c in ("size", "shard", "is_query")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                size, number, is_query = keys[:, a].tolist()
                if (size, number) != shard:
                    shard, held, forest, answered = (size, number), [], None, None
                part = batch.slice(a, b - a)
                ids = part.column("id").to_numpy()
                vectors = part.column("vector").flatten().to_numpy().reshape(-1, size).astype(np.float64)
                if not is_query:
                    held.append((ids, vectors))
                elif held or forest:
                    if held:
                        forest = Forest(*(np.concatenate(x) for x in zip(*held)))
                        held = []
                    once = np.append(ids[0] != answered, ids[1:] != ids[:-1])
                    answered = ids[-1]
                    if once.any():
                        yield _answer(forest, ids[once], vectors[once], k)

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of every row with ``is_query``: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers). Score is
    the cosine in double precision; ties go to the smaller id. Null and zero
    vectors, those with null or non-finite components and rows without an id take
    no part. Only vectors of the same length are compared. Ids tell vectors apart:
    of rows with the same id one counts. Other columns are passed over, and a table
    without queries gives no rows.
    """
    vector = F.col("embedding") if "array<float>" in vectors.select("embedding").dtypes[0] else F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")).where("id is not null")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    # More vectors make both more and larger shards, up to the bound.
    n = vectors.count()
    shards = max(1, math.ceil(n / SHARD_ROWS), round(math.sqrt(n) / 50))
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "is_query": F.lit(False)})
    asked = rows.where("asks").withColumns({"shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1))), "is_query": F.lit(True)})
    both = dealt.unionByName(asked).drop("asks")
    # Queries with the same id follow each other, the one that counts first.
    sorted_shards = both.repartitionById(shards, "shard").sortWithinPartitions("size", "shard", "is_query", "id", "vector")
    found = sorted_shards.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
