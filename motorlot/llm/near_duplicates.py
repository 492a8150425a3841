"""Similarity join of texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are joined by grouping and go on as one. Each set
gets MinHash values; sets that agree in a whole band of them meet in a bucket.
Pairs in a bucket are compared a few MinHash values at a time, and a pair is
dropped as soon as the posterior probability that it reaches the threshold
falls below a tolerance. The similarity of the remaining pairs is computed
exactly. Large buckets are split into blocks that are compared two by two, and
tasks return links per text, not pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.llm.components import connected_components
from motorlot.llm.quality_rules import at_most
from motorlot.llm.textblocks import byte_table, find_words, mix, run_hashes, set_aside, span_hashes, text_blocks, utf8, window_hashes
from motorlot.operators.indexing import number_rows
from motorlot.session import materialize

ship_by_value(__name__)

NGRAM = 5
THRESHOLD = 0.8
# A pair at the threshold shares none of the bands with a probability of 5 in 100,000.
BANDS, BAND_ROWS = 25, 5
# A pair is dropped when it reaches the threshold with less than this probability.
TOLERANCE = 1e-6
# Texts of a bucket that are compared at once.
BLOCK = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = byte_table(r"[0-9a-z]")
_VALUES = BANDS * BAND_ROWS
_FACTORS = mix(np.arange(1, 2 * _VALUES + 1, dtype=np.uint64)).astype(np.uint32)


def ngram_sets(column: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's word n-grams; a shorter text is one n-gram, and no words give none."""
    data, offsets = utf8(column)
    data = _LOWER[data]
    starts, ends, first = find_words(data, offsets, _WORD)
    words = span_hashes(data, starts, ends)
    grams = window_hashes(words, NGRAM)
    whole = run_hashes(words, first[:-1], first[1:])
    sets = []
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        own = grams[a : b - NGRAM + 1] if b - a >= NGRAM else whole[k : k + min(1, b - a)]
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def _sketch(batches):
    """Row number, key of the n-gram set and MinHash values of each text with words."""
    for batch in text_blocks(batches):
        sets = ngram_sets(batch.column("text"))
        at = [k for k, own in enumerate(sets) if len(own)]
        if not at:
            continue
        joined = np.concatenate([sets[k] for k in at])
        bounds = np.concatenate([[0], np.cumsum([len(sets[k]) for k in at])])
        keys = run_hashes(joined, bounds[:-1], bounds[1:]).view(np.int64)
        short = (joined >> np.uint64(32)).astype(np.uint32)
        values = np.empty((len(at), _VALUES), np.uint16)
        for k in range(_VALUES):
            hashed = (short ^ _FACTORS[2 * k]) * (_FACTORS[2 * k + 1] | np.uint32(1))
            # The smallest hash starts with zeros; its lower bits tell it apart.
            values[:, k] = np.minimum.reduceat(hashed, bounds[:-1])
        bands = values.reshape(len(at) * BANDS, BAND_ROWS).astype(np.uint64)
        band = np.tile(np.arange(BANDS, dtype=np.uint64), len(at))
        for k in range(BAND_ROWS):
            band = mix(band * np.uint64(65599) + bands[:, k] + np.uint64(1))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row").take(pa.array(at)),
                pa.array(keys),
                pa.array([row.tobytes() for row in values], pa.binary()),
                pa.array(list(band.view(np.int64).reshape(-1, BANDS)), pa.list_(pa.int64())),
            ],
            ["row", "key", "sketch", "bands"],
        )


def _with_sets(batches):
    for batch in text_blocks(batches):
        sets = pa.array([own.tobytes() for own in ngram_sets(batch.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("row"), sets], ["row", "grams"])


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each number n of compared MinHash values, the matches a pair needs to stay in.

    With every similarity equally likely beforehand, m matches out of n give a
    similarity of at least t with the probability of at most m successes in
    n + 1 trials of probability t.
    """
    return [next(m for m in range(n + 2) if at_most(m, n + 1, threshold) >= tolerance) for n in range(_VALUES + 1)]


def exact_similarity(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of the pairs (left[i], right[i]) of sets."""
    sizes = np.array([len(s) for s in sets], np.float64)
    joined, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes.astype(int))
    order = np.argsort(joined, kind="stable")
    joined, owner = joined[order], owner[order]
    number = np.concatenate([[0], np.cumsum(joined[1:] != joined[:-1])])
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(number[-1]) + 1, 8192):  # n-grams by the thousand, to bound the matrix
        a, b = np.searchsorted(number, [begin, begin + 8192])
        table = np.zeros((len(sets), 8192), np.float32)
        table[owner[a:b], number[a:b] - begin] = 1
        common += table @ table.T
    shared = common[left, right]
    return shared / (sizes[left] + sizes[right] - shared)


def _link_group(band: int, blocks: np.ndarray, rows: np.ndarray, copies: np.ndarray, sketches: np.ndarray, grams: list, needed: list[int]):
    """Links among the texts of one bucket, or between two of its blocks: row, linked texts, linked documents, smallest row reached."""
    if blocks.min() == blocks.max():
        left, right = np.triu_indices(len(rows), 1)
    else:
        sides = np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks != blocks.min())
        left, right = (x.ravel() for x in np.meshgrid(*sides))
    matches = np.zeros(len(left), np.int64)
    for k in range(BANDS):
        part = slice(k * BAND_ROWS, (k + 1) * BAND_ROWS)
        equal = (sketches[left, part] == sketches[right, part]).sum(axis=1)
        matches += equal
        stay = matches >= needed[(k + 1) * BAND_ROWS]
        if k < band:
            stay &= equal < BAND_ROWS  # the pair meets in an earlier bucket too, which counts it
        left, right, matches = left[stay], right[stay], matches[stay]
        if not len(left):
            return None
    similar = exact_similarity([np.frombuffer(g, np.uint64) for g in grams], left, right) >= THRESHOLD
    left, right = left[similar], right[similar]
    if not len(left):
        return None
    both, other = np.concatenate([left, right]), np.concatenate([right, left])
    texts = np.bincount(both, minlength=len(rows))
    documents = np.bincount(both, copies[other], minlength=len(rows)).astype(np.int64)
    reached, before = rows.copy(), None
    while before is None or (before != reached).any():
        before = reached.copy()
        np.minimum.at(reached, both, before[other])
    linked = np.flatnonzero(texts)
    return rows[linked], texts[linked], documents[linked], reached[linked]


def _link(batches):
    """Compare the texts of each group; rows arrive sorted by group."""
    needed = fewest_matches()

    def finish(table: pa.Table):
        column = lambda name: table.column(name).to_numpy()
        if table.num_rows < 2:
            return None
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(-1, _VALUES)
        return _link_group(int(column("band")[0]), column("block"), column("row"), column("copies"), sketches, table.column("grams").to_pylist(), needed)

    def results():
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "low", "high")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
            for a, b in zip(cuts, cuts[1:]):
                yield finish(table.slice(a, b - a))
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield finish(rest)

    for found in results():
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["row", "texts", "documents", "reached"])


def link_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links found in each group of compared texts (row, texts, documents, reached); a row may come several times.

    ``sketches`` has one row per distinct n-gram set: row, copies, sketch, bands.
    """
    members = sketches.select("row", F.posexplode("bands").alias("band", "bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("band").alias("band"), F.bit_xor(F.xxhash64("row")).alias("who"), F.min("row").alias("least")
    )
    # Buckets that hold the same texts are compared once, in the first band.
    buckets = buckets.where("n > 1").groupBy("n", "who", "least").agg(F.min(F.struct("band", "bucket")).alias("b")).select("n", "b.*")
    members = materialize(members.drop("band").join(buckets, "bucket"), "members")
    wanted = members.select("row").distinct().hint("shuffle_hash")
    compared = texts.join(wanted, "row", "left_semi").mapInArrow(_with_sets, "row long, grams binary")
    compared = materialize(compared.join(sketches.drop("bands"), "row"), "compared")

    # Every block of a large bucket meets itself and every other block.
    blocks = F.ceil(F.col("n") / BLOCK)
    dealt = members.withColumn("block", F.pmod(F.xxhash64("row"), blocks))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select(
        "row", "bucket", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    groups = dealt.join(compared, "row").repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return groups.mapInArrow(_link, "row long, texts long, documents long, reached long")


def link_near_duplicates(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """``docs`` with class_id, n_links and first_of_class; without its text unless ``with_text``.

    Two documents are linked if the sets of ``NGRAM``-word sequences of their
    whole texts have a Jaccard similarity of at least ``THRESHOLD``. A class is
    everything that links connect; its id is the number of its first row, for
    which first_of_class is true. ``n_links`` counts a document's links, copies
    included. Case of A to Z and punctuation don't matter; texts under ``NGRAM``
    words are one sequence. Null texts and texts without words have no links and
    a class of their own. Columns of ``docs`` named like a result are replaced.
    """
    docs, own = set_aside(docs.drop("class_id", "n_links", "first_of_class"))
    docs = number_rows(docs)
    texts = docs.select("row", "text")
    found = materialize(texts.mapInArrow(_sketch, "row long, key long, sketch binary, bands array<long>"), "sketches")
    sets = found.groupBy("key").agg(F.min("row").alias("row"), F.count("*").alias("copies"))
    sets = materialize(sets, "sets")
    links = materialize(link_texts(texts, found.drop("key").join(sets.drop("key"), "row")), "links")
    roots = connected_components(links.select(F.col("row").alias("a"), F.col("reached").alias("b")))
    counts = links.groupBy("row").agg(F.sum("documents").alias("linked"))
    classes = (
        sets.join(counts, "row", "left")
        .join(roots.withColumnRenamed("node", "row"), "row", "left")
        .select("key", F.coalesce("root", "row").alias("class_id"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    placed = found.select("row", "key").join(classes, "key").drop("key")
    own = [c for c, name in zip(own, docs.columns) if with_text or name != "text"]
    return (
        (docs if with_text else docs.drop("text"))
        .join(placed.hint("shuffle_hash"), "row", "left")
        .withColumns({"class_id": F.coalesce("class_id", "row"), "n_links": F.coalesce("n_links", F.lit(0))})
        .select(*own, "class_id", "n_links", (F.col("class_id") == F.col("row")).alias("first_of_class"))
    )
