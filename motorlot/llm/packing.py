"""Packing tokenised documents into sequences of fixed length with a grouping genetic algorithm.

Documents longer than a sequence are cut into full pieces and one shorter piece.
The shorter pieces are dealt into blocks of bounded size. For every block,
several islands evolve their own population of packings: a child takes over
whole well-filled sequences of one parent, drops the other parent's sequences
that share a piece with them, and puts the displaced pieces where they fit
best. After each epoch every island sends its best packing to the next one. The
best packing of a block counts.
"""

from __future__ import annotations

import base64
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.llm.textblocks import text_blocks, widened
from motorlot.session import materialize

ship_by_value(__name__)

SEQUENCE = 1024
END_OF_TEXT = 2  # id put after every document
BLOCK_PIECES = 20_000
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 8
POPULATION = 5
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the tokenizer splits text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = {"<|endoftext|>": 50256}


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file with one base64 token and its id per line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("byte_bpe", pat_str=_SPLIT, mergeable_ranks=merges, special_tokens=_SPECIAL)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text."""
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The split pattern gives up on huge runs of white space; each such run, without the
        # character that may belong to the next word, is one unit that can be encoded by itself.
        parts = re.split(r"(\s{1000,}(?=\s\S)|\s{1000,}\Z)", text)
        run = tiktoken.Encoding("run", pat_str=r"\s+", mergeable_ranks=encoding._mergeable_ranks, special_tokens={})
        return np.concatenate([(run if k % 2 else encoding).encode_to_numpy(x, allowed_special="all") for k, x in enumerate(parts)])


def cut_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per piece of at most ``SEQUENCE`` ids: the columns of ``docs`` but text, piece, start, length, ids_crc32.

    ``vocabulary`` is the path of the vocabulary file on the driver; its
    content is broadcast (under 1 MB). A null text is an empty document, which
    still has its closing id.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.drop("piece", "start", "length", "ids_crc32")
    kept = [c for c in docs.columns if c != "text"]

    def cut(batches):
        encoding = load_encoding(shared.value)
        for batch in text_blocks(batches):
            rows, found = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encode(encoding, text or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                bounds = [0, *range(len(ids) % SEQUENCE or SEQUENCE, len(ids) + 1, SEQUENCE)]
                if len(ids) <= SEQUENCE:
                    bounds = [0, len(ids)]
                for piece, (begin, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append(row)
                    found.append((piece, begin, end - begin, zlib.crc32(ids[begin:end].tobytes())))
            pieces = [pa.array(column, kind) for column, kind in zip(zip(*found), (pa.int32(), *[pa.int64()] * 3))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows)) for c in kept), *pieces], [*kept, "piece", "start", "length", "ids_crc32"]
            )

    return docs.mapInArrow(cut, widened(docs.drop("text").schema, piece="int", start="long", length="long", ids_crc32="long"))


class _Packing:
    """Sequences as lists of pieces, with the sequences that have a given room left."""

    def __init__(self, lengths: list[int], sequences: list[list[int]] = ()):
        self.lengths, self.sequences, self.room = lengths, [], []
        self.with_room: list[list[int]] = [[] for _ in range(SEQUENCE + 1)]
        self.rooms = 0  # bit r is set if some sequence has room r
        for pieces in sequences:
            self._place(len(self.sequences), SEQUENCE - sum(lengths[k] for k in pieces))
            self.sequences.append(pieces)

    def _place(self, sequence: int, room: int) -> None:
        self.with_room[room].append(sequence)
        self.rooms |= 1 << room

    def add(self, pieces) -> _Packing:
        """Put each piece into the sequence that it fills best, or into a new one."""
        for piece in pieces:
            size = self.lengths[piece]
            fitting = self.rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                at = self.with_room[room].pop()
                if not self.with_room[room]:
                    self.rooms ^= 1 << room
                self.sequences[at].append(piece)
            else:
                room, at = SEQUENCE, len(self.sequences)
                self.sequences.append([piece])
            self._place(at, room - size)
        return self

    def cost(self) -> tuple[int, int]:
        """Number of sequences; among equals, room gathered in few sequences is better."""
        return len(self.sequences), -sum(room * room * len(at) for room, at in enumerate(self.with_room) if at)


def _cross(giver: _Packing, taker: _Packing, rng: random.Random) -> _Packing:
    lengths = giver.lengths
    tight = [k for room in range(SEQUENCE // 100) for k in giver.with_room[room] if rng.random() < 0.5]
    injected = [giver.sequences[k][:] for k in tight]
    taken = bytearray(len(lengths))
    for pieces in injected:
        for piece in pieces:
            taken[piece] = 1
    displaced, whole = [], []
    loose = {k for room in range(SEQUENCE // 20, SEQUENCE) for k in taker.with_room[room]}
    for k, pieces in enumerate(taker.sequences):
        # Badly filled sequences are dissolved too, which lets their pieces find a better place.
        if k in loose or any(taken[piece] for piece in pieces):
            displaced += [piece for piece in pieces if not taken[piece]]
        else:
            whole.append(pieces[:])
    return _Packing(lengths, injected + whole).add(sorted(displaced))  # pieces are numbered from long to short


def evolve(lengths: list[int], plans: list[list[int]], seed: int) -> list[int]:
    """The best packing after some generations, as the sequence number of each piece.

    ``lengths`` fall from long to short; ``plans`` are packings to start from.
    """
    rng = random.Random(seed)
    population = []
    for plan in plans:
        sequences: list[list[int]] = [[] for _ in range(max(plan) + 1)]
        for piece, at in enumerate(plan):
            sequences[at].append(piece)
        population.append(_Packing(lengths, sequences))
    while len(population) < POPULATION:
        # The first packing takes pieces strictly from long to short, others only roughly.
        blur = 0.02 * SEQUENCE * len(population)
        population.append(_Packing(lengths).add(sorted(range(len(lengths)), key=lambda k: rng.random() * blur - lengths[k])))
    for _ in range(GENERATIONS):
        giver, taker = rng.sample(population, 2)
        population.append(_cross(giver, taker, rng))
        population.remove(max(population, key=_Packing.cost))
    best = min(population, key=_Packing.cost)
    plan = [0] * len(lengths)
    for at, pieces in enumerate(best.sequences):
        for piece in pieces:
            plan[piece] = at
    return plan


def _epoch(number: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                plan = evolve(row["lengths"], row["plans"], hash((row["block"], row["island"], number)))
                for island in {row["island"], (row["island"] + 1) % ISLANDS}:
                    yield pa.RecordBatch.from_pylist([row | {"island": island, "plans": [plan]}], batch.schema)

    return run


def pack_pieces(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where in which sequence each piece stands.

    Pieces need ``length`` from 1 to ``SEQUENCE``. Sequences have no gaps. An
    empty table gives an empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    short = pieces.where(F.col("length") < SEQUENCE)
    n_blocks = max(1, -(-short.count() // BLOCK_PIECES))
    blocks = short.groupBy(F.pmod(F.xxhash64("_piece"), F.lit(n_blocks)).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("length")).alias("rank"), "_piece"))).alias("all")
    )
    islands = blocks.select(
        "block",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.expr("transform(all, p -> int(-p.rank))").alias("lengths"),
        F.col("all._piece").alias("ids"),
        F.expr("cast(array() as array<array<int>>)").alias("plans"),
    )
    for number in range(EPOCHS):
        evolved = islands.repartition(n_blocks * ISLANDS, "block", "island").mapInArrow(_epoch(number), islands.schema)
        islands = evolved.groupBy("block", "island").agg(
            F.first("lengths").alias("lengths"), F.first("ids").alias("ids"), F.flatten(F.collect_set("plans")).alias("plans")
        )
    plans = islands.select("block", "lengths", "ids", F.explode("plans").alias("plan"))
    best = plans.groupBy("block").agg(
        *(F.min_by(c, F.struct(F.array_max("plan"), F.hash("plan"))).alias(c) for c in ("lengths", "ids", "plan"))
    )
    placed = best.select("block", F.explode(F.arrays_zip("ids", "plan")).alias("p")).select(
        F.col("p.ids").alias("_piece"), (F.col("block") * (1 << 20) + F.col("p.plan")).alias("_short")
    )
    # Full pieces fill a sequence alone; their numbers are negative.
    joined = pieces.join(placed, "_piece", "left").withColumn("sequence_id", F.coalesce("_short", -1 - F.col("_piece")))
    before = "coalesce(sum(length) over (partition by sequence_id order by _piece rows between unbounded preceding and 1 preceding), 0)"
    return joined.withColumn("offset", F.expr(before)).drop("_piece", "_short")


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Tokenise, cut and pack all documents; see ``cut_documents`` and ``pack_pieces``."""
    return pack_pieces(cut_documents(docs, vocabulary))
