"""Vectorised text work inside Arrow batches.

Texts arrive as Arrow string columns. The helpers here work on the UTF-8 bytes
of many texts at once: they find words, hash them and hash runs of words with
a fixed number of array operations per block, instead of a Python step per word.
Splitting on ASCII bytes is safe in UTF-8, since every byte of a longer
character is 128 or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from motorlot.executors import ship_by_value

ship_by_value(__name__)

# Bytes of text handled at once; a block needs about 40 bytes of memory per byte.
BLOCK_BYTES = 500_000

_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_POWERS: dict[str, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its texts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BLOCK_BYTES`` of text; a longer text is alone in its batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
            end = min(max(end, row + 1), batch.num_rows)
            yield batch.slice(row, end - row)
            row = end


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2^64, and of its inverse."""
    if len(_POWERS.get("up", ())) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs [start, end) of ``values``, equal for equal runs."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges [start, end), equal for equal bytes."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    return run_hashes(codes[data], starts, ends)


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of word bytes, and each text's first word number (plus the total)."""
    inside = is_word[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts] = False
    after[cuts - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive word hashes; window i starts at word i."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _STEP + words[k : k + n]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word, the number of the text it stands in."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def byte_table(pattern: str) -> np.ndarray:
    """Which of the 256 byte values belong to a word: ASCII characters matching ``pattern``, and all of 128 and up."""
    import re

    return np.array([b >= 128 or bool(re.match(pattern, chr(b))) for b in range(256)])


def char_codes(texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts, and each text's first position and the one after its last character.

    ``gap`` spaces follow each text, so that no n-gram of up to that length, begun
    in a text or right after it, reaches into the next one.
    """
    ends = np.cumsum([len(t) + gap for t in texts]) - gap
    first = np.concatenate([[0], ends[:-1] + gap])
    spaces = " " * gap
    return np.frombuffer((spaces.join(texts) + spaces).encode("utf-32-le", "replace"), np.uint32).copy(), first, ends


def char_ngrams(codes: np.ndarray, orders: int, bits: int) -> list[np.ndarray]:
    """For each order 1 to ``orders``, the hash bucket (of 2^bits) of the n-gram at every position."""
    out, value = [], np.zeros(len(codes), np.uint32)
    for order in range(orders):
        shifted = np.full(len(codes), 32, np.uint32)
        shifted[: len(codes) - order] = codes[order:]
        value = (value + shifted + np.uint32(order + 1)) * np.uint32(2654435761)
        value ^= value >> np.uint32(15)
        out.append(value & np.uint32((1 << bits) - 1))
    return out


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for all columns but the text, and expressions that give the old ones back.

    Columns named like those that an operator adds for its own use keep their values.
    """
    quoted = [f"`{c.replace('`', '``')}`" for c in docs.columns]
    neutral = [c if c == "text" else f"column_{k}" for k, c in enumerate(docs.columns)]
    renamed = docs.select(*(F.col(q).alias(n) for q, n in zip(quoted, neutral)))
    return renamed, [F.col(n).alias(c) for n, c in zip(neutral, docs.columns)]


def widened(schema: StructType, **columns: str) -> StructType:
    """A copy of ``schema`` with further columns, given as name=type."""
    more = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns.items()))
    return StructType([*schema.fields, *more.fields])
