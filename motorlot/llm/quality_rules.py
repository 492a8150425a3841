"""Quality rules whose cutoffs are chosen under a guaranteed limit on false rejections.

Every text gets simple counts (words, symbols, repeated lines, repeated word
windows, capitals). A fifth of the labelled good texts that pass the base rules
shows how high each ratio of these counts gets in a length band. A text's score
is its largest ratio, measured by these heights, so one cutoff a band serves all
rules. The other labelled texts are the holdout: a cutoff is allowed only if an
exact binomial test shows, at the corrected level, that it rejects no more than
the allowed share of the band's good texts. Cutoffs are tested from the loosest
to the strictest and testing stops at the first failure, so the level needs
correcting only for the number of bands. Among allowed cutoffs the loosest one
that rejects the most labelled bad texts is taken. A band without an allowed
cutoff, such as one with under about 250 good texts, rejects nothing more.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.llm.textblocks import byte_table, find_words, mix, owners, span_hashes, text_blocks, utf8, widened, window_hashes

ship_by_value(__name__)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
# Share of good texts that all rules together may reject in a band, and the
# probability that this fails for any band.
MAX_FALSE_REJECTION = 0.02
FAILURE_PROBABILITY = 0.05
# Upper ends of the length bands in words; the last band is open.
BANDS = (200, 1000)
# Least height of a ratio, for bands whose good texts have none of it.
MIN_HEIGHT = 0.001
# Cutoffs that are tried for the score, loosest first.
CUTOFFS = tuple(round(2 * 0.9**k, 6) for k in range(60))

_WORD = byte_table(r"[^\x20\x09-\x0D]")
_LINE = byte_table(r"[^\n]")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?"))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def count_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of an Arrow column; a null text has none."""
    data, offsets = utf8(column)
    starts, ends, first = find_words(data, offsets, _WORD)

    def total(flags: np.ndarray, bounds: np.ndarray = offsets) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    line_starts, line_ends, first_line = find_words(data, offsets, _LINE)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    salt = mix(np.arange(len(column), dtype=np.uint64) + np.uint64(1))
    keys = span_hashes(data, line_starts, line_ends) ^ salt[owners(first_line)]
    again = with_word & _repeated(keys)
    candidates = np.flatnonzero(again)
    again[candidates[np.unique(keys[candidates], return_index=True)[1]]] = False

    owner = owners(first)
    windows = window_hashes(span_hashes(data, starts, ends), 3)
    inside = owner[: len(windows)] == owner[2:] if len(owner) > 2 else np.zeros(0, bool)
    found = np.zeros(len(owner), bool)
    at = np.flatnonzero(inside)
    at = at[_repeated(windows[at] ^ salt[owner[at]])]
    for k in range(3):
        found[at + k] = True
    return {
        "n_words": np.diff(first),
        "word_chars": total(_WORD[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": total(again, first_line),
        "n_repeat_words": total(found, first),
        "n_capitals": total(_CAPITAL[data]),
        "n_marks": total(_MARK[data]),
    }


def _count(batches):
    for batch in text_blocks(batches):
        counts = count_texts(batch.column("text"))
        kept = [name for name in batch.schema.names if name != "text"]
        columns = [*(batch.column(name) for name in kept), *(pa.array(counts[name], pa.int64()) for name in COUNTS)]
        yield pa.RecordBatch.from_arrays(columns, [*kept, *COUNTS])


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` without its text but with the counts of every whole text and ``base_failed``.

    A text fails the base rules if it has under 50 words or if over half of
    its words lie in three-word windows that the text repeats. A null text has
    no words. Columns of ``docs`` named like a count are replaced.
    """
    docs = docs.drop(*COUNTS, "base_failed")
    counted = docs.mapInArrow(_count, widened(docs.drop("text").schema, **dict.fromkeys(COUNTS, "long")))
    return counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))


def _ratios() -> dict[str, Column]:
    per_word = lambda name: F.col(name) / F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": per_word("n_symbols"),
        "marks": per_word("n_marks"),
        "repeats": per_word("n_repeat_words"),
        "lines": per_word("n_dup_lines"),
        "capitals": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
    }


def _band() -> Column:
    return sum((F.col("n_words") >= end).cast("int") for end in BANDS)


def at_most(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``, exactly."""
    log = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
    return min(1.0, math.fsum(math.exp(log(i)) for i in range(min(k, n) + 1)))


def choose_cutoff(good: list[int], bad: list[int], n_good: int, share: float, level: float) -> float | None:
    """The cutoff for one band, or None; ``good[i]`` and ``bad[i]`` texts exceed ``CUTOFFS[i]``."""
    best = None
    for i, cutoff in enumerate(CUTOFFS):
        if good[i] > share * n_good or at_most(good[i], n_good, share) > level:
            break
        if bad[i] > (bad[best] if best is not None else 0):
            best = i
    return None if best is None else CUTOFFS[best]


def fit_cutoffs(measured: DataFrame, labels: DataFrame) -> dict[tuple[str, int], float]:
    """Cutoffs per rule and length band from ``labels`` (doc_id, label: 1 good, 0 bad).

    Null ids and labels are left out; an id labelled twice counts as good if
    any of its labels is. The driver receives one row of counts per band.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    ratios = _ratios()
    rows = measured.where("not base_failed").select("doc_id", _band().alias("band"), *(r.alias(k) for k, r in ratios.items()))
    for_heights = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    rows = rows.join(known, "doc_id").withColumn("for_heights", for_heights)

    highest = rows.where("for_heights and label = 1").groupBy("band").agg(*(F.greatest(F.max(k), F.lit(MIN_HEIGHT)).alias(k) for k in ratios))
    heights = {row.band: {k: row[k] for k in ratios} for row in highest.collect()}
    if not heights:
        return {}
    scores = F.coalesce(*(F.when(F.col("band") == band, F.greatest(*(F.col(k) / h for k, h in own.items()))) for band, own in heights.items()))
    # How many cutoffs a text exceeds: they shrink, so it exceeds all after the first one.
    exceeded = F.expr(f"size(filter(array({', '.join(f'{c}D' for c in CUTOFFS)}), c -> score > c))")
    placed = rows.where("not for_heights").withColumn("score", scores).where("score is not null").groupBy("band", "label", exceeded.alias("n")).count()
    over = {(band, label): [0] * (len(CUTOFFS) + 1) for band in heights for label in (0, 1)}
    for row in placed.collect():
        # The last place counts all texts.
        for i in range(len(CUTOFFS) - row.n, len(CUTOFFS) + 1):
            over[row.band, row.label][i] += row["count"]
    chosen = {}
    for band, own in heights.items():
        *good, n = over[band, 1]
        cutoff = choose_cutoff(good, over[band, 0], n, MAX_FALSE_REJECTION, FAILURE_PROBABILITY / (len(BANDS) + 1)) if n else None
        if cutoff is not None:
            chosen |= {(rule, band): cutoff * height for rule, height in own.items()}
    return chosen


def apply_rules(measured: DataFrame, cutoffs: dict[tuple[str, int], float]) -> DataFrame:
    """``measured`` with ``kept``: false if the base rules fail or any ratio exceeds its cutoff."""
    ratios, rejected = _ratios(), F.col("base_failed")
    for (rule, band), cutoff in cutoffs.items():
        rejected = rejected | ((_band() == band) & (ratios[rule] > cutoff))
    return measured.withColumn("kept", ~rejected)
