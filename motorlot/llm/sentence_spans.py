"""Removing passages that repeat, by hashing every run of a few consecutive sentences and every long one.

All spans of all documents are hashed and grouped. Where a hash occurs more than
once, the first span in the order of the documents stays, and the sentences that
any other one covers are removed. Only hashes and positions are shuffled for
that; texts are joined once with the sentences to remove.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.llm.textblocks import byte_table, find_words, run_hashes, set_aside, span_hashes, text_blocks, utf8, widened
from motorlot.operators.indexing import number_rows
from motorlot.session import materialize

ship_by_value(__name__)

SPAN = 2
# Words that a span has at least; shorter ones repeat by chance.
MIN_WORDS = 16
# Words in a sentence that is a span by itself.
PASSAGE_WORDS = 50

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = byte_table(r"[0-9a-z]")
_STOP = np.isin(np.arange(256), list(b".!?"))
_BLANK = np.isin(np.arange(256), list(b" \t\r\n\v\f"))


def _codes(chars: str) -> np.ndarray:
    """The UTF-8 bytes of each character as one number."""
    return np.array([int.from_bytes(c.encode(), "big") for c in chars])


# Full stops, question and exclamation marks of other scripts, and Unicode's line ends. They need no white space after them.
_WIDE_STOPS = _codes("\u3002\uff0e\uff01\uff1f\uff61\u0964\u0965\u061f\u06d4\u0589\u1362\u1367\u1368\u104a\u104b\u17d4\u17d5\u0f0d\u0f0e\u203c\u2047\u2048\u2049\u0085\u2028\u2029")
# Scripts without spaces between words: first and last character, and how many characters are about a word.
_UNSPACED = [(*_codes("\u3041\u9fff"), 2), (*_codes("\U00020000\U0003fffd"), 2), (*_codes("\u0e01\u0eff"), 4), (*_codes("\u1000\u109f"), 4), (*_codes("\u1780\u17ff"), 4)]
# Thai and Lao have a space where a sentence ends, and no stop.
_SPACE_ENDS = _codes("\u0e01\u0eff")


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes, lengths and codes (as in ``_codes``) of the characters beyond ASCII."""
    at = np.flatnonzero(data >= 0xC0)
    sizes = 2 + (data[at] >= 0xE0) + (data[at] >= 0xF0)
    codes = data[at].astype(np.int64)
    for k in (1, 2, 3):
        more = sizes > k
        codes[more] = codes[more] << 8 | data[at[more] + k]
    return at, sizes, codes


def _word_counts(starts: np.ndarray, ends: np.ndarray, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """How many words each run of letters counts as, given the characters beyond ASCII."""
    quarters = np.zeros(len(codes) + 1, np.int64)
    for low, high, size in _UNSPACED:
        quarters[1:][(codes >= low) & (codes <= high)] = 4 // size
    quarters = np.cumsum(quarters)
    return np.maximum(1, (quarters[np.searchsorted(at, ends)] - quarters[np.searchsorted(at, starts)]) // 4)


def find_sentences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sentences with words: first byte, hash of their words, word count; and each text's first sentence.

    A sentence ends after a full stop, exclamation or question mark before
    white space, after such a mark of another script, at a line break and at
    the end of the text; in Thai and Lao also at a space. It reaches to the
    first byte of the next one. In scripts without spaces between words, two
    or four characters count as a word.
    """
    data, offsets = utf8(column)
    data = _LOWER[data]
    at, sizes, codes = _characters(data)
    spaced = at[(codes >= _SPACE_ENDS[0]) & (codes <= _SPACE_ENDS[1])] + 2
    spaced = spaced[spaced + 1 < len(data)]
    wide = np.isin(codes, _WIDE_STOPS)
    for k in range(3):
        data[at[wide & (sizes > k)] + k] = 10
    starts, ends, first_word = find_words(data, offsets, _WORD)
    ending = data == 10
    ending[:-1] |= _STOP[data[:-1]] & _BLANK[data[1:]]
    ending[spaced] |= _BLANK[data[spaced + 1]]
    # Words with a sentence end or a text's start between them and the word before begin a sentence.
    passed = np.cumsum(ending)[starts] if len(starts) else starts
    begins = np.ones(len(starts), bool)
    begins[1:] = passed[1:] > passed[:-1]
    begins[first_word[:-1][first_word[:-1] < len(starts)]] = True
    words = np.flatnonzero(begins)
    stops = np.append(words[1:], len(starts))
    hashes = run_hashes(span_hashes(data, starts, ends), words, stops[: len(words)])
    counted = np.concatenate([[0], np.cumsum(_word_counts(starts, ends, at, codes))])
    return starts[words], hashes, counted[stops[: len(words)]] - counted[words], np.searchsorted(words, first_word)


def _spans(size: int):
    def run(batches):
        for batch in text_blocks(batches):
            _, hashes, lengths, first = find_sentences(batch.column("text"))
            total = np.concatenate([[0], np.cumsum(lengths)])
            at = np.arange(len(hashes))
            # Spans of short sentences reach on until they have enough words.
            end = np.maximum(at + size, np.searchsorted(total, total[:-1] + MIN_WORDS))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(first))
            last = first[1:][owner]
            inside = end <= last
            alone = lengths >= PASSAGE_WORDS
            whole = (at == first[owner]) & (total[last] - total[at] >= MIN_WORDS)
            ranges = [(at[inside], end[inside]), (at[alone], at[alone] + 1), (at[whole], last[whole])]
            # In the order of the text, and each range once.
            at, end = np.divmod(np.unique(np.concatenate([begin << 32 | stop for begin, stop in ranges])), 1 << 32)
            owner = owner[at]
            spans = run_hashes(hashes, at, end).view(np.int64)
            columns = [pa.array(at - first[owner], pa.int32()), pa.array(end - first[owner], pa.int32()), pa.array(spans)]
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(owner)), *columns], ["row", "begin", "end", "span"])

    return run


def _cut(batches):
    for batch in text_blocks(batches):
        found = batch.column("removed").to_pylist()
        texts = batch.column("text").to_pylist()
        begins, _, _, first = find_sentences(batch.column("text"))
        data, offsets = utf8(batch.column("text"))
        n_removed = []
        for k, spans in enumerate(found):
            gone = np.zeros(first[k + 1] - first[k], bool)
            for span in spans or ():
                gone[span["begin"] : span["end"]] = True
            n_removed.append(int(gone.sum()))
            if spans:
                edges = np.append(begins[first[k] : first[k + 1]], offsets[k + 1])
                pieces = [data[offsets[k] : edges[0]]] + [data[a:b] for a, b, out in zip(edges[:-1], edges[1:], gone) if not out]
                texts[k] = b"".join(p.tobytes() for p in pieces).decode("utf-8", "replace").rstrip()
        columns = dict(zip(batch.schema.names, batch.columns))
        del columns["removed"]
        columns |= {
            "text": pa.array(texts, pa.string()),
            "n_sentences": pa.array(np.diff(first), pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def remove_repeated_spans(docs: DataFrame, size: int = SPAN) -> DataFrame:
    """``docs`` without the sentences of repeated spans, with ``n_sentences`` and ``n_removed``.

    A span is ``size`` consecutive sentences, or more if these have under
    ``MIN_WORDS`` words; case and punctuation don't matter. A sentence of
    ``PASSAGE_WORDS`` words is a span by itself, and so is a whole text of
    ``MIN_WORDS`` words, however few sentences it has. The first copy is
    the one that comes first in ``docs``. Documents keep their row even if
    nothing is left of the text. A null text has no sentences and stays null;
    repeated rows are copies like others. Columns of ``docs`` named like a
    result are replaced.
    """
    docs, own = set_aside(docs.drop("n_sentences", "n_removed"))
    numbered = number_rows(docs)
    spans = numbered.select("row", "text").mapInArrow(_spans(size), "row long, begin int, end int, span long")
    spans = materialize(spans.withColumn("pos", F.monotonically_increasing_id()), "spans")
    repeated = spans.groupBy("span").agg(F.min("pos").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Stored, so that the join reads plain shuffles, whose large partitions Spark can split.
    repeated = materialize(repeated, "repeated")
    copies = spans.join(repeated, "span").where("pos > first")
    removed = copies.groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("removed"))
    joined = numbered.join(removed.hint("shuffle_hash"), "row", "left").drop("row")
    cut = joined.mapInArrow(_cut, widened(docs.schema, n_sentences="long", n_removed="long"))
    return cut.select(*own, "n_sentences", "n_removed")
