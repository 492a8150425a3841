"""Quality classifier: supervised subword embeddings.

A text is the average of learned vectors of its hashed words and character
n-grams; a softmax layer turns the average into class probabilities. Training
is plain stochastic gradient descent in numpy over a bounded sample of labelled
texts, so its cost doesn't depend on the corpus. Since the network is linear in
the vectors, scoring needs one number per bucket, which is broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.llm.textblocks import byte_table, char_codes, char_ngrams, find_words, span_hashes, text_blocks, utf8, widened

ship_by_value(__name__)

BUCKET_BITS = 16
MIN_ORDER, MAX_ORDER = 3, 4
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.3
# Labelled texts that training uses at most, chosen by a hash of their id.
MAX_TEXTS = 4000
_WORD = byte_table(r"[^\x20\x09-\x0D]")
# Bucket of words that differ from the one before; the next bucket is for repeated words.
_NEW = 0


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words with each text's first word, and of all character n-grams with each text's first and last position.

    A word gives two buckets: its own, and whether it repeats the word before.
    Words use the first half of the buckets and n-grams the second.
    """
    data, offsets = utf8(batch.column("text"))
    starts, ends, first_word = find_words(data, offsets, _WORD)
    half = 1 << (BUCKET_BITS - 1)
    words = (span_hashes(data, starts, ends) & np.uint64(half - 1)).astype(np.int64)
    repeated = np.zeros(len(words), np.int64)
    repeated[1:] = words[1:] == words[:-1]
    repeated[first_word[:-1][first_word[:-1] < len(words)]] = _NEW
    words = np.stack([words, repeated])
    codes, first, last = char_codes([t or "" for t in batch.column("text").to_pylist()], MAX_ORDER)
    grams = np.stack(char_ngrams(codes, MAX_ORDER, BUCKET_BITS - 1)[MIN_ORDER - 1 :]).astype(np.int64) + half
    return words, first_word, grams, first, last


def _bags(batches):
    """Distinct buckets of each text with their share of the text's features."""
    for batch in text_blocks(batches):
        words, first_word, grams, first, last = _features(batch)
        buckets, shares = [], []
        for k in range(batch.num_rows):
            own = np.concatenate([words[:, first_word[k] : first_word[k + 1]].ravel(), grams[:, first[k] : last[k] + 1].ravel()])
            found, counts = np.unique(own, return_counts=True)
            buckets.append(found.astype(np.int32))
            shares.append((counts / len(own)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("label").cast(pa.int32()), pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
            ["label", "buckets", "shares"],
        )


def train(labels: np.ndarray, buckets: list[np.ndarray], shares: list[np.ndarray], seed: int = 7) -> np.ndarray:
    """Each bucket's contribution to the log odds of label 1; the last entry is the constant term."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    output = rng.uniform(-1, 1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    steps, done = EPOCHS * len(labels), 0
    for _ in range(EPOCHS):
        for k in rng.permutation(len(labels)):
            rate = np.float32(RATE * (1 - done / steps))
            own, share = buckets[k], shares[k]
            average = share @ vectors[own]
            scores = average @ output + bias
            odds = np.exp(scores - scores.max())
            error = (odds / odds.sum()).astype(np.float32)
            error[labels[k]] -= 1
            back = output @ error
            output -= rate * np.outer(average, error)
            bias -= rate * error
            # Scaled by the squared length of the shares, a step moves long and short texts alike.
            vectors[own] -= rate * np.outer(share / (share @ share), back)
            done += 1
    weights = vectors @ (output[:, 1] - output[:, 0])
    return np.append(weights, bias[1] - bias[0]).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> np.ndarray:
    """Train on the texts of ``docs`` that ``labels`` (doc_id, label 0 or 1) marks.

    At most ``max_texts`` labelled ids are used, picked by a hash of the id.
    Null ids, labels and texts are left out, and an id that repeats counts
    once. Without labelled texts every score is one half.
    """
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    found = texts.select("text", "label").mapInArrow(_bags, "label int, buckets array<int>, shares array<float>").toArrow()
    if not found.num_rows:
        return np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    split = lambda name: [x.values.to_numpy() for x in found.column(name)]
    return train(found.column("label").to_numpy(), split("buckets"), split("shares"))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score`` added: the probability that a whole text has label 1.

    A null text is scored as an empty one. Each row is scored by itself, so
    repeated rows, null ids and extra columns change nothing; a column named
    ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches):
        for batch in text_blocks(batches):
            weights = shared.value
            words, first_word, grams, first, last = _features(batch)
            of_words = np.concatenate([[0.0], np.cumsum(weights[words].sum(axis=0), dtype=np.float64)])
            # Sums from each first to each last position; every other one is of the spaces between.
            borders = np.stack([first, last + 1], axis=1).ravel()
            of_grams = np.add.reduceat(sum(weights[g] for g in grams), borders, dtype=np.float64)[::2]
            total = of_words[first_word[1:]] - of_words[first_word[:-1]] + of_grams
            n = len(words) * np.diff(first_word) + len(grams) * (last + 1 - first)
            odds = total / n + weights[-1]
            scores = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, widened(docs.schema, score="double"))
