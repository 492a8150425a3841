"""Language identification: multinomial naive Bayes over hashed character n-grams.

``fit_languages`` counts n-grams per language over all labelled texts with one
map-side combined aggregation; the model is a matrix of log probabilities of a
fixed number of buckets per language. ``identify_languages`` broadcasts it and
scores whole texts in Arrow batches with numpy.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlot.executors import ship_by_value
from motorlot.llm.textblocks import char_codes, char_ngrams, text_blocks, widened

ship_by_value(__name__)

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
MAX_ORDER = 3
UNDETERMINED = "und"
# Buckets per count row: a task sends one row per language and run of buckets.
_RUN = 1 << 8
_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")  # numbers such as ² and ½ match too
_SPACE = 32


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    prior: np.ndarray  # log share of each language's texts
    weights: np.ndarray  # BUCKETS x languages, log probabilities


def _ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all character n-grams of the lower-cased texts, and each text's first position (plus the total).

    ASCII characters that are no letters count as spaces. Every position gives
    one n-gram of each order; the spaces between texts give none.
    """
    codes, first, ends = char_codes([t.lower() for t in texts], MAX_ORDER)
    codes[(codes < 97) | ((codes > 122) & (codes < 128))] = _SPACE
    rows = char_ngrams(codes, MAX_ORDER, BUCKET_BITS)
    # A position between two spaces says nothing about the language.
    blank = (codes == _SPACE) & (np.append(codes[1:], _SPACE) == _SPACE)
    blank[ends + MAX_ORDER - 1] = True
    return np.where(blank, BUCKETS, np.stack(rows)), np.append(first, len(codes))


def _count_ngrams(batches):
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in text_blocks(batches):
        languages = batch.column("lang").to_pylist()
        buckets, first = _ngram_buckets([t or "" for t in batch.column("text").to_pylist()])
        for k, language in enumerate(languages):
            part = buckets[:, first[k] : first[k + 1]].ravel()
            if language not in counts:
                counts[language] = np.zeros(BUCKETS + 1, np.int64)
            counts[language] += np.bincount(part, minlength=BUCKETS + 1)
            texts[language] = texts.get(language, 0) + 1
    for language, found in counts.items():
        runs = found[:BUCKETS].reshape(-1, _RUN)
        yield pa.RecordBatch.from_pydict(
            {
                "lang": [language] * (len(runs) + 1),
                "run": pa.array([-1, *range(len(runs))], pa.int32()),
                "counts": pa.array([[texts[language]] + [0] * (_RUN - 1), *runs.tolist()], pa.list_(pa.int64())),
            }
        )


def fit_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang) whose text and lang are not null.

    The driver receives one number per language and bucket, whatever the input's
    size. With no labelled rows the model knows no language and every text is
    undetermined.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    parts = rows.mapInArrow(_count_ngrams, "lang string, run int, counts array<long>")
    summed = parts.groupBy("lang", "run").agg(F.array(*[F.sum(F.col("counts")[k]) for k in range(_RUN)]).alias("counts"))
    found: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for row in summed.collect():
        if row.run < 0:
            texts[row.lang] = row.counts[0]
        else:
            found.setdefault(row.lang, np.zeros((BUCKETS // _RUN, _RUN)))[row.run] = row.counts
    languages = tuple(sorted(found))
    if not languages:
        return LanguageModel((), np.zeros(0), np.zeros((BUCKETS + 1, 0), np.float32))
    counts = np.stack([found[k].ravel() for k in languages], axis=1) + smoothing
    weights = np.vstack([np.log(counts / counts.sum(axis=0)), np.zeros((1, len(languages)))])
    prior = np.log(np.array([texts[k] for k in languages]) / sum(texts.values()))
    return LanguageModel(languages, prior, weights.astype(np.float32))


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER_OR_NUMBER.finditer(text))


def score_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    known = [bool(t and model.languages and _has_letter(t)) for t in texts]
    if not any(known):
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    buckets, first = _ngram_buckets([t if ok else "" for t, ok in zip(texts, known)])
    totals = np.empty((len(texts), len(model.languages)))
    for k in range(len(model.languages)):
        column = np.ascontiguousarray(model.weights[:, k])
        each = column[buckets[0]]
        for order in buckets[1:]:
            each = each + column[order]
        totals[:, k] = np.add.reduceat(each, first[:-1], dtype=np.float64) + model.prior[k]
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    best = totals.argmax(axis=1)
    share = odds[np.arange(len(texts)), best] / odds.sum(axis=1)
    return (
        [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, known)],
        np.where(known, share, 0.0),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (columns of these names are replaced).

    Null texts and texts without a letter get ``und`` and a score of 0; an
    empty table gives an empty result. Each row is scored by itself, so
    repeated rows and ids and extra columns change nothing.
    """
    docs = docs.drop("lang_pred", "score")
    # Plain arrays, since executors may not have this package.
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.prior, model.weights))

    def score(batches):
        model = LanguageModel(*shared.value)
        for batch in text_blocks(batches):
            languages, scores = score_texts(model, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(score, widened(docs.schema, lang_pred="string", score="double"))
