"""Results don't depend on neighbouring rows, on how files are dealt to tasks, or on what is installed on executors."""

from __future__ import annotations

import os
import random
import subprocess
import sys
from collections import Counter
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

import motorlot
from motorlot.llm import language, line_runs, near_duplicates, quality_model, sentence_spans

# Made-up texts.
TEXTS = ["der", "the cat", "", "der Hund", "é", "a", "  x  ", "the the dog!"]


def _model(spark):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), ("the end", "en")]
    return rows, language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_a_text_is_scored_alike_alone_and_among_others(spark):
    _, model = _model(spark)
    together = language.score_texts(model, TEXTS)
    for k, text in enumerate(TEXTS):
        alone = language.score_texts(model, [text])
        assert alone[0][0] == together[0][k] and alone[1][0] == pytest.approx(together[1][k], abs=1e-9)

    weights = np.random.default_rng(1).standard_normal((1 << quality_model.BUCKET_BITS) + 1).astype(np.float32)
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").coalesce(1)
    scores = {r.id: r.score for r in quality_model.score_quality(frame, weights).collect()}
    for k in range(len(TEXTS)):
        assert quality_model.score_quality(frame.where(f"id = {k}"), weights).first().score == pytest.approx(scores[k], abs=1e-6)


def _grams(text: str) -> Counter:
    """Buckets of the n-grams that begin in the text, which spaces follow."""
    text = "".join(c if c.isalpha() else " " for c in text.lower()) + " " * language.MAX_ORDER
    found = Counter()
    for k in range(len(text) - language.MAX_ORDER + 1):
        if text[k : k + 2] != "  ":
            for order in range(language.MAX_ORDER):
                value = 0
                for n, c in enumerate(text[k : k + order + 1]):
                    value = (value + ord(c) + n + 1) * 2654435761 % 2**32
                    value ^= value >> 15
                found[value % language.BUCKETS] += 1
    return found


def test_language_scores_match_brute_force(spark):
    rows, model = _model(spark)
    counts = {lang: sum((_grams(t) for t, own in rows if own == lang), Counter()) for lang in ("de", "en")}
    for text, label, score in zip(TEXTS, *language.score_texts(model, TEXTS)):
        totals = {}
        for lang, found in counts.items():
            total = sum(found.values()) + 0.5 * language.BUCKETS
            totals[lang] = log(sum(own == lang for _, own in rows) / len(rows)) + sum(n * log((found[b] + 0.5) / total) for b, n in _grams(text).items())
        best = max(totals, key=totals.get)
        if text:
            assert label == best and score == pytest.approx(1 / sum(exp(t - totals[best]) for t in totals.values()), abs=1e-4)


def test_quality_features_of_a_text_are_its_own():
    words, first_word, grams, first, last = quality_model._features(pa.RecordBatch.from_pydict({"text": TEXTS}))
    for k, text in enumerate(TEXTS):
        own_words, _, own_grams, _, own_last = quality_model._features(pa.RecordBatch.from_pydict({"text": [text]}))
        assert (words[:, first_word[k] : first_word[k + 1]] == own_words).all() and own_last[0] == len(text)
        assert (grams[:, first[k] : last[k] + 1] == own_grams[:, : len(text) + 1]).all()


@pytest.mark.parametrize("run", [line_runs.remove_repeated_lines, sentence_spans.remove_repeated_spans, near_duplicates.link_near_duplicates])
def test_results_stay_when_files_are_dealt_anew(spark, tmp_path, run):
    rng = random.Random(1)
    lines = [" ".join(rng.choices("abcdefgh", k=20)) + "." for _ in range(40)]
    rows = [(k, "\n".join(rng.choices(lines, k=6))) for k in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    settings = {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.leafNodeDefaultParallelism": "3", "spark.sql.files.openCostInBytes": "1"}
    expected = sorted(map(str, run(docs).collect()))
    lazy = run(docs)
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert sorted(map(str, lazy.collect())) == expected
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_executors_need_no_package(tmp_path):
    script = """
import sys
sys.path.insert(0, sys.argv[1])
from motorlot.llm import decontaminate, language, manifest, vector_forest
from motorlot.session import build_session
from pyspark.sql import functions as F
spark = build_session("local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(1, "the cat and the dog", "en")], "doc_id long, text string, lang string")
assert language.identify_languages(docs, language.fit_languages(docs)).first().lang_pred == "en"
assert decontaminate.remove_leaks(docs, docs.selectExpr("doc_id as item_id", "text")).first().n_hit == 5
assert manifest.prove_rows(docs.selectExpr("doc_id", "lang as source", "text as leaf", "text as found")).first().root
vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0])], "vec_id long, embedding array<double>")
assert vector_forest.nearest_vectors(vectors, F.col("vec_id") == 0).first().vec_id == 1
missing = spark.range(1).mapInPandas(lambda batches: (b.assign(id=__import__("importlib.util").util.find_spec("motorlot") is None) for b in batches), "id boolean")
assert missing.first().id
"""
    root = os.path.dirname(os.path.dirname(motorlot.__file__))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script, root], cwd=tmp_path, env=environment, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
