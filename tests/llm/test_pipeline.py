"""The corpus pipeline keeps clean documents and applies every stage's decisions."""

from __future__ import annotations

import corpus_pipeline
from motorlot.session import ensure_checkpoint_dir, materialize
from motorlot.sources import storage


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_odd_documents_run_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_texts_in_other_scripts_lose_only_the_passage(spark, tmp_path):
    # Made-up texts and a made-up test item.
    item = "what is the sum of two and three in this small made up question"
    rest = ["это остаётся в тексте", "这些文字留在文本里"]
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaked = spark.createDataFrame([(k, f"{text} {item}") for k, text in enumerate(rest)], "doc_id long, text string")
    assert [r.text.strip() for r in corpus_pipeline.remove_benchmark_text(spark, leaked, str(tmp_path)).orderBy("doc_id").collect()] == rest

    lines = ["первая строка\nвторая строка", "第一行\n第二行"]
    texts = [*lines, *(f"{run}\n{text}" for run, text in zip(lines, rest)), lines[0]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/docs")
    kept = corpus_pipeline.drop_repeated_lines(spark, spark.read.parquet(f"{tmp_path}/docs"), str(tmp_path))
    assert [r.text for r in kept.orderBy("doc_id").collect()] == [*lines, *rest]


def test_columns_of_any_name_are_kept_and_only_the_result_stays(spark, tmp_path):
    names = ["key", "row", "hits", "score", "n_hit", "removed", "band.x"]
    texts = [f"the cat number {k} saw the dog and then the dog ran home again" for k in range(6)]
    schema = "doc_id long, text string, lang string, " + ", ".join(f"`{n}` string" for n in names)
    rows = [(k, text, "en", *(f"{n}{k}" for n in names)) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in kept.collect() for n in names)

    root = f"{ensure_checkpoint_dir(spark)}/motorlot"
    before = set(storage.list_dirs(spark, root))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    made = set(storage.list_dirs(spark, root)) - before - {"rdd-checkpoints"}
    assert len(made) == 1 and made.pop().startswith("packing")


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
