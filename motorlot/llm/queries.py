"""Queries that apply each text operator to the whole tables of a folder.

Each takes the session and the folder holding the tables, runs one operator
with production parameters and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.llm import decontaminate, language, line_runs, main_text, near_duplicates, packing, quality_model, quality_rules, sentence_spans, shards, vector_forest
from motorlot.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(of: int):
    """A number from 0 to ``of`` - 1 per document, fixed by its id; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % of


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language; a quarter of the documents is held out of the fit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_fold(4) == 2).alias("held_out"))
    model = language.fit_languages(docs.where("not held_out"))
    scored = language.identify_languages(docs.drop("lang"), model)
    return scored.select("doc_id", "held_out", "lang_pred", "score")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from the labelled ones; a fifth of the documents is held out of the fit."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = _table(spark, folder, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    weights = quality_model.fit_quality(docs.where("not held_out"), labels)
    scored = quality_model.score_quality(docs, weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count words, symbols and repetition in every document and keep or reject it by calibrated rules."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    measured = materialize(quality_rules.measure_texts(docs), "text-counts")
    return quality_rules.apply_rules(measured, quality_rules.fit_cutoffs(measured, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Put every document into one of 40 contiguous shards with nearly the same bytes."""
    placed = shards.assign_shards(_table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words repeat a run of words of a benchmark item, and which items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.remove_leaks(docs, _table(spark, folder, "benchmark"), with_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored web page."""
    return main_text.extract_pages(_table(spark, folder, "pages")).select("page_id", "url", "text", "n_chars")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of 1024 as possible, one row per piece."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of runs of lines."""
    return line_runs.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def remove_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of passages of several sentences."""
    return sentence_spans.remove_repeated_spans(_table(spark, folder, "documents").select("doc_id", "text"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.link_near_duplicates(docs)


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_forest.nearest_vectors(vectors, F.col("vec_id") % 50 == 0)
