"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each function takes the session, the
documents that the step before kept, and the folder with the other tables. All
but the last return documents; the last returns where each piece of a document
stands in the training sequences. ``run`` writes every step's result to the
shared folder, hands the stored table to the next one and deletes what it no
longer needs. Documents can have further columns of any name, which are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlot.llm import decontaminate, language, line_runs, near_duplicates, packing
from motorlot.llm.textblocks import set_aside
from motorlot.session import new_work_dir, scratch_tables
from motorlot.sources import storage


def _with_texts(changed: DataFrame, touched: str, docs: DataFrame, own: list) -> DataFrame:
    """The columns of ``docs`` with the new text's length, without documents that lost all their words."""
    left = changed.where(F.col(touched).isNull() | (F.col(touched) == 0) | F.col("text").rlike(r"[\p{L}\p{N}]")).select(*own)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language is a toss-up."""
    model = language.fit_languages(docs)
    renamed, own = set_aside(docs)
    return language.identify_languages(renamed, model).where("lang_pred != 'und' and score >= 0.5").select(*own)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document or passage has; drop documents that had nothing else."""
    renamed, own = set_aside(docs)
    return _with_texts(line_runs.remove_repeated_lines(renamed), "n_removed", docs, own)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are near-duplicates of each other, keep the first."""
    renamed, own = set_aside(docs)
    return near_duplicates.link_near_duplicates(renamed, with_text=True).where("first_of_class").select(*own)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that had nothing else."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    renamed, own = set_aside(docs)
    return _with_texts(decontaminate.remove_leaks(renamed, items), "n_hit", docs, own)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences: one row per piece of a document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    return packing.pack_documents(docs.select("doc_id", "text"), vocabulary)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, stored = spark.read.parquet(f"{folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with scratch_tables(spark):
            stage(spark, docs, folder).write.parquet(path)
        if stored:
            storage.delete(spark, stored)
        docs, stored = spark.read.parquet(path), path
    return docs
