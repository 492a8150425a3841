"""Contiguous shards of nearly equal size, from prefix sums.

Rows keep the order in which the input stores them. Each input partition
reports its total size; the running sum of these totals tells every partition
where it starts, and a running sum inside the partition places each row on the
line from 0 to the total size. Cutting that line at equal distances gives the
shards. Only row numbers and sizes are shuffled, never the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlot.session import materialize

N_SHARDS = 40
# Bytes that a stored row takes besides its text.
ROW_BYTES = 16
# Rows whose running sum one task computes.
_CHUNK_ROWS = 100_000


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """One row per row of ``docs``: its columns but text, with size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 length plus ``ROW_BYTES``; a null text counts
    as empty. Shards cover the rows in stored order, and the bytes of any two
    differ by less than two of the largest rows. ``slot`` numbers a shard's
    rows from 0. Repeated rows are separate rows. An empty table gives an
    empty result. Columns of ``docs`` with the names of the results are
    replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = docs.select(
        *(F.col(c) for c in docs.columns if c not in ("text", "size", "text_crc32", "shard", "slot")),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Stored, so that every later step sees the same row numbers. The upper
    # bits of _row are the partition and the lower 33 the place in it.
    chunk = F.struct(F.shiftright("_row", 33).alias("part"), F.floor((F.col("_row") % (1 << 33)) / _CHUNK_ROWS).alias("piece"))
    rows = materialize(slim, "sizes").withColumn("_chunk", chunk)

    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_chunk").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    starts = totals.select(
        "_chunk",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_chunk").orderBy("_row")
    placed = (
        rows.withColumns({"_end": F.sum("size").over(inside), "_n": F.row_number().over(inside)})
        .join(starts, "_chunk")
        .withColumn("_middle", F.col("_bytes_before") + F.col("_end") - F.col("size") / 2)
        .withColumn("shard", F.least(F.floor(F.col("_middle") * n_shards / F.col("_total")), F.lit(n_shards - 1)).cast("int"))
        .withColumn("_place", F.col("_rows_before") + F.col("_n") - 1)
    )
    # A shard starts at its first row's place in the whole table.
    firsts = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (
        placed.join(F.broadcast(firsts), "shard")
        .withColumn("slot", F.col("_place") - F.col("_first"))
        .select(*(c for c in slim.columns if c != "_row"), "shard", "slot")
    )
