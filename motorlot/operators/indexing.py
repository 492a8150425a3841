"""Distributed contiguous numbering and size-checked broadcasts.

``row_number()`` over a window without ``partitionBy`` moves every row into one
task. ``contiguous_index`` numbers rows 0, 1, 2 ... in a given order (optionally
restarting per group) with the work spread over range partitions: rows are
range-partitioned and sorted, each partition reports its row count per group,
and the small table of counts gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlot.session import ensure_checkpoint_dir, materialize

# Largest table ever broadcast by these jobs, in rows.
BROADCAST_ROW_LIMIT = 1_000_000


def _order_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contiguous_index(
    df: DataFrame,
    order: list,
    name: str = "idx",
    partition_by: list[str] | None = None,
    start: int | Column = 0,
    num_partitions: int | None = None,
    data_type: str = "int",
) -> DataFrame:
    """Add ``name``: 0-based position of each row in ``order`` (within ``partition_by``).

    Rows equal in every ``order`` column get distinct, arbitrary positions, so
    callers pass a total order. ``start`` is added to every position; it can
    be a column (for instance an offset joined in per group). ``data_type`` is
    ``long`` where there can be over two billion rows.
    """
    partition_by = list(partition_by or [])
    keys = [F.col(c) for c in partition_by] + [_order_col(c) for c in order]
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_ci_pid", F.spark_partition_id())
        .withColumn("_ci_mid", F.monotonically_increasing_id())
    )
    # Fix the numbering in reliable storage: a recomputed range partitioning
    # after a lost executor could otherwise place rows differently.
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_ci_pid", *partition_by).agg(
        F.count(F.lit(1)).alias("_ci_n"), F.min("_ci_mid").alias("_ci_first")
    )
    w = Window.partitionBy(*partition_by).orderBy("_ci_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_ci_off", F.coalesce(F.sum("_ci_n").over(w), F.lit(0))).drop("_ci_n")
    out = ranged.join(offsets, ["_ci_pid", *partition_by], "inner")
    pos = F.col("_ci_off") + F.col("_ci_mid") - F.col("_ci_first")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return out.withColumn(name, (pos + start_col).cast(data_type)).drop("_ci_pid", "_ci_mid", "_ci_off", "_ci_first")


def running_count(df: DataFrame, order: list[str], counted: Column, name: str, partition_by: list[str]) -> DataFrame:
    """Add ``name``: how many earlier rows of the group, in ``order``, have ``counted``.

    Groups are split over range partitions like in ``contiguous_index``. ``order``
    must be total and the columns of ``partition_by`` not null.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [*partition_by, *order]
    ranged = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    ranged = ranged.withColumns({"_rc_pid": F.spark_partition_id(), "_rc_one": counted.cast("long")}).checkpoint(eager=True)
    totals = ranged.groupBy("_rc_pid", *partition_by).agg(F.sum("_rc_one").alias("_rc_n"))
    earlier = Window.partitionBy(*partition_by).orderBy("_rc_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rc_pid", *partition_by, F.coalesce(F.sum("_rc_n").over(earlier), F.lit(0)).alias("_rc_off"))
    before = Window.partitionBy("_rc_pid", *partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_rc_in", F.coalesce(F.sum("_rc_one").over(before), F.lit(0)))
    found = inside.join(offsets, ["_rc_pid", *partition_by]).withColumn(name, F.col("_rc_off") + F.col("_rc_in"))
    return found.drop("_rc_pid", "_rc_one", "_rc_off", "_rc_in")


def number_rows(df: DataFrame, name: str = "row") -> DataFrame:
    """Add ``name``: a number per row that follows the order of ``df``, with gaps.

    The numbered rows are stored, and the result reads only that copy. Numbers made
    anew in each scan would differ when files are dealt to other partitions.
    """
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``limit`` rows; else leave the join to the planner.

    Meant for lookups and dimensions whose size is not fixed by the code. The
    count is one small job over an already small table.
    """
    n = df.count()
    return F.broadcast(df) if n <= limit else df
