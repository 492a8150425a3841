"""Session and working-folder helpers.

Jobs that land files (snapshots, warehouse states, model bundles) write below
the shared folder the cluster names in ``spark.checkpoint.dir``. The setting is
read from the session; only a local session without one gets a fresh folder.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from motorlot.sources import storage

_APP_FOLDER = "motorlot"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_scratch: ContextVar[str | None] = ContextVar("scratch", default=None)


def build_session(master: str | None = None, app_name: str = "motorlot", shuffle_partitions: int | None = None):
    """A session with the settings these jobs assume (UTC, AQE, no UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is an error, since executors would not share a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="motorlot-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/{_APP_FOLDER}/rdd-checkpoints")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{_scratch.get() or f'{root}/{_APP_FOLDER}'}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_tables(spark: SparkSession):
    """Inside the block new work folders lie in one of their own, which is deleted at its end.

    Results that are needed later must be written to a folder from outside the block.
    """
    folder = new_work_dir(spark, "scratch")
    outer = _scratch.set(folder)
    try:
        yield
    finally:
        _scratch.reset(outer)
        storage.delete(spark, folder)


def materialize(df, name: str, partition_by: str | None = None):
    """Write ``df`` as a Parquet table in a fresh folder below the shared folder and read it back.

    Cuts the lineage like a checkpoint, but later reads of the table prune
    columns and push filters into the scan. With ``partition_by``, a filter on
    that column reads only the matching files. The shuffle files of the write are
    deleted at its end: nothing reads them again, and those of many steps would
    otherwise fill the disks.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, partitionBy=partition_by)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
