"""Stored tables: what their writes leave on the disks."""

from glob import glob
from time import sleep

from motorlot.session import materialize


def test_storing_a_table_leaves_no_shuffle_files(spark):
    """Files of earlier queries may vanish meanwhile; none may come in addition."""
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for f in glob(f"{folder}/*/shuffle_*.data")}
    before = files()
    assert materialize(spark.range(1000).repartition(3, "id"), "test-shuffle").where("id >= 0").take(1)
    for _ in range(50):
        if files() <= before:
            return
        sleep(0.1)
    raise AssertionError(f"left behind: {files() - before}")
