"""Streaming daily load: apply each snapshot date to the warehouse as its files land.

Listing rows and body observations are read as two file streams and
handled together in ``foreachBatch``:

1. the batch's rows are recorded under
   ``<state_root>/_arrived/<dataset>/epoch=<id>/snapshot_date=<day>``
   (overwritten when Spark retries the epoch, so nothing is counted twice;
   loading one day reads only that day's folders);
2. a date is ready once both datasets have rows for it; dates are applied
   in order (the first by the first load, later ones by the daily load),
   stopping at the first date that is not ready;
3. every date on or after the earliest date present in the batch is
   recomputed from the state of the date before it, so rows that land
   after their date was applied still count, and dated state folders are
   overwritten in place.

The warehouse state itself lives in the dated folders, not in Spark's state
store; the streaming checkpoint records which files were consumed. After a
stop, the query restarts from its checkpoint and continues where it ended.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motorlot.schemas import struct
from pyspark.sql.streaming import StreamingQuery

from motorlot.plans import warehouse as wp
from motorlot.sources import storage

LISTING_STREAM_SCHEMA = struct(
    "indx int, car_id string, title string, model_year int, ad_date date, transmission boolean, price string, "
    "fingerprint string, fuel string, brand string, model string, color string, class string, km string, "
    "city string, snapshot_date date, landed_at timestamp"
)
BODY_STREAM_SCHEMA = struct(
    "id bigint, brand string, model string, body string, snapshot_date date, landed_at timestamp"
)
_ARRIVED = "_arrived"


def _arrived(spark: SparkSession, state_root: str, dataset: str, schema: T.StructType) -> DataFrame:
    path = f"{state_root}/{_ARRIVED}/{dataset}"
    if not storage.list_dirs(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/epoch=*")


class DailyLoadBatch:
    """The ``foreachBatch`` handler."""

    def __init__(self, state_root: str):
        self.state_root = state_root.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        for dataset, schema in (("listings", LISTING_STREAM_SCHEMA), ("bodies", BODY_STREAM_SCHEMA)):
            rows = batch.filter(F.col("_dataset") == dataset).select(*schema.fieldNames())
            rows.write.mode("overwrite").partitionBy("snapshot_date").parquet(
                f"{self.state_root}/{_ARRIVED}/{dataset}/epoch={epoch_id}"
            )
        touched = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        if touched:
            self.apply_from(spark, min(touched))

    def apply_from(self, spark: SparkSession, dirty_from: _dt.date) -> None:
        listings = _arrived(spark, self.state_root, "listings", LISTING_STREAM_SCHEMA)
        bodies = _arrived(spark, self.state_root, "bodies", BODY_STREAM_SCHEMA)
        listing_dates = sorted(r[0] for r in listings.select("snapshot_date").distinct().collect())
        body_dates = {r[0] for r in bodies.select("snapshot_date").distinct().collect()}
        state = None
        for i, day in enumerate(listing_dates):
            if day not in body_dates:
                break
            out = wp.state_dir(self.state_root, day)
            if day < dirty_from and wp.state_complete(spark, out):
                continue
            if i == 0:
                state = wp.run_full_load(listings, bodies, day, out)
            else:
                if state is None:
                    state = wp.read_state(spark, wp.state_dir(self.state_root, listing_dates[i - 1]))
                state = wp.run_incremental_load(state, listings, bodies, day, out)


def start_daily_load(
    spark: SparkSession,
    listings_path: str,
    bodies_path: str,
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the streaming daily load over two landing folders of Parquet files."""
    opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    ls = spark.readStream.schema(LISTING_STREAM_SCHEMA).options(**opts).parquet(listings_path)
    bs = spark.readStream.schema(BODY_STREAM_SCHEMA).options(**opts).parquet(bodies_path)
    both = ls.withColumn("_dataset", F.lit("listings")).unionByName(
        bs.withColumn("_dataset", F.lit("bodies")), allowMissingColumns=True
    )
    writer = both.writeStream.foreachBatch(DailyLoadBatch(state_root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
