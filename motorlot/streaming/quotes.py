"""Streaming price quotes: answer requests from the web form as their files arrive.

The stored bundle is loaded once; nothing is trained. Each micro-batch writes its
quotes to ``<out>/epoch=<id>``. A batch that Spark repeats after a failure writes
the same folder again, and the checkpoint records which files were read, so that
every request has exactly one quote however often the job stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motorlot.plans.pricing import quote_requests
from motorlot.schemas import struct
from motorlot.sources.bundle import Bundle, load_bundle

REQUEST_SCHEMA = struct(
    "request_id bigint, requested_at timestamp, brand string, model string, year string, km string, "
    "transmission string, fuel string, class string"
)
QUOTE_SCHEMA = struct("request_id bigint, status string, predicted_price double, message string")


class QuoteBatch:
    """The ``foreachBatch`` handler: the quotes of one batch of requests."""

    def __init__(self, bundle: Bundle, out: str):
        self.bundle, self.out = bundle, out.rstrip("/")

    def __call__(self, requests: DataFrame, epoch_id: int) -> None:
        quotes = quote_requests(requests, self.bundle, self.bundle.mlp)
        quotes.write.mode("overwrite").parquet(f"{self.out}/epoch={epoch_id}")


def start_quotes(
    spark: SparkSession, requests_path: str, bundle_path: str, out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start quoting the requests that land in ``requests_path``, with the network saved in ``bundle_path``.

    With ``available_now`` the job ends once it has answered what is there.
    """
    bundle = load_bundle(spark, bundle_path)
    if bundle.mlp is None:
        raise ValueError(f"the bundle in {bundle_path} was saved without a network")
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    requests = spark.readStream.schema(REQUEST_SCHEMA).options(**options).parquet(requests_path)
    writer = requests.writeStream.foreachBatch(QuoteBatch(bundle, out)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def read_quotes(spark: SparkSession, out: str) -> DataFrame:
    """All quotes written so far."""
    return spark.read.schema(QUOTE_SCHEMA).parquet(f"{out.rstrip('/')}/epoch=*")
