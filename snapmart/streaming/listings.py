"""Keeps the mart of whole market listings current while the responses of paged calls arrive.

A listing is complete only after many calls, some of them retried, so a batch changes
listings that earlier batches began. Responses are stored as they came, in a fixed
number of folders by a hash of their listing. A batch reads the folders that it touches,
puts its listings together again and stores their marts as a new version; other listings
keep theirs. Every write gives the same result when a batch is repeated after a failure.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapmart.operators.cleaning import clean_records
from snapmart.operators.gold import analytics_mart
from snapmart.operators.listings import listing_records, unusable_responses
from snapmart.settings import DEFAULT, Settings
from snapmart.streaming.jobs import append_new_rows, newest_versions, start_batches, write_version

BUCKET = "listing_bucket"
LISTING_KEY = ["listing_id", "response_id"]


def listing_marts(responses: DataFrame, run_ts: datetime, settings: Settings = DEFAULT) -> DataFrame:
    """The analytics mart of every listing in responses; shares refer to all records that arrived, ranked or not."""
    clean = clean_records(listing_records(responses), run_ts, settings)
    extra = ["response_id", "record_position", "vs_currency", "requested_at", "complete"]
    return analytics_mart(clean, settings, snapshot_keys=["listing_id"], extra_columns=extra)


def listing_mart_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    root: str,
    run_ts: datetime,
    settings: Settings = DEFAULT,
    max_files_per_trigger: int = 1000,
    available_now: bool = True,
    buckets: int = 64,
) -> StreamingQuery:
    """Refresh the marts below ``root`` as files of responses land; resumes from the checkpoint kept there.

    Unusable responses go to ``root``/quarantine with their reason. All runs on one
    root must use the same number of buckets.
    """
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    stream = stream.option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir)
    bucket = F.pmod(F.xxhash64("listing_id"), F.lit(buckets)).cast("int")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(LISTING_KEY).withColumn(BUCKET, bucket)
        buckets_in = [r[0] for r in batch.select(BUCKET).distinct().collect()]
        if not buckets_in:
            return
        touched = F.col(BUCKET).isin(buckets_in)
        append_new_rows(spark, batch, f"{root}/responses", LISTING_KEY, BUCKET, touched)
        bad = unusable_responses(batch).withColumn(BUCKET, bucket)
        append_new_rows(spark, bad, f"{root}/quarantine", LISTING_KEY, BUCKET, touched)
        listings = batch.select("listing_id").distinct().hint("merge")
        known = spark.read.schema(batch.schema).parquet(f"{root}/responses").where(touched)
        marts = listing_marts(known.join(listings, "listing_id", "left_semi"), run_ts, settings)
        # A listing without mart rows keeps one empty row, which replaces what it had before.
        write_version(listings.join(marts, "listing_id", "left"), f"{root}/mart", batch_id, "listing_id")

    return start_batches(stream, handle, f"{root}/checkpoint", available_now, "listing_mart")


def read_listing_marts(spark: SparkSession, root: str) -> DataFrame:
    """The current marts of all listings."""
    return newest_versions(spark, f"{root}/mart", "listing_id").where(F.col("response_id").isNotNull())
