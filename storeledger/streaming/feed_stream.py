"""Structured Streaming over the POS feed's landing folder.

Deliveries land as Parquet files in a folder; the stream reads them in
arrival order (`maxFilesPerTrigger` bounds each micro-batch). Progress lives
in a checkpoint folder, so a stopped job resumes after its last committed
batch and never skips or repeats a delivery:
landing and cleaning append to Parquet file sinks, whose commit log makes each
micro-batch visible exactly once.

Corrections and late lines are never cut off by a watermark: a line for a
sale months ago still replaces its earlier version, because the latest
version of each key is chosen from the full history of cleaned versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storeledger import schemas
from storeledger.operators import feed as feed_ops
from storeledger.operators.reports import daily_store_sales

FILES_PER_TRIGGER = 1000
VERSIONS_DDL = schemas.CLEAN_TRANSACTIONS_DDL + ", received_at timestamp, feed_offset bigint"


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The feed landing folder (or glob) as a stream of raw feed rows.

    A delivery counts whatever its modification time: copies may keep an old one,
    and by default Spark skips files a week older than the newest it has seen.
    """
    return (spark.readStream.schema(schemas.FEED_DDL)
            .option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", "36500d").parquet(source))


def run_to_end(writer) -> StreamingQuery:
    """Runs a stream over everything that has been delivered, then stops it."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def land_feed(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
              files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Appends every delivered feed row to the landing table exactly once."""
    stream = read_feed_stream(spark, source, files_per_trigger)
    run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
                .option("path", table_dir).outputMode("append"))


def feed_ingest_exactly_once(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                             files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Lands the feed, then collapses re-sent copies into one row per distinct content."""
    land_feed(spark, source, table_dir, checkpoint_dir, files_per_trigger)
    return feed_ops.distinct_feed_contents(spark.read.schema(schemas.FEED_DDL).parquet(table_dir))


def land_clean_versions(spark: SparkSession, source: str, versions_dir: str, checkpoint_dir: str,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Appends every valid feed line, typed like a clean sales line, to the versions table."""
    stream = read_feed_stream(spark, source, files_per_trigger)
    cleaned = feed_ops.typed_feed(stream).where(feed_ops.valid_line())
    run_to_end(cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
                .option("path", versions_dir).outputMode("append"))


def read_versions(spark: SparkSession, versions_dir: str) -> DataFrame:
    return spark.read.schema(VERSIONS_DDL).parquet(versions_dir)


def streaming_clean_feed(spark: SparkSession, source: str, versions_dir: str, checkpoint_dir: str,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The latest cleaned version of every sale key seen on the feed so far."""
    land_clean_versions(spark, source, versions_dir, checkpoint_dir, files_per_trigger)
    return feed_ops.latest_per_key(read_versions(spark, versions_dir))


def streaming_store_daily(spark: SparkSession, source: str, versions_dir: str, checkpoint_dir: str,
                          files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Daily sales per store from the feed's latest line versions, by sale date."""
    return daily_store_sales(streaming_clean_feed(spark, source, versions_dir, checkpoint_dir, files_per_trigger))
