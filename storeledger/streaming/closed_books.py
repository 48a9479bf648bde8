"""Daily store sales from the POS feed, with each sale day's books closed after 30 days.

Whether a line is on time depends only on its own sale date and arrival time.
Late lines go to a table of their own. On-time lines pass a keyed state that
remembers, for each sale of a day that is still open, the version received
last: copies and older versions stop there, newer ones go to the books. The
state of a day is released when its books close by the clock.

The books may hold several versions of a sale, also where a delivery brings an
on-time line after its day's state is gone. The daily figures take the version
received last, so they don't depend on how the feed was cut into batches or on
when the job ran, stopped or started again.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storeledger import schemas
from storeledger.functions import parsing as P
from storeledger.functions.measures import TOTAL
from storeledger.operators.cleaning import valid_line
from storeledger.operators.feed import typed_feed
from storeledger.streaming.feed_stream import FILES_PER_TRIGGER, read_feed_stream, run_to_end

DAYS_OPEN = 30
DAY_MICROS = 86_400_000_000
KEY = list(schemas.SALE_KEY)
LINES_DDL = ("record_id int, employee_id int, sale_date date, product_id int, store string, sale_amount decimal(10,2), "
             "is_return int, received bigint, feed_offset bigint")
STATE_DDL = "sales array<string>, received array<bigint>, offsets array<bigint>"


def dated_lines(feed: DataFrame) -> DataFrame:
    """Valid feed lines that have a sale date; `received` is the arrival time in microseconds."""
    lines = typed_feed(feed).where(valid_line() & F.col("sale_date").isNotNull())
    return lines.select(*KEY, P.store_name("store").alias("store"), "sale_amount", "is_return",
                        F.unix_micros("received_at").alias("received"), "feed_offset")


def on_time() -> Column:
    """Whether a line arrived before its sale day's books closed, counted from the day's start in UTC."""
    return F.col("received") < (F.unix_date("sale_date").cast("bigint") + DAYS_OPEN) * DAY_MICROS


def newest_versions(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The lines of an open day that are newer than what the state remembers of their sales."""
    if state.hasTimedOut:
        state.remove()
        return
    known = {s: (r, o) for s, r, o in zip(*state.get, strict=True)} if state.exists else {}
    for lines in batches:
        latest = lines.sort_values(["received", "feed_offset"]).drop_duplicates("sale", keep="last")
        stamps = list(zip(latest["received"].tolist(), latest["feed_offset"].tolist(), strict=True))
        newer = [stamp > known.get(sale, (-1, -1)) for sale, stamp in zip(latest["sale"], stamps, strict=True)]
        known.update({sale: stamp for sale, stamp, new in zip(latest["sale"], stamps, newer, strict=True) if new})
        yield latest.loc[newer].drop(columns=["sale", "part", "clock"])
    closes = (key[0] - dt.date(1970, 1, 1)).days + DAYS_OPEN
    if closes * DAY_MICROS // 1000 > state.getCurrentWatermarkMs():
        state.update((list(known), [r for r, _ in known.values()], [o for _, o in known.values()]))
        state.setTimeoutTimestamp(closes * DAY_MICROS // 1000)
    elif state.exists:
        state.remove()


def keep_books(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = FILES_PER_TRIGGER,
               parts: int = 16) -> StreamingQuery:
    """Brings the tables `books` and `late` in `table_dir` up to date; returns the finished query, whose progress has the state's size.

    A day's sales are remembered in `parts` groups, so that a busy day is shared by several tasks.
    """
    late = dated_lines(read_feed_stream(spark, source, files_per_trigger)).where(~on_time())
    run_to_end(late.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint_dir, "late"))
               .option("path", os.path.join(table_dir, "late")))
    # Rows carry the time of their batch, so the watermark is the clock, and Spark drops no line for arriving out of order.
    lines = (dated_lines(read_feed_stream(spark, source, files_per_trigger)).where(on_time())
             .withColumn("sale", F.to_json(F.struct(*KEY))).withColumn("part", F.pmod(F.xxhash64("sale"), F.lit(parts)))
             .withColumn("clock", F.current_timestamp()).withWatermark("clock", "0 seconds"))
    books = lines.groupBy("sale_date", "part").applyInPandasWithState(
        newest_versions, LINES_DDL, STATE_DDL, "append", GroupStateTimeout.EventTimeTimeout)
    return run_to_end(books.writeStream.format("parquet").option("checkpointLocation", os.path.join(checkpoint_dir, "books"))
                      .option("path", os.path.join(table_dir, "books")))


def daily_books(books: DataFrame, late: DataFrame) -> DataFrame:
    """Per store and sale day: the sales that count, and the lines that came too late."""
    def figures(lines: DataFrame, names: list[str], others: list[str]) -> DataFrame:
        made = lines.groupBy("store", "sale_date").agg(
            F.count(F.lit(1)).alias(names[0]), F.sum("sale_amount").alias(names[1]),
            F.count(F.when(F.col("is_return") == 1, 1)).alias("return_lines"))
        return made.select("store", "sale_date", *names, *[F.lit(0).alias(c) for c in others],
                           F.col("return_lines") if names[0] == "line_count" else F.lit(0).alias("return_lines"))

    version = F.struct("received", "feed_offset", "store", "sale_amount", "is_return")
    latest = books.groupBy(*KEY).agg(F.max(version).alias("v")).select("sale_date", "v.*")
    counted, missed = ["line_count", "total_sales"], ["late_lines", "late_sales"]
    both = figures(latest, counted, missed).unionByName(figures(late, missed, counted))
    return both.groupBy("store", "sale_date").agg(*[
        F.sum(c).cast(TOTAL if c.endswith("sales") else "bigint").alias(c)
        for c in ("line_count", "total_sales", "return_lines", "late_lines", "late_sales")])


def store_daily_with_cutoff(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
                            files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Daily sales per store after all deliveries in `source`, late lines reported apart."""
    keep_books(spark, source, table_dir, checkpoint_dir, files_per_trigger)
    books, late = (spark.read.schema(LINES_DDL).parquet(os.path.join(table_dir, name)) for name in ("books", "late"))
    return daily_books(books, late)
