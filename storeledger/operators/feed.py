"""Later POS deliveries: merging corrections, lateness and delivery audits.

Feed lines carry the collector's stamps (feed_offset, received_at,
source_file) in front of the 17 export columns. They are typed and filtered
with exactly the rules of the main export. Among feed lines with one sale
key, the latest received_at wins, ties going to the larger feed_offset;
that choice is a `max(struct(...))` aggregate, so a key repeated many times
is reduced inside each map task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.functions import parsing as P
from storeledger.operators.cleaning import TRANSACTION_ORDER, transaction_columns, valid_line
from storeledger.operators.dedupe import join_null_safe, split_likely
from storeledger.session import stored

LINE_COLUMNS = schemas.RAW_TRANSACTION_COLUMNS
MERGED_COLUMNS = (*LINE_COLUMNS, "received_at", "feed_offset")


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed lines typed like clean sales lines, with their arrival stamps, nothing dropped."""
    typed = transaction_columns()
    return feed.select(*[typed[c].alias(c) for c in LINE_COLUMNS], "received_at", "feed_offset")


def latest_per_key(lines: DataFrame) -> DataFrame:
    """One typed line per sale key: the latest received, larger offset on ties."""
    w = F.max(F.struct("received_at", "feed_offset", *TRANSACTION_ORDER)).alias("_w")
    agg = lines.groupBy(*schemas.SALE_KEY).agg(w)
    return agg.select(*[F.col(c) if c in schemas.SALE_KEY else F.col(f"_w.{c}").alias(c) for c in MERGED_COLUMNS])


def clean_feed(feed: DataFrame) -> DataFrame:
    """Valid feed lines (seller and non-zero amount present), latest version per sale key."""
    return latest_per_key(typed_feed(feed).where(valid_line()))


def unstamped(lines: DataFrame) -> DataFrame:
    """Clean sales lines of the main export with empty arrival stamps."""
    return lines.select(*LINE_COLUMNS, F.lit(None).cast("timestamp").alias("received_at"),
                        F.lit(None).cast("bigint").alias("feed_offset"))


def upsert_lines(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Stamped lines with the valid lines of `feed` added; the latest received line of each sale key stays.

    Lines without stamps are older than any feed line.
    """
    return latest_per_key(lines.unionByName(typed_feed(feed).where(valid_line())))


def merge_feed(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Upserts the feed's latest lines into clean sales lines by sale key.

    A feed line replaces the base line with its key or is added; other base
    lines stay, with NULL received_at and feed_offset. Applying the same feed
    twice gives the same result. `base` is read twice, so store it first.
    """
    updates = stored(clean_feed(feed), "feed-versions")
    keys = updates.select(*schemas.SALE_KEY, F.lit(True).alias("_new"))
    likely, others = split_likely(base, keys, schemas.SALE_KEY)
    kept = join_null_safe(likely, keys, schemas.SALE_KEY, "left").where("_new IS NULL").drop("_new")
    return unstamped(others.unionByName(kept)).unionByName(updates.select(*MERGED_COLUMNS))


def late_arrival_report(feed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per store and sale month: feed lines, lines at least `late_days` late, worst delay."""
    sale_date = P.parse_date("sale_date", P.SALE_DATE_FORMATS)
    t = feed.select(P.store_name("store").alias("store"), sale_date.alias("_d"), "received_at").where(
        F.col("_d").isNotNull())
    day_us = 86_400_000_000
    delay = F.floor((F.unix_micros("received_at") - F.unix_date("_d").cast("long") * day_us) / day_us).cast("int")
    t = t.withColumn("_delay", delay)
    return t.groupBy("store", F.year("_d").alias("sale_year"), F.month("_d").alias("sale_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count(F.when(F.col("_delay") >= late_days, 1)).cast("bigint").alias("late_lines"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def feed_file_audit(feed: DataFrame) -> DataFrame:
    """Per delivered file: size, offsets, arrival window, rejected and re-sent lines.

    A line is re-sent when an earlier offset carries the same 17 columns. The
    first offset of each content is found by aggregation; offsets are unique,
    so attributing those first lines back to their files is a join on a
    unique key and cannot skew, however many copies one content has.
    """
    typed = transaction_columns()
    rejected = ~valid_line(typed["sale_amount"], typed["employee_id"])
    per_file = feed.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.min("feed_offset").alias("first_offset"), F.max("feed_offset").alias("last_offset"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.count(F.when(rejected, 1)).cast("bigint").alias("rejected_rows"),
    )
    firsts = feed.groupBy(*LINE_COLUMNS).agg(F.min("feed_offset").alias("feed_offset"))
    first_files = (firsts.join(feed.select("feed_offset", "source_file"), "feed_offset")
                   .groupBy("source_file").agg(F.count(F.lit(1)).alias("_firsts")))
    j = per_file.join(first_files, "source_file", "left")
    return j.select(
        "source_file", "row_count", "first_offset", "last_offset", "first_received_at", "last_received_at",
        "rejected_rows", (F.col("row_count") - F.coalesce("_firsts", F.lit(0))).cast("bigint").alias("resent_rows"),
    )


def distinct_feed_contents(feed: DataFrame) -> DataFrame:
    """One row per distinct 17-column content with its first offset, arrival window and copies."""
    agg = feed.groupBy(*LINE_COLUMNS).agg(
        F.min("feed_offset").alias("first_offset"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).cast("bigint").alias("copies"),
    )
    return agg.select("first_offset", "first_received_at", "last_received_at", "copies", *LINE_COLUMNS)


def restated_employee_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Employee-months added, removed or changed when the feed is merged."""
    key = list(schemas.EMPLOYEE_MONTH_KEY)
    measures = ["hours_worked", "total_sales", "sales_per_hour", "protection_attach_rate", "membership_attach",
                "service_attach_rate", "returns_rate"]
    b = before.select(*key, *[F.col(m).alias(f"b_{m}") for m in measures], F.lit(True).alias("_in_b"))
    a = after.select(*key, *[F.col(c).alias(f"a_{c}") for c in key],
                     *[F.col(m).alias(f"a_{m}") for m in measures], F.lit(True).alias("_in_a")).drop(*key)
    cond = reduce(lambda x, y: x & y, [b[k].eqNullSafe(a[f"a_{k}"]) for k in key])
    j = b.join(a, cond, "full_outer")
    same = reduce(lambda x, y: x & y, [F.col(f"b_{m}").eqNullSafe(F.col(f"a_{m}")) for m in measures])
    kind = (F.when(F.col("_in_b").isNull(), F.lit("added"))
            .when(F.col("_in_a").isNull(), F.lit("removed"))
            .when(~same, F.lit("changed")))
    out = j.select(
        *[F.when(F.col("_in_b").isNotNull(), F.col(k)).otherwise(F.col(f"a_{k}")).alias(k) for k in key],
        kind.alias("change_kind"),
        F.col("b_total_sales").alias("old_total_sales"), F.col("a_total_sales").alias("new_total_sales"),
    )
    return out.where(F.col("change_kind").isNotNull())
