"""A stored table of clean sales lines, in folders by sale month and updated by sale key.

The sale date is part of a sale's key, so every version of a sale lies in the
same folder, and a delivery reads and rewrites only the months it has lines
for. (For months of many terabytes, folders by day are a matter of `grain`.)
The folder's name is not a column of the table. Beside the lines, the table keeps when the feed's lines arrived, so an
older version never replaces a newer one, in whatever portions they come.

Overwriting folders is not atomic, so a delivery takes two steps. Its months
are first written in full to a staging folder, and the delivery is recorded in
a log; then they replace the table's folders. A run that stops in between is
completed by the next one, from the staged months. Applying lines again
changes nothing. One run at a time may update a table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.operators import feed as feed_ops
from storeledger.operators.dedupe import join_null_safe, likely_among, split_likely
from storeledger.session import path_exists

FOLDER = "sold"  # partition column, as in sold=2024-05
KEY = list(schemas.SALE_KEY)
PERIOD = list(schemas.PERIOD)
MAX_FILES = 100  # of a folder, on average, before a delivery merges them
ARRIVALS_DDL = "record_id int, employee_id int, sale_date date, product_id int, received_at timestamp, feed_offset bigint"
LOG_DDL = "step bigint, state string, last_offset bigint, staged string"
# States of the log: lines being replaced in full, a delivery staged but perhaps not in the table yet, table complete.
LOADING, STAGED, READY = "loading", "staged", "ready"


def is_one_of(column: str, values: list) -> Column:
    """Whether a column has one of these values, NULL among them; plain literals, so that Spark skips partitions and files."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


class SalesLines:
    """Sales lines in `lines_dir`, with arrivals, log and staged deliveries in `state_dir`."""

    def __init__(self, spark: SparkSession, lines_dir: str, state_dir: str, grain: str = "yyyy-MM") -> None:
        self.spark, self.lines_dir, self.grain = spark, lines_dir, grain
        self.arrivals_dir = os.path.join(state_dir, "arrivals")
        self.log_dir = os.path.join(state_dir, "log")
        self.staging_dir = os.path.join(state_dir, "staging")

    def _read(self, ddl: str, path: str) -> DataFrame:
        return self.spark.read.schema(f"{ddl}, {FOLDER} string").parquet(path)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """`df` with the rows of a folder brought together; large folders get several tasks and files."""
        return df.withColumn(FOLDER, F.date_format("sale_date", self.grain)).hint("rebalance", FOLDER).drop(FOLDER)

    def _write(self, df: DataFrame, path: str, replace_all: bool = False) -> None:
        """Overwrites all of `path` or only the folders that `df` has rows for.

        Every task writes a file for each folder that it has rows of, so these should lie together already.
        """
        (df.withColumn(FOLDER, F.date_format("sale_date", self.grain)).write.mode("overwrite").partitionBy(FOLDER)
         .option("partitionOverwriteMode", "static" if replace_all else "dynamic").parquet(path))

    def read(self, folders: Column | None = None) -> DataFrame:
        """The lines as they are now, of all folders or those that meet a condition."""
        lines = self._read(schemas.CLEAN_TRANSACTIONS_DDL, self.lines_dir)
        return (lines if folders is None else lines.where(folders)).drop(FOLDER)

    def arrivals(self, folders: Column | None = None) -> DataFrame:
        """Sale key, arrival time and feed offset of the lines that came with the feed."""
        if not path_exists(self.spark, self.arrivals_dir):
            return self.spark.createDataFrame([], ARRIVALS_DDL)
        arrivals = self._read(ARRIVALS_DDL, self.arrivals_dir)
        return (arrivals if folders is None else arrivals.where(folders)).drop(FOLDER)

    def read_stamped(self) -> DataFrame:
        """The lines with received_at and feed_offset, NULL for those of the main export."""
        arrivals = self.arrivals()
        likely, others = split_likely(self.read(), arrivals, KEY)
        stamped = join_null_safe(likely, arrivals, KEY, "left").select(*feed_ops.MERGED_COLUMNS)
        return feed_ops.unstamped(others).unionByName(stamped)

    def log(self) -> DataFrame:
        return self.spark.read.schema(LOG_DDL).parquet(self.log_dir)

    def latest(self) -> Row | None:
        """The last log entry, None for a table that was never begun."""
        return self.log().orderBy(F.desc("step")).first() if path_exists(self.spark, self.log_dir) else None

    def _record(self, state: str, last_offset: int | None = None, staged: str | None = None) -> None:
        latest = self.latest()
        row = (latest["step"] + 1 if latest else 1, state, last_offset, staged)
        self.spark.createDataFrame([row], LOG_DDL).coalesce(1).write.mode("append").parquet(self.log_dir)

    def is_complete(self) -> bool:
        """Whether the lines were once written in full; a staged delivery can then always be finished."""
        latest = self.latest()
        return latest is not None and latest["state"] != LOADING

    def replace(self, lines: DataFrame) -> None:
        """Starts anew from `lines`, as if no feed line had been applied. Cleaning leaves them together by month."""
        if self.latest():
            self._record(LOADING)
            self._write(self.spark.createDataFrame([], ARRIVALS_DDL), self.arrivals_dir, replace_all=True)
        self._write(lines.select(*schemas.RAW_TRANSACTION_COLUMNS), self.lines_dir, replace_all=True)
        self._record(READY)

    def apply_waiting(self, feed: DataFrame) -> None:
        """Applies the feed lines after the last offset applied; those that arrive meanwhile belong to the next run."""
        done = self.latest()["last_offset"]
        self.apply(feed if done is None else feed.where(F.col("feed_offset") > done))

    def apply(self, feed: DataFrame) -> None:
        """Upserts feed lines by sale key: for each sale, the version received last stays."""
        self.finish()
        newest = feed.agg(F.max("feed_offset")).first()[0]
        if newest is None:
            return
        staged = os.path.join(self.staging_dir, uuid.uuid4().hex)
        self._stage(feed.where(F.col("feed_offset") <= newest), staged)
        self._record(STAGED, max(newest, self.latest()["last_offset"] or newest), staged)
        self.finish()
        for part in ("updates", "lines", "arrivals"):  # made above, and now in the table
            self._delete(os.path.join(staged, part))

    def _stage(self, feed: DataFrame, staged: str) -> None:
        """Writes what the touched folders will hold, and the sales periods that gain, lose or change lines."""
        latest = feed_ops.clean_feed(feed)
        seen = self.arrivals().select(*KEY, F.struct("received_at", "feed_offset").alias("_seen"))
        newer = F.col("_seen").isNull() | (F.struct("received_at", "feed_offset") > F.col("_seen"))
        path = os.path.join(staged, "updates")
        join_null_safe(latest, seen, KEY, "left").where(newer).drop("_seen").write.parquet(path)
        updates = self.spark.read.parquet(path)
        keys = updates.select(*KEY, F.lit(True).alias("_new"))
        folders = updates.select(F.date_format("sale_date", self.grain)).distinct().collect()
        touched = is_one_of(FOLDER, [r[0] for r in folders])
        lines, arrivals = self.read(touched), self.arrivals(touched)
        for name, old in (("lines", lines), ("arrivals", arrivals)):
            likely, others = split_likely(old, keys, KEY)
            kept = join_null_safe(likely, keys, KEY, "left").where("_new IS NULL").drop("_new")
            self._write(others.unionByName(self._gathered(kept.unionByName(updates.select(*old.columns)))),
                        os.path.join(staged, name))
        replaced = join_null_safe(likely_among(lines.select(*KEY, *PERIOD), keys, KEY), keys, KEY)
        (updates.select(*PERIOD).unionByName(replaced.select(*PERIOD)).distinct()
         .write.parquet(os.path.join(staged, "periods")))

    def finish(self) -> None:
        """Puts a staged delivery into the table, unless that is done."""
        latest = self.latest()
        if latest is None or latest["state"] == LOADING:
            raise ValueError(f"the sales lines in {self.lines_dir} were never loaded in full; load them first")
        if latest["state"] == STAGED:
            for name, ddl, path in (("lines", schemas.CLEAN_TRANSACTIONS_DDL, self.lines_dir),
                                    ("arrivals", ARRIVALS_DDL, self.arrivals_dir)):
                months = self._read(ddl, os.path.join(latest["staged"], name)).drop(FOLDER)
                files = months.inputFiles()
                many = len(files) > MAX_FILES * len({os.path.dirname(f) for f in files})
                self._write(self._gathered(months) if many else months, path)
            self._record(READY, latest["last_offset"], latest["staged"])

    def touched_periods(self, after_step: int) -> list[tuple]:
        """The sales periods (year, month_num) that deliveries put into the table after a log step have changed."""
        steps = self.log().where((F.col("step") > after_step) & (F.col("state") == READY) & F.col("staged").isNotNull())
        folders = [os.path.join(r["staged"], "periods") for r in steps.select("staged").collect()]
        return [tuple(r) for r in self.spark.read.schema("year int, month_num int").parquet(*folders).distinct().collect()] if folders else []

    def _delete(self, path: str) -> None:
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
