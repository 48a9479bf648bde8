"""Exports of clean data for downstream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.plans.core import clean_lines
from storeledger.session import scratch_path


def write_period_partitions(lines: DataFrame, out_dir: str, files_per_period: int = 8) -> DataFrame:
    """Writes sales lines partitioned by (year, month_num), replacing only periods present.

    Dynamic partition overwrite leaves periods absent from `lines` untouched,
    so re-exporting a few months never deletes the others. NULL periods go to
    Hive's default partition and read back as NULL. A period gets at most
    `files_per_period` files, written by as many tasks; raise it for periods
    of many gigabytes. Returns the whole folder
    read back with the declared clean schema.
    """
    part = F.pmod(F.xxhash64(*schemas.SALE_KEY), F.lit(files_per_period))
    (lines.repartition("year", "month_num", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month_num").parquet(out_dir))
    spark = lines.sparkSession
    return (spark.read.schema(schemas.CLEAN_TRANSACTIONS_DDL).parquet(out_dir)
            .select(*schemas.CLEAN_TRANSACTION_COLUMNS))


def partitioned_transactions_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean sales lines exported to a period-partitioned folder and read back.

    Without `out_dir` the export goes to a fresh folder below the session's
    shared checkpoint folder.
    """
    return write_period_partitions(clean_lines(spark, data_dir), out_dir or scratch_path(spark, "export"))
