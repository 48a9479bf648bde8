"""Warehouse sinks: layered namespaces, full-replace tables and published views.

Tables are Parquet folders at explicit locations, registered in the session
catalog under a layer namespace (raw, clean and KPI layers stay separate).
A refresh always overwrites, so a rerun — including one after a stopped or
failed run — leaves the same tables and never appends copies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def ensure_namespace(spark: SparkSession, namespace: str, warehouse_dir: str | None = None) -> None:
    """Creates the namespace if it is missing, at `warehouse_dir/namespace` when given."""
    if warehouse_dir:
        loc = os.path.join(warehouse_dir, namespace)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{loc}'")
    else:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")


def table_location(warehouse_dir: str, namespace: str, table: str) -> str:
    return os.path.join(warehouse_dir, namespace, table)


def refresh_table(df: DataFrame, namespace: str, table: str, warehouse_dir: str,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Replaces `namespace.table` in full with `df` and returns the stored table.

    The explicit location lets a new session overwrite a folder an earlier
    run left behind. Reading the stored table back cuts the lineage, so later
    stages start from the written files.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace, warehouse_dir)
    path = table_location(warehouse_dir, namespace, table)
    w = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(f"`{namespace}`.`{table}`")
    spark.catalog.refreshTable(f"`{namespace}`.`{table}`")
    return spark.table(f"`{namespace}`.`{table}`")


def attach_table(spark: SparkSession, namespace: str, table: str, path: str, ddl: str) -> None:
    """Registers the Parquet files in `path` and its subfolders as `namespace.table`, or tells Spark that they have changed."""
    name = f"`{namespace}`.`{table}`"
    ensure_namespace(spark, namespace)
    if not _lies_in(spark, name, path):
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # external: the files of the earlier table stay
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def _lies_in(spark: SparkSession, name: str, path: str) -> bool:
    if not spark.catalog.tableExists(name):
        return False
    location = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return location is not None and to_path(location["data_type"]).toUri().getPath() == to_path(path).toUri().getPath()
