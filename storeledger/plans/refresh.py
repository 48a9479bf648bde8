"""The warehouse refresh: CSV exports → raw tables → clean tables → KPI views.

The three layers live in separate namespaces: `bronze` has the raw text,
`silver` the clean and quarantine tables, and `gold` the seven KPI views,
which compute their rows from the clean tables at every read. Every table is
replaced in full, so rerunning — also after a stopped or failed run —
converges to the same tables without appended copies. Between refreshes,
`incremental_refresh` brings the clean sales lines up to date from the feed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger import schemas
from storeledger.operators import cleaning
from storeledger.plans.kpi_views import publish_kpi_views
from storeledger.sources import csv_exports
from storeledger.sources.sales_lines import SalesLines
from storeledger.sources.warehouse import attach_table, refresh_table, table_location

RAW_LAYER, CLEAN_LAYER, KPI_LAYER = "bronze", "silver", "gold"


def load_raw_employees(spark: SparkSession, csv_path: str, warehouse_dir: str, layer: str = RAW_LAYER) -> DataFrame:
    """Replaces the raw employee table with one CSV export and reads it back."""
    return refresh_table(csv_exports.load_raw_employees_csv(spark, csv_path), layer, "raw_employees", warehouse_dir)


def load_raw_products(spark: SparkSession, csv_path: str, warehouse_dir: str, layer: str = RAW_LAYER) -> DataFrame:
    """Replaces the raw product table with one CSV export and reads it back."""
    return refresh_table(csv_exports.load_raw_products_csv(spark, csv_path), layer, "raw_products", warehouse_dir)


def load_raw_transactions(spark: SparkSession, csv_path: str, warehouse_dir: str, layer: str = RAW_LAYER) -> DataFrame:
    """Replaces the raw POS table with one CSV export and reads it back."""
    return refresh_table(csv_exports.load_raw_transactions_csv(spark, csv_path), layer, "raw_pos_transactions", warehouse_dir)


def sales_lines(spark: SparkSession, warehouse_dir: str, layer: str = CLEAN_LAYER) -> SalesLines:
    """The warehouse's stored sales lines, which `silver.pos_transactions` shows."""
    return SalesLines(spark, table_location(warehouse_dir, layer, "pos_transactions"),
                      table_location(warehouse_dir, layer, "pos_transactions_state"))


def attach_sales_lines(spark: SparkSession, warehouse_dir: str, layer: str = CLEAN_LAYER) -> DataFrame:
    """`silver.pos_transactions` as it is now."""
    attach_table(spark, layer, "pos_transactions", sales_lines(spark, warehouse_dir, layer).lines_dir,
                 schemas.CLEAN_TRANSACTIONS_DDL)
    return spark.table(f"{layer}.pos_transactions")


def refresh_employees(raw: DataFrame, warehouse_dir: str, layer: str = CLEAN_LAYER) -> DataFrame:
    """Replaces `silver.employees` and `silver.employees_quarantine`; returns the first."""
    refresh_table(cleaning.quarantine_employees(raw), layer, "employees_quarantine", warehouse_dir)
    return refresh_table(cleaning.clean_employees(raw), layer, "employees", warehouse_dir)


def refresh_products(raw: DataFrame, warehouse_dir: str, layer: str = CLEAN_LAYER) -> DataFrame:
    """Replaces `silver.products` and `silver.products_quarantine`; returns the first."""
    refresh_table(cleaning.quarantine_products(raw), layer, "products_quarantine", warehouse_dir)
    return refresh_table(cleaning.clean_products(raw), layer, "products", warehouse_dir)


def refresh_transactions(raw: DataFrame, warehouse_dir: str, layer: str = CLEAN_LAYER) -> DataFrame:
    """Replaces `silver.pos_transactions` and `silver.pos_transactions_quarantine` from one deduplication; returns the first."""
    counted = refresh_table(cleaning.counted_transactions(raw), layer, "pos_transactions_counted", warehouse_dir)
    refresh_table(cleaning.quarantine_transactions(raw, counted), layer, "pos_transactions_quarantine", warehouse_dir)
    sales_lines(raw.sparkSession, warehouse_dir, layer).replace(counted)
    return attach_sales_lines(raw.sparkSession, warehouse_dir, layer)


def full_refresh(spark: SparkSession, input_dir: str, warehouse_dir: str) -> DataFrame:
    """Reruns the whole warehouse from the three CSV exports under `input_dir`.

    Expects `raw_employees`, `raw_products` and `raw_pos_transactions` (a CSV
    file or a folder of part files each) and writes all layers below
    `warehouse_dir`. Returns the published whole-business monthly view.
    """
    refresh_employees(load_raw_employees(spark, os.path.join(input_dir, "raw_employees"), warehouse_dir), warehouse_dir)
    refresh_products(load_raw_products(spark, os.path.join(input_dir, "raw_products"), warehouse_dir), warehouse_dir)
    refresh_transactions(load_raw_transactions(spark, os.path.join(input_dir, "raw_pos_transactions"), warehouse_dir),
                         warehouse_dir)
    publish_kpi_views(spark, CLEAN_LAYER, KPI_LAYER)
    return spark.table(f"{KPI_LAYER}.vw_store_monthly")


def incremental_refresh(feed: DataFrame, warehouse_dir: str) -> DataFrame:
    """Brings the clean sales lines of a refreshed warehouse up to date with the POS feed.

    Applies the feed lines after the last applied offset; the other tables and
    the views stay as they are, and the views show the merged lines. A session
    that doesn't know the warehouse's tables and views yet gets them
    registered. Returns the whole-business monthly view.
    """
    spark = feed.sparkSession
    sales_lines(spark, warehouse_dir).apply_waiting(feed)
    attach_sales_lines(spark, warehouse_dir)
    attach_table(spark, CLEAN_LAYER, "employees", table_location(warehouse_dir, CLEAN_LAYER, "employees"),
                 schemas.CLEAN_EMPLOYEES_DDL)
    if not spark.catalog.tableExists(f"{KPI_LAYER}.vw_store_monthly"):
        publish_kpi_views(spark, CLEAN_LAYER, KPI_LAYER)
    return spark.table(f"{KPI_LAYER}.vw_store_monthly")
