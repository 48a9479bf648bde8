"""Jobs that leave their result in the warehouse: clean and quarantine tables, and the KPI views.

Each takes the folder of raw tables and a warehouse folder, and replaces what
it writes. Without `warehouse_dir` the tables go to a fresh folder below the
session's shared checkpoint folder. The jobs of `storeledger.plans.core`
compute the same rows without storing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators.postal_returns import judged_returns, net_sales_sql
from storeledger.plans.core import clean_lines, clean_staff
from storeledger.plans.kpi_views import publish_kpi_views
from storeledger.plans.refresh import (
    CLEAN_LAYER, KPI_LAYER, attach_sales_lines, refresh_employees, refresh_products, refresh_transactions, sales_lines,
)
from storeledger.session import scratch_path, staged
from storeledger.sources import tables
from storeledger.sources.warehouse import ensure_namespace, refresh_table


def _warehouse(spark: SparkSession, warehouse_dir: str | None) -> str:
    return warehouse_dir or scratch_path(spark, "warehouse")


def clean_employees(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """`silver.employees`: one row per person; the rows it drops go to `silver.employees_quarantine`."""
    return refresh_employees(tables.raw_employees(spark, data_dir), _warehouse(spark, warehouse_dir))


def clean_products(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """`silver.products`: one row per product name; the rows it drops go to `silver.products_quarantine`."""
    return refresh_products(tables.raw_products(spark, data_dir), _warehouse(spark, warehouse_dir))


def clean_transactions(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """`silver.pos_transactions`: one valid line per sale; the lines it drops go to `silver.pos_transactions_quarantine`."""
    return refresh_transactions(tables.raw_transactions(spark, data_dir), _warehouse(spark, warehouse_dir))


def quarantine_employees(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The raw employee rows that cleaning dropped, written beside the clean table."""
    clean_employees(spark, data_dir, warehouse_dir)
    return spark.table(f"{CLEAN_LAYER}.employees_quarantine")


def quarantine_products(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The raw product rows that cleaning dropped, written beside the clean table."""
    clean_products(spark, data_dir, warehouse_dir)
    return spark.table(f"{CLEAN_LAYER}.products_quarantine")


def quarantine_transactions(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The raw POS lines that cleaning dropped, written beside the clean table."""
    clean_transactions(spark, data_dir, warehouse_dir)
    return spark.table(f"{CLEAN_LAYER}.pos_transactions_quarantine")


def publish_all(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> list[str]:
    """Stores the clean tables that the KPI views read and publishes the seven views; returns their names."""
    warehouse = _warehouse(spark, warehouse_dir)
    refresh_table(clean_staff(spark, data_dir), CLEAN_LAYER, "employees", warehouse)
    sales_lines(spark, warehouse).replace(clean_lines(spark, data_dir))
    attach_sales_lines(spark, warehouse)
    return publish_kpi_views(spark, CLEAN_LAYER, KPI_LAYER)


def publish_views(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The seven published views with their row counts."""
    rows = [(view, spark.table(f"{KPI_LAYER}.{view}").count()) for view in publish_all(spark, data_dir, warehouse_dir)]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def employee_monthly(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales, hours worked and rates per employee and sales period; published as `gold.vw_employee_monthly`."""
    publish_all(spark, data_dir, warehouse_dir)
    return spark.table(f"{KPI_LAYER}.vw_employee_monthly")


def product_performance(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales, units, attach and return rates per product and sales period; published as `gold.vw_product_performance`."""
    publish_all(spark, data_dir, warehouse_dir)
    return spark.table(f"{KPI_LAYER}.vw_product_performance")


def coaching_targets(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Employee-months with high sales per hour but few protection plans; published as `gold.vw_coaching_targets`."""
    publish_all(spark, data_dir, warehouse_dir)
    return spark.table(f"{KPI_LAYER}.vw_coaching_targets")


def employee_trend(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Six KPIs per employee-month against the previous recorded month; published as `gold.vw_employee_trend`."""
    publish_all(spark, data_dir, warehouse_dir)
    return spark.table(f"{KPI_LAYER}.vw_employee_trend")


def employee_scorecard(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Latest month, changes, history and verdict per employee; published as `gold.vw_employee_scorecard`."""
    publish_all(spark, data_dir, warehouse_dir)
    return spark.table(f"{KPI_LAYER}.vw_employee_scorecard")


def department_summary(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Headcount, sales and mean rates per department and sales period; published as `gold.vw_department_summary`."""
    publish_all(spark, data_dir, warehouse_dir)
    return spark.table(f"{KPI_LAYER}.vw_department_summary")


def store_monthly(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Headcount, sales and mean rates of the whole business per sales period; published as `gold.vw_store_monthly`."""
    publish_all(spark, data_dir, warehouse_dir)
    return spark.table(f"{KPI_LAYER}.vw_store_monthly")


def settle_postal_returns(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """What did each seller sell per month, less the goods sent back by post? Published as `gold.vw_net_sales_monthly`.

    Accepted returns go to `silver.postal_returns`, all others with their
    status to `silver.postal_returns_quarantine`.
    """
    warehouse = _warehouse(spark, warehouse_dir)
    sales_lines(spark, warehouse).replace(clean_lines(spark, data_dir))
    lines = attach_sales_lines(spark, warehouse)
    judged = staged(judged_returns(tables.raw_returns(spark, data_dir), lines))
    refresh_table(judged.where("status = 'accepted'"), CLEAN_LAYER, "postal_returns", warehouse)
    refresh_table(judged.where("status <> 'accepted'"), CLEAN_LAYER, "postal_returns_quarantine", warehouse)
    ensure_namespace(spark, KPI_LAYER)
    query = net_sales_sql(f"{CLEAN_LAYER}.pos_transactions", f"{CLEAN_LAYER}.postal_returns")
    spark.sql(f"CREATE OR REPLACE VIEW {KPI_LAYER}.vw_net_sales_monthly AS {query}")
    return spark.table(f"{KPI_LAYER}.vw_net_sales_monthly")
