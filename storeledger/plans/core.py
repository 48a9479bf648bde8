"""The cleaning jobs and the seven KPI views, each runnable on a data folder.

Every job takes a session and the folder that holds the raw tables as
Parquet (`raw_employees`, `raw_products`, `raw_pos_transactions`,
`raw_pos_feed`) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import cleaning, kpis, trends
from storeledger.session import staged
from storeledger.sources import tables


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(tables.raw_transactions(spark, data_dir))


def clean_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_employees(tables.raw_employees(spark, data_dir))


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_products(tables.raw_products(spark, data_dir))


def monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpis.employee_monthly(clean_lines(spark, data_dir), clean_staff(spark, data_dir))


def staged_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-months materialised once, for jobs that read them in several branches."""
    return staged(monthly(spark, data_dir))


# --- clean tables ------------------------------------------------------------

def clean_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person (name and hire date), lowest valid id."""
    return clean_staff(spark, data_dir)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per normalised product name, lowest valid id."""
    return clean_catalogue(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales lines, one per sale key."""
    return clean_lines(spark, data_dir)


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw POS lines the cleaning rejects, unchanged, with the reason."""
    return cleaning.quarantine_transactions(tables.raw_transactions(spark, data_dir))


def quarantine_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw employee rows the cleaning drops, unchanged, with the reason."""
    return cleaning.quarantine_employees(tables.raw_employees(spark, data_dir))


def quarantine_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw product rows the cleaning drops, unchanged, with the reason."""
    return cleaning.quarantine_products(tables.raw_products(spark, data_dir))


# --- the seven KPI views --------------------------------------------------------

def employee_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, hours worked and rates per employee and sales period."""
    return monthly(spark, data_dir)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, attach and unit return rate per product, from sales lines alone."""
    return kpis.product_performance(clean_lines(spark, data_dir))


def coaching_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong sellers with weak protection attach, against their month's peers."""
    return trends.coaching_targets(staged_monthly(spark, data_dir))


def employee_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six KPIs per employee-month against the previous recorded month."""
    return trends.employee_trend(monthly(spark, data_dir))


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee: latest month, changes, history and a verdict."""
    return trends.employee_scorecard(monthly(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount, sales and mean rates per department."""
    return kpis.department_summary(monthly(spark, data_dir))


def store_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount, sales and mean rates for the whole business."""
    return kpis.store_monthly(monthly(spark, data_dir))


def employee_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of each employee-month among its month's peers on six KPIs."""
    return trends.employee_peer_ranks(staged_monthly(spark, data_dir))
