"""Readers for the raw tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from storeledger import schemas

RAW_EMPLOYEES = "raw_employees"
RAW_PRODUCTS = "raw_products"
RAW_TRANSACTIONS = "raw_pos_transactions"
RAW_FEED = "raw_pos_feed"
RAW_RETURNS = "raw_returns"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_EMPLOYEES).select(*schemas.RAW_EMPLOYEE_COLUMNS)


def raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_PRODUCTS).select(*schemas.RAW_PRODUCT_COLUMNS)


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TRANSACTIONS).select(*schemas.RAW_TRANSACTION_COLUMNS)


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = schemas.FEED_STAMP_COLUMNS + schemas.RAW_TRANSACTION_COLUMNS
    return read_table(spark, data_dir, RAW_FEED).select(*cols)


def raw_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_RETURNS).select(*schemas.RAW_RETURN_COLUMNS)
