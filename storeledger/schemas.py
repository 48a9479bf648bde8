"""Declared layouts of the raw exports and the clean tables.

Raw tables keep every field as text exactly as exported; the clean tables
carry the types the cleaning jobs produce. Column order is the file order.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

RAW_EMPLOYEE_COLUMNS = (
    "employee_id", "first_name", "last_name", "position", "department", "store",
    "hire_date", "hourly_rate", "employment_type", "manager_id",
)
RAW_PRODUCT_COLUMNS = (
    "product_id", "product_name", "category", "brand", "price",
    "protection_eligible", "margin_pct",
)
RAW_TRANSACTION_COLUMNS = (
    "record_id", "employee_id", "year", "month_num", "month_name", "sale_date",
    "hours_worked", "product_id", "product_name", "sale_amount", "quantity",
    "protection_eligible", "protection_plan_sold", "membership_sold", "service_sold",
    "is_return", "store",
)
# The returns centre's register of goods sent back by post.
RAW_RETURN_COLUMNS = ("return_no", "record_id", "product_id", "return_date", "reason")
# Columns the POS collector stamps on every delivered feed line.
FEED_STAMP_COLUMNS = ("feed_offset", "received_at", "source_file")

# The business key of a sales line.
SALE_KEY = ("record_id", "employee_id", "sale_date", "product_id")
# The grouping key of an employee-month.
EMPLOYEE_MONTH_KEY = (
    "month_num", "year", "employee_id", "first_name", "last_name",
    "employment_type", "position", "department",
)
PERIOD = ("year", "month_num")


def all_text(columns: tuple[str, ...]) -> StructType:
    """A nullable all-string schema for a raw export."""
    return StructType([StructField(c, StringType(), True) for c in columns])


RAW_EMPLOYEES = all_text(RAW_EMPLOYEE_COLUMNS)
RAW_PRODUCTS = all_text(RAW_PRODUCT_COLUMNS)
RAW_TRANSACTIONS = all_text(RAW_TRANSACTION_COLUMNS)

CLEAN_EMPLOYEES_DDL = (
    "employee_id int, first_name string, last_name string, position string, "
    "department string, store string, hire_date date, hourly_rate string, "
    "employment_type string, manager_id string"
)
CLEAN_PRODUCTS_DDL = (
    "product_id int, product_name string, category string, brand string, "
    "price decimal(10,2), protection_eligible string, margin_pct decimal(5,2)"
)
CLEAN_TRANSACTIONS_DDL = (
    "record_id int, employee_id int, year int, month_num int, month_name string, "
    "sale_date date, hours_worked int, product_id int, product_name string, "
    "sale_amount decimal(10,2), quantity int, protection_eligible string, "
    "protection_plan_sold int, membership_sold int, service_sold int, is_return int, "
    "store string"
)
FEED_DDL = (
    "feed_offset bigint, received_at timestamp, source_file string, "
    + ", ".join(f"{c} string" for c in RAW_TRANSACTION_COLUMNS)
)
CLEAN_TRANSACTION_COLUMNS = RAW_TRANSACTION_COLUMNS
