"""Values that are easy to get slightly wrong: fan-out, rounding, large years, line ends, old deliveries."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.functions import parsing
from storeledger.functions.measures import ratio
from storeledger.operators.kpis import employee_monthly
from storeledger.operators.reports import month_index
from storeledger.streaming import feed_stream


def test_seller_id_shared_by_two_employee_rows_counts_lines_twice(spark):
    lines = spark.sql("""SELECT 1 AS month_num, 2024 AS year, 7 AS employee_id, 10 AS hours_worked,
        CAST(100 AS DECIMAL(10,2)) AS sale_amount, 0 AS is_return, 1 AS protection_plan_sold,
        'YES' AS protection_eligible, 0 AS membership_sold, 1 AS service_sold, 1 AS quantity""")
    staff = spark.sql("""SELECT 7 AS employee_id, 'A' AS first_name, 'B' AS last_name, 'F' AS employment_type,
        'P' AS position, 'D' AS department, hire_date FROM VALUES ('2020-01-01'), ('2021-01-01') AS t(hire_date)""")
    row = employee_monthly(lines, staff).first()
    assert (row.hours_worked, row.total_sales, row.sales_per_hour) == (10, Decimal("200.00"), Decimal("20.00"))
    assert (row.protection_attach_rate, row.membership_attach, row.service_attach_rate, row.returns_rate) == (100, 0, 100, 0)


def test_ratio_of_amounts_is_rounded_once(spark):
    row = spark.sql("SELECT CAST(33335.01 AS DECIMAL(10,2)) AS a, CAST(100000.03 AS DECIMAL(10,2)) AS b").select(
        ratio(F.col("a"), F.col("b"), scale=100, den_integral=False).alias("r")).first()
    assert row.r == Decimal("33.33")


def test_month_index_of_a_huge_year(spark):
    row = spark.sql("SELECT 202400000 AS year, 1 AS month_num").select(month_index().alias("i")).first()
    assert row.i == 202400000 * 12


@pytest.mark.parametrize("text", ["12\r", "12\n"])
def test_numbers_with_a_line_end_are_not_numbers(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        parsing.parse_int("t").alias("i"), parsing.parse_decimal("t").alias("d")).first()
    assert row.i is None and row.d is None


def test_delivery_with_an_old_modification_time_lands(spark, data_root, tmp_dir):
    feed = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_pos_feed.parquet")).select(
        *schemas.FEED_STAMP_COLUMNS, *schemas.RAW_TRANSACTION_COLUMNS)
    first, second, third = (r.feed_offset for r in feed.orderBy("feed_offset").limit(3).collect())
    landing, table, checkpoint = (os.path.join(tmp_dir, n) for n in ("landing", "table", "checkpoint"))
    feed.where(F.col("feed_offset") == first).coalesce(1).write.parquet(os.path.join(landing, "a"))
    feed_stream.land_feed(spark, os.path.join(landing, "*"), table, checkpoint)
    for name, offset, age in (("b", second, 30 * 86400), ("c", third, 0)):
        feed.where(F.col("feed_offset") == offset).coalesce(1).write.parquet(os.path.join(landing, name))
        for f in os.listdir(os.path.join(landing, name)):
            path = os.path.join(landing, name, f)
            os.utime(path, (os.path.getmtime(path) - age,) * 2)
    feed_stream.land_feed(spark, os.path.join(landing, "*"), table, checkpoint)
    landed = [r.feed_offset for r in spark.read.parquet(table).collect()]
    assert sorted(landed) == [first, second, third]
