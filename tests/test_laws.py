"""Laws that must hold over whole tables: row accounting, totals and shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.operators import cleaning, kpis, reports
from storeledger.operators.cleaning import TRANSACTION_ORDER, typed_lines, valid_line
from storeledger.plans import core
from storeledger.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    import os
    d = os.path.join(data_root, request.param)
    lines = core.clean_lines(spark, d).cache()
    staff = core.clean_staff(spark, d).cache()
    monthly = kpis.employee_monthly(lines, staff).cache()
    return {"dir": d, "lines": lines, "staff": staff, "monthly": monthly}


def test_every_raw_line_is_kept_or_quarantined(spark, data):
    raw = tables.raw_transactions(spark, data["dir"])
    q = cleaning.quarantine_transactions(raw)
    assert raw.count() == data["lines"].count() + q.count()
    typed = cleaning.typed_lines(q.drop("reason"))
    assert typed.where(~valid_line()).count() == q.where("reason != 'duplicate'").count()


def test_every_raw_employee_and_product_is_kept_or_quarantined(spark, data):
    emp = tables.raw_employees(spark, data["dir"])
    assert emp.count() == data["staff"].count() + cleaning.quarantine_employees(emp).count()
    prod = tables.raw_products(spark, data["dir"])
    assert prod.count() == cleaning.clean_products(prod).count() + cleaning.quarantine_products(prod).count()


def test_dedupe_matches_row_number_form(spark, data):
    lines = typed_lines(tables.raw_transactions(spark, data["dir"])).where(valid_line())
    w = Window.partitionBy(*schemas.SALE_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in TRANSACTION_ORDER])
    by_window = lines.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    assert by_window.exceptAll(data["lines"]).count() == 0
    assert data["lines"].exceptAll(by_window).count() == 0


def test_monthly_matches_line_level_join(data):
    """The pre-aggregated plan equals a join of every line to every employee row."""
    j = data["lines"].join(data["staff"].select(*kpis.EMPLOYEE_ATTRIBUTES), "employee_id")
    zero = F.lit(0).cast("decimal(10,2)")
    brute = j.groupBy(*schemas.EMPLOYEE_MONTH_KEY).agg(
        F.max("hours_worked").alias("hours_worked"),
        F.sum("sale_amount").alias("total_sales"),
        F.sum(F.when(F.col("is_return") == 0, F.col("sale_amount")).otherwise(zero)).alias("_k"),
        F.count("quantity").alias("_q"),
    )
    got = data["monthly"].select(*schemas.EMPLOYEE_MONTH_KEY, "hours_worked", "total_sales")
    assert brute.select(*got.columns).exceptAll(got).count() == 0
    assert got.count() == brute.count()


def test_store_location_totals_match_products(data):
    loc = reports.store_location_monthly(data["lines"]).groupBy("year", "month_num").agg(F.sum("total_sales").alias("a"))
    prod = kpis.product_performance(data["lines"]).groupBy("year", "month_num").agg(F.sum("total_sales").alias("b"))
    j = loc.join(prod, loc["year"].eqNullSafe(prod["year"]) & loc["month_num"].eqNullSafe(prod["month_num"]))
    assert j.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_cube_subtotals_add_up(data):
    c = reports.store_department_cube(data["lines"], data["staff"])
    leaf = c.where(~F.col("all_stores") & ~F.col("all_departments")).groupBy("year", "month_num").agg(
        F.sum("total_sales").alias("a"))
    top = c.where(F.col("all_stores") & F.col("all_departments")).select("year", "month_num",
                                                                          F.col("total_sales").alias("b"))
    j = leaf.join(top, leaf["year"].eqNullSafe(top["year"]) & leaf["month_num"].eqNullSafe(top["month_num"]))
    assert j.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert j.count() == top.count()


def test_partitioned_export_round_trip(spark, data, tmp_dir):
    from storeledger.plans.exports import write_period_partitions
    back = write_period_partitions(data["lines"], tmp_dir)
    assert back.exceptAll(data["lines"]).count() == 0 and data["lines"].exceptAll(back).count() == 0
    again = write_period_partitions(data["lines"].where("year = 2022"), tmp_dir)
    assert again.count() == data["lines"].count()
