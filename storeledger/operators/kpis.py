"""Monthly KPI tables: per employee, per product, per department and for the business.

`employee_monthly` is the base of most reports. Its plan aggregates the
sales lines to one row of partial sums per (period, seller) *before* joining
employees, so the join sees employee-months instead of sales lines and the
house account — one seller with a large share of all lines — is collapsed
by the map-side partial aggregate. The employee side is reduced to distinct
attribute tuples with a multiplicity, which reproduces the fan-out of a
line-level join exactly: a seller id shared by several employee rows adds
each line once per matching row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.measures import (
    RATE, TOTAL, count_when, exact_mean, rate_or_zero, ratio,
)
from storeledger.schemas import EMPLOYEE_MONTH_KEY

EMPLOYEE_ATTRIBUTES = ("employee_id", "first_name", "last_name", "employment_type", "position", "department")
MONTHLY_METRICS = ("total_sales", "sales_per_hour", "protection_attach_rate", "membership_attach",
                   "service_attach_rate", "returns_rate")


def seller_month_partials(lines: DataFrame) -> DataFrame:
    """Per (month_num, year, employee_id): the additive parts of every KPI."""
    zero = F.lit(0).cast("decimal(10,2)")
    return lines.groupBy("month_num", "year", "employee_id").agg(
        F.max("hours_worked").alias("hours_worked"),
        F.sum("sale_amount").alias("sales"),
        F.sum(F.when(F.col("is_return") == 0, F.col("sale_amount")).otherwise(zero)).alias("kept_sales"),
        F.sum("protection_plan_sold").alias("plans"),
        count_when(F.col("protection_eligible") == "YES").alias("eligible"),
        F.sum("membership_sold").alias("memberships"),
        F.sum("service_sold").alias("services"),
        F.sum("is_return").alias("returns"),
        F.count("quantity").alias("qty_lines"),
    )


def employee_multiplicity(employees: DataFrame) -> DataFrame:
    """Distinct employee attribute tuples with how many clean rows carry each."""
    return employees.groupBy(*EMPLOYEE_ATTRIBUTES).agg(F.count(F.lit(1)).alias("_rows"))


def monthly_kpis(mult: Column | None = None) -> dict[str, Column]:
    """KPI columns by name from seller-month partials, each partial sum scaled by `mult`."""
    m = F.lit(1) if mult is None else mult

    def scaled(c: str) -> Column:
        return F.col(c) * m

    cols = {
        "hours_worked": F.col("hours_worked"),
        "total_sales": (F.col("sales") * m.cast("decimal(10,0)")).try_cast(TOTAL),
        "sales_per_hour": ratio(F.col("kept_sales") * m.cast("decimal(10,0)"), F.col("hours_worked")),
        "protection_attach_rate": rate_or_zero(scaled("plans"), scaled("eligible")),
        "membership_attach": ratio(scaled("memberships"), scaled("qty_lines"), scale=100, num_integral=True),
        "service_attach_rate": ratio(scaled("services"), scaled("qty_lines"), scale=100, num_integral=True),
        "returns_rate": ratio(scaled("returns"), scaled("qty_lines"), scale=100, num_integral=True),
    }
    return {k: v.alias(k) for k, v in cols.items()}


def employee_monthly(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """KPIs per employee row and sales period.

    Lines join every employee row with their seller id; unmatched lines
    vanish. Ratios are exact and rounded half away from zero to two places:
    sales per hour (non-return sales over the month's hours, NULL without
    hours), protection attach (0 when nothing was eligible), membership,
    service and return rates per line with a quantity.
    """
    partials = seller_month_partials(lines)
    emp = employee_multiplicity(employees)
    joined = partials.join(emp, "employee_id", "inner")
    return joined.select(
        *[F.col(c) for c in EMPLOYEE_MONTH_KEY],
        *monthly_kpis(F.col("_rows")).values(),
    )


def product_performance(lines: DataFrame) -> DataFrame:
    """Monthly sales, units, protection attach and unit return rate per product.

    Product id and name come from the sales lines, so one id sold under two
    names gives two rows; lines of unknown sellers count here.
    """
    agg = lines.groupBy("year", "month_num", "product_id", "product_name").agg(
        F.sum("sale_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        count_when(F.col("protection_eligible") == "YES").alias("total_eligible_units"),
        F.sum("protection_plan_sold").alias("total_protection_sold"),
        F.sum("is_return").alias("_returns"),
    )
    return agg.select(
        "year", "month_num", "product_id", "product_name",
        F.col("total_sales").cast(TOTAL).alias("total_sales"),
        F.col("total_quantity").cast("bigint").alias("total_quantity"),
        F.col("total_eligible_units").cast("bigint").alias("total_eligible_units"),
        F.col("total_protection_sold").cast("bigint").alias("total_protection_sold"),
        rate_or_zero(F.col("total_protection_sold"), F.col("total_eligible_units")).alias("protection_attach_rate"),
        ratio(F.col("_returns"), F.col("total_quantity"), scale=100, num_integral=True).alias("returns_rate"),
    )


def rollup_kpis(monthly: DataFrame, keys: list[str], total_name: str) -> DataFrame:
    """Re-aggregates employee-months: distinct headcount, total sales, unweighted means.

    Each employee-month weighs one in the means, which use the already rounded
    monthly rates and count attach rates that were defaulted to 0.
    """
    return monthly.groupBy(*keys).agg(
        F.count_distinct("employee_id").alias("employee_count"),
        F.sum("total_sales").cast(TOTAL).alias(total_name),
        exact_mean(F.col("sales_per_hour")).alias("avg_sales_per_hour"),
        exact_mean(F.col("protection_attach_rate")).alias("avg_protection_attach_rate"),
        exact_mean(F.col("membership_attach")).alias("avg_membership_attach"),
        exact_mean(F.col("service_attach_rate")).alias("avg_service_attach_rate"),
        exact_mean(F.col("returns_rate")).alias("avg_returns_rate"),
    )


def department_summary(monthly: DataFrame) -> DataFrame:
    """Monthly headcount, sales and mean employee rates per department."""
    return rollup_kpis(monthly, ["year", "month_num", "department"], "department_total_sales")


def store_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly headcount, sales and mean employee rates for the whole business.

    The sales line's store is not part of the key, so all stores merge.
    """
    return rollup_kpis(monthly, ["year", "month_num"], "store_total_sales")


__all__ = [
    "EMPLOYEE_ATTRIBUTES", "MONTHLY_METRICS", "RATE", "department_summary", "employee_monthly",
    "employee_multiplicity", "monthly_kpis", "product_performance", "rollup_kpis",
    "seller_month_partials", "store_monthly",
]
