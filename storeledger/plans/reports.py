"""Audits, reports, approximate aggregates, hierarchy, matching and model jobs.

Each function reads the raw tables from `data_dir` and returns a lazy
DataFrame; the docstring says what the job answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeledger.operators import (
    approximate, audits, feed as feed_ops, hierarchy, insights, kpis, matching, models, postal_returns, reports, trends,
)
from storeledger.operators.cleaning import valid_lines
from storeledger.plans.core import clean_catalogue, clean_lines, clean_staff, monthly, staged_monthly
from storeledger.plans.feed_upkeep import apply_deliveries
from storeledger.session import scratch_path, staged, stored
from storeledger.sources import tables


# --- audits ------------------------------------------------------------------------

def department_value_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw department spelling maps to its cleaned department."""
    return audits.department_value_map(tables.raw_employees(spark, data_dir))


def parse_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and unparsable values per typed raw column."""
    return audits.parse_failure_audit(tables.raw_employees(spark, data_dir), tables.raw_products(spark, data_dir),
                                      tables.raw_transactions(spark, data_dir))


def duplicate_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale keys on several valid lines and whether the copies disagree."""
    return audits.duplicate_transaction_groups(tables.raw_transactions(spark, data_dir))


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales under seller ids without a clean employee row."""
    return audits.orphan_sales(clean_lines(spark, data_dir), clean_staff(spark, data_dir))


def shared_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller ids held by several clean employee rows."""
    return audits.shared_employee_ids(clean_staff(spark, data_dir), clean_lines(spark, data_dir))


def product_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids sold under more than one name."""
    return audits.product_name_conflicts(clean_lines(spark, data_dir))


def period_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose reporting period disagrees with their sale date."""
    return audits.period_date_mismatch(clean_lines(spark, data_dir))


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals checked across departments, business, products and employees."""
    lines, staff = stored(clean_lines(spark, data_dir), "clean-lines"), clean_staff(spark, data_dir)
    return audits.reconcile_totals(lines, staff, staged(kpis.employee_monthly(lines, staff)))


# --- reports ------------------------------------------------------------------------

def store_location_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs per physical store."""
    return reports.store_location_monthly(clean_lines(spark, data_dir))


def category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales, units and attach per catalogue category."""
    return reports.category_monthly(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir))


def brand_margin_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated gross margin per brand and month."""
    return reports.brand_margin_monthly(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir))


def top_sellers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling employees of each month, ties kept."""
    return reports.top_sellers_per_month(monthly(spark, data_dir))


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products of each month, ties kept."""
    return reports.top_products_per_month(kpis.product_performance(clean_lines(spark, data_dir)))


def employee_rolling_three_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee sales over each calendar month and the two before it."""
    return reports.employee_rolling_three_months(monthly(spark, data_dir))


def store_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business monthly sales against the same month a year earlier."""
    return reports.store_year_over_year(kpis.store_monthly(staged_monthly(spark, data_dir)))


def department_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department sales and sales per hour against its previous recorded month."""
    return reports.department_month_over_month(kpis.department_summary(monthly(spark, data_dir)))


def department_share_of_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's share of the business's monthly sales."""
    return reports.department_share_of_store(kpis.department_summary(monthly(spark, data_dir)))


def employee_tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales and headcount by completed years of service."""
    return reports.employee_tenure_cohorts(clean_lines(spark, data_dir), clean_staff(spark, data_dir))


def manager_team_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of each manager's direct reports."""
    staff = clean_staff(spark, data_dir)
    return reports.manager_team_monthly(kpis.employee_monthly(clean_lines(spark, data_dir), staff), staff)


def payroll_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per unit of wage cost per employee and month."""
    return reports.payroll_efficiency(clean_lines(spark, data_dir), clean_staff(spark, data_dir))


def employment_type_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly headcount, sales and mean rates per employment type."""
    return reports.employment_type_monthly(monthly(spark, data_dir))


def coaching_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive months in which an employee was a coaching target."""
    return reports.coaching_streaks(trends.coaching_targets(staged_monthly(spark, data_dir)))


def employee_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month with sales per employee and the empty months between."""
    return reports.employee_month_gaps(monthly(spark, data_dir))


def returns_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime returns per product."""
    return reports.returns_by_product(clean_lines(spark, data_dir))


def attach_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attach funnel per department."""
    return reports.attach_funnel(clean_lines(spark, data_dir), clean_staff(spark, data_dir))


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per physical store."""
    return reports.daily_store_sales(clean_lines(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily sales per store and day of the week."""
    return reports.weekday_profile(reports.daily_store_sales(clean_lines(spark, data_dir)))


def store_department_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales by store and department with all subtotals."""
    return reports.store_department_cube(clean_lines(spark, data_dir), clean_staff(spark, data_dir))


def sales_per_hour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-months far from their department's mean sales per hour."""
    return reports.sales_per_hour_outliers(staged_monthly(spark, data_dir))


# --- approximate ------------------------------------------------------------------------

def approx_distinct_products_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per seller and month."""
    return approximate.approx_distinct_products_per_employee(clean_lines(spark, data_dir))


def approx_median_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median non-return line amount per department and month."""
    return approximate.approx_median_line_amount(clean_lines(spark, data_dir), clean_staff(spark, data_dir))


def approx_sales_per_hour_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of employee sales per hour per month."""
    return approximate.approx_sales_per_hour_deciles(monthly(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products on at least one percent of a month's lines."""
    return approximate.approx_top_products(clean_lines(spark, data_dir))


def approx_distinct_sellers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sellers per store and year."""
    return approximate.approx_distinct_sellers_per_store(clean_lines(spark, data_dir))


def sampled_monthly_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales estimated from a ten percent sample of lines."""
    return approximate.sampled_monthly_sales_estimate(valid_lines(tables.raw_transactions(spark, data_dir)))


# --- drivers and outcomes -------------------------------------------------------------------

def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products carry the business, and which hardly or never sell?"""
    return insights.product_abc_classes(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir))


def attach_gap_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is a department's attach rate due to the products it sells, or to how well it sells plans?"""
    return insights.attach_gap_drivers(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir),
                                       clean_staff(spark, data_dir))


def coaching_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do coaching targets improve by their next recorded month?"""
    return insights.coaching_outcomes(staged_monthly(spark, data_dir))


def seller_discount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much does each seller give away below list price?"""
    return insights.seller_discount_monthly(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir))


def sales_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did a category's sales change because of units, prices, or products that came and went?"""
    return insights.sales_change_drivers(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir))


def person_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did each person sell, whatever ids they had?"""
    return insights.person_monthly_sales(clean_lines(spark, data_dir), tables.raw_employees(spark, data_dir),
                                         clean_staff(spark, data_dir))


def match_postal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sale does each entry of the returns register belong to, and why do some have none?"""
    return postal_returns.match_postal_returns(tables.raw_returns(spark, data_dir), clean_lines(spark, data_dir))


# --- hierarchy and matching ----------------------------------------------------------------

def manager_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top of each employee's management chain, its length and cycles."""
    return hierarchy.manager_chain_depth(clean_staff(spark, data_dir))


def manager_org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each manager's whole reporting tree: size, depth and lifetime sales."""
    staff = clean_staff(spark, data_dir)
    return hierarchy.manager_org_rollup(staff, kpis.employee_monthly(clean_lines(spark, data_dir), staff))


def fuzzy_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows under different ids that are probably one person."""
    return matching.fuzzy_duplicate_employees(clean_staff(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue names that differ only in case or spacing."""
    return matching.product_name_variants(tables.raw_products(spark, data_dir))


# --- models ------------------------------------------------------------------------------

def protection_attach_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned probability of a protection plan on each recent line."""
    return models.protection_attach_propensity(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir),
                                               clean_staff(spark, data_dir))


def return_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned probability that each line is a return."""
    return models.return_risk_scores(clean_lines(spark, data_dir), clean_catalogue(spark, data_dir),
                                     clean_staff(spark, data_dir))


def employee_kpi_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees grouped into performance profiles."""
    return models.employee_kpi_clusters(staged_monthly(spark, data_dir))


def department_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear-trend forecast of department sales after the last recorded month."""
    return models.department_sales_forecast(kpis.department_summary(monthly(spark, data_dir)))


# --- feed (batch) -------------------------------------------------------------------------

def merge_feed_into_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales lines with the POS feed's corrections and new lines upserted by sale key.

    Builds a new table in the session's shared folder; `feed_upkeep` keeps an existing one up to date.
    """
    return apply_deliveries(clean_lines(spark, data_dir), tables.raw_feed(spark, data_dir),
                            scratch_path(spark, "merged-lines"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late feed lines arrive, per store and sale month."""
    return feed_ops.late_arrival_report(tables.raw_feed(spark, data_dir))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered feed file: size, offsets, arrival window, rejects and re-sends."""
    return feed_ops.feed_file_audit(tables.raw_feed(spark, data_dir))


def restated_employee_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee-months whose KPIs change once the feed is merged."""
    lines, staff = stored(clean_lines(spark, data_dir), "clean-lines"), clean_staff(spark, data_dir)
    merged = feed_ops.merge_feed(lines, tables.raw_feed(spark, data_dir))
    return feed_ops.restated_employee_months(kpis.employee_monthly(lines, staff),
                                             kpis.employee_monthly(merged, staff))


# --- added audits ----------------------------------------------------------------------

def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and rejected per reason for each raw table; counts add up to the raw rows."""
    return audits.quarantine_summary(tables.raw_employees(spark, data_dir), tables.raw_products(spark, data_dir),
                                     tables.raw_transactions(spark, data_dir))


def seller_store_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and month: lines, and lines, stores and sales away from the home store."""
    return reports.seller_store_mobility(clean_lines(spark, data_dir), clean_staff(spark, data_dir))
