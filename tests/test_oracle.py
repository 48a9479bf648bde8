"""Spark jobs against independent DuckDB SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from storeledger.operators.reference_sql import ORACLE_SQL
from storeledger.plans import core, published, reports

JOBS = {
    "clean_employees": core.clean_employees,
    "clean_products": core.clean_products,
    "clean_transactions": core.clean_transactions,
    "employee_monthly": core.employee_monthly,
    "product_performance": core.product_performance,
    "department_summary": core.department_summary,
    "store_monthly": core.store_monthly,
    "employee_trend": core.employee_trend,
    "coaching_targets": core.coaching_targets,
    "orphan_sales": reports.orphan_sales,
    "daily_store_sales": reports.daily_store_sales,
    "returns_by_product": reports.returns_by_product,
    "store_location_monthly": reports.store_location_monthly,
    "category_monthly": reports.category_monthly,
    "brand_margin_monthly": reports.brand_margin_monthly,
    "top_sellers_per_month": reports.top_sellers_per_month,
    "top_products_per_month": reports.top_products_per_month,
    "employee_rolling_three_months": reports.employee_rolling_three_months,
    "store_year_over_year": reports.store_year_over_year,
    "department_month_over_month": reports.department_month_over_month,
    "department_share_of_store": reports.department_share_of_store,
    "employee_tenure_cohorts": reports.employee_tenure_cohorts,
    "manager_team_monthly": reports.manager_team_monthly,
    "payroll_efficiency": reports.payroll_efficiency,
    "employment_type_monthly": reports.employment_type_monthly,
    "attach_funnel": reports.attach_funnel,
    "weekday_profile": reports.weekday_profile,
    "store_department_cube": reports.store_department_cube,
    "duplicate_transaction_groups": reports.duplicate_transaction_groups,
    "period_date_mismatch": reports.period_date_mismatch,
    "shared_employee_ids": reports.shared_employee_ids,
    "department_value_map": reports.department_value_map,
    "late_arrival_report": reports.late_arrival_report,
    "feed_file_audit": reports.feed_file_audit,
    "merge_feed_into_transactions": reports.merge_feed_into_transactions,
    "employee_peer_ranks": core.employee_peer_ranks,
    "employee_month_gaps": reports.employee_month_gaps,
    "employee_scorecard": core.employee_scorecard,
    "coaching_streaks": reports.coaching_streaks,
    "reconcile_totals": reports.reconcile_totals,
    "restated_employee_months": reports.restated_employee_months,
    "product_name_conflicts": reports.product_name_conflicts,
    "product_name_variants": reports.product_name_variants,
    "parse_failure_audit": reports.parse_failure_audit,
    "fuzzy_duplicate_employees": reports.fuzzy_duplicate_employees,
    "manager_chain_depth": reports.manager_chain_depth,
    "manager_org_rollup": reports.manager_org_rollup,
    "sales_per_hour_outliers": reports.sales_per_hour_outliers,
    "quarantine_summary": reports.quarantine_summary,
    "seller_store_mobility": reports.seller_store_mobility,
    "approx_median_line_amount": reports.approx_median_line_amount,
    "product_abc_classes": reports.product_abc_classes,
    "attach_gap_drivers": reports.attach_gap_drivers,
    "coaching_outcomes": reports.coaching_outcomes,
    "seller_discount_monthly": reports.seller_discount_monthly,
    "sales_change_drivers": reports.sales_change_drivers,
    "person_monthly_sales": reports.person_monthly_sales,
    "match_postal_returns": reports.match_postal_returns,
    "settle_postal_returns": published.settle_postal_returns,
}
RAW = ("raw_employees", "raw_products", "raw_pos_transactions", "raw_pos_feed", "raw_returns")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    yield d, con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_oracle(spark, duck, name):
    d, con = duck
    df = JOBS[name](spark, d)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    res = con.execute(ORACLE_SQL[name])
    names = [x[0] for x in res.description]
    want = Counter(tuple(_norm(row[names.index(c)]) for c in cols) for row in res.fetchall())
    assert sum(got.values()) == sum(want.values())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
