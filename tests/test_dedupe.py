"""Which rows the comparison of repeated keys has to move."""

from __future__ import annotations

from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.operators import cleaning
from storeledger.operators.dedupe import likely_among, split_likely
from storeledger.plans import reports


def test_only_rows_with_a_partner_are_left_to_join(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 1000 != 7, F.col("id").cast("int")).alias("a"),
                                      F.date_from_unix_date((F.col("id") % 50).cast("int")).alias("b"), "id")
    others = rows.where("id % 100 = 7").select("a", "b")
    kept = {r.id for r in likely_among(rows, others, ["a", "b"]).collect()}
    assert kept >= {r.id for r in rows.where("id % 100 = 7").collect()}
    assert len(kept) <= 210
    assert likely_among(rows, others.limit(0), ["a", "b"]).isEmpty()


def test_a_split_by_likely_partners_loses_and_repeats_no_row(spark):
    rows = spark.range(3_000).select(F.when(F.col("id") % 10 != 0, F.col("id")).alias("a"), "id")
    for others in (rows.where("id < 50").select("a"), rows.limit(0).select("a")):
        likely, rest = split_likely(rows, others, ["a"])
        assert sorted(r.id for r in likely.union(rest).collect()) == list(range(3_000))
        assert rest.join(others, rest["a"].eqNullSafe(others["a"])).isEmpty()


def test_sales_lines_are_shuffled_once_and_sorted_only_afterwards(spark):
    raw = spark.createDataFrame([], schemas.RAW_TRANSACTIONS)
    lines = spark.createDataFrame(raw.rdd, raw.schema)  # a scan that Spark doesn't know to be empty
    plan = cleaning.clean_transactions(lines)._jdf.queryExecution().sparkPlan().toString()
    executed = cleaning.clean_transactions(lines)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and executed.count("Exchange ") == 1
    assert "Sort" not in executed.split("Exchange ")[1]


def test_reconciliation_cleans_the_sales_lines_once(spark, sf001, monkeypatch):
    read, cleaned = [], cleaning.clean_transactions
    monkeypatch.setattr(cleaning, "clean_transactions", lambda raw: read.append(cleaned(raw)) or read[-1])
    plan = reports.reconcile_totals(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert len(read) == 1 and "raw_pos_transactions" not in plan and "RLIKE(trim(sale_amount" not in plan


def test_restated_months_read_stored_lines_and_feed_versions(spark, sf001):
    plan = reports.restated_employee_months(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE(trim(sale_amount" not in plan
