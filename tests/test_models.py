"""Learned scores and forecasts: held-out quality and output shape."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.plans import core, reports


def test_propensity_ranks_held_out_lines(spark, sf001):
    scores = reports.protection_attach_propensity(spark, sf001)
    lines = core.clean_lines(spark, sf001)
    assert scores.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0
    recent = lines.where((F.col("sale_date") >= "2024-07-01") & F.col("protection_plan_sold").isin(0, 1)
                         & (F.col("is_return") == 0))
    assert scores.count() == recent.count()
    joined = scores.join(lines, list(schemas.SALE_KEY)).withColumn("label", F.col("protection_plan_sold").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="propensity", labelCol="label").evaluate(joined)
    assert auc >= 0.6


def test_return_risk_covers_every_line(spark, sf001):
    lines = core.clean_lines(spark, sf001)
    risks = reports.return_risk_scores(spark, sf001).groupBy(F.col("sale_date").isNull().alias("undated")).agg(
        F.count("return_risk").alias("n"), F.min("return_risk").alias("low"), F.max("return_risk").alias("high")).collect()
    assert {r.undated: r.n for r in risks} == {
        r.undated: r["count"] for r in lines.groupBy(F.col("sale_date").isNull().alias("undated")).count().collect()}
    assert all(0 <= r.low <= r.high <= 1 for r in risks)


def test_clusters_cover_each_employee_once(spark, sf001):
    c = reports.employee_kpi_clusters(spark, sf001)
    monthly = core.employee_monthly(spark, sf001)
    assert c.count() == monthly.select("employee_id").distinct().count()
    assert c.where((F.col("cluster") < 0) | (F.col("cluster") >= 4)).count() == 0


def test_forecast_follows_each_department_history(spark, sf001):
    f = reports.department_sales_forecast(spark, sf001)
    dept = core.department_summary(spark, sf001).where("year is not null and month_num is not null")
    last = {r.department: r.i for r in dept.groupBy("department").agg(F.max(F.col("year") * 12 + F.col("month_num") - 1).alias("i")).collect()}
    rows = f.collect()
    assert len(rows) == 3 * len(last)
    for r in rows:
        assert r.year * 12 + r.month_num - 1 == last[r.department] + r.months_ahead
