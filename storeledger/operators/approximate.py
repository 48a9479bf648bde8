"""Approximate and sampled aggregates for very large sales histories.

Distinct counts use HyperLogLog++ sketches (`approx_count_distinct`) and
quantiles use Greenwald-Khanna summaries (`percentile_approx`); both are
mergeable partial aggregates, so a hot group is summarised inside each map
task and only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import parsing as P
from storeledger.functions.measures import TOTAL
from storeledger.operators.cleaning import dedupe_lines
from storeledger.schemas import SALE_KEY

PERIOD = ["year", "month_num"]
# Relative standard deviation asked of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy parameter of the quantile summaries: rank error ≤ n / accuracy.
QUANTILE_ACCURACY = 10_000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_products_per_employee(lines: DataFrame) -> DataFrame:
    """Distinct products each seller sold per period.

    Counted exactly, in two partial aggregations: for groups this small a
    sketch per seller and month would be larger and slower.
    """
    sold = lines.groupBy("employee_id", *PERIOD, "product_id").agg(F.count(F.lit(1)).alias("_lines"))
    return sold.groupBy("employee_id", *PERIOD).agg(F.count("product_id").alias("distinct_products"))


def approx_distinct_sellers_per_store(lines: DataFrame) -> DataFrame:
    """Estimated distinct sellers per physical store and year."""
    t = lines.withColumn("store", P.store_name("store"))
    return t.groupBy("store", "year").agg(
        F.approx_count_distinct("employee_id", DISTINCT_RSD).cast("bigint").alias("distinct_sellers"))


def approx_median_line_amount(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Median amount of non-return lines per department and period.

    Lines join employee rows by seller id with fan-out, as the monthly KPIs do.
    They are first counted per seller and amount, so the join and the running
    count see distinct amounts only, and the median has no error.
    """
    counts = lines.where(F.col("is_return") == 0).groupBy(*PERIOD, "employee_id", "sale_amount").agg(
        F.count(F.lit(1)).alias("_lines"))
    staff = employees.groupBy("employee_id", "department").agg(F.count(F.lit(1)).alias("_rows"))
    amounts = counts.join(staff, "employee_id").groupBy(*PERIOD, "department", "sale_amount").agg(
        F.sum(F.col("_lines") * F.col("_rows")).alias("_lines"))
    half = Window.partitionBy(*PERIOD, "department").orderBy("sale_amount")
    everything = Window.partitionBy(*PERIOD, "department")
    placed = amounts.select("*", F.sum("_lines").over(half).alias("_up_to"), F.sum("_lines").over(everything).alias("_all"))
    return placed.where(F.col("_up_to") * 2 >= F.col("_all")).groupBy(*PERIOD, "department").agg(
        F.max("_all").alias("line_count"), F.min("sale_amount").cast("double").alias("median_amount"))


def approx_sales_per_hour_deciles(monthly: DataFrame) -> DataFrame:
    """Approximate deciles of employee-month sales per hour per period."""
    v = monthly.where(F.col("sales_per_hour").isNotNull())
    return v.groupBy(*PERIOD).agg(
        F.count(F.lit(1)).cast("bigint").alias("value_count"),
        F.percentile_approx("sales_per_hour", DECILES, QUANTILE_ACCURACY).cast("array<double>").alias("deciles"),
    )


def approx_top_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least `share` of a period's lines, with their line counts.

    The (period, product) counts are an aggregate bounded by catalogue size ×
    periods, so they are computed exactly with a partial count. The period
    totals (one row per period) are aggregated from those counts and joined
    back, so no task ever holds a whole period's products.
    """
    t = lines.where(F.col("year").isNotNull() & F.col("month_num").isNotNull() & F.col("product_id").isNotNull())
    per = t.groupBy(*PERIOD, "product_id").agg(F.count(F.lit(1)).alias("est_line_count"))
    totals = per.groupBy(*PERIOD).agg(F.sum("est_line_count").cast("bigint").alias("month_lines"))
    withn = per.join(totals, PERIOD)
    return withn.where(F.col("est_line_count") >= F.col("month_lines") * F.lit(share)).select(
        *PERIOD, "product_id", F.col("est_line_count").cast("bigint"), "month_lines")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 17, by: tuple[str, ...] = ()) -> DataFrame:
    """Each row kept independently with probability `fraction`, decided by a hash of its content, or of the columns `by`.

    Unlike a sampler that draws per row in partition order, the decision for
    a row does not depend on where or in which order it arrives, so a task
    recomputed after an executor loss keeps exactly the same rows. Rows that
    agree in `by` are kept or dropped together.
    """
    scale = 1 << 30
    u = F.pmod(F.xxhash64(*[F.col(c) for c in by or df.columns], F.lit(seed)), F.lit(scale))
    return df.where(u < F.lit(int(fraction * scale)))


def sampled_monthly_sales_estimate(lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Monthly business sales estimated from a Bernoulli sample of sales.

    `lines` are valid lines, deduplicated or not: all copies of a sale are
    sampled together, so only the sampled ones need to be deduplicated.
    """
    sampled = dedupe_lines(bernoulli_sample(lines, fraction, seed, SALE_KEY))
    return sampled.where(F.col("year").isNotNull() & F.col("month_num").isNotNull()).groupBy(*PERIOD).agg(
        F.count(F.lit(1)).cast("bigint").alias("sampled_lines"),
        (F.sum("sale_amount") / F.lit(fraction)).try_cast(TOTAL).alias("est_total_sales"),
    )
