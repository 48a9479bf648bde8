"""Why figures move and who or what is behind them: classes, drivers, outcomes, discounts and credits.

Sales lines are always summed up by seller or product before they meet a
dimension, so a seller or product with a large share of all lines arrives as
one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions.measures import TOTAL, count_when, exact_mean, ratio
from storeledger.operators.cleaning import EMPLOYEE_KEY, employee_columns
from storeledger.operators.dedupe import join_null_safe
from storeledger.operators.trends import employee_history_window, is_coaching_target, with_coaching_ranks
from storeledger.session import staged

PERIOD = ["year", "month_num"]


def _sum(c: Column | str) -> Column:
    """Aggregate: the sum as a total, 0 over nothing."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def category_of_products(products: DataFrame) -> DataFrame:
    """One category per product id, the least one where catalogue rows disagree."""
    return products.groupBy("product_id").agg(F.min("category").alias("category"))


def product_abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products ranked by lifetime sales, in class A up to 80% of all sales, B up to 95%, then C.

    The ranking is spread over ranges of products: each range is sorted on its
    own and starts from the number and sales of the products in the ranges
    before it, so no task sorts the whole catalogue.
    """
    listed = products.select("product_id", F.lit(0).cast("decimal(10,2)").alias("sale_amount"))
    totals = (lines.select("product_id", "sale_amount").unionByName(listed).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(_sum("sale_amount").alias("total_sales")))
    order = [F.desc("total_sales"), F.asc("product_id")]
    ranged = staged(totals.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    starts = ranged.groupBy("_range").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_sales").alias("_sales"),
        _sum(F.when(F.col("total_sales") > 0, F.col("total_sales"))).alias("_positive"),
    ).select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank"),
             F.coalesce(F.sum("_sales").over(earlier), F.lit(0)).alias("_before"),
             F.sum("_positive").over(Window.partitionBy(F.lit(1))).alias("_all"))
    inside = Window.partitionBy("_range").orderBy(*order)
    before = F.coalesce(F.sum("total_sales").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = ranged.select("*", F.row_number().over(inside).alias("_place"), before.alias("_inside")).join(starts, "_range")
    ranked = ranked.withColumn("sales_before", (F.col("_before") + F.col("_inside")).cast(TOTAL))
    return ranked.select(
        "product_id", "total_sales", (F.col("_rank") + F.col("_place")).alias("sales_rank"), "sales_before",
        F.when(F.col("total_sales") <= 0, "C")
        .when(F.col("sales_before") * 100 < F.col("_all") * 80, "A")
        .when(F.col("sales_before") * 100 < F.col("_all") * 95, "B").otherwise("C").alias("abc_class"))


def attach_gap_drivers(lines: DataFrame, products: DataFrame, employees: DataFrame) -> DataFrame:
    """Each department's protection attach rate, and the rate that its mix of categories would lead to expect.

    `mix_expected_rate` gives every eligible line the rate that its category has
    over all departments that month. Its distance from the business's rate is
    due to what the department sells, and the rest to how well it sells plans.
    """
    eligible = F.col("protection_eligible") == "YES"
    sold = lines.groupBy(*PERIOD, "employee_id", "product_id").agg(
        count_when(eligible).alias("eligible"), F.coalesce(F.sum("protection_plan_sold"), F.lit(0)).alias("plans"))
    by_seller = sold.join(category_of_products(products), "product_id", "left").groupBy(
        *PERIOD, "employee_id", "category").agg(F.sum("eligible").alias("eligible"), F.sum("plans").alias("plans"))
    staff = employees.groupBy("employee_id", "department").agg(F.count(F.lit(1)).alias("_rows"))
    cells = by_seller.join(staff, "employee_id").groupBy(*PERIOD, "department", "category").agg(
        F.sum(F.col("eligible") * F.col("_rows")).alias("eligible"), F.sum(F.col("plans") * F.col("_rows")).alias("plans"))

    def rate(window: Window) -> Column:
        return F.try_divide(F.lit(100.0) * F.sum("plans").over(window), F.sum("eligible").over(window))

    rated = cells.select("*", rate(Window.partitionBy(*PERIOD, "category")).alias("_category_rate"),
                         F.coalesce(rate(Window.partitionBy(*PERIOD)), F.lit(0.0)).alias("business_rate"))
    expected = F.sum(F.when(F.col("eligible") > 0, F.col("eligible") * F.col("_category_rate")))
    return rated.groupBy(*PERIOD, "department").agg(
        F.sum("eligible").alias("eligible_lines"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.sum("plans"), F.sum("eligible")), F.lit(0.0)).alias("attach_rate"),
        F.try_divide(expected, F.sum("eligible")).alias("mix_expected_rate"),
        F.max("business_rate").alias("business_rate"))


def coaching_outcomes(monthly: DataFrame) -> DataFrame:
    """How the attach rate of a month's coaching targets moves by their next recorded month, against everyone else's."""
    following = F.lead("protection_attach_rate").over(employee_history_window())
    rows = with_coaching_ranks(monthly).select(
        *PERIOD, is_coaching_target().alias("_target"), (following - F.col("protection_attach_rate")).alias("_change"))
    target, change = F.coalesce(F.col("_target"), F.lit(False)), F.col("_change")
    return rows.groupBy(*PERIOD).agg(
        count_when(target).alias("target_count"), count_when(target & change.isNotNull()).alias("followed_count"),
        count_when(target & (change > 0)).alias("improved_count"),
        exact_mean(F.when(target, change)).alias("avg_target_change"),
        exact_mean(F.when(~target, change)).alias("avg_other_change")).where("target_count > 0")


def seller_discount_monthly(lines: DataFrame, products: DataFrame) -> DataFrame:
    """What each seller's goods were worth at list price, what they were sold for, and the difference."""
    prices = products.groupBy("product_id").agg(F.min(F.struct("product_name", "price"))["price"].alias("price"))
    counted = F.col("quantity") > 0
    sold = lines.where("is_return = 0").groupBy(*PERIOD, "employee_id", "product_id").agg(
        F.count(F.lit(1)).alias("_lines"), count_when(counted).alias("_counted"),
        F.sum(F.when(counted, F.col("quantity"))).alias("_units"),
        F.sum(F.when(counted, F.col("sale_amount"))).alias("_sold"))
    priced = F.col("price") > 0
    out = sold.join(prices, "product_id", "left").groupBy(*PERIOD, "employee_id").agg(
        F.coalesce(F.sum(F.when(priced, F.col("_counted"))), F.lit(0)).alias("priced_lines"), F.sum("_lines").alias("_all"),
        _sum(F.when(priced, F.col("price") * F.col("_units").cast("decimal(19,0)"))).alias("list_value"),
        _sum(F.when(priced, F.col("_sold"))).alias("sold_value"))
    given = (F.col("list_value") - F.col("sold_value")).cast(TOTAL)
    return out.select(*PERIOD, "employee_id", "priced_lines", (F.col("_all") - F.col("priced_lines")).alias("unpriced_lines"),
                      "list_value", "sold_value", given.alias("discount_value"),
                      ratio(given, F.col("list_value"), scale=100, den_integral=False).alias("discount_pct"))


def sales_change_drivers(lines: DataFrame, products: DataFrame) -> DataFrame:
    """A category's monthly sales against a year earlier, and what units, prices and new or dropped products did to them."""
    regular = ((F.col("is_return") == 0) & F.col("product_id").isNotNull() & (F.col("quantity") > 0)
               & (F.col("sale_amount") > 0))
    months = lines.where("year IS NOT NULL AND month_num IS NOT NULL").groupBy(*PERIOD, "product_id").agg(
        F.sum("sale_amount").alias("total"), F.sum(F.when(regular, F.col("sale_amount"))).alias("sales"),
        F.sum(F.when(regular, F.col("quantity"))).alias("units")).withColumn("year", F.col("year").cast("bigint"))
    months = staged(months)

    def named(prefix: str, shift: int) -> DataFrame:
        return months.select((F.col("year") + shift).alias("year"), "month_num", "product_id",
                             *[F.col(c).alias(prefix + c) for c in ("total", "sales", "units")])

    both = named("now_", 0).unionByName(named("then_", 1), allowMissingColumns=True)
    measures = ("now_total", "now_sales", "now_units", "then_total", "then_sales", "then_units")
    by_product = both.groupBy(*PERIOD, "product_id").agg(*[F.max(c).alias(c) for c in measures])
    calendar = months.select(*PERIOD).distinct()
    compared = calendar.join(calendar.select((F.col("year") + 1).alias("year"), "month_num"), PERIOD)
    now, then = F.col("now_sales"), F.col("then_sales")
    kept = now.isNotNull() & then.isNotNull()
    at_prior_prices = then.cast("double") * F.col("now_units") / F.col("then_units")
    return (by_product.join(compared, PERIOD).join(category_of_products(products), "product_id", "left")
            .groupBy(F.col("year").cast("int").alias("year"), "month_num", "category").agg(
        _sum("now_total").alias("total_sales"), _sum("then_total").alias("prior_sales"),
        _sum(F.when(kept, now)).alias("kept_sales"), _sum(F.when(kept, then)).alias("prior_kept_sales"),
        F.coalesce(F.sum(F.when(kept, at_prior_prices)), F.lit(0.0)).alias("kept_at_prior_prices"),
        _sum(F.when(then.isNull(), now)).alias("new_sales"), _sum(F.when(now.isNull(), then)).alias("dropped_sales")))


def people_by_id(raw_employees: DataFrame) -> DataFrame:
    """One row per id in the raw employee rows: credit (person or shared), and the person with their lowest own id.

    A person is a distinct name and hire date. An id is somebody's own if no
    other person has it.
    """
    person = list(EMPLOYEE_KEY)
    typed = employee_columns()
    held = raw_employees.select(*[typed[c].alias(c) for c in ("employee_id", *person)]).where(
        F.col("employee_id").isNotNull()).distinct()
    ids = held.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_people"), F.first(F.struct(*person)).alias("_who"))
    own = ids.where("_people = 1").select("employee_id", "_who.*")
    credited = join_null_safe(own, own.groupBy(*person).agg(F.min("employee_id").alias("credited_id")), person)
    shared = ids.where("_people > 1").select("employee_id", F.lit("shared").alias("credit"))
    return credited.withColumn("credit", F.lit("person")).unionByName(shared, allowMissingColumns=True)


def person_monthly_sales(lines: DataFrame, raw_employees: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly sales per person over all ids they have held; shared and unknown ids stay apart.

    `recovered_sales` is the part that employee results miss, because cleaning
    kept no employee row with that id.
    """
    kept = employees.select("employee_id").distinct().withColumn("_kept", F.lit(True))
    sold = lines.groupBy(*PERIOD, "employee_id").agg(F.count(F.lit(1)).alias("_lines"), F.sum("sale_amount").alias("_sales"))
    known = sold.join(people_by_id(raw_employees), "employee_id", "left").join(kept, "employee_id", "left")
    recovered = F.when((F.col("credit") == "person") & F.col("_kept").isNull(), F.col("_sales"))
    return known.groupBy(
        *PERIOD, F.coalesce("credited_id", "employee_id").alias("employee_id"), F.coalesce("credit", F.lit("unknown")).alias("credit"),
        *EMPLOYEE_KEY).agg(F.sum("_lines").alias("line_count"), _sum("_sales").alias("total_sales"),
                           _sum(recovered).alias("recovered_sales"))
