"""Business reports built on the clean tables and the monthly KPIs.

Fact-side work is always aggregated before it meets a dimension: sales lines
are reduced to one row per (period, seller) or (period, product) first, and
the dimension brings a multiplicity where a line-level join would fan out.
Windows run on already-aggregated monthly rows, never on sales lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.functions import parsing as P
from storeledger.functions.labels import label_change
from storeledger.functions.measures import (
    RATE, TOTAL, count_when, exact_mean, rate_or_zero, ratio,
)
from storeledger.operators.dedupe import join_null_safe
from storeledger.operators.kpis import EMPLOYEE_ATTRIBUTES, monthly_kpis, seller_month_partials
from storeledger.schemas import EMPLOYEE_MONTH_KEY

PERIOD = ["year", "month_num"]


def month_index(year: Column | str = "year", month: Column | str = "month_num") -> Column:
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y.cast("bigint") * 12 + (m.cast("bigint") - 1)


def _year_of(idx: Column) -> Column:
    return F.floor(idx / 12).try_cast("int")


def _month_of(idx: Column) -> Column:
    return (F.pmod(idx, F.lit(12)) + 1).cast("int")


# --- store and product views ---------------------------------------------------

def store_location_monthly(lines: DataFrame) -> DataFrame:
    """Monthly KPIs per physical store recorded on the sales line."""
    t = lines.withColumn("store", P.store_name("store"))
    agg = t.groupBy("store", *PERIOD).agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.count_distinct("employee_id").cast("bigint").alias("seller_count"),
        F.sum("sale_amount").cast(TOTAL).alias("total_sales"),
        F.sum("protection_plan_sold").alias("_plans"),
        count_when(F.col("protection_eligible") == "YES").alias("_eligible"),
        F.sum("is_return").alias("_returns"),
        F.count("quantity").alias("_qty"),
    )
    return agg.select(
        "store", *PERIOD, "line_count", "seller_count", "total_sales",
        rate_or_zero(F.col("_plans"), F.col("_eligible")).alias("protection_attach_rate"),
        ratio(F.col("_returns"), F.col("_qty"), scale=100, num_integral=True).alias("returns_rate"),
    )


def _product_month(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*PERIOD, "product_id").agg(
        F.sum("sale_amount").alias("_sales"),
        F.sum("quantity").alias("_qty"),
        count_when(F.col("protection_eligible") == "YES").alias("_eligible"),
        F.sum("protection_plan_sold").alias("_plans"),
    )


def category_monthly(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales, units and protection attach per catalogue category.

    A product id listed on several catalogue rows takes the least category.
    """
    cat = products.groupBy("product_id").agg(F.min("category").alias("category"))
    pm = _product_month(lines).join(cat, "product_id", "left")
    agg = pm.groupBy(*PERIOD, "category").agg(
        F.count("product_id").cast("bigint").alias("product_count"),
        F.sum("_sales").cast(TOTAL).alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.sum("_eligible").cast("bigint").alias("eligible_lines"),
        F.sum("_plans").cast("bigint").alias("protection_sold"),
    )
    return agg.select(
        *PERIOD, "category", "product_count", "total_sales", "total_quantity", "eligible_lines",
        "protection_sold",
        rate_or_zero(F.col("protection_sold"), F.col("eligible_lines")).alias("protection_attach_rate"),
    )


def brand_margin_monthly(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Estimated gross margin per brand and month from the catalogue margin.

    A product id listed on several catalogue rows takes the row with the least
    product name.
    """
    first = products.groupBy("product_id").agg(
        F.min(F.struct("product_name", "brand", "margin_pct")).alias("_p"))
    dim = first.select("product_id", F.col("_p.brand").alias("brand"), F.col("_p.margin_pct").alias("margin_pct"))
    pm = lines.groupBy(*PERIOD, "product_id").agg(F.sum("sale_amount").alias("_sales"))
    j = pm.join(dim, "product_id", "left")
    has_margin = F.col("margin_pct").isNotNull()
    agg = j.groupBy(*PERIOD, "brand").agg(
        F.sum("_sales").cast(TOTAL).alias("total_sales"),
        F.sum(F.when(has_margin, F.col("_sales"))).cast(TOTAL).alias("margin_sales"),
        F.sum(F.when(has_margin, F.col("_sales") * F.col("margin_pct"))).alias("_m100"),
    )
    est = F.round(F.col("_m100") / F.lit(100), 2).try_cast(TOTAL)
    return agg.select(
        *PERIOD, "brand", "total_sales", "margin_sales", est.alias("estimated_margin"),
    ).withColumn(
        "margin_rate",
        ratio(F.col("estimated_margin"), F.col("margin_sales"), scale=100, den_integral=False),
    )


def returns_by_product(lines: DataFrame) -> DataFrame:
    """Lifetime return lines, units and value per product, and the return share."""
    ret = F.col("is_return") == 1
    agg = lines.groupBy("product_id").agg(
        count_when(ret).cast("bigint").alias("return_lines"),
        count_when(F.col("is_return") == 0).cast("bigint").alias("sold_lines"),
        F.coalesce(F.sum(F.when(ret, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum(F.when(ret, F.col("sale_amount"))), F.lit(0)).cast(TOTAL).alias("return_value"),
    )
    return agg.withColumn(
        "return_line_pct",
        ratio(F.col("return_lines"), F.col("return_lines") + F.col("sold_lines"), scale=100, num_integral=True),
    )


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Sales per physical store and sale date."""
    t = lines.where(F.col("sale_date").isNotNull()).withColumn("store", P.store_name("store"))
    return t.groupBy("store", "sale_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum("sale_amount").cast(TOTAL).alias("total_sales"),
        count_when(F.col("is_return") == 1).cast("bigint").alias("return_lines"),
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Average daily sales per store and ISO weekday (1 = Monday)."""
    wd = (F.dayofweek("sale_date") + 5) % 7 + 1
    agg = daily.groupBy("store", wd.alias("weekday")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trading_days"),
        F.sum("total_sales").cast(TOTAL).alias("total_sales"),
    )
    return agg.withColumn("avg_daily_sales", ratio(F.col("total_sales"), F.col("trading_days"), out=TOTAL))


# --- employee-side views ----------------------------------------------------------

def top_per_period(df: DataFrame, value: str, keep: int = 10) -> DataFrame:
    """Rows ranked 1 + (rows of the period with a strictly greater value), kept up to `keep`.

    Ties at the edge are kept. Spark pushes the rank limit below the shuffle
    (window group limit), so each period ships only its local leaders.
    """
    w = Window.partitionBy(*PERIOD).orderBy(F.col(value).desc())
    base = df.where(F.col("year").isNotNull() & F.col("month_num").isNotNull() & F.col(value).isNotNull())
    return base.withColumn("sales_rank", F.rank().over(w)).where(F.col("sales_rank") <= keep)


def top_sellers_per_month(monthly: DataFrame, keep: int = 10) -> DataFrame:
    return top_per_period(monthly, "total_sales", keep).select(*EMPLOYEE_MONTH_KEY, "total_sales", "sales_rank")


def top_products_per_month(performance: DataFrame, keep: int = 10) -> DataFrame:
    p = performance.where(F.col("product_id").isNotNull())
    return top_per_period(p, "total_sales", keep).select(
        *PERIOD, "product_id", "product_name", "total_sales", "total_quantity", "sales_rank")


def employee_rolling_three_months(monthly: DataFrame) -> DataFrame:
    """Each employee-month with sales over that calendar month and the two before."""
    keys = ["employee_id", "first_name", "last_name", "employment_type", "position", "department"]
    m = monthly.where(F.col("year").isNotNull() & F.col("month_num").isNotNull()).withColumn("_idx", month_index())
    w = Window.partitionBy(*keys).orderBy("_idx").rangeBetween(-2, 0)
    return m.select(
        *EMPLOYEE_MONTH_KEY, "total_sales",
        F.sum("total_sales").over(w).cast(TOTAL).alias("rolling_3m_sales"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def store_year_over_year(store: DataFrame) -> DataFrame:
    """Whole-business monthly sales against the same month a year earlier."""
    cur = store.where(F.col("year").isNotNull() & F.col("month_num").isNotNull()).select(
        *PERIOD, "store_total_sales")
    prior = cur.select(F.try_add("year", F.lit(1)).alias("year"), "month_num",
                       F.col("store_total_sales").alias("prior_year_sales"))
    j = cur.join(prior, PERIOD, "left")
    chg = (F.col("store_total_sales") - F.col("prior_year_sales")).try_cast(TOTAL)
    return j.select(
        *PERIOD, "store_total_sales", "prior_year_sales", chg.alias("yoy_change"),
        ratio(chg, F.col("prior_year_sales"), scale=100, den_integral=False).alias("yoy_pct"),
    )


def department_month_over_month(dept: DataFrame) -> DataFrame:
    """Department sales and mean sales per hour against its previous recorded month."""
    w = Window.partitionBy("department").orderBy(F.col("year").asc_nulls_first(), F.col("month_num").asc_nulls_first())
    prev_sales = F.lag("department_total_sales").over(w)
    prev_sph = F.lag("avg_sales_per_hour").over(w)
    t = dept.select(
        *PERIOD, "department", "department_total_sales",
        prev_sales.alias("prev_total_sales"), "avg_sales_per_hour", prev_sph.alias("prev_avg_sales_per_hour"),
    )
    chg = (F.col("department_total_sales") - F.col("prev_total_sales")).try_cast(TOTAL)
    return t.select(
        *PERIOD, "department", "department_total_sales", "prev_total_sales",
        chg.alias("chg_total_sales"), "avg_sales_per_hour", "prev_avg_sales_per_hour",
        (F.col("avg_sales_per_hour") - F.col("prev_avg_sales_per_hour")).try_cast(RATE).alias("chg_avg_sales_per_hour"),
        label_change(chg).alias("sales_trend"),
    )


def department_share_of_store(dept: DataFrame) -> DataFrame:
    """Each department's share of the business's sales in the same month.

    The business total of a month is the sum of its department totals, so it
    is taken with a window over the department rows instead of a join.
    """
    store_total = F.sum("department_total_sales").over(Window.partitionBy(*PERIOD)).cast(TOTAL)
    t = dept.select(*PERIOD, "department", "department_total_sales", store_total.alias("store_total_sales"))
    return t.withColumn(
        "share_pct",
        ratio(F.col("department_total_sales"), F.col("store_total_sales"), scale=100, den_integral=False),
    )


def employment_type_monthly(monthly: DataFrame) -> DataFrame:
    """Monthly headcount, sales and mean rates per normalised employment type."""
    t = monthly.withColumn("employment_type", P.normalized("employment_type"))
    return t.groupBy(*PERIOD, "employment_type").agg(
        F.count_distinct("employee_id").cast("bigint").alias("employee_count"),
        F.sum("total_sales").cast(TOTAL).alias("total_sales"),
        exact_mean(F.col("sales_per_hour")).alias("avg_sales_per_hour"),
        exact_mean(F.col("protection_attach_rate")).alias("avg_protection_attach_rate"),
        exact_mean(F.col("returns_rate")).alias("avg_returns_rate"),
    )


def employee_tenure_cohorts(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly sales and headcount by completed years of service at the period start."""
    per = (lines.where(F.col("year").isNotNull() & F.col("month_num").isNotNull())
           .groupBy(*PERIOD, "employee_id").agg(F.sum("sale_amount").alias("_sales")))
    emp = employees.groupBy("employee_id", "hire_date").agg(F.count(F.lit(1)).alias("_rows"))
    j = per.join(emp, "employee_id", "inner")
    h = F.col("hire_date")
    before_anniversary = (F.col("month_num") < F.month(h)) | ((F.col("month_num") == F.month(h)) & (F.dayofmonth(h) > 1))
    years = F.col("year") - F.year(h) - F.when(before_anniversary, 1).otherwise(0)
    hired_later = (F.year(h) > F.col("year")) | ((F.year(h) == F.col("year")) & (
        (F.month(h) > F.col("month_num")) | ((F.month(h) == F.col("month_num")) & (F.dayofmonth(h) > 1))))
    tenure = F.when(h.isNotNull() & ~hired_later, years).cast("int")
    return j.groupBy(*PERIOD, tenure.alias("tenure_years")).agg(
        F.count_distinct("employee_id").cast("bigint").alias("employee_count"),
        F.sum(F.col("_sales") * F.col("_rows")).cast(TOTAL).alias("total_sales"),
    )


def manager_team_monthly(monthly: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly sales of each manager's direct reports."""
    links = (employees.select("employee_id", P.manager_ref("manager_id").alias("manager_id"))
             .where(F.col("manager_id").isNotNull() & (F.col("manager_id") != F.col("employee_id")))
             .distinct())
    j = monthly.join(links, "employee_id", "inner")
    return j.groupBy("manager_id", *PERIOD).agg(
        F.count_distinct("employee_id").cast("bigint").alias("team_size"),
        F.sum("total_sales").cast(TOTAL).alias("team_total_sales"),
        exact_mean(F.col("sales_per_hour")).alias("avg_sales_per_hour"),
    )


def payroll_efficiency(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Sales per unit of wage cost (hours × hourly rate) per employee and month."""
    partials = seller_month_partials(lines)
    rate = P.parse_decimal("hourly_rate", 10, 2)
    emp = employees.groupBy(*EMPLOYEE_ATTRIBUTES, rate.alias("hourly_rate")).agg(F.count(F.lit(1)).alias("_rows"))
    j = partials.join(emp, "employee_id", "inner")
    kp = monthly_kpis(F.col("_rows"))
    t = j.select(*EMPLOYEE_MONTH_KEY, "hourly_rate", kp["hours_worked"], kp["total_sales"])
    wage = (F.col("hours_worked") * F.col("hourly_rate")).try_cast(TOTAL)
    return t.select(
        *EMPLOYEE_MONTH_KEY, "hourly_rate", "hours_worked", "total_sales", wage.alias("wage_cost"),
    ).withColumn("sales_per_wage", ratio(F.col("total_sales"), F.col("wage_cost"), den_integral=False))


def attach_funnel(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly lines, eligible lines, plans and any-add-on lines per department."""
    any_addon = ((F.col("protection_plan_sold") == 1) | (F.col("membership_sold") == 1)
                 | (F.col("service_sold") == 1))
    per = lines.groupBy(*PERIOD, "employee_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        count_when(F.col("protection_eligible") == "YES").alias("_eligible"),
        F.sum("protection_plan_sold").alias("_plans"),
        count_when(any_addon).alias("_addon"),
    )
    emp = employees.groupBy("employee_id", "department").agg(F.count(F.lit(1)).alias("_rows"))
    j = per.join(emp, "employee_id", "inner")
    agg = j.groupBy(*PERIOD, "department").agg(
        F.sum(F.col("_lines") * F.col("_rows")).cast("bigint").alias("line_count"),
        F.sum(F.col("_eligible") * F.col("_rows")).cast("bigint").alias("eligible_lines"),
        F.sum(F.col("_plans") * F.col("_rows")).cast("bigint").alias("protection_sold"),
        F.sum(F.col("_addon") * F.col("_rows")).cast("bigint").alias("any_addon_lines"),
    )
    return agg.withColumn(
        "any_addon_pct", ratio(F.col("any_addon_lines"), F.col("line_count"), scale=100, num_integral=True))


def store_department_cube(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """Monthly sales by store and department with store, department and month subtotals."""
    per = (lines.withColumn("store", P.store_name("store"))
           .groupBy(*PERIOD, "store", "employee_id")
           .agg(F.count(F.lit(1)).alias("_lines"), F.sum("sale_amount").alias("_sales")))
    emp = employees.groupBy("employee_id", "department").agg(F.count(F.lit(1)).alias("_rows"))
    j = per.join(emp, "employee_id", "inner")
    y, m, s, d = "year", "month_num", "store", "department"
    cube = j.groupingSets([[y, m, s, d], [y, m, s], [y, m, d], [y, m]], y, m, s, d).agg(
        F.sum(F.col("_lines") * F.col("_rows")).cast("bigint").alias("line_count"),
        F.sum(F.col("_sales") * F.col("_rows")).cast(TOTAL).alias("total_sales"),
        F.grouping(s).alias("_gs"), F.grouping(d).alias("_gd"),
    )
    return cube.select(
        y, m, s, d, (F.col("_gs") == 1).alias("all_stores"), (F.col("_gd") == 1).alias("all_departments"),
        "line_count", "total_sales",
    )


def coaching_streaks(targets: DataFrame) -> DataFrame:
    """Runs of consecutive calendar months in which an employee was a coaching target."""
    flagged = (targets.where(F.col("year").isNotNull() & F.col("month_num").isNotNull())
               .select("employee_id", month_index().alias("_idx")).distinct())
    w = Window.partitionBy("employee_id").orderBy("_idx")
    runs = flagged.withColumn("_grp", F.col("_idx") - F.row_number().over(w))
    agg = runs.groupBy("employee_id", "_grp").agg(
        F.min("_idx").alias("_s"), F.max("_idx").alias("_e"), F.count(F.lit(1)).alias("_n"))
    return agg.select(
        "employee_id", _year_of(F.col("_s")).alias("start_year"), _month_of(F.col("_s")).alias("start_month"),
        _year_of(F.col("_e")).alias("end_year"), _month_of(F.col("_e")).alias("end_month"),
        F.col("_n").cast("int").alias("streak_months"),
    )


def employee_month_gaps(monthly: DataFrame) -> DataFrame:
    """First and last month with sales per employee and the months in between without."""
    p = (monthly.where(F.col("year").isNotNull() & F.col("month_num").isNotNull())
         .select("employee_id", month_index().alias("_idx")).distinct())
    agg = p.groupBy("employee_id").agg(F.min("_idx").alias("_s"), F.max("_idx").alias("_e"),
                                       F.count(F.lit(1)).alias("_n"))
    return agg.select(
        "employee_id", _year_of(F.col("_s")).alias("first_year"), _month_of(F.col("_s")).alias("first_month"),
        _year_of(F.col("_e")).alias("last_year"), _month_of(F.col("_e")).alias("last_month"),
        F.col("_n").cast("int").alias("months_recorded"),
        (F.col("_e") - F.col("_s") + 1 - F.col("_n")).try_cast("int").alias("months_missing"),
    )


def seller_store_mobility(lines: DataFrame, employees: DataFrame) -> DataFrame:
    """How much each seller sells outside their home store, per month.

    A seller's home stores are the stores of their clean employee rows (CRs and
    outer spaces removed); a line is away when it records a store and that
    store is none of them. Lines of sellers without an employee row are left
    out.
    """
    homes = (employees.select("employee_id", P.store_name("store").alias("_home"))
             .where(F.col("_home").isNotNull()).distinct())
    known = employees.select("employee_id").distinct()
    per = (lines.withColumn("_store", P.store_name("store"))
           .groupBy(*PERIOD, "employee_id", "_store")
           .agg(F.count(F.lit(1)).alias("_n"), F.sum("sale_amount").alias("_s"))
           .join(known, "employee_id", "left_semi"))
    tagged = per.join(homes, (per["employee_id"] == homes["employee_id"]) & (per["_store"] == homes["_home"]),
                      "left").select(per["*"], F.col("_home").isNotNull().alias("_at_home"))
    away = ~F.col("_at_home") & F.col("_store").isNotNull()
    return tagged.groupBy(*PERIOD, "employee_id").agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.sum(F.when(away, F.col("_n")).otherwise(0)).cast("bigint").alias("away_lines"),
        F.count(F.when(away, 1)).cast("bigint").alias("away_stores"),
        F.coalesce(F.sum(F.when(away, F.col("_s"))), F.lit(0)).cast(TOTAL).alias("away_sales"),
    )


def sales_per_hour_outliers(monthly: DataFrame, min_peers: int = 5, threshold: float = 3.0) -> DataFrame:
    """Employee-months whose sales per hour is over `threshold` deviations from the department mean."""
    keys = [*PERIOD, "department"]
    vals = monthly.where(F.col("sales_per_hour").isNotNull())
    sph = F.col("sales_per_hour").cast("double")
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(sph).alias("peer_mean"), F.stddev_pop(sph).alias("peer_stddev"))
    stats = stats.where(F.col("_n") >= min_peers)
    j = join_null_safe(vals, stats, keys, "inner")
    z = (sph - F.col("peer_mean")) / F.col("peer_stddev")
    return j.where(F.col("peer_stddev") > 0).select(
        *EMPLOYEE_MONTH_KEY, "sales_per_hour", "peer_mean", "peer_stddev", z.alias("z_score"),
    ).where(F.abs(F.col("z_score")) > threshold)
