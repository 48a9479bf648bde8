"""Matching the returns centre's register with the sales lines it belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import parsing as P
from storeledger.functions.measures import TOTAL
from storeledger.operators.dedupe import join_null_safe

SALE = ["record_id", "product_id"]
PERIOD = ["year", "month_num"]


def judged_returns(register: DataFrame, lines: DataFrame) -> DataFrame:
    """Every register entry with its status and, where one sale line fits, that line's seller, period, date and amount.

    no_receipt: no readable record id. no_sale and ambiguous: no line or several
    lines with that record and product. booked_again: an earlier entry has the
    same record and product. accepted: all others.
    """
    entries = register.select(
        "return_no", P.parse_int("record_id").alias("record_id"), P.parse_int("product_id").alias("product_id"),
        P.parse_date("return_date", P.SALE_DATE_FORMATS).alias("return_date"), P.normalized("reason").alias("reason"))
    with_receipt = entries.where(F.col("record_id").isNotNull())
    sold = lines.where(F.col("record_id").isNotNull() & (F.col("sale_amount") > 0) & ~F.col("is_return").eqNullSafe(1))
    fitting = sold.groupBy(*SALE).agg(F.count(F.lit(1)).alias("_lines"),
                                      F.min(F.struct("employee_id", *PERIOD, "sale_date", "sale_amount")).alias("_sale"))
    first = with_receipt.groupBy(*SALE).agg(F.min("return_no").alias("_first"))
    facts = join_null_safe(first, fitting, SALE, "left")  # one row per record and product, so repeated entries don't multiply
    judged = join_null_safe(with_receipt, facts, SALE, "left").withColumn(
        "status", F.when(F.col("_lines").isNull(), "no_sale").when(F.col("_lines") > 1, "ambiguous")
        .when(F.col("return_no") > F.col("_first"), "booked_again").otherwise("accepted"))
    rest = entries.where(F.col("record_id").isNull()).withColumn("status", F.lit("no_receipt"))
    sale = F.when(F.col("_lines") == 1, F.col("_sale"))
    return judged.unionByName(rest, allowMissingColumns=True).select(
        "return_no", *SALE, "return_date", "reason", "status",
        *[sale[c].alias(c) for c in ("employee_id", *PERIOD, "sale_date", "sale_amount")],
        F.date_diff("return_date", sale["sale_date"]).alias("days_to_return"))


def match_postal_returns(register: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per register entry: the sale behind it, or why there is none."""
    return judged_returns(register, lines).drop(*PERIOD)


def net_sales_sql(lines: str, returns: str) -> str:
    """SQL for what each seller sold per month, with the goods that came back by post taken off the month of their sale."""
    return f"""
    SELECT year, month_num, employee_id, CAST(sum(gross) AS {TOTAL}) AS gross_sales, sum(returned) AS returned_lines,
           CAST(sum(refund) AS {TOTAL}) AS refunded_sales, CAST(sum(gross) - sum(refund) AS {TOTAL}) AS net_sales
    FROM (SELECT year, month_num, employee_id, sale_amount AS gross, 0L AS returned, 0 AS refund FROM {lines}
          UNION ALL SELECT year, month_num, employee_id, 0, 1L, sale_amount FROM {returns})
    GROUP BY year, month_num, employee_id"""
