"""Typing, standardising and deduplicating the three raw exports.

Each raw table becomes a clean table with declared types:

* employees — one row per person (first name, last name, hire date); the
  lowest id wins. The winner is chosen *before* invalid ids are removed, so a
  person whose lowest id is unparsable disappears entirely.
* products — rows without a name are dropped first; then one row per
  normalised product name, lowest id first, with the same late id check.
* sales lines — lines without a seller or with a missing or zero amount are
  dropped first; then one line per sale key (record, seller, date, product).

Each cleaning job has a quarantine twin that returns every raw row the
cleaning does not keep, unchanged and with a reason, so that
raw rows = clean rows + quarantined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.functions import parsing as P
from storeledger.operators.dedupe import join_null_safe, keep_first, likely_among, split_first
from storeledger.session import stored

RAW_PREFIX = "raw_"


def _raw(cols: tuple[str, ...]) -> list[str]:
    return [RAW_PREFIX + c for c in cols]


def _with_raw(df: DataFrame, cols: tuple[str, ...], typed: dict[str, Column]) -> DataFrame:
    """Typed columns plus a `raw_` copy of every source column."""
    return df.select(
        *[typed[c].alias(c) for c in cols],
        *[F.col(c).alias(RAW_PREFIX + c) for c in cols],
    )


# --- employees -------------------------------------------------------------

EMPLOYEE_KEY = ("first_name", "last_name", "hire_date")
EMPLOYEE_ORDER = ("employee_id", "position", "department", "store", "hourly_rate",
                  "employment_type", "manager_id")


def employee_columns() -> dict[str, Column]:
    """Typed employee columns computed from the raw text columns."""
    return {
        "employee_id": P.parse_int("employee_id"),
        "first_name": P.normalized("first_name"),
        "last_name": P.normalized("last_name"),
        "position": F.coalesce(F.col("position"), F.lit("N/A")),
        "department": P.repaired_department("department"),
        "store": F.col("store"),
        "hire_date": P.parse_date("hire_date", P.HIRE_DATE_FORMATS),
        "hourly_rate": F.coalesce(F.col("hourly_rate"), F.lit("N/A")),
        "employment_type": F.col("employment_type"),
        "manager_id": F.col("manager_id"),
    }


def clean_employees(raw: DataFrame) -> DataFrame:
    """One row per (first_name, last_name, hire_date): the lowest id, NULL lowest.

    Ties break on the remaining columns in order, ascending, NULL first. The
    NULL-id check runs after the choice, so a group won by an unparsable id
    vanishes (its valid namesakes with it). Ids may still repeat across people.
    """
    typed = raw.select(*[e.alias(c) for c, e in employee_columns().items()])
    kept = keep_first(typed, EMPLOYEE_KEY, EMPLOYEE_ORDER)
    return kept.where(F.col("employee_id").isNotNull()).select(*schemas.RAW_EMPLOYEE_COLUMNS)


def quarantine_employees(raw: DataFrame) -> DataFrame:
    """Every raw employee row that `clean_employees` drops, with a reason.

    bad_id: the row's own id is unparsable. lost_to_bad_id: its group was won
    by an unparsable id. duplicate: another valid row of the group was kept.
    """
    cols = schemas.RAW_EMPLOYEE_COLUMNS
    both = _with_raw(raw, cols, employee_columns())
    kept, superseded = split_first(both, EMPLOYEE_KEY, EMPLOYEE_ORDER, _raw(cols))
    kept_bad = kept.where(F.col("employee_id").isNull())
    reason = (
        F.when(P.parse_int(RAW_PREFIX + "employee_id").isNull(), F.lit("bad_id"))
        .when(F.col("_winner_employee_id").isNull(), F.lit("lost_to_bad_id"))
        .otherwise(F.lit("duplicate"))
    )
    rest = superseded.select(*_raw(cols), reason.alias("reason"))
    winners_bad = kept_bad.select(*_raw(cols), F.lit("bad_id").alias("reason"))
    out = rest.unionByName(winners_bad)
    return out.select(*[F.col(RAW_PREFIX + c).alias(c) for c in cols], "reason")


# --- products --------------------------------------------------------------

PRODUCT_KEY = ("product_name",)
PRODUCT_ORDER = ("product_id", "category", "brand", "price", "protection_eligible", "margin_pct")


def product_columns() -> dict[str, Column]:
    return {
        "product_id": P.parse_int("product_id"),
        "product_name": P.normalized("product_name"),
        "category": P.normalized("category"),
        "brand": P.normalized("brand"),
        "price": P.parse_decimal("price", 10, 2),
        "protection_eligible": P.yes_no_flag("protection_eligible"),
        "margin_pct": P.parse_decimal(P.strip_carriage_returns("margin_pct"), 5, 2),
    }


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per normalised product name: the lowest id, NULL lowest.

    Rows whose raw name is NULL are dropped first. A bad price becomes NULL and
    the row stays. The NULL-id check runs after the choice.
    """
    typed = raw.where(F.col("product_name").isNotNull()).select(
        *[e.alias(c) for c, e in product_columns().items()])
    kept = keep_first(typed, PRODUCT_KEY, PRODUCT_ORDER)
    return kept.where(F.col("product_id").isNotNull()).select(*schemas.RAW_PRODUCT_COLUMNS)


def quarantine_products(raw: DataFrame) -> DataFrame:
    """Every raw product row that `clean_products` drops, with a reason.

    missing_name, bad_id, lost_to_bad_id or duplicate; the first that applies.
    """
    cols = schemas.RAW_PRODUCT_COLUMNS
    named = raw.where(F.col("product_name").isNotNull())
    missing = raw.where(F.col("product_name").isNull()).select(*cols, F.lit("missing_name").alias("reason"))
    both = _with_raw(named, cols, product_columns())
    kept, superseded = split_first(both, PRODUCT_KEY, PRODUCT_ORDER, _raw(cols))
    kept_bad = kept.where(F.col("product_id").isNull())
    reason = (
        F.when(P.parse_int(RAW_PREFIX + "product_id").isNull(), F.lit("bad_id"))
        .when(F.col("_winner_product_id").isNull(), F.lit("lost_to_bad_id"))
        .otherwise(F.lit("duplicate"))
    )
    rest = superseded.select(*[F.col(RAW_PREFIX + c).alias(c) for c in cols], reason.alias("reason"))
    winners_bad = kept_bad.select(*[F.col(RAW_PREFIX + c).alias(c) for c in cols], F.lit("bad_id").alias("reason"))
    return missing.unionByName(rest).unionByName(winners_bad)


# --- sales lines -----------------------------------------------------------

MONTH_PARTS = 32
TRANSACTION_ORDER = tuple(c for c in schemas.RAW_TRANSACTION_COLUMNS if c not in schemas.SALE_KEY)
_INT_LINE_COLUMNS = ("record_id", "employee_id", "year", "month_num", "hours_worked", "product_id",
                     "quantity", "protection_plan_sold", "membership_sold", "service_sold", "is_return")


def transaction_columns() -> dict[str, Column]:
    """Typed sales-line columns computed from the raw text columns."""
    typed: dict[str, Column] = {}
    for c in schemas.RAW_TRANSACTION_COLUMNS:
        if c in _INT_LINE_COLUMNS:
            typed[c] = P.parse_int(c)
        elif c == "sale_date":
            typed[c] = P.parse_date(c, P.SALE_DATE_FORMATS)
        elif c in ("month_name", "product_name"):
            typed[c] = P.normalized(c)
        elif c == "sale_amount":
            typed[c] = P.parse_decimal(c, 10, 2)
        elif c == "protection_eligible":
            typed[c] = P.yes_no_flag(c)
        else:
            typed[c] = F.col(c)
    return typed


def typed_lines(raw: DataFrame) -> DataFrame:
    """Raw POS lines with every column typed and normalised, nothing dropped."""
    return raw.select(*[e.alias(c) for c, e in transaction_columns().items()])


def valid_line(amount: Column | None = None, employee: Column | None = None) -> Column:
    """A line has a seller and a non-zero amount (negative returns stay)."""
    amount = F.col("sale_amount") if amount is None else amount
    employee = F.col("employee_id") if employee is None else employee
    return employee.isNotNull() & amount.isNotNull() & (amount != 0)


def valid_lines(raw: DataFrame) -> DataFrame:
    """Typed lines that pass the row filters, before deduplication."""
    return typed_lines(raw).where(valid_line())


def dedupe_lines(lines: DataFrame, copies: str | None = None) -> DataFrame:
    """One typed line per sale key: the first by the other columns, NULL first; with the number of `copies`, if named.

    Few sales lines repeat, so sorting them before the shuffle would save
    nothing and spill where a task reads a large file. They are first brought
    together by sale month, in `MONTH_PARTS` parts each, and sorted there. The
    result can be stored by month without another shuffle.
    """
    month = F.coalesce(F.year("sale_date") * 12 + F.month("sale_date"), F.lit(0))
    place = month * MONTH_PARTS + F.pmod(F.xxhash64(*schemas.SALE_KEY), F.lit(MONTH_PARTS)).cast("int")
    placed = lines.withColumn("_place", place).repartition("_place")
    kept = keep_first(placed, [*schemas.SALE_KEY, "_place"], TRANSACTION_ORDER, copies)
    return kept.select(*schemas.RAW_TRANSACTION_COLUMNS, *([copies] if copies else []))


def counted_transactions(raw: DataFrame) -> DataFrame:
    """Clean sales lines with `copies`, the number of valid raw lines that share the sale key.

    `quarantine_transactions` takes the keys with several copies from here, so
    one deduplication serves both tables.
    """
    return dedupe_lines(valid_lines(raw), copies="copies")


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Valid, distinct sales lines with declared types."""
    return dedupe_lines(valid_lines(raw))


def quarantine_transactions(raw: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Every raw POS line that `clean_transactions` drops, unchanged, with a reason.

    missing_employee: no parsable seller. bad_amount: the amount is missing,
    unparsable or rounds to zero. duplicate: another line with the same sale
    key was kept. With the stored result of `counted_transactions`, only lines
    whose sale key repeats are compared with each other again.
    """
    cols = schemas.RAW_TRANSACTION_COLUMNS
    both = _with_raw(raw, cols, transaction_columns())
    rejected = both.where(~valid_line()).select(
        *[F.col(RAW_PREFIX + c).alias(c) for c in cols],
        F.when(F.col("employee_id").isNull(), F.lit("missing_employee"))
        .otherwise(F.lit("bad_amount")).alias("reason"),
    )
    valid = both.where(valid_line())
    if counted is not None:
        repeated = counted.where(F.col("copies") > 1).select(*schemas.SALE_KEY)
        valid = join_null_safe(likely_among(valid, repeated, schemas.SALE_KEY), repeated, schemas.SALE_KEY, "inner")
        valid = stored(valid, "repeated-lines")  # few, and read twice
    _, superseded = split_first(valid, schemas.SALE_KEY, TRANSACTION_ORDER, _raw(cols))
    dups = superseded.select(*[F.col(RAW_PREFIX + c).alias(c) for c in cols], F.lit("duplicate").alias("reason"))
    return rejected.unionByName(dups)
