"""Near-duplicate detection for people and catalogue names.

Fuzzy person matching avoids comparing all pairs. Two strings within edit
distance 1 always share a *deletion key*: the string itself or the string
with one character removed (a substitution leaves both strings equal after
deleting the changed position; an insertion leaves the longer one equal to
the shorter after one deletion). Each row emits its deletion keys, rows
meet only through an equi-join on a shared key, and the exact Levenshtein
distance is checked on those candidates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.functions import parsing as P


def full_name():
    return F.concat(F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "), F.coalesce(F.col("last_name"), F.lit("")))


def deletion_keys(text: str = "_full") -> F.Column:
    """The text itself plus every variant with exactly one character removed."""
    t = F.col(text)
    n = F.length(t)
    dropped = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, n)),
    )
    return F.array_distinct(F.concat(F.array(t), dropped))


def fuzzy_duplicate_employees(employees: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pairs of clean employee rows under different ids that are probably one person.

    Full names ("FIRST LAST") within `max_distance` edits, hire dates equal or
    at least one missing. Only distance 0 or 1 is supported by the blocking.
    """
    if max_distance > 1:
        raise ValueError("deletion-key blocking finds pairs up to one edit apart")
    rows = (employees.where(F.col("employee_id").isNotNull())
            .select("employee_id", "first_name", "last_name", "hire_date", full_name().alias("_full"))
            .distinct())
    keyed = rows.select("*", F.explode(deletion_keys("_full")).alias("_key"))
    a = keyed.select(*[F.col(c).alias(f"{c}_a") for c in ("employee_id", "first_name", "last_name", "hire_date",
                                                         "_full", "_key")])
    b = keyed.select(*[F.col(c).alias(f"{c}_b") for c in ("employee_id", "first_name", "last_name", "hire_date",
                                                         "_full", "_key")])
    cand = a.join(b, (F.col("_key_a") == F.col("_key_b")) & (F.col("employee_id_a") < F.col("employee_id_b")))
    dist = F.levenshtein(F.col("_full_a"), F.col("_full_b"))
    dates_ok = (F.col("hire_date_a").isNull() | F.col("hire_date_b").isNull()
                | (F.col("hire_date_a") == F.col("hire_date_b")))
    out = cand.where(dates_ok).withColumn("distance", dist).where(F.col("distance") <= max_distance)
    return out.select(
        "employee_id_a", "first_name_a", "last_name_a", "hire_date_a",
        "employee_id_b", "first_name_b", "last_name_b", "hire_date_b",
        F.col("distance").cast("int"),
    ).distinct()


def canonical_product_name(c: str = "product_name") -> F.Column:
    """Outer spaces removed, inner runs of spaces made one, upper-cased."""
    return F.upper(F.regexp_replace(F.trim(F.col(c)), " +", " "))


def product_name_variants(raw_products: DataFrame) -> DataFrame:
    """Canonical names listed under two or more raw spellings or parsed ids."""
    t = raw_products.where(F.col("product_name").isNotNull()).select(
        canonical_product_name().alias("canonical_name"), "product_name",
        P.parse_int("product_id").alias("_pid"))
    agg = t.groupBy("canonical_name").agg(
        F.count_distinct("product_name").cast("bigint").alias("variant_count"),
        F.array_sort(F.collect_set("_pid")).alias("product_ids"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )
    return agg.where((F.col("variant_count") >= 2) | (F.size("product_ids") >= 2))
