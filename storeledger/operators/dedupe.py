"""Keep-the-first-row deduplication expressed as an aggregation.

The first row of each key group under an ascending, NULL-first ordering is
the minimum of a struct of the ordering columns, and Spark compares struct
fields in order with NULL lowest. Taking `min(struct(...))` in a `groupBy`
therefore selects the same row a `row_number() == 1` window would, but runs
as a partial aggregate before the shuffle: a key that holds a third of all
rows is collapsed inside each map task instead of being sorted in one
reducer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WIN = "_first"
FILTER_BITS = 1 << 27  # 16 MB when full


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...],
                   how: str = "inner") -> DataFrame:
    """Equi-join on `keys` with NULL matching NULL; the result keeps the left keys once.

    The right side's keys are renamed first, so the join is unambiguous even
    when both sides derive from the same plan.
    """
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("full", "full_outer", "outer", "right", "right_outer"):
        out = out.select(*[F.coalesce(left[k], r[f"_r_{k}"]).alias(k) if k in keys else c
                           for k, c in [(n, n) for n in left.columns]],
                         *[c for c in r.columns if not c.startswith("_r_")])
        return out
    return out.drop(*[f"_r_{k}" for k in keys])


def split_likely(df: DataFrame, others: DataFrame, keys: list[str] | tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """`df` in two parts: rows whose key occurs in `others` (NULLs equal), with a few whose key only hashes alike; the rest.

    The keys of `others` become a bitmap of bounded size that goes to where
    the rows are. Joining only the first part with `others` keeps all rows
    without a partner out of the shuffle. Use an inner or left join: Spark would
    move a semi or anti join ahead of the split.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1
    bits = others.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    at = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = df.withColumn("_part", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "_part", "left")
    likely = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return marked.where(likely).select(*df.columns), marked.where(~likely).select(*df.columns)


def likely_among(df: DataFrame, others: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """The first part of `split_likely`."""
    return split_likely(df, others, keys)[0]


def keep_first(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str] | tuple[str, ...],
               copies: str | None = None) -> DataFrame:
    """One row per key (NULLs equal): the lowest by `order`, ascending, NULL first.

    Columns of the result are the keys followed by the `order` columns, and
    the number of rows of the key under the name `copies`, if given.
    """
    counts = [F.count(F.lit(1)).alias(copies)] if copies else []
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias(_WIN), *counts)
        .select(*keys, *[F.col(f"{_WIN}.{c}").alias(c) for c in order], *([copies] if copies else []))
    )


def split_first(df: DataFrame, keys: list[str] | tuple[str, ...], order: list[str] | tuple[str, ...],
                raw: list[str] | tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Splits each key group into its first row and the raw rows it supersedes.

    `raw` are the untouched source columns carried along with the typed ones;
    they also break ties between rows whose typed values are identical, so
    exactly one source row is the kept one. Returns `(kept, superseded)`:
    `kept` has the keys, order and raw columns of each group's first row;
    `superseded` has the raw columns of every other row, repeats included,
    plus `_winner_*` copies of the kept row's `order` columns for callers that
    need to know which row displaced it.

    Repeated source rows are counted, not compared pairwise: the rows are
    aggregated once to (content, copies), and both the choice of the winner
    and the join back to it work on those distinct contents.
    """
    keys, order, raw = list(keys), list(order), list(raw)
    copies = df.groupBy(*keys, *order, *raw).agg(F.count(F.lit(1)).alias("_copies"))
    kept = keep_first(copies, keys, order + raw)
    w = kept.select(*keys, *[F.col(c).alias(f"_winner_{c}") for c in order + raw])
    joined = join_null_safe(copies, w, keys, "inner")
    is_winner = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_winner_{c}")) for c in raw])
    extra = F.col("_copies") - F.when(is_winner, 1).otherwise(0)
    superseded = (
        joined.withColumn("_extra", extra)
        .where(F.col("_extra") > 0)
        .withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("_extra").cast("int"))))
        .select(*keys, *raw, *[f"_winner_{c}" for c in order])
    )
    return kept, superseded
