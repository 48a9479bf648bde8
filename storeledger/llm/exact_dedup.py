"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Two texts are equal when they are identical after lower-casing A-Z. Each
step hashes only what the step before could not tell apart:

1. count rows per byte length;
2. within lengths that occur more than once, count rows per hash of the
   first characters;
3. read and hash whole texts only where length and prefix hash both repeat.

Every count is a partial aggregate before its shuffle, so a text with a
third of all rows arrives as one row per task. The joins are plain equality
joins, which Spark filters at run time and splits when a key is hot.

NULL texts count as empty texts and equal each other. Rows with a NULL id
never win over a row with an id; a group without any id has a NULL
`keep_id` and keeps all its rows. An empty table gives an empty result.
Columns other than the id and the text pass through or are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.text import ascii_lower, packed, unpacked, whole_text

PREFIX_CHARS = 64


def _keyed(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds the two cheap keys; the length in bytes does not change with A-Z case."""
    text = whole_text(text_col)
    return docs.withColumns({
        "_size": F.octet_length(text),
        "_head": F.xxhash64(ascii_lower(F.substring(text, 1, PREFIX_CHARS))),
    })


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of two or more equal texts: _size, _head, _full (SHA-256 hex), keep_id (largest id), group_size."""
    keyed = _keyed(docs.select(id_col, text_col), text_col)
    sizes = keyed.groupBy("_size").count().where("count > 1").select("_size")
    heads = (keyed.select("_size", "_head").join(sizes, "_size", "left_semi")
             .groupBy("_size", "_head").count().where("count > 1").select("_size", "_head"))
    survivors = keyed.join(heads, ["_size", "_head"], "left_semi")
    return (survivors.select("_size", "_head", id_col, F.sha2(ascii_lower(whole_text(text_col)), 256).alias("_full"))
            .groupBy("_size", "_head", "_full")
            .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of `docs` plus keep_id, group_size, kept and text_sha256 (of the lower-cased text).

    The row with the largest id of a group is kept; repeated rows with the
    same id and text are kept or dropped together.
    """
    groups = copy_groups(docs, id_col, text_col).select(
        "_size", F.col("_full").alias("text_sha256"), F.col("keep_id").alias("_keep"),
        F.col("group_size").alias("_group"))
    text = whole_text(text_col)
    rows = docs.drop("keep_id", "group_size", "kept", "text_sha256").withColumns({
        "_size": F.octet_length(text), "text_sha256": F.sha2(ascii_lower(text), 256)})
    keep = F.when(F.col("_group").isNull(), F.col(id_col)).otherwise(F.col("_keep"))
    return rows.join(groups, ["_size", "text_sha256"], "left").withColumns({
        "keep_id": keep,
        "group_size": F.coalesce("_group", F.lit(1)).cast("bigint"),
        "kept": F.coalesce(F.col(id_col) == keep, keep.isNull()),
    }).drop("_size", "_keep", "_group")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one row per distinct text, with the columns of `docs`."""
    kept = mark_copies(packed(docs, id_col, text_col), id_col, text_col).where("kept")
    return unpacked(kept.dropDuplicates([id_col, "text_sha256"]).select(id_col, text_col, "_others"), docs.columns)


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: which copy stays, the size of its group, and the digest of its text."""
    return mark_copies(docs.select("doc_id", "text")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
