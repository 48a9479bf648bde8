"""What the corpus operators share: text columns, word rules and Arrow batches cut to size."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table stored as Parquet (a file or a folder)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns, and all others in one struct, where no name can clash with those that an operator adds."""
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(c for c in docs.columns if c not in columns)]
    return docs.select(*columns, F.struct(F.lit(True).alias("c"), *others).alias("_others"))


def unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Undoes `packed`: the columns of the original table, in its order."""
    own = [c for c in docs.columns if c != "_others"]
    place = {c: f"c{i}" for i, c in enumerate(c for c in columns if c not in own)}
    return docs.select(*[F.col("_others")[place[c]].alias(c) if c in place else F.col(c) for c in columns])


def whole_text(c: Column | str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def ascii_lower(c: Column) -> Column:
    """Lower-cases A-Z and leaves every other letter alone.

    `lower` does exactly that on pure ASCII text, many times faster than `translate`.
    """
    return F.when(F.octet_length(c) == F.char_length(c), F.lower(c)).otherwise(
        F.translate(c, _UPPER, _UPPER.lower()))


def fold(doc_id: Column | str, folds: int) -> Column:
    """The cross-validation fold of a document: crc32 of its id as text, modulo `folds` (NULL ids: '')."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary")) % folds


def small_batches(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts Arrow batches so that `column` (texts or lists of 32-bit numbers) holds about `max_bytes` per slice, at least one row each.

    A batch of very long texts would otherwise multiply in memory while a task works on it.
    """
    for batch in batches:
        values = batch.column(column)
        start, held = 0, 0
        if pa.types.is_list(values.type):
            sizes = [4 * (n or 0) for n in pa.compute.list_value_length(values).to_pylist()]
        else:
            sizes = pa.compute.binary_length(values).to_pylist()
        for i, n in enumerate(sizes):
            if held and held + (n or 0) > max_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def as_bytes(values: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; bytes.split() and bytes.lower() then follow the ASCII word and case rules."""
    return values.cast(pa.binary()).to_pylist()
