"""Embedding columns as exact whole numbers, and Arrow lists as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is present and holds neither NULL nor NaN nor an infinity."""
    def finite(v: Column) -> Column:
        return F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False))  # NaN is above infinity

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Every entry c as the whole number floor(factor * c)."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * factor))


def whole_vectors(df: DataFrame, vector_col: str, factor: int, **columns: Column) -> DataFrame:
    """The given columns and the scaled vector, as _x, of all rows with a finite vector."""
    return df.where(is_finite(F.col(vector_col))).select(
        *[c.alias(name) for name, c in columns.items()], scaled(F.col(vector_col), factor).alias("_x"))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A list column as one row of `width` numbers each; shorter vectors end in zeros, longer ones are cut."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    widest = max(width, lengths.max(initial=0))
    out = np.zeros((len(vectors), widest), np.int64)
    out[np.arange(widest) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out[:, :width]
