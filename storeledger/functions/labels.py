"""Trend labels derived from month-over-month changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECLINING = "Declining"
IMPROVING = "Improving"
STABLE = "Stable"
MIXED = "Stable / Mixed"


def label_change(delta: Column) -> Column:
    """Negative → Declining, positive → Improving, zero or NULL → Stable."""
    return (
        F.when(delta < 0, F.lit(DECLINING))
        .when(delta > 0, F.lit(IMPROVING))
        .otherwise(F.lit(STABLE))
    )


def vote_trend(deltas: list[Column], quorum: int = 2) -> Column:
    """Majority verdict over several changes, NULL counting as no change.

    `quorum` or more rises → Improving, else `quorum` or more falls →
    Declining, otherwise Stable / Mixed.
    """
    ups = sum((F.when(F.ifnull(d, F.lit(0)) > 0, 1).otherwise(0) for d in deltas), F.lit(0))
    downs = sum((F.when(F.ifnull(d, F.lit(0)) < 0, 1).otherwise(0) for d in deltas), F.lit(0))
    return (
        F.when(ups >= quorum, F.lit(IMPROVING))
        .when(downs >= quorum, F.lit(DECLINING))
        .otherwise(F.lit(MIXED))
    )
