"""Keeps stored sales lines up to date with the POS feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from storeledger.sources.sales_lines import SalesLines


def apply_deliveries(base: DataFrame, feed: DataFrame, table_dir: str) -> DataFrame:
    """Upserts all feed lines after the last applied offset into the table in `table_dir`, and returns it.

    `base` are the clean sales lines that the table starts from; later runs
    don't read them. The result has the feed's arrival stamps, NULL for lines
    of the main export.
    """
    table = SalesLines(base.sparkSession, os.path.join(table_dir, "lines"), os.path.join(table_dir, "state"))
    if not table.is_complete():
        table.replace(base)
    table.apply_waiting(feed)
    return table.read_stamped()
