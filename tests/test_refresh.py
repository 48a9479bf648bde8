"""The stored warehouse: live KPI views, and updates from the feed in portions, with stops and new sessions."""

from __future__ import annotations

import os

import pytest
from storeledger.plans import core, published
from storeledger.sources import tables


def same_rows(a, b) -> bool:
    return a.dtypes == b.dtypes and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def warehouse(spark, odd, tmp_dir) -> str:
    published.publish_all(spark, odd, tmp_dir)
    return tmp_dir


def test_clean_and_quarantine_tables_come_from_one_split(spark, odd, tmp_dir):
    for name in ("employees", "products", "transactions"):
        table = "pos_transactions" if name == "transactions" else name
        for _ in range(2):  # a rerun replaces both tables
            assert same_rows(getattr(published, f"clean_{name}")(spark, odd, tmp_dir), getattr(core, f"clean_{name}")(spark, odd))
        kept, gone = spark.table(f"silver.{table}"), spark.table(f"silver.{table}_quarantine")
        assert same_rows(gone, getattr(core, f"quarantine_{name}")(spark, odd))
        raw = getattr(tables, f"raw_{name}")(spark, odd)
        assert kept.count() + gone.count() == raw.count()
        assert os.path.isdir(os.path.join(tmp_dir, "silver", f"{table}_quarantine"))
