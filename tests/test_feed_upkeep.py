"""Keeping a stored table of sales lines up to date, on a small made-up feed."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from storeledger import schemas
from storeledger.operators import cleaning, feed as feed_ops
from storeledger.plans import feed_upkeep
from storeledger.sources import sales_lines


def _line(record, amount, seller="1"):
    return (record, seller, "2024", "1", "January", "2024-01-05", "100", "7", "Phone", amount, "1", "YES", "1", "0", "0",
            "0", "S1")


# Offset 12 corrects line 1 but was received before offset 11; 13 is invalid; 14 has no record id.
FEED = [(offset, dt.datetime(2024, 4, 1, hour), f"pos_{offset}.csv", *line) for offset, hour, line in [
    (10, 1, _line("1", "80.00")), (11, 5, _line("1", "90.00")), (12, 3, _line("1", "70.00")),
    (13, 6, _line("2", "0")), (14, 7, _line(None, "5.00")), (15, 8, _line("3", "33.00"))]]


@pytest.fixture()
def base(spark):
    return cleaning.clean_transactions(
        spark.createDataFrame([_line("1", "100.00"), _line("2", "50.00"), _line(None, "4.00")], schemas.RAW_TRANSACTIONS))


def _rows(df):
    return sorted(map(str, df.select(*feed_ops.MERGED_COLUMNS).collect()))


def _feed(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED_DDL)


def test_deliveries_in_steps_equal_one_merge(spark, tmp_dir, base):
    table = os.path.join(tmp_dir, "lines")
    for n in (0, 2, 2, 5, 6, 6):  # a growing feed; some runs find nothing new
        merged = feed_upkeep.apply_deliveries(base, _feed(spark, FEED[:n]), table)
        assert _rows(merged) == _rows(feed_ops.merge_feed(base, _feed(spark, FEED[:n])))


@pytest.mark.parametrize("stop_at", ["_stage", "_record", "_write"])
def test_stopped_run_is_made_up_for(spark, tmp_dir, base, monkeypatch, stop_at):
    table = os.path.join(tmp_dir, "lines")
    feed_upkeep.apply_deliveries(base, _feed(spark, FEED[:2]), table)
    real = getattr(sales_lines.SalesLines, stop_at)

    def stop(*args):
        # The first write outside the staging folder comes after the delivery is recorded.
        if stop_at != "_write" or "staging" not in args[2]:
            raise KeyboardInterrupt
        return real(*args)

    with monkeypatch.context() as m:
        m.setattr(sales_lines.SalesLines, stop_at, stop)
        with pytest.raises(KeyboardInterrupt):
            feed_upkeep.apply_deliveries(base, _feed(spark, FEED[:4]), table)
    merged = feed_upkeep.apply_deliveries(base, _feed(spark, FEED), table)
    assert _rows(merged) == _rows(feed_ops.merge_feed(base, _feed(spark, FEED)))


def test_newer_versions_survive_portions_out_of_order(spark, tmp_dir, base):
    table = sales_lines.SalesLines(spark, os.path.join(tmp_dir, "lines"), os.path.join(tmp_dir, "state"))
    table.replace(base)
    for portion in (FEED[3:], FEED[1:2], FEED[2:3], FEED[:1], FEED):
        table.apply(_feed(spark, portion))
    assert _rows(table.read_stamped()) == _rows(feed_ops.merge_feed(base, _feed(spark, FEED)))


def test_a_delivery_reads_and_rewrites_only_its_months(spark, tmp_dir):
    lines = [[*_line(str(n), "10.00")] for n in range(1, 9)]
    for n, line in enumerate(lines, 1):
        line[5] = f"2024-0{n}-05"
    lines_dir = os.path.join(tmp_dir, "lines")
    table = sales_lines.SalesLines(spark, lines_dir, os.path.join(tmp_dir, "state"))
    table.replace(cleaning.clean_transactions(spark.createDataFrame(lines, schemas.RAW_TRANSACTIONS)))

    def files():
        return {f"{d}/{name}" for d, _, names in os.walk(lines_dir) for name in names if name.startswith("part-")}

    before = files()
    table.apply(_feed(spark, [FEED[1]]))  # a line of 5 January
    assert {f.split("sold=")[1][:7] for f in before ^ files()} == {"2024-01"}
    month = spark.read.parquet(lines_dir).where(sales_lines.is_one_of("sold", ["2024-01", None]))
    assert re.search(r"PartitionFilters: \[\S*sold", month._jdf.queryExecution().toString())
