"""Streaming upkeep on a small made-up feed: corrections move lines between periods."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

from storeledger import schemas
from storeledger.operators import cleaning, feed as feed_ops
from storeledger.operators.kpis import employee_monthly
from storeledger.streaming import closed_books, employee_months

EMP = [("1", "Ann", "Lee", "Advisor", "Mobile", "Store 001", "2020-01-01", "20", "Full-Time", "9")]
BASE = [
    ("1", "1", "2024", "1", "January", "2024-01-05", "100", "7", "Phone", "100.00", "1", "YES", "1", "0", "0", "0", "S1"),
    ("2", "1", "2024", "1", "January", "2024-01-06", "100", "7", "Phone", "50.00", "1", "YES", "0", "0", "0", "0", "S1"),
    ("3", "1", "2024", "3", "March", "2024-03-01", "90", "7", "Phone", "70.00", "1", "YES", "0", "0", "0", "0", "S1"),
]


def _feed_row(offset, hour, values):
    return (offset, dt.datetime(2024, 4, 1, hour), f"pos_20240401_{hour:02d}.csv", *values)


def test_correction_empties_a_period(spark, tmp_dir):
    emp = cleaning.clean_employees(spark.createDataFrame(EMP, schemas.RAW_EMPLOYEES))
    base = cleaning.clean_transactions(spark.createDataFrame(BASE, schemas.RAW_TRANSACTIONS))
    moved = [list(r) for r in BASE[:2]]
    for r in moved:
        r[3], r[4] = "2", "February"
    feed = [_feed_row(10, 1, moved[0]), _feed_row(11, 2, moved[1]),
            _feed_row(12, 3, ("4", "1", "2024", "3", "March", "2024-03-02", "90", "7", "Phone", "0", "1", "YES",
                              "0", "0", "0", "0", "S1")),
            _feed_row(13, 4, moved[1])]
    landing = os.path.join(tmp_dir, "landing")
    for i, row in enumerate(feed):
        spark.createDataFrame([row], schemas.FEED_DDL).write.parquet(os.path.join(landing, f"d{i}"))
    result = employee_months.streaming_employee_monthly(
        base, emp, os.path.join(landing, "*"), os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ck"), 1)
    periods = sorted((r.year, r.month_num, str(r.total_sales)) for r in result.collect())
    assert periods == [(2024, 2, "150.00"), (2024, 3, "70.00")]
    merged = feed_ops.merge_feed(base, spark.createDataFrame(feed, schemas.FEED_DDL))
    full = employee_monthly(merged.select(*schemas.RAW_TRANSACTION_COLUMNS), emp)
    assert result.exceptAll(full).count() == 0 and full.exceptAll(result).count() == 0


def test_new_and_changed_employees_get_their_months(spark, tmp_dir, monkeypatch):
    sold = [(*BASE[0][:1], str(seller), *BASE[0][2:]) for seller in (1, 2, 3)]
    base = cleaning.clean_transactions(spark.createDataFrame(sold + BASE[2:], schemas.RAW_TRANSACTIONS))
    landing = os.path.join(tmp_dir, "landing")

    def run(staff, feed):
        for i, row in enumerate(feed):
            spark.createDataFrame([row], schemas.FEED_DDL).write.mode("overwrite").parquet(os.path.join(landing, f"d{i}"))
        emp = cleaning.clean_employees(spark.createDataFrame(staff, schemas.RAW_EMPLOYEES))
        got = employee_months.streaming_employee_monthly(
            base, emp, os.path.join(landing, "*"), os.path.join(tmp_dir, "state"), os.path.join(tmp_dir, "ck"))
        lines = feed_ops.merge_feed(base, spark.createDataFrame(feed, schemas.FEED_DDL))
        full = employee_monthly(lines.select(*schemas.RAW_TRANSACTION_COLUMNS), emp)
        assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty() and full.count()

    first = _feed_row(10, 1, BASE[1])
    run(EMP, [first])
    hired = [*EMP, ("2", "Bo", "Ray", *EMP[0][3:])]
    with monkeypatch.context() as m:  # stops after the lines are in, before the months are
        m.setattr(employee_months.EmployeeMonths, "_write_months", lambda *_: 1 / 0)
        try:
            run(hired, [first, _feed_row(11, 2, ("9", "2", *BASE[2][2:]))])
        except ZeroDivisionError:
            pass
    run(hired, [first, _feed_row(11, 2, ("9", "2", *BASE[2][2:]))])
    run([(*EMP[0][:4], "Computing", *EMP[0][5:]), ("3", "Cy", "Orr", *EMP[0][3:])], [first])


def test_books_close_after_thirty_days(spark, tmp_dir):
    today = dt.datetime.now(dt.timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0, tzinfo=None)
    day = dt.datetime(2024, 1, 5)
    close, tick = dt.timedelta(days=30), dt.timedelta(microseconds=1)
    sales = [  # sale day, record, arrival, amount, store
        (day, "1", day, "10.00", "S1"), (day, "1", day + close - tick, "11.00", " S1\r"), (day, "1", day + close, "12.00", "S1"),
        (day, "2", day, "0", "S1"), (day, "3", day + close * 2, "-5.00", ""), (day, None, day, "7.00", None),
        (day, "1", day, "9.00", "S1"), (today, "4", today, "4.00", "S2"), (today, "4", today, "5.00", "S2"),
        (day, "1", day + close - tick, "11.00", " S1\r"), (day, "5", day, "1.00", "S1")]
    feed = []
    for n, (sold, record, arrival, amount, store) in enumerate(sales):
        line = (record, "1", "2024", "1", "January", f"{sold:%Y-%m-%d}", "1", "7", "Phone", amount, "1", "NO", "0", "0", "0", "0", store)
        feed.append((n, arrival, "pos.csv", *line))
    want, latest = defaultdict(lambda: [0, Decimal(0), 0, 0, Decimal(0)]), {}
    for n, (sold, record, arrival, amount, store) in enumerate(sales):
        place = ((store or "").strip() or None, sold.date())
        if arrival >= sold + close:
            want[place][3] += 1
            want[place][4] += Decimal(amount)
        elif Decimal(amount):
            latest[sold, record] = max(latest.get((sold, record), (dt.datetime.min, 0)), (arrival, n, Decimal(amount), place))
    for _, _, amount, place in latest.values():
        want[place][0] += 1
        want[place][1] += amount
    landing, tables, checkpoint = (os.path.join(tmp_dir, d) for d in ("landing", "tables", "checkpoint"))
    for start, end in ((0, 4), (4, 8), (8, 11)):  # three runs of one or more batches each
        for n in range(start, end):
            spark.createDataFrame([feed[n]], schemas.FEED_DDL).write.parquet(os.path.join(landing, f"d{n}"))
        query = closed_books.keep_books(spark, os.path.join(landing, "*"), tables, checkpoint, 3)
    result = closed_books.store_daily_with_cutoff(spark, os.path.join(landing, "*"), tables, checkpoint)
    assert {(r.store, r.sale_date): list(r)[2:] for r in result.collect()} == dict(want)
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == 1  # today's sale; the state of closed days is gone
    assert spark.read.parquet(os.path.join(tables, "late")).count() == 2
