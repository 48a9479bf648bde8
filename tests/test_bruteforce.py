"""Jobs without a SQL oracle, checked against plain-Python brute force on small inputs.

Employee rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from storeledger import schemas
from storeledger.operators import approximate, cleaning, hierarchy, kpis, matching, reports
from storeledger.plans import core

EMP_DDL = schemas.CLEAN_EMPLOYEES_DDL


def _emp(spark, rows):
    full = [(i, f, l, "N/A", "D", "S", h, "N/A", "Full-Time", m) for i, f, l, h, m in rows]
    return spark.createDataFrame(full, EMP_DDL)


def _walk(parent, node):
    seen, cur, steps = {node}, node, 0
    while cur in parent:
        cur = parent[cur]
        steps += 1
        if cur in seen:
            return None, None, True
        seen.add(cur)
    return cur, steps, False


def test_manager_chain_depth_matches_walk(spark):
    # 1 <- 2 <- 3 <- 4 (chain), 5 -> 6 -> 5 (cycle), 7 -> 5 (leads into cycle), 8 self-managed,
    # 9 has two managers (2 and 1; the smaller wins), 10 reports to an id with no row (99).
    rows = [(1, "A", "A", None, None), (2, "B", "B", None, "1"), (3, "C", "C", None, " 2\r"),
            (4, "D", "D", None, "3"), (5, "E", "E", None, "6"), (6, "F", "F", None, "5"),
            (7, "G", "G", None, "5"), (8, "H", "H", None, "8"), (9, "I", "I", None, "2"),
            (9, "I2", "I2", None, "1"), (10, "J", "J", None, "99"), (11, "K", "K", None, "junk")]
    got = {r.employee_id: (r.top_manager_id, r.chain_length, r.in_cycle)
           for r in hierarchy.manager_chain_depth(_emp(spark, rows)).collect()}
    parent = {}
    for i, *_, m in rows:
        mid = int(m.strip().strip("\r")) if m and m.strip().strip("\r").isdigit() else None
        if mid is not None and mid != i:
            parent[i] = min(parent.get(i, mid), mid)
    want = {i: _walk(parent, i) for i in {r[0] for r in rows}}
    assert got == want


def test_manager_org_rollup_matches_bfs(spark):
    rows = [(1, "A", "A", None, None), (2, "B", "B", None, "1"), (3, "C", "C", None, "2"),
            (4, "D", "D", None, "2"), (5, "E", "E", None, "6"), (6, "F", "F", None, "5"),
            (7, "G", "G", None, "3"), (7, "G2", "G2", None, "1")]
    emp = _emp(spark, rows)
    monthly = spark.createDataFrame([(i, D(f"{i}.00")) for i in range(1, 8)], "employee_id int, total_sales decimal(20,2)")
    got = {r.manager_id: (r.report_count, r.max_depth, r.org_total_sales)
           for r in hierarchy.manager_org_rollup(emp, monthly).collect()}
    up = defaultdict(set)
    for i, *_, m in rows:
        if m and int(m) != i:
            up[i].add(int(m))
    reports_of = defaultdict(dict)
    for start in {r[0] for r in rows}:
        frontier, depth, seen = {start}, 0, set()
        while frontier:
            depth += 1
            nxt = set()
            for n in frontier:
                for m in up.get(n, ()):
                    if m != start and m not in seen:
                        seen.add(m)
                        reports_of[m].setdefault(start, depth)
                        nxt.add(m)
            frontier = nxt
    want = {m: (len(r), max(r.values()), D(sum(r)).quantize(D("0.01"))) for m, r in reports_of.items()}
    assert got == want


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_duplicates_match_all_pairs(spark):
    d1, d2 = dt.date(2020, 1, 1), dt.date(2021, 5, 5)
    rows = [(1, "ANNA", "LEE", d1, None), (2, "ANNA", "LE", d1, None), (3, "ANA", "LEE", None, None),
            (4, "ANNA", "LEE", d2, None), (5, "BOB", "RAY", d1, None), (6, "BOB", "ROY", d1, None),
            (7, "BOB", "RAYS", None, None), (8, None, "RAY", d1, None), (9, "", "RAY", None, None),
            (10, "ANNA", "LEE", d1, None)]
    got = sorted((r.employee_id_a, r.employee_id_b, r.distance)
                 for r in matching.fuzzy_duplicate_employees(_emp(spark, rows)).collect())
    want = []
    for a in rows:
        for b in rows:
            if a[0] < b[0] and (a[3] is None or b[3] is None or a[3] == b[3]):
                fa, fb = f"{a[1] or ''} {a[2] or ''}", f"{b[1] or ''} {b[2] or ''}"
                dist = _lev(fa, fb)
                if dist <= 1:
                    want.append((a[0], b[0], dist))
    assert got == sorted(want)


def _monthly_rows(spark):
    rows = []
    for emp, months in {1: [(2023, 11), (2023, 12), (2024, 1), (2024, 3)], 2: [(2024, 1)], 3: [(2022, 12), (2023, 2)]}.items():
        for y, m in months:
            rows.append((m, y, emp, "F", "L", "Full-Time", "P", "D", 10, D(f"{emp * 100 + m}.00"), D("1.00"),
                         D("10.00"), D("0.00"), D("0.00"), D("0.00")))
    ddl = ("month_num int, year int, employee_id int, first_name string, last_name string, employment_type string,"
           " position string, department string, hours_worked int, total_sales decimal(20,2),"
           " sales_per_hour decimal(10,2), protection_attach_rate decimal(10,2), membership_attach decimal(10,2),"
           " service_attach_rate decimal(10,2), returns_rate decimal(10,2)")
    return spark.createDataFrame(rows, ddl), rows


def test_rolling_three_months_and_gaps(spark):
    m, rows = _monthly_rows(spark)
    got = {(r.employee_id, r.year, r.month_num): (r.rolling_3m_sales, r.months_present)
           for r in reports.employee_rolling_three_months(m).collect()}
    for r in rows:
        idx = r[1] * 12 + r[0]
        window = [x for x in rows if x[2] == r[2] and 0 <= idx - (x[1] * 12 + x[0]) <= 2]
        assert got[(r[2], r[1], r[0])] == (sum(x[9] for x in window), len(window))
    gaps = {r.employee_id: (r.first_year, r.first_month, r.last_year, r.last_month, r.months_recorded, r.months_missing)
            for r in reports.employee_month_gaps(m).collect()}
    assert gaps == {1: (2023, 11, 2024, 3, 4, 1), 2: (2024, 1, 2024, 1, 1, 0), 3: (2022, 12, 2023, 2, 2, 1)}


def test_coaching_streaks_from_flagged_months(spark):
    flagged = spark.createDataFrame(
        [(2023, 11, 1), (2023, 12, 1), (2024, 1, 1), (2024, 3, 1), (2024, 3, 1), (None, 5, 1), (2024, 1, 2)],
        "year int, month_num int, employee_id int")
    got = sorted(tuple(r) for r in reports.coaching_streaks(flagged).collect())
    assert got == [(1, 2023, 11, 2024, 1, 3), (1, 2024, 3, 2024, 3, 1), (2, 2024, 1, 2024, 1, 1)]


def test_top_sellers_keep_ties(spark):
    m, _ = _monthly_rows(spark)
    extra = m.limit(0)
    ties = spark.createDataFrame(
        [(1, 2030, i, "F", "L", "T", "P", "D", 1, D("5.00") if i > 3 else D(f"{10 - i}.00"), None, D("0"),
          None, None, None) for i in range(1, 15)], m.schema)
    got = reports.top_sellers_per_month(m.unionByName(extra).unionByName(ties)).where("year = 2030").collect()
    assert len(got) == 14
    assert sorted(r.sales_rank for r in got) == [1, 2, 3] + [4] * 11


def test_approximations_within_bounds(spark, sf001):
    lines = core.clean_lines(spark, sf001).cache()
    exact = {(r.employee_id, r.year, r.month_num): r.n for r in
             lines.groupBy("employee_id", "year", "month_num").agg(F.count_distinct("product_id").alias("n")).collect()}
    approx = {(r.employee_id, r.year, r.month_num): r.distinct_products for r in
              approximate.approx_distinct_products_per_employee(lines).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n and (approx[k] == 0) == (n == 0)

    m = kpis.employee_monthly(lines, core.clean_staff(spark, sf001))
    values = defaultdict(list)
    for r in m.where("sales_per_hour is not null").collect():
        values[(r.year, r.month_num)].append(float(r.sales_per_hour))
    for r in approximate.approx_sales_per_hour_deciles(m).collect():
        vs = sorted(values[(r.year, r.month_num)])
        n = len(vs)
        assert r.value_count == n and len(r.deciles) == 9
        for k, q in enumerate(r.deciles, 1):
            target, slack = math.ceil(k / 10 * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, v in enumerate(vs) if v == q]
            assert positions and min(abs(p - target) for p in positions) <= slack

    counts = defaultdict(lambda: defaultdict(int))
    for r in lines.where("year is not null and month_num is not null and product_id is not null").collect():
        counts[(r.year, r.month_num)][r.product_id] += 1
    heavy = {(r.year, r.month_num, r.product_id): (r.est_line_count, r.month_lines)
             for r in approximate.approx_top_products(lines).collect()}
    for period, per in counts.items():
        n = sum(per.values())
        for pid, c in per.items():
            if c >= 0.01 * n:
                assert heavy[(*period, pid)][1] == n and abs(heavy[(*period, pid)][0] - c) <= 0.0025 * n
            if c < 0.005 * n:
                assert (*period, pid) not in heavy


def test_feed_merge_matches_python(spark, data_root):
    from storeledger.operators import feed as feed_ops
    from storeledger.sources import tables
    d = os.path.join(data_root, "sf0.001")
    base = core.clean_lines(spark, d)
    merged = feed_ops.merge_feed(base, tables.raw_feed(spark, d))
    fresh = feed_ops.typed_feed(tables.raw_feed(spark, d)).where(feed_ops.valid_line()).collect()
    latest = {}
    for r in fresh:
        k = tuple(r[c] for c in schemas.SALE_KEY)
        if k not in latest or (r.received_at, r.feed_offset) > (latest[k].received_at, latest[k].feed_offset):
            latest[k] = r
    base_keys = {tuple(r[c] for c in schemas.SALE_KEY) for r in base.collect()}
    got = {tuple(r[c] for c in schemas.SALE_KEY): r for r in merged.collect()}
    assert set(got) == base_keys | set(latest)
    for k, r in latest.items():
        assert got[k].feed_offset == r.feed_offset and got[k].sale_amount == r.sale_amount
    again = feed_ops.merge_feed(merged.drop("received_at", "feed_offset"), tables.raw_feed(spark, d))
    assert again.exceptAll(merged).count() == 0


def test_sample_is_a_stable_tenth(spark, sf001):
    lines = core.clean_lines(spark, sf001).where("year is not null and month_num is not null")
    a = approximate.sampled_monthly_sales_estimate(lines)
    b = approximate.sampled_monthly_sales_estimate(lines.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = a.agg(F.sum("sampled_lines")).first()[0] / lines.count()
    assert 0.09 <= share <= 0.11


def test_extreme_periods_do_not_stop_reports(spark):
    """Every 32-bit year and month is a valid period."""
    rows = [(2147483647, 1, "5.00"), (2147483646, 1, "4.00"), (2024, -2147483648, "3.00"), (-2147483648, 2147483647, "2.00")]
    months = spark.createDataFrame(rows, "year int, month_num int, amount string").selectExpr(
        "month_num", "year", "1 AS employee_id", "'A' AS first_name", "'B' AS last_name", "'F' AS employment_type", "'P' AS position",
        "'D' AS department", "CAST(amount AS decimal(20,2)) AS total_sales", "CAST(amount AS decimal(20,2)) AS store_total_sales")
    yearly = {(r.year, r.month_num): r.prior_year_sales for r in reports.store_year_over_year(months).collect()}
    assert len(yearly) == 4 and float(yearly[2147483647, 1]) == 4.0 and yearly[2147483646, 1] is None
    assert len(reports.employee_rolling_three_months(months).collect()) == 4
    assert len(reports.employee_month_gaps(months).collect()) == 1
    assert len(reports.coaching_streaks(months).collect()) == 4


def test_sampled_sales_are_close_and_whole(spark):
    """A sale's copies are sampled together, and the estimate is near the exact sum."""
    lines = spark.range(200_000).selectExpr(
        "CAST(id % 120000 AS int) AS record_id", "1 AS employee_id", "2024 AS year", "5 AS month_num", "'MAY' AS month_name",
        "DATE'2024-05-01' AS sale_date", "1 AS hours_worked", "2 AS product_id", "'P' AS product_name",
        "CAST(10 + id % 7 AS decimal(10,2)) AS sale_amount", "1 AS quantity", "'NO' AS protection_eligible",
        "0 AS protection_plan_sold", "0 AS membership_sold", "0 AS service_sold", "0 AS is_return", "'S' AS store")
    exact = cleaning.dedupe_lines(lines).selectExpr("sum(sale_amount) AS s").first().s
    got = approximate.sampled_monthly_sales_estimate(lines).first()
    assert abs(got.est_total_sales - exact) < exact * 5 / 100 and 11_000 < got.sampled_lines < 13_000
