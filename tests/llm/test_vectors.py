"""Hard negatives and whitening against brute force, on small random vectors with odd rows."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.llm import hard_negatives, whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, _x string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, np.float32([rng.gauss(0.1, 0.3) for _ in range(13)]).tolist(), rng.choice([0, 0, 0, 1, 2]), "x") for i in range(300)]
    rows += [(300 + i, rows[7 * i][1], rows[i][2], None) for i in range(40)]                         # equal scores
    rows += [(400, None, 1, ""), (401, [None] * 13, 1, ""), (402, [math.nan] * 13, 1, ""), (403, [math.inf] * 13, 1, ""),
             (404, rows[4][1], None, ""), (410, rows[4][1][:5], 1, ""), (420, [], 1, ""), (430, [-200.0] * 13, 2, "")]
    return rows


def usable(rows: list[tuple], scale: int) -> list[tuple]:
    return [(i, [math.floor(scale * c) for c in v] + [0] * (13 - len(v)), label) for i, v, label, _ in rows
            if v is not None and all(c is not None and math.isfinite(c) for c in v)]


@pytest.mark.parametrize("table_bytes", [16 << 20, 40_000])  # with the small limit, anchors come in many blocks
def test_hard_negatives_match_brute_force(spark, rows, monkeypatch, table_bytes):
    monkeypatch.setattr(hard_negatives, "TABLE_BYTES", table_bytes)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 64)
    known = [r for r in usable(rows, 256) if r[2] is not None]
    want = set()
    for a, x, label in known:
        if a % 10:
            continue
        ranked = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, y, other in known)
        for score, p, _ in [r for r in ranked if r[2] == label and r[1] != a][:5]:
            near = [r for r in ranked if r[2] != label and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            want |= {(a, p, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(near)}
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_hard_negatives_without_anchors(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    assert hard_negatives.hard_negatives(table, F.col("vec_id") < 0).collect() == []
    assert hard_negatives.hard_negatives(table.where("vec_id = 0"), F.col("vec_id") == 0).collect() == []


def test_inner_products_of_extreme_numbers():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**24, 2**24, (5, 20)), rng.integers(-2**24, 2**24, (9, 20))
    b[0], b[1] = -2**24, 2**24 - 1
    assert (hard_negatives.inner_products(hard_negatives.subset_sums(a), hard_negatives.bit_planes(b)) == b @ a.T).all()


def test_whitening_matches_exact_covariance(spark, rows):
    known = [r for r in usable(rows, 64) if r[0] != 430]
    n = len(known)
    x = np.array([v for _, v, _ in known], object)
    far = n * x - x.sum(0)
    covariance = np.array([[float(Fraction(int(c), n**3)) for c in row] for row in far.T @ far])
    values, axes = np.linalg.eigh(covariance)
    want = (far / n).astype(float) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    table = spark.createDataFrame(rows, VECTORS).where("vec_id <> 430").repartition(3)
    got = whitening.whitened(table, components=4).collect()
    assert len(got) == 4 * n and {r.n for r in got} == {n} and got[0].identity_error < 1e-9
    place = {i: k for k, (i, _, _) in enumerate(known)}
    found = np.zeros((n, 4))
    for r in got:
        found[place[r.vec_id], r.component - 1] = r.whitened
        assert r.deviation == sum(far[place[r.vec_id]] ** 2)
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
    signs = np.sign((found * want).sum(0))
    assert np.allclose(found * signs, want, atol=1e-8)


def test_whitening_of_empty_and_constant_tables(spark, rows):
    table = spark.createDataFrame(rows, VECTORS)
    assert whitening.whitened(table.where("vec_id = 400")).collect() == []
    single = whitening.whitened(table.where("vec_id = 3"), components=2).collect()
    assert [(r.component, r.whitened, r.deviation, r.explained) for r in single] == [(1, 0, 0, 0), (2, 0, 0, 0)]


def test_squares_too_large_for_64_bits_stay_exact():
    big = np.array([[2**40, -2**40], [2**41, 3]])
    assert whitening._square_sums(big)[0].tolist() == [2**80 + 2**82, (2**41 + 3) ** 2]
