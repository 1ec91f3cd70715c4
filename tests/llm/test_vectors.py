"""Hard negatives and whitening against plain versions, with odd rows."""

import numpy as np
import pytest

from brecha.llm import hard_negatives, vectors, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, x string, block string"  # with names the operators use


def made_vectors(seed=1, n=300, width=3):
    """Made-up vectors in tight groups, with equal ones, repeated rows, and unusable ones."""
    r = np.random.default_rng(seed)
    centres = r.normal(size=(12, width))
    rows = [(k, (centres[k % 12] + 0.05 * r.normal(size=width)).tolist(), k % 3) for k in range(n)]
    rows += [(n + k, centres[0].tolist(), k % 2) for k in range(30)]
    rows += [(1000, None, 1), (1001, [None, 1.0, 1.0], 1), (1002, [float("nan")] * width, 1), (1003, [float("inf"), 0.0, 0.0], 1),
             (1010, [1.0] * width, None), (1020, [0.5], 0), (1030, [], 2), (1040, [3e5] * width, 1), (1050, [-0.1] * width, 2), rows[0]]
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", None) for row in rows], SCHEMA).repartition(3)


def numbers(rows, width=3):
    """vec_id -> floor(256 * entry), for the rows that can be used."""
    return {i: np.floor(256 * np.array([*v, *[0.0] * (width - len(v))])).astype(int) for i, v, _ in rows
            if v is not None and all(c is not None and np.isfinite(c) for c in v)}


@pytest.mark.parametrize("width, bits", [(2, 4), (3, 3), (5, 2)])
def test_the_curve_goes_to_a_neighbour_each_time(width, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * width, indexing="ij"), -1).reshape(-1, width)
    keys = hard_negatives.hilbert_keys(cells, bits)
    order = sorted(range(len(cells)), key=keys.__getitem__)
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, every, most):
    x, label = numbers(rows), {i: k for i, _, k in rows}
    ids = sorted(i for i in x if label[i] is not None)
    out = []
    for a in ids:
        if a % every:
            continue
        score = {i: int(x[a] @ x[i]) for i in ids if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if label[i] == label[a]][:most]:
            found = [i for i in best if label[i] != label[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(found[:most])]
    return out


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 16)
    monkeypatch.setattr(hard_negatives, "ZONES", 4)
    visited, reachable = [], hard_negatives.reachable_blocks

    def watched(anchors, zones, width):
        found = reachable(anchors, zones, width)
        visited.append((found.count(), anchors.count() * zones.count()))
        return found

    monkeypatch.setattr(hard_negatives, "reachable_blocks", watched)
    rows = made_vectors()
    got = hard_negatives.hard_negatives(frame(spark, rows), lambda i: i % 10 == 0, 4, 4).collect()
    assert sorted(map(tuple, got)) == sorted(plain_negatives(rows, 10, 4))
    assert all(some < every / 2 for some, every in visited)  # zone maps leave most blocks out


def test_products_are_exact_for_large_numbers():
    a = np.array([[vectors.LIMIT, 1], [3, -5]], dtype=np.int32)
    assert vectors.products(a, a).tolist() == [[int(vectors.LIMIT)**2 + 1, 3 * vectors.LIMIT - 5], [3 * vectors.LIMIT - 5, 34]]


def test_whitening(spark):
    rows = [row for row in made_vectors() if row[0] != 1040]
    got = whitening.whitened(frame(spark, rows), components=3).collect()
    x = numbers(rows)
    fitted = np.unique(list(x.values()), axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert len(got) == 3 * len([row for row in rows if row[0] in x])
    for component in (1, 2, 3):
        own = [r for r in got if r.component == component]
        expected = np.array([(x[r.vec_id] - sums / n) @ directions[:, -component] for r in own]) / np.sqrt(variances[-component])
        values = np.array([r.whitened for r in own])
        assert min(np.abs(values - expected).max(), np.abs(values + expected).max()) < 1e-9
        assert own[0].explained == pytest.approx(variances[-component] / variances.sum(), rel=1e-9)
    assert all(r.n == n and r.deviation == ((n * x[r.vec_id] - sums)**2).sum() and r.identity_error < 1e-9 for r in got)


def test_whitening_of_constant_directions(spark):
    rows = [(k, [k / 256, 2 * k / 256, 1.0], 0) for k in range(9)]
    got = whitening.whitened(frame(spark, rows)).collect()
    assert {r.component for r in got if r.whitened is not None} == {1} and {r.component for r in got} == {1, 2, 3}
    assert [r.whitened for r in whitening.whitened(frame(spark, rows[:1])).collect()] == [None] * 3


def test_no_usable_vectors(spark):
    for rows in ([], [(1, None, 1)]):
        assert whitening.whitened(frame(spark, rows)).count() == 0
        assert hard_negatives.hard_negatives(frame(spark, rows), lambda i: i >= 0).count() == 0


def test_vectors_without_entries_are_zero(spark):
    rows = [(k, [], k % 2) for k in range(4)]
    assert [(r.component, r.deviation, r.whitened) for r in whitening.whitened(frame(spark, rows)).collect()] == [(1, 0, None)] * 4
    got = hard_negatives.hard_negatives(frame(spark, rows), lambda i: i == 0).collect()
    assert sorted(map(tuple, got)) == [(0, 2, 1, 1, 0, 0), (0, 2, 2, 3, 0, 0)]
