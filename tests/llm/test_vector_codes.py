"""Vector codes against comparing every vector with every entry. All vectors are made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from settlekit.llm import vector_codes as V


@pytest.mark.parametrize("width, spread", [(1, 3), (2, 40), (4, 300), (4, 0), (7, 10**6)])
def test_nearest_entry_equals_full_comparison(width, spread):
    rng = np.random.default_rng(width + spread)
    for n in (1, 5, 64):
        entries = rng.integers(-spread, spread + 1, (n, width))
        points = np.concatenate([rng.integers(-3 * spread, 3 * spread + 1, (500, width)), entries, [[V.LIMIT] * width]])
        index, distance = V.Slices(entries).nearest(points)
        full = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        assert index.tolist() == full.argmin(axis=1).tolist()
        assert distance.tolist() == full.min(axis=1).tolist()


def _plain(rows):
    """Codebooks, codes and errors by plain loops."""
    good = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and len(r[1]) == 32]
    good.sort(key=lambda r: r[0])
    whole = [[math.floor(256 * x) for x in r[1]] for r in good]
    cut = [[v[2 * p : 2 * p + 2] for p in range(16)] for v in whole]
    books = [[list(v[p]) for v in cut[:64]] for p in range(16)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda part, book: min(range(len(book)), key=lambda e: (far(part, book[e]), e))
    for _ in range(2):
        for p in range(16):
            taken = {}
            for v in cut:
                taken.setdefault(near(v[p], books[p]), []).append(v[p])
            for e, parts in taken.items():
                books[p][e] = [sum(c) // len(parts) for c in zip(*parts)]
    codes = [[near(v[p], books[p]) for p in range(16)] for v in cut]
    errors = [sum(far(v[p], books[p][c[p]]) for p in range(16)) for v, c in zip(cut, codes)]
    labels = {}
    for r, e in zip(good, errors):
        labels[r[2]] = labels.get(r[2], 0) + e
    return books, sorted((r[0], "".join(f"{i:02x}" for i in c), e, labels[r[2]]) for r, c, e in zip(good, codes, errors))


def test_codes_equal_plain_loops(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(0, 0.2, 32).astype("f4").tolist(), None if i % 9 == 0 else i % 4) for i in range(2000)]
    rows += [(-1, None, 1), (-2, [None] * 32, 1), (-3, [math.nan] * 32, 1), (-4, [math.inf] * 32, 1), (-5, [], 1), (5000, [0.5] * 3, 1)]
    rows += [(6000 + i, [0.1] * 32, 100 + i) for i in range(5)] + [(7000, [0.1] * 32, 7)] * 2
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    coded, books = V.compress_vectors(table)
    want_books, want = _plain(rows)
    assert books.tolist() == want_books
    assert sorted((r["vec_id"], r["code"], r["error"], r["label_error"]) for r in coded.collect()) == want


def test_tables_without_vectors(spark):
    table = spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int")
    for rows in (table, table.limit(0)):
        coded, books = V.compress_vectors(rows)
        assert books is None and coded.count() == 0
        assert coded.columns == ["vec_id", "label", "code", "error", "label_error"]


def test_huge_and_few_vectors(spark):
    rows = [(2, [3e38] * 17, 1), (1, [-3e38] * 17, 1)]
    coded, _ = V.compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r["vec_id"], r["error"]) for r in coded.collect()) == [(1, 0), (2, 0)]
