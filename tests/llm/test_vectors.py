"""Jobs on embeddings against brute-force versions on small made-up vectors, with odd rows among them."""

import numpy as np
import pytest

from qosmos.llm import hard_negatives as mining
from qosmos.llm import text
from qosmos.llm.hard_negatives import curve_places, hard_negatives
from qosmos.llm.vector_codes import compress, reassign
from qosmos.llm.vectors import LIMIT, products

SCHEMA = "vec_id long, label int, embedding array<float>, anchor boolean, vector string, n int"


def vectors(n, width, seed=3, copies=60):
    """Random vectors, a group of equal ones, and rows that take no part; further columns use names of the operators."""
    rng = np.random.default_rng(seed)
    x = np.float32(rng.normal(0, 0.3, (n, width)))
    x[5:5 + copies] = x[5]
    rows = [(i, int(rng.integers(4)), v.tolist(), i % 10 == 0, "x", 1) for i, v in enumerate(x)]
    odd = [None, [], [0.5] * (width - 1), [0.5] * (width - 1) + [None], [float("nan")] * width, [float("inf")] + [0.0] * (width - 1)]
    rows += [(n + k, 1, v, True, None, None) for k, v in enumerate(odd)]
    return [*rows, (n + 50, None, x[0].tolist(), None, None, None), (n + 51, 2, [3e30] + [0.0] * (width - 1), False, None, None), rows[7]]


def usable(rows, width, scale):
    kept = [r for r in rows if r[2] is not None and len(r[2]) == width and all(v is not None and np.isfinite(v) for v in r[2])]
    return kept, np.clip(np.floor(np.array([r[2] for r in kept], np.float32).astype(float) * scale), -LIMIT, LIMIT).astype(np.int64)


def test_curve_visits_each_cell_once_and_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = curve_places(cells, 3)
    assert sorted(places.tolist()) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block", [16, 1024])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(mining, "BLOCK", block)
    monkeypatch.setattr(mining, "BOUNDS", 4)
    rows = vectors(400, 12)
    kept, x = usable(rows, 12, 256)
    kept, x = zip(*[(r, v) for r, v in zip(kept, x, strict=True) if r[1] is not None], strict=True)
    x, expected = np.array(x), []
    for a, anchor in enumerate(kept):
        if anchor[3]:
            score = [int(sum(int(p) * int(q) for p, q in zip(x[a], v, strict=True))) for v in x]
            order = sorted(range(len(kept)), key=lambda j: (-score[j], kept[j][0]))
            for p in [j for j in order if j != a and kept[j][1] == anchor[1]][:5]:
                fits = [j for j in order if kept[j][1] != anchor[1] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
                expected += [(anchor[0], kept[p][0], k, kept[j][0], score[p], score[j]) for k, j in enumerate(fits[:3], 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, hard_negatives(table).collect())) == sorted(expected)
    assert expected
    assert hard_negatives(table.where("false")).count() == 0


def test_codes_match_plain_rounds(spark, monkeypatch):
    rows = vectors(300, 8)
    kept, x = usable(rows, 8, 64)
    order = sorted(range(len(kept)), key=lambda i: (kept[i][0], x[i].tolist()))
    expected, books = np.zeros(len(kept), np.int64), []
    codes = []
    for k in range(2):
        part = x[:, 4 * k:4 * k + 4]
        book = part[order[:32]].copy()
        for turn in range(4):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            code = distance.argmin(axis=1)
            if turn < 3:
                for j in set(code):
                    book[j] = part[code == j].sum(axis=0) // (code == j).sum()
        codes.append(code)
        books.append(book)
        expected += distance.min(axis=1)
    sums = {label: sum(int(e) for r, e in zip(kept, expected, strict=True) if r[1] == label) for label in {r[1] for r in kept}}
    wanted = sorted((r[0], *map(int, own), int(e), sums[r[1]]) for r, own, e in zip(kept, zip(*codes, strict=True), expected, strict=True))
    table = spark.createDataFrame(rows, SCHEMA)
    for limit in (text.BROADCAST_ROWS, 3):  # the second one shuffles rare labels
        monkeypatch.setattr(text, "BROADCAST_ROWS", limit)
        found, own = compress(table, scale=64, parts=2, entries=32, rounds=3)
        assert sorted((r["vec_id"], *r["codes"], r["error"], r["label_error"]) for r in found.collect()) == wanted
        assert all((a == b).all() for a, b in zip(own, books, strict=True))
    found, own = compress(table.where("false"))
    assert found.count() == 0 and sum(map(len, own)) == 0


def test_reassigning_equals_a_full_comparison():
    rng = np.random.default_rng(1)
    parts, before = rng.integers(-3, 4, (500, 2)), rng.integers(-3, 4, (20, 2))  # a coarse grid has many ties
    moved = rng.random(20) < 0.3
    after = np.where(moved[:, None], rng.integers(-3, 4, (20, 2)), before)
    old, new = (((parts[:, None] - book) ** 2).sum(axis=2) for book in (before, after))
    code, error = reassign(parts, after, moved, old.argmin(axis=1), old.min(axis=1))
    assert (code == new.argmin(axis=1)).all() and (error == new.min(axis=1)).all()


def test_products_are_exact():
    big = np.full((1, 2), LIMIT)
    assert products(big, big + 1).tolist() == [[2 * LIMIT * (LIMIT + 1)]]
