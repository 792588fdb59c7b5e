import math
import random

import numpy as np
import pytest

from edulake.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<double>, label int, code string, moved boolean"


def plain_codes(rows, positions, entries, rounds, scale):
    """Straight Lloyd rounds over lists."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = -(-max(len(r[1]) for r in kept) // positions)
    cut = []
    for r in kept:
        v = [math.floor(scale * x) for x in r[1]]
        v += [0] * (positions * width - len(v))
        cut.append([v[p * width : (p + 1) * width] for p in range(positions)])
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0], kept[i][1]))[:entries]
    books = [[list(cut[i][p]) for i in first] for p in range(positions)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for parts in cut:
                members.setdefault(nearest(parts[p], book)[1], []).append(parts[p])
            for e, found in members.items():
                book[e] = [sum(axis) // len(found) for axis in zip(*found)]
    codes = []
    for r, parts in zip(kept, cut):
        found = [nearest(parts[p], books[p]) for p in range(positions)]
        codes.append((r[0], r[2], "".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found)))
    return codes, books


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors, a third of them equal, and odd ones."""
    rng = random.Random(8)
    vectors = [[rng.gauss(0, 0.3) for _ in range(10)] for _ in range(200)] + [[0.125] * 10] * 100
    vectors += [None, [], [0.5], [None] * 10, [math.nan] * 10, [-math.inf] * 10]
    rng.shuffle(vectors)
    found = [(n, v, rng.choice([1, 2, None]), "x", True) for n, v in enumerate(vectors)]
    return found + [found[0], found[3]]


@pytest.mark.parametrize("settings", [(4, 8, 2, 256), (5, 3, 4, 100), (16, 64, 2, 256), (1, 400, 1, 7)])
def test_equals_plain_rounds(spark, rows, settings):
    if settings[1] > 256:
        settings = (settings[0], 256, *settings[2:])
    codes, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), *settings, owner_rows=50)
    expected, plain_books = plain_codes(rows, *settings)
    assert books.tolist() == plain_books
    order = lambda found: sorted(found, key=lambda r: (r[0], str(r)))
    assert order(map(tuple, codes.collect())) == order(expected)


def test_no_rows(spark):
    codes, books = compress_vectors(spark.createDataFrame([(1, None, 1, "x", True)], SCHEMA))
    assert codes.collect() == [] and books.size == 0


def test_first_of_equally_near_entries():
    entry, distance = nearest_entries(np.array([[0.0], [5.0]]), np.array([[1.0], [-1.0], [1.0]]))
    assert entry.tolist() == [0, 0] and distance.tolist() == [1, 16]
