import math
import random

import pytest

from edulake.llm.vector_search import deal_cells, highest_products

SCHEMA = "vec_id long, embedding array<float>, score string, cell int"


def whole(vector, scale=1024):
    return [math.floor(scale * x) for x in vector]


def usable(row):
    return row[0] is not None and row[1] is not None and all(x is not None and math.isfinite(x) for x in row[1])


def plain_best(queries, vectors, k):
    found = []
    for q in filter(usable, queries):
        scores = [(-sum(a * b for a, b in zip(whole(q[1]), whole(v[1]))), v[0]) for v in vectors if usable(v) and v[0] != q[0]]
        found += [(q[0], rank, v, -s) for rank, (s, v) in enumerate(sorted(scores)[:k], start=1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, a third of them equal, and odd ones."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    vectors = [[round(x + rng.gauss(0, 0.05), 2) for x in rng.choice(centres)] for _ in range(300)] + [centres[0]] * 150
    vectors += [None, [], [1.0], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 6, [3000.0] * 6]
    rng.shuffle(vectors)
    found = [(n, v, "x", 1) for n, v in enumerate(vectors)]
    return found + [found[5], found[7], (None, centres[1], None, None)]


@pytest.mark.parametrize("limits", [{}, {"pivots": 9, "query_rows": 7, "data_rows": 40}, {"pivots": 1, "query_rows": 1, "data_rows": 1000}])
def test_equals_brute_force(spark, rows, limits):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = highest_products(vectors.where("vec_id % 5 = 0").distinct(), vectors, k=4, **limits).collect()
    assert sorted(map(tuple, found)) == plain_best([r for n, r in enumerate(rows) if r[0] is not None and r[0] % 5 == 0 and r not in rows[:n]], rows, 4)


def test_far_vectors_are_not_sent(spark):
    """Two far groups: a query meets the vectors of its own group only."""
    from edulake.llm import vector_search

    rows = [(n, [1.0 if n % 2 else -1.0, n / 10000], "x", 1) for n in range(400)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    met = spark.sparkContext.accumulator(0)
    solver = vector_search._solver

    def counting(*args):
        solve = solver(*args)

        def run(queries, data):
            met.add(queries.num_rows * data.num_rows)
            return solve(queries, data)

        return run

    vector_search._solver = counting
    try:
        found = highest_products(vectors.where("vec_id % 10 < 2"), vectors, k=3, pivots=8, query_rows=10).collect()
    finally:
        vector_search._solver = solver
    assert len(found) == 240
    assert 0 < met.value <= 80 * 200


def test_few_and_no_rows(spark):
    rows = [(1, [1.0, 0.0], "x", 1), (2, [0.5, 0.0], "x", 1)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, highest_products(vectors, vectors).collect())) == [(1, 1, 2, 1024 * 512), (2, 1, 1, 1024 * 512)]
    assert highest_products(vectors, vectors.limit(0)).collect() == []
    assert highest_products(vectors.limit(0), vectors).collect() == []


def test_cells_share_parts_up_to_the_limit():
    first, spread = deal_cells([0, 2, 1, 3, 4], {0: 4, 2: 5, 1: 25, 3: 6, 4: 10}, 10)
    assert (first, spread) == ([0, 1, 0, 4, 5], [1, 3, 1, 1, 1])
