import random

import pytest
import xxhash
from pyspark.sql import functions as F

from edulake.llm import simhash
from edulake.llm.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string, component_id int"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            for j in range(len(rows)):
                if (prints[i] ^ prints[j]).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(rows[i][0], prints[i], least[group[i]]) for i in range(len(rows))]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, short, empty, null and very long ones, and repeated rows."""
    rng = random.Random(5)
    words = ["w%d" % i for i in range(400)]
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.choice([40, 200, 900]))
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "  \n", "one", "One", "one two", "É é é x", "a " * 30_000, "a " * 30_001]
    found = list(enumerate(texts, start=3))
    return found + [found[0], found[0], (None, texts[5]), (None, "nobody else says this"), (2, texts[9])]


def test_groups_equal_brute_force(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = simhash.near_duplicates(docs).collect()
    key = lambda r: tuple((v is None, v or 0) for v in r)
    got = sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=key)
    assert got == sorted(plain_groups(rows), key=key)


@pytest.mark.parametrize("groups", [4, 6, 12])
def test_all_close_fingerprints_meet_on_the_grid(spark, groups):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    prints = {centre, 0, 2**64 - 1}
    for _ in range(150):
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    signed = [p - 2**64 if p >> 63 else p for p in prints]
    pairs = simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), groups).distinct().collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    assert {tuple(r) for r in pairs} == want


def test_one_row_of_each_group_stays(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    groups = {(g, None if g is not None else p) for _, p, g in plain_groups(rows)}
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(groups)
    assert {i for i in ids if i is not None} == {g for g, _ in groups if g is not None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)] + [(7, 7), (1000, 7)]
    found = connected_components(spark.createDataFrame(chain + star, "x long, y long"))
    assert {(r.component, r.n) for r in found.groupBy("component").agg(F.count("*").alias("n")).collect()} == {(100, 60), (7, 100)}
