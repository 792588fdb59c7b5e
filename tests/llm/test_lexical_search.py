import math
import random
import re
from collections import Counter

import pytest

from edulake.llm.lexical_search import search

DOCS = "doc_id long, text string, score string, terms int"
ITEMS = "item_id long, text string, doc_id int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, best):
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for i, t in items:
        wanted.setdefault(i, set()).update(terms_of(t))
    found = []
    for item, terms in wanted.items():
        scores = []
        for (doc, counts), n in zip(counted, lengths):
            m = 50 + 50 * n * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in terms if counts[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        found += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:best], start=1)]
    return found


@pytest.fixture(scope="module")
def docs():
    """Made-up texts with equal, empty, null and very long ones, and repeated rows."""
    rng = random.Random(1)
    words = ["ab", "b", "a", "Été", "été", "x1", "İ", "漢字", "the", "of", "z z", "𝒳y"] + [f"w{n}" for n in range(60)]
    texts = [rng.choice([" ", "\n", "--", "_"]).join(rng.choices(words, k=rng.choice([1, 5, 40]))) for _ in range(250)]
    texts += ["the of"] * 120 + [None, "", " ..", "a" * 100_000, "ab " * 50_000, "ab\x00b\x7fa"]
    rows = list(enumerate(texts))
    return rows + [rows[4], rows[4], (None, "ab b a")]


ITEM_ROWS = [(1, "The AB, of a b."), (2, "été 漢字 İ x1 x1"), (3, None), (4, "..."), (5, "nothing-such"), (None, "w1 w2"), (1, "w3 𝒳Y"), (6, "W7"), (6, "W7")]


@pytest.mark.parametrize("block_terms", [1_000_000, 3])
def test_equals_brute_force(spark, docs, block_terms):
    found = search(
        spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS), spark.createDataFrame([(*i, 1) for i in ITEM_ROWS], ITEMS), best=9, block_terms=block_terms
    )
    key = lambda r: (r[0] is None, *((v or 0) for v in r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(docs, ITEM_ROWS, 9), key=key)


def test_runs_of_documents_change_nothing(spark, docs, monkeypatch):
    from edulake.llm import lexical_search

    items = spark.createDataFrame([(*i, 1) for i in ITEM_ROWS], ITEMS)
    table = spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS)
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", 40)
    assert len(search(table, items, best=9).collect()) == len(plain_search(docs, ITEM_ROWS, 9))


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([(*i, 1) for i in ITEM_ROWS], ITEMS)
    assert search(docs, items).collect() == []
    assert search(spark.createDataFrame([(1, "ab", "x", 1)], DOCS), items.limit(0)).collect() == []
