import random
import re

import pytest

from edulake.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, item_id string, gram int"
ITEMS = "item_id long, text string, doc_id int"


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items):
    found = []
    for doc_id, text in docs:
        ours, hit, ids = words(text), set(), set()
        for item_id, other in items:
            theirs = words(other)
            size = min(13, len(theirs))
            wanted = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(ours) - size + 1):
                if tuple(ours[i : i + size]) in wanted:
                    hit.update(range(i, i + size))
                    ids |= {str(item_id)} - {"None"}
        found.append((doc_id, len(ours), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(ours)))
    return found


@pytest.fixture(scope="module")
def tables():
    """Made-up texts of few words, so that grams repeat and tie, with item passages put in."""
    rng = random.Random(3)
    say = lambda n, k=30: [rng.choice(["Wört", "ÉT", "x"]) + str(rng.randrange(k)) for _ in range(n)]
    items = [(i, " ".join(say(n))) for i, n in enumerate([60, 40, 13, 14, 12, 3, 1, 20, 0])]
    items += [(50, items[0][1]), (51, "a " * 30), (52, None), (None, " ".join(say(25))), (3, items[3][1])]
    docs = []
    for i in range(60):
        body = say(rng.choice([5, 40, 300]))
        for _ in range(rng.randrange(3)):
            other = (rng.choice(items)[1] or "").split()
            cut = rng.randrange(8)
            body[rng.randrange(len(body)) : 0] = other[cut : cut + rng.choice([11, 13, 20, 70])]
        docs.append((i, rng.choice([" ", "\n", ", "]).join(body)))
    docs += [(100, ""), (101, None), (102, "A-a " * 3000), (103, items[2][1].upper()), (103, items[0][1]), (None, items[1][1]), docs[0]]
    return docs, items


def test_equals_brute_force(spark, tables):
    docs, items = tables
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS)
    bench = spark.createDataFrame([(i, t, 1) for i, t in items], ITEMS)
    found = [(r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in decontamination.contamination(frame, bench).collect()]
    assert sorted(found, key=str) == sorted(brute_force(docs, items), key=str)
    bad = sum(r[-1] for r in found)
    assert bad > 5
    assert decontamination.drop_contaminated(frame, bench).count() == len(docs) - bad


@pytest.mark.parametrize("empty", ["docs", "items", "both"])
def test_empty_tables(spark, tables, empty):
    docs, items = tables
    frame = spark.createDataFrame([] if empty != "items" else [(i, t, "x", 1) for i, t in docs], DOCS)
    bench = spark.createDataFrame([] if empty != "docs" else [(i, t, 1) for i, t in items], ITEMS)
    found = decontamination.contamination(frame, bench).collect()
    assert len(found) == (len(docs) if empty == "items" else 0)
    assert not any(r.n_hit for r in found)
