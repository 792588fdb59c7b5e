import itertools
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edulake.llm import private_data
from edulake.llm.crf import Crf, _expected


def by_plain_patterns(text):
    """The same kinds by the patterns as they are written, tried from every start."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]


PIECES = ["a@b.co", "@", ".", "x", "-", " ", "1.2.3.4", "0255", ".256", "4111 1111 1111 1111", "+1 (555) 010-9999", "9", "é", "\n", "+", "a.b@c-d.e.f", "_%"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(alphabet="0123456789. -+()@a", max_size=5)), max_size=14).map("".join))
def test_patterns_equal_plain_ones(text):
    assert private_data.pattern_spans(text) == by_plain_patterns(text)


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000 + "x", "+1" + " " * 300_000, "a@" * 100_000, "1." * 2 + "1" * 200_000):
        private_data.pattern_spans(text)


@pytest.fixture(scope="module")
def crf():
    return private_data.trained_labeller()


def test_held_out_sentences(crf):
    """Sentences from another seed: nearly all private words of each kind are found, and hardly any other."""
    found, wanted, right = Counter(), Counter(), Counter()
    labeller = private_data.Labeller(crf)
    for words, labels in private_data.labelled_sentences(seed=123):
        text = " ".join(words)
        spans = labeller.spans([text])[0]
        starts = np.cumsum([0, *(len(w) + 1 for w in words)])
        truth = {(label, i) for i, label in enumerate(labels) if label != "other"}
        got = {(k, i) for k, a, b in spans for i in range(len(words)) if starts[i] < b and a < starts[i + 1] - 1}
        for count, spots in ((found, got), (wanted, truth), (right, got & truth)):
            count.update(kind for kind, _ in spots)
    assert right.total() / found.total() > 0.97
    assert set(wanted) == set(private_data.LEARNT_KINDS)
    assert all(right[kind] / wanted[kind] > 0.9 for kind in wanted)


def test_names_without_a_title(crf):
    """Made-up names and sentences."""
    texts = ["Author: Helga Norberg wrote it.", "It was signed by a man named Torvald in june.", "Contact: Umberto Lindel, room 4", "Est. Berlin grew. The. Nordel is old. No. Aber"]
    found = private_data.Labeller(crf).spans(texts)
    assert [[text[a:b] for kind, a, b in spans if kind == "name"] for text, spans in zip(texts, found)] == [["Helga Norberg"], ["Torvald"], ["Umberto Lindel"], []]


def test_cutting_lines_changes_no_label(crf):
    """One long line of the training words in any order, decoded as a whole and in parts."""
    words = [w for row, _ in private_data.labelled_sentences(seed=5) for w in row]
    np.random.default_rng(3).shuffle(words)
    labeller = private_data.Labeller(crf)
    given = labeller._word_scores(words)
    scores = given[:, 1].copy()
    scores[1:] += given[:-1, 0]
    scores[:-1] += given[1:, 2]
    whole = crf.decode(scores, np.array([0]), np.array([len(words)]))
    assert whole.any()
    assert (labeller._labels(scores, np.arange(len(words)) > 0) == whole).all()


def test_kept_scores_are_bounded(crf, monkeypatch):
    """Made-up texts; results stay the same when the scores kept are dropped between them."""
    texts = [" ".join(words) for words, _ in private_data.labelled_sentences(seed=9)[:60]]
    want = private_data.Labeller(crf).spans(texts)
    monkeypatch.setattr(private_data, "KEPT_KEYS", 20)
    labeller = private_data.Labeller(crf)
    assert [labeller.spans([text])[0] for text in texts] == want
    assert len(labeller._keys) < 60


def test_decoding_and_sums_equal_brute_force():
    rng = np.random.default_rng(0)
    moves = rng.normal(size=(3, 3))
    crf = Crf("abc", frozenset(), {}, np.zeros((0, 3, 3)), moves)
    sizes = np.array([4, 1, 5, 2])
    scores = rng.normal(size=(sizes.sum(), 3))
    starts = np.cumsum(sizes) - sizes
    total = lambda path, s: sum(s[i, p] for i, p in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:]))
    best = crf.decode(scores, starts, sizes)
    for start, size in zip(starts, sizes):
        part = scores[start : start + size]
        paths = list(itertools.product(range(3), repeat=size))
        assert tuple(best[start : start + size]) == max(paths, key=lambda p: total(p, part))
        marginals, _ = _expected(part[None], moves, np.ones((1, size), dtype=bool))
        weight = np.exp([total(p, part) for p in paths])
        assert marginals[0, 0, 1] == pytest.approx(sum(w for w, p in zip(weight, paths) if p[0] == 1) / weight.sum())


def test_documents(spark):
    """Made-up texts; every name, number and key is invented."""
    rows = [
        (1, "Dear Dr. Perkins, mail ann.b@example.com or call 555-010-4477 today.", 0),
        (2, 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" and 078-05-1120', 0),
        (3, "Nothing here. On 2020-02-03 we sold 12.5 of 1000 at $3.20, Version 2.0.", 0),
        (4, None, 0),
        (5, "", 0),
        (6, "word " * 60_000 + "a@b.co", 0),
        (1, "again", 0),
        (None, "\t\n +1 (555) 010-9999\r", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    found = private_data.find_private_data(docs).collect()
    assert len(found) == len(rows)
    texts = {i: t for i, t, _ in rows[:6]} | {None: rows[-1][1]}
    said = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found if r.spans}
    assert said == {
        1: [("email", "ann.b@example.com"), ("name", "Perkins"), ("local_phone", "555-010-4477")],
        2: [("identity", "078-05-1120"), ("secret", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")],
        6: [("email", "a@b.co")],
        None: [("phone", "+1 (555) 010-9999")],
    }
    assert private_data.find_private_data(docs.limit(0)).count() == 0


def test_neighbours_are_separate(crf):
    """Made-up lists; every number and key is invented."""
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    wanted = {
        "call 555-010-4477, 555-010-9988 today": [("local_phone", "555-010-4477"), ("local_phone", "555-010-9988")],
        "call (555) 010-4477 (555) 010-9988 today": [("local_phone", "555) 010-4477"), ("local_phone", "555) 010-9988")],
        "SSN: 078-05-1120 078-05-1121 and more": [("identity", "078-05-1120"), ("identity", "078-05-1121")],
        f"token = {key} {key[::-1]} and more": [("secret", key), ("secret", key[::-1])],
        f'word### token = "{key}"### and more': [("secret", key)],
    }
    found = private_data.Labeller(crf).spans(list(wanted))
    assert [[(k, text[a:b]) for k, a, b in spans] for text, spans in zip(wanted, found)] == list(wanted.values())


def test_secrets_of_all_forms(crf):
    """Keys made up for this test."""
    keys = [
        "sk_live_" + "a7b3c9d2e8f4g6h5j2k9m3n7",
        "eyJhbGciOiJIUzI1NiJ9abc.eyJzdWIiOiIxMjM0NTY3ODkwIn0x.dBjftJeZ4CVPmB92K27uhbUJU1p1rwW1gFWFOEjXk9a",
        "wJalrXUtnFEMI/K7MDENG+bPxRfiCY3h9Zk2LmQ8tRv=",
    ]
    texts = [f"{before}{key} and more words" for key in keys for before in ("API_KEY=", "token = ")]
    found = private_data.Labeller(crf).spans(texts)
    assert [[(k, text[a:b]) for k, a, b in spans] for text, spans in zip(texts, found)] == [[("secret", key)] for key in keys for _ in range(2)]
