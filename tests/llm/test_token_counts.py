import random

import pytest
from tokenizers import Tokenizer

from edulake.llm import token_counts
from edulake.llm.tokens import BYTE_BPE, tokenizer_path

PIECES = ["\n", "\n\n", " \n \n", "word", " word", "日本語", "🎉", "é", "12", "  ", ".\n", "<|endoftext|>"]


def by_offsets(text, rule):
    """Line counts from the library's own character offsets."""
    edges, at = [], 0
    for line in text.split("\n"):
        edges.append((at, at + len(line) + 1))
        at += len(line) + 1
    counts = [0] * len(edges)
    for a, b in Tokenizer.from_file(tokenizer_path(BYTE_BPE)).encode(text, add_special_tokens=False).offsets:
        shares = [min(b, y) - max(a, x) for x, y in edges]
        counts[shares.index(max(shares)) if rule == "most" else next(i for i, s in enumerate(shares) if s > 0)] += 1
    return counts


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_equals_counts_from_offsets(spark, rule):
    """Made-up texts whose tokens cross line breaks, and odd ones."""
    rng = random.Random(7)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(40))) for _ in range(60)] + ["", None, "\n", "a\n" * 40_000]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x"), (None, "a\nb", 1, "x")], "doc_id long, text string, section int, start string")
    found = {}
    for r in token_counts.count_section_tokens(docs, rule).collect():
        found.setdefault(r.doc_id, []).append(r)
    assert len(found.pop(0)) == 2 * len((texts[0]).split("\n"))
    assert [r.n_tokens for r in found.pop(None)] == [2, 1]
    for i, rows in found.items():
        text = texts[i] or ""
        rows.sort(key=lambda r: r.section)
        assert "".join(text[r.start : r.end] for r in rows) == text
        if len(text) < 1000:
            assert [r.n_tokens for r in rows] == by_offsets(text, rule)


def test_fields_are_encoded_together(spark):
    rows = spark.createDataFrame([("Title", "The body text.", 1), (None, "", 2), ("a", None, 3)], "title string, body string, id int")
    found = {r.id: r.n_tokens for r in token_counts.count_field_tokens(rows, ["title", "body"]).collect()}
    assert found == {1: [2, 4], 2: [1, 0], 3: [2, 0]}


def test_empty_table_and_unknown_rule(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_section_tokens(docs).count() == 0
    with pytest.raises(ValueError):
        token_counts.count_section_tokens(docs, "last")
