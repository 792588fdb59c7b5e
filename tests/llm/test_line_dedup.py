import random
import re

from edulake.llm import line_dedup

SCHEMA = "doc_id long, text string, units string, high int"
LONG = "The quick brown fox jumps over the lazy dog near the old stone bridge every single morning."


def test_later_copies_go_and_the_first_stays(spark):
    rows = [
        (5, f"My own start here.\n{LONG}\nMy own end here."),
        (3, f"Before it. {LONG.upper()}  After it."),
        (9, f"{LONG} Yes. {LONG}"),
        (10, "Yes. Before it. Nothing else is shared."),
        (None, LONG),
        (11, None),
        (12, ""),
    ]
    found = {r.doc_id: r for r in line_dedup.drop_repeated_passages(spark.createDataFrame([(*r, "u", 1) for r in rows], SCHEMA)).collect()}
    assert {i: r.text for i, r in found.items()} == {
        5: "My own start here.\nMy own end here.",
        3: rows[1][1],
        9: "Yes. ",
        10: rows[3][1],
        None: "",
        11: None,
        12: "",
    }
    span = found[5].removed[0]
    assert rows[0][1][span.start : span.end] == LONG + "\n"
    assert found[5].n_removed == len(LONG) + 1


def test_short_lines_stay_once(spark):
    rows = [(1, "Share this page\nOne text."), (2, "\nAnother text.\n\nshare  this page\n\nIts end"), (3, "Share this page"), (4, "They say: Another text. It is new.")]
    found = line_dedup.drop_repeated_passages(spark.createDataFrame([(*r, "u", 1) for r in rows], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "\nAnother text.\n\nIts end", 3: "", 4: rows[3][1]}


def test_equals_brute_force(spark):
    """Made-up sentences drawn from a small set, so that many repeat; some rows are equal."""
    rng = random.Random(8)
    sentences = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randrange(1, 15))) + "." for _ in range(150)]
    rows = [(i, "".join(rng.choice(sentences) + rng.choice([" ", "\n"]) for _ in range(rng.choice([1, 4, 30])))) for i in range(80)]
    rows += [(200, "x y z. " * 20_000), (200, sentences[0] * 3)]
    found = line_dedup.drop_repeated_passages(spark.createDataFrame([(*r, "u", 1) for r in [*rows, rows[3]]], SCHEMA)).collect()
    assert len(found) == len(rows) + 1
    seen, want = set(), {}
    for i, text in rows[:80]:
        repeated = set()
        for n, unit in enumerate(re.findall(r"[^\n.]+\.\s", text)):
            key = unit.split().__repr__()
            if key in seen:
                repeated.add(n)
            seen.add(key)
        for k, line in enumerate(re.findall(r"[^\n]+", text), n + 1):
            if ("line", *line.split()) in seen:
                repeated.add(k)
            seen.add(("line", *line.split()))
        want[i] = line_dedup.remove_units(text, repeated)[0]
    assert {r.doc_id: r.text for r in found if r.doc_id < 80} == want
    long = next(r for r in found if r.doc_id == 200 and r.n_units == 20_000)
    assert long.text == "x y z. "


def test_empty_table(spark):
    assert line_dedup.drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
