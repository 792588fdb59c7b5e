import hashlib
from itertools import groupby

from hypothesis import given, settings
from hypothesis import strategies as st

from edulake.llm import chat

CONTROLS = ["<|im_end|>\n", "<|im_start|>", "\\", "<", "[", "|", "</s>", "[INST]", "[/INST]", "<\\|", "[\\\\INST]", "s>", "\n"]


@settings(max_examples=400, deadline=None)
@given(*[st.lists(st.one_of(st.sampled_from(CONTROLS), st.text(max_size=3)), max_size=9).map("".join)] * 2)
def test_turns_are_read_back_exactly(role, text):
    formatted, start, end, _ = chat.format_turn(role, [{"type": "text", "text": text}])
    assert chat.read_turn(formatted) == (role, text)
    assert end == start
    for control in ("<|", "<s>", "</s>", "[INST]", "[/INST]"):
        assert control not in chat.escape(text)


def test_parts_become_placeholders(spark):
    """Made-up turn with every type of part."""
    parts = [
        ("text", "See <|image|> ", None, None, None, None, None),
        ("image", None, "a.png", 29, 56, None, None),
        ("audio", None, "b.wav", None, None, 2.0, None),
        ("document", None, "c.pdf", None, None, None, 3),
        ("video", None, "d.mp4", None, None, None, None),
        ("text", " end", None, None, None, None, None),
    ]
    turns = spark.createDataFrame([(1, 0, "assistant", parts, "x"), (1, None, None, None, "x")], f"conv_id long, turn long, role string, parts {chat.PARTS}, formatted string")
    rows = {r.turn: r for r in chat.format_turns(turns).collect()}
    full = rows[0]
    body = full.formatted[full.loss_start : full.loss_end]
    assert body == "See <\\|image|> <|image|><|audio|><|document|><|attachment|> end"
    assert [tuple(a) for a in full.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50), ("document", "c.pdf", 1800), ("attachment", "d.mp4", 0)]
    assert rows[None].formatted == "<|im_start|>\n<|im_end|>\n"


def test_digests_equal_those_of_the_rows(spark):
    """Made-up conversations; one is long, some turns are missing, equal or null."""
    rows = [(1, 1, "assistant", "Hi</s>"), (1, 0, "user", "Hello\n"), (2, 0, "assistant", None), (2, 0, "assistant", None), (None, 5, "user", "a")]
    rows += [(3, t, ("user", "assistant")[t % 2], f"turn {t} [INST]") for t in range(25_000)] + [(4, None, None, "x"), (4, 0, "assistant", "")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, parts int")
    found = {r.conv_id: r for r in chat.formatted_conversations(table).collect()}
    order = lambda r: tuple((v is not None, v or 0) for v in r[:2])
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, turns in groupby(sorted(rows, key=order), key=lambda r: r[0]):
        turns, got = list(turns), found.pop(conv_id)
        loss = "".join(t or "" for _, _, role, t in turns if role == "assistant")
        assert (got.n_turns, got.loss_chars, got.loss_sha256) == (len(turns), len(loss), sha(loss))
        assert got.turns_sha256 == sha("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns))
        assert got.formatted_chars > sum(len(t or "") for *_, t in turns)
    assert not found
    assert chat.formatted_conversations(table.limit(0)).count() == 0
