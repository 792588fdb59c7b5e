import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from edulake.llm import token_files
from edulake.llm.packed_ids import BLOCK, PackedIds
from edulake.llm.tokens import BYTE_BPE, TokenCache, encode_texts, tokenizer_path, word_units


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 50_256), st.integers(0, 2**64 - 1)), max_size=700), st.integers(0, 700), st.integers(0, 700))
def test_packing_is_lossless(ids, a, b):
    packed = PackedIds.pack(np.array(ids, dtype=np.uint64))
    assert packed.unpack().tolist() == ids
    assert packed.unpack(a, b).tolist() == ids[a:b]
    assert len(packed.blocks) == -(-len(ids) // BLOCK)


def test_small_ids_share_words():
    assert len(PackedIds.pack(np.zeros(2 * BLOCK, dtype=np.uint64)).words) == 10
    assert len(PackedIds.pack(np.full(BLOCK, 30_000, dtype=np.uint64)).words) == 64


PIECES = [" ", "  ", "\n", " \n", "\t ", "don't", "'s", "a", "Ünï", "日本", "12", "...", "<|endoftext|>", " ", "  ", "\x1c", "é", "x" * 40, '"Word', "🎉", "\U0001df2b's"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=4)), max_size=12).map("".join), max_size=5))
def test_ids_are_those_of_the_library(library, texts):
    ids, sizes = encode_texts(texts, tokenizer_path(BYTE_BPE))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ids.tolist() == [i for row in want for i in row]
    assert sizes.tolist() == [len(row) for row in want]


def test_lines_are_cut_into_words_and_keep_their_ids(library):
    texts = ["Boats lay low.\nNobody came,\nlow.\n\nBoats \x02 x", "low.\nNobody\x02", "\nBoats\n", "a \x02b\n\x02c", "a\r\nb\n'll\n<|endoftext|>\n\U0001df2b"]
    ids, _ = encode_texts(texts, tokenizer_path(BYTE_BPE))
    assert ids.tolist() == [i for e in library.encode_batch(texts, add_special_tokens=False) for i in e.ids]
    assert {"low.", "\x02Nobody", "came"} <= set(word_units(["Boats low.\nNobody came"])[0])


def test_full_cache_keeps_strings_that_come_again():
    made = []
    cache = TokenCache(lambda words: made.extend(words) or [[len(w)] * len(w) for w in words], limit=4 * TokenCache.OVERHEAD)
    for words in (["of", "a"], ["of", "bbb", "cccc"], ["of", "dd", "of"], ["of", "a"]):
        rows = cache.rows(words)
        ids, sizes = cache.tokens(rows)
        assert ids.tolist() == [len(w) for w in words for _ in w]
        assert sizes.tolist() == cache.notes[rows].tolist() == [len(w) for w in words]
    assert (made.count("of"), made.count("a")) == (1, 2)


def test_files_hold_every_document_in_order(spark, library):
    """Made-up texts, with repeated rows, nulls and a very long one."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(PIECES) for _ in range(rng.randrange(90)))) for i in range(300)]
    rows += [(None, "no id"), (7, None), (8, ""), rows[5], rows[5], (-3, "long text " * 60_000)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, part string, start int")
    found = sorted(token_files.token_index(docs).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    start = 0
    for r in found:
        assert r.start == start
        start += r.n_tokens
    crc = lambda t: zlib.crc32(np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes())
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.ids_crc32) for r in found), key=key) == sorted(((i, crc(t)) for i, t in rows), key=key)


def test_empty_table(spark):
    assert token_files.token_index(spark.createDataFrame([], "doc_id long, text string")).count() == 0
