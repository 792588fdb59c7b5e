import base64
import random
import re
from collections import Counter
from math import log2

import pytest
import sentencepiece

from edulake.llm import quality_rules
from edulake.llm.tokens import PIECE_BPE, TokenCache, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, kept string, text_hash string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: repeated lines and runs, odd white space, empty, null and very long ones."""
    rng = random.Random(2)
    some = lambda n, k: " ".join(rng.choice(["été", "a#b", "x y", "$%", "zebra", "1\x1c2"]) + str(rng.randrange(k)) for _ in range(n))
    line = some(12, 9)
    texts = [some(rng.choice([3, 9, 60, 400]), rng.choice([2, 50, 1000])) for _ in range(40)]
    return texts + [f"{line}\n{line}\n \n\n{line} \n{line}", "", None, " \n\t", "one", "same " * 50_000, some(30_000, 10**6), texts[0]]


def test_counts_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", "x", "y") for i, t in enumerate(texts)], SCHEMA)
    rows = quality_rules.quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_counts(texts[r.doc_id] or "")
        assert tuple(r[c] for c in quality_rules.COUNTS) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_measures_follow_their_definition():
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))
    text = "The river was low, and the boats 42 lay on the mud. ᚠᚢ"
    found = quality_rules.text_counts([text.encode(), b"", b"7 8 9"], tokenizer_path(PIECE_BPE))
    words = text.split()
    tokens = [t for w in words for t in model.encode(w)]
    n = len(tokens)
    assert found["n_tokens"].tolist() == [n, 0, sum(len(model.encode(w)) for w in "789")]
    assert found["has_letters"].tolist() == [True, False, False]
    assert found["chars_per_token"][0] == pytest.approx(sum(map(str.isalnum, text)) / n)
    assert found["word_fit"][0] == pytest.approx(sum(sum(map(str.isalnum, w)) / len(model.encode(w)) for w in words) / len(words))
    assert found["byte_share"][0] == pytest.approx(sum(model.is_byte(t) for t in tokens) / n)
    assert found["token_entropy"][0] == pytest.approx(-sum(c / n * log2(c / n) for c in Counter(tokens).values()) / log2(n))


def test_prose_stays_and_noise_goes(spark):
    prose = "When the rain had stopped, the children went down to the harbour and counted the ships that lay at anchor. "
    noise = " ".join(f"Q{c}x%%% zq### vv$$$ |" for c in "abcdefghijklmnopqrstuvwxyz")
    mangled = " ".join("ÿþ" + chr(0x2400 + i) + chr(0xE000 + i) for i in range(60))
    rows = [(1, prose + "Nobody had seen so many before.", "en"), (2, noise, "en"), (3, mangled, "en"), (4, prose, None), (5, None, None)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    kept = quality_rules.drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4}
    assert quality_rules.quality(docs.limit(0)).count() == 0


def test_dumps_go_and_prose_with_numbers_stays(spark):
    """Dumps made up from seeded random numbers; the key in the prose is made up too."""
    rng = random.Random(4)
    prose = "When the rain had stopped on 12 May 1904, the children counted 37 ships in the harbour. "
    dumps = [
        " ".join(rng.randbytes(16).hex() for _ in range(40)),
        " ".join(base64.b64encode(rng.randbytes(30)).decode() + "1" for _ in range(40)),
        "\n".join(f"2024-01-{i:02} 12:{i}:07 {rng.randrange(10**6)}" for i in range(10, 30)),
    ]
    dumps.append(prose + dumps[0])
    texts = [(t, lang) for t in dumps for lang in ("en", "es", None, "xx")] + [("٣٤ ٥٦ ٧٨ ٩١ ١٢ ٢٣ ٤٥ ٦٧ ٨٩ ١٣ ٣١", None)]
    good = [(prose, "en"), (prose + "The key was " + rng.randbytes(20).hex(), "en"), (prose, None)]
    docs = spark.createDataFrame([(i, *row, "x", "y") for i, row in enumerate(texts + good)], SCHEMA)
    found = {r.doc_id: r for r in quality_rules.quality(docs).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [i for i, r in sorted(found.items()) if r.kept] == [len(texts) + i for i in range(len(good))]


def test_short_tables_go_and_short_prose_stays(spark):
    table = "esar | orreen | erre | innd | ofasle | ofea | toen | toofto | atis | vend | isouhe | veatti | toanou | inlert | ndhaan | ntve"
    prose = "The boats lay low in the mud, and nobody came to see them."
    docs = spark.createDataFrame([(1, table, "en", "x", "y"), (2, prose, "en", "x", "y")], SCHEMA)
    assert {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.quality(docs).collect()} == {1: (False, False), 2: (False, True)}


def test_cache_starts_anew_when_full():
    calls = []
    cache = TokenCache(lambda words: calls.append(len(words)) or [[len(w)] * len(w) for w in words], limit=2 * TokenCache.OVERHEAD + 7)
    for words in (["a", "bb", "a"], ["bb", "ccc"], ["dddd", "a", "ee"], ["v", "w", "x", "y", "z"], []):
        ids, sizes = cache.tokens(cache.rows(words))
        assert ids.tolist() == [len(w) for w in words for _ in w]
        assert sizes.tolist() == [len(w) for w in words]
    assert calls == [2, 1, 3, 5]
