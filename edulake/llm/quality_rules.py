"""Quality rules from simple counts and from how well a public vocabulary fits a text.

A vocabulary spends few tokens per character on prose it was made from, and many on
noise, on encodings gone wrong and on foreign scripts. Four measures follow, taken over
all words of the text, with a vocabulary that falls back to bytes:

* characters per token of the whole text, ASCII marks left out; dumps of keys, encoded data or
  numbers have a low one, also with some prose around them;
* word fit: the mean over the words of their characters per token. A key in a sentence hardly
  lowers it, as it is one word, but tables and words of mere marks do;
* byte share: the part of tokens that are single bytes;
* entropy of the token distribution in bits, as a part of the most that this many tokens
  can have; repetitive text has a low one.

Each language has its own bands (:data:`BANDS`). A text outside a band is rejected, and so is
one without any letter. The first two measures are means and vary more in short texts, so they
may lie ``STANDARD_ERRORS`` below their bands. The standard errors follow from measured spreads.

Bands and spreads come from the clean and low-quality rows in ``labels`` with an even
``doc_id``, over 10,000 documents; rows with an odd one were kept for checking. The least word
fit of a language is halfway between clean and low-quality texts of 100 words or more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.batches import as_bytes, chunks, read_documents
from edulake.llm.tokens import PIECE_BPE, piece_cache, tokenizer_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

#: Per language: least characters per token, least word fit, greatest byte share, least token entropy. Other
#: languages have the last entry, as the vocabulary may hardly know their scripts, or the one
#: before it if at least ``ASCII_PERCENT`` of the text is ASCII.
BANDS = {
    "en": (1.4, 1.80, 0.3, 0.25),
    "de": (1.4, 1.79, 0.3, 0.25),
    "fr": (1.4, 1.58, 0.3, 0.25),
    "es": (1.4, 1.55, 0.3, 0.25),
    "ascii": (1.4, 1.55, 0.3, 0.25),
    None: (0.3, 0.3, 0.95, 0.15),
}
ASCII_PERCENT = 95

#: Standard deviation of a clean text's characters per token from the median of its language,
#: times the root of its tokens.
TOKEN_SPREAD = 1.08
#: Standard deviation of the words of a clean text in their characters per token.
WORD_SPREAD = 0.68
STANDARD_ERRORS = 2

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = ("chars_per_token", "word_fit", "byte_share", "token_entropy")

_ASCII = bytes(range(128))
_NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalpha())

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)


def _repeated_words(words: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words inside windows of ``REPEAT_WINDOW`` words that it holds more than once.

    ``words`` are word numbers of all texts in a row, ``texts`` the text of each. Windows are
    compared by 64-bit hashes.
    """
    last = REPEAT_WINDOW - 1
    if len(words) <= last:
        return np.zeros(n_texts, dtype=np.int64)
    mixed = (words.astype(np.uint64) + np.uint64(1)) * _MIX[0]
    mixed ^= mixed >> np.uint64(29)
    window = texts[last:].astype(np.uint64) * _MIX[1]
    for k in range(REPEAT_WINDOW):
        window = (window ^ mixed[k : len(mixed) - last + k]) * _MIX[2]
        window ^= window >> np.uint64(32)
    inside = np.flatnonzero(texts[last:] == texts[:-last])
    order = inside[np.argsort(window[inside])]
    same = window[order[1:]] == window[order[:-1]]
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[starts] += 1
    np.subtract.at(edges, starts + REPEAT_WINDOW, 1)
    return np.bincount(texts[np.cumsum(edges[:-1]) > 0], minlength=n_texts)


def _entropy(tokens: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """Entropy of each text's tokens as a part of its maximum; one for texts of at most one token."""
    total = np.bincount(texts, minlength=n_texts)
    keys = np.sort(texts.astype(np.int64) << 32 | tokens)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(first, append=len(keys))
    owner = keys[first] >> 32
    bits = np.bincount(owner, weights=-counts / total[owner] * np.log2(counts / total[owner]), minlength=n_texts)
    return np.where(total > 1, bits / np.log2(np.maximum(total, 2)), 1.0)


def _has_letters(text: bytes) -> bool:
    return any(map(str.isalpha, text.translate(None, _NO_LETTERS).decode()))


def text_counts(texts: list[bytes], vocabulary: str) -> dict[str, np.ndarray]:
    """The counts and measures of each UTF-8 text; ``vocabulary`` is the path of a model file."""
    n = len(texts)
    split = [t.split() for t in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=n)
    flat = [w for words in split for w in words]
    owner = np.repeat(np.arange(n), sizes)
    cache, is_byte = piece_cache(vocabulary)
    rows = cache.rows(flat)
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    ints = lambda values: np.fromiter(values, dtype=np.int64, count=n)
    found = {
        "n_words": sizes,
        "word_chars": ints(len(b"".join(words).decode()) for words in split),
        "n_symbols": ints(len(t) - len(t.translate(None, SYMBOLS)) for t in texts),
        "n_dup_lines": ints(len(x) - len(set(x)) for x in lines),
        "n_repeat_words": _repeated_words(rows, owner, n),
    }
    tokens, per_word = cache.tokens(rows)
    chars = cache.notes[rows]
    total = np.bincount(owner, weights=chars, minlength=n)
    fit = np.bincount(owner, weights=chars / np.maximum(per_word, 1), minlength=n)
    owner = np.repeat(owner, per_word)
    n_tokens = np.bincount(owner, minlength=n)
    return found | {
        "n_tokens": n_tokens,
        "chars_per_token": total / np.maximum(n_tokens, 1),
        "word_fit": fit / np.maximum(sizes, 1),
        "byte_share": np.bincount(owner, weights=is_byte[tokens], minlength=n) / np.maximum(n_tokens, 1),
        "token_entropy": _entropy(tokens, owner, n),
        "has_letters": np.fromiter(map(_has_letters, texts), dtype=bool, count=n),
    }


def _band(language: str | None, text: bytes) -> tuple[float, ...]:
    if language in BANDS and language is not None:
        return BANDS[language]
    return BANDS["ascii" if 100 * len(text.translate(None, _ASCII)) <= (100 - ASCII_PERCENT) * len(text) else None]


def within_bands(found: dict[str, np.ndarray], texts: list[bytes], languages: list[str | None]) -> np.ndarray:
    """Whether each text has letters and measures within the bands of its language."""
    chars, fit, byte_share, entropy = np.array(list(map(_band, languages, texts))).reshape(-1, 4).T
    allowed = lambda spread, n: STANDARD_ERRORS * spread / np.sqrt(np.maximum(found[n], 1))
    fits = (found["chars_per_token"] + allowed(TOKEN_SPREAD, "n_tokens") >= chars) & (found["word_fit"] + allowed(WORD_SPREAD, "n_words") >= fit)
    return found["has_letters"] & fits & (found["byte_share"] <= byte_share) & (found["token_entropy"] >= entropy)


def _judged(part: pa.RecordBatch, tokenizer_dir: str | None) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Counts and measures of the rows, and whether each fails the simple counts and is kept."""
    texts = as_bytes(part["text"])
    found = text_counts(texts, tokenizer_path(PIECE_BPE, tokenizer_dir))
    failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
    return found, failed, ~failed & within_bands(found, texts, part["lang"].to_pylist())


def quality(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Counts, measures and verdict of every row of ``docs``.

    Columns: ``doc_id``, ``text_hash``, :data:`COUNTS`, ``n_tokens``, :data:`MEASURES`,
    ``base_failed`` (too few words or too many repeated ones) and ``kept``. A null or empty
    text has no words and fails. A null or unknown ``lang`` uses the bands for other languages.
    """
    names = (*COUNTS, "n_tokens", *MEASURES)
    schema = ", ".join(["doc_id long", "text_hash long", *(f"{c} {'double' if c in MEASURES else 'long'}" for c in names), "base_failed boolean", "kept boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            found, failed, kept = _judged(part, tokenizer_dir)
            columns = [part["doc_id"], part["text_hash"], *(pa.array(found[c]) for c in names), pa.array(failed), pa.array(kept)]
            yield pa.record_batch(columns, names=[*("doc_id", "text_hash"), *names, "base_failed", "kept"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text", F.col("lang").cast("string"))
    return rows.mapInArrow(run, schema)


def drop_low_quality(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` without the rows that :func:`quality` rejects.

    Rows pass through the same step that judges them, so no shuffle is needed. Repeated rows stay or go
    together, null and empty texts go, and other columns keep their values whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(map(pa.RecordBatch.from_struct_array, (batch["row"] for batch in batches))):
            _, _, kept = _judged(part, tokenizer_dir)
            yield pa.record_batch([part.filter(pa.array(kept)).to_struct_array()], names=["row"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, rows.schema).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, measures and verdict of every document."""
    columns = ["doc_id", *COUNTS, "base_failed", "kept", "n_tokens", *MEASURES]
    return quality(read_documents(spark, data_dir)).select(*columns)
