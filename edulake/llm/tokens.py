"""Public tokenizers, and a cache of tokens by word.

Tokenizer files are read inside the tasks, from a folder that every machine has. It is
an argument, or else the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import gc
import os
import re
import unicodedata
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

FOLDER_VARIABLE = "TOKENIZER_DIR"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


class _Numbers(dict):
    """Numbers its keys as they are first looked up, and lists the new ones."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, key) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


class TokenCache:
    """Tokens of many short strings, each distinct one encoded once while it is kept.

    ``encode`` takes a list of strings and returns their token ids; ``note`` gives a number to
    keep beside each string (:attr:`notes`, by row). Once more than ``limit`` characters are
    held, each string counted as ``OVERHEAD`` more, the next call first drops all strings that only one
    call had, or all strings if the others fill over half of the limit.
    """

    OVERHEAD = 50

    def __init__(self, encode: Callable[[list], Sequence[Sequence[int]]], note: Callable[[object], int] = len, limit: int = 36_000_000):
        self._encode, self._note, self._limit = encode, note, limit
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._held = 0
        self._ids = np.zeros(0, dtype=np.uint32)
        self._sizes = np.zeros(0, dtype=np.int64)
        self.notes = np.zeros(0, dtype=np.int64)
        self._repeated = np.zeros(0, dtype=bool)

    def _shrink(self) -> None:
        """Keep the strings that several calls had, numbered anew."""
        rows = np.flatnonzero(self._repeated)
        kept = [string for string, again in zip(self._numbers, self._repeated.tolist()) if again]
        held = sum(map(len, kept)) + self.OVERHEAD * len(kept)
        ids, sizes = self.tokens(rows)
        notes = self.notes[rows]
        self._clear()
        if 2 * held <= self._limit:
            self._numbers.update(zip(kept, range(len(kept))))
            self._held, self._ids, self._sizes, self.notes = held, ids, sizes, notes
            self._starts = np.cumsum(sizes) - sizes
            self._repeated = np.zeros(len(kept), dtype=bool)

    def _add(self, new: list) -> None:
        self._held += sum(map(len, new)) + self.OVERHEAD * len(new)
        found = self._encode(new)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(new))
        self._sizes = np.concatenate([self._sizes, sizes])
        self.notes = np.concatenate([self.notes, np.fromiter(map(self._note, new), dtype=np.int64, count=len(new))])
        self._ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum()))])
        self._starts = np.cumsum(self._sizes) - self._sizes

    def rows(self, strings: list) -> np.ndarray:
        """A number for each string, equal for equal strings, valid until the next call."""
        if self._held > self._limit:
            self._shrink()
        known = len(self._numbers)
        rows = np.fromiter(map(self._numbers.__getitem__, strings), dtype=np.int64, count=len(strings))
        self._repeated[rows[rows < known]] = True
        if self._numbers.new:
            new, self._numbers.new = self._numbers.new, []
            self._add(new)
            self._repeated = np.concatenate([self._repeated, np.zeros(len(new), dtype=bool)])
        return rows

    def tokens(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of the strings with these numbers, in order, and how many each has."""
        sizes = self._sizes[rows]
        if not len(rows):
            return self._ids[:0], sizes
        places = np.repeat(self._starts[rows] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return self._ids[places], sizes


_MARKS = bytes(c for c in range(128) if not chr(c).isalnum())


def _characters(word: bytes) -> int:
    return len(word.translate(None, _MARKS).decode())


@lru_cache(maxsize=1)
def _kept(make: Callable[[str], object], path: str) -> object:
    """What ``make`` builds from a vocabulary file. A Python worker keeps only the last one, as
    caches are large and it may run jobs with other vocabularies later."""
    return make(path)


def piece_cache(path: str) -> tuple[TokenCache, np.ndarray]:
    """A cache for a vocabulary with byte fallback, and whether each of its ids is a byte.

    It takes UTF-8 words and notes the characters of each, ASCII marks left out.
    """
    return _kept(_new_piece_cache, path)


def _new_piece_cache(path: str) -> tuple[TokenCache, np.ndarray]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
    return TokenCache(lambda words: model.encode([w.decode() for w in words], num_threads=1), _characters), is_byte


#: Before a space that follows other text, where the splitting rule of the byte vocabulary always cuts.
_WORD_STARTS = re.compile(r"(?<=\S)(?= )")
#: Stands for a line break at the start of a unit.
_LINE = "\x02"
#: A space after other white space, or the sign for a line break, in the words of Arrow's expressions.
_SPACED_RUN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}] |\x02"
#: A line break that follows other text, where the splitting rule always cuts too.
_LINE_END = r"([^\s\x0b\x1c-\x1f\x{85}\p{Z}])\n"
#: The splitting rule that byte-level vocabularies of this kind are made with.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _cut(text: str) -> list[str | bytes]:
    first, *rest = _WORD_STARTS.split(text)
    return [first.encode(), *(word.encode() if word[1:2] == _LINE else word[1:] for word in rest)]


def word_units(texts: list[str]) -> tuple[list[str | bytes], np.ndarray, np.ndarray]:
    """``texts`` cut where no token of the byte vocabulary crosses.

    Returns units, nearly all distinct, the number of the unit at each place of all texts in a row, and how many
    places each text has. The first unit of a text is bytes. The others are strings that follow
    a space, which they leave out, or start with ``_LINE`` for a line break.
    """
    column = pa.array(texts, pa.string())
    spaced = pc.match_substring_regex(column, _SPACED_RUN).to_numpy(zero_copy_only=False).astype(bool)
    # Arrow cuts and compares the words of texts with single spaces.
    words = pc.split_pattern(pc.replace_substring_regex(column.filter(pa.array(~spaced)), _LINE_END, rf"\1 {_LINE}"), " ")
    first, flat = words.offsets.to_numpy()[:-1], words.values
    coded = flat.dictionary_encode()
    units, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
    places[first] = len(units) + np.arange(len(first))
    units += flat.take(pa.array(first)).cast(pa.binary()).to_pylist()

    others = [_cut(texts[n]) for n in np.flatnonzero(spaced)]
    sizes = np.zeros(len(texts), dtype=np.int64)
    sizes[~spaced], sizes[spaced] = np.diff(words.offsets.to_numpy()), list(map(len, others))
    other = np.repeat(spaced, sizes)
    at = np.zeros(len(other), dtype=np.int64)
    at[~other], at[other] = places, len(units) + np.arange(other.sum())
    return units + list(chain.from_iterable(others)), at, sizes


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if it can be seen, else the next from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + n) for n, b in enumerate(hidden)}


class _ByteEncoder:
    """Encodes units with a byte-level vocabulary.

    The library splits and encodes a text much slower than its model encodes a word, so
    ordinary units are split here. Units that may hold an added token go to the library whole, and so
    do those with characters newer than Python's tables, which it may class differently.
    Words that other units held lately are not encoded again.
    """

    RECENT = 20_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._model._resize_cache(0)
        self._letters = _byte_letters()
        self._added = tuple(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._word = lru_cache(self.RECENT)(self._new_word)

    def _new_word(self, word: str) -> list[int]:
        """The ids of a word that the splitting rule leaves whole."""
        if word.isascii() and word.isprintable():  # only the space has another letter
            spelled = word.replace(" ", self._letters[32])
        else:
            spelled = word.encode().decode("latin-1").translate(self._letters)
        return [t.id for t in self._model.tokenize(spelled)]

    def _ids(self, unit: str | bytes) -> list[int]:
        if isinstance(unit, bytes):
            return self._text_ids(unit.decode())
        if unit[:1] == _LINE:
            start, word, ids = "", unit[1:], self._word("\n")
        else:
            start, word, ids = " ", unit, []
        if word.isalpha():
            return ids + self._word(start + word)
        if word[-1:] in (",", ".") and word[:-1].isalpha():
            return ids + self._word(start + word[:-1]) + self._word(word[-1])
        return self._text_ids((start or "\n") + word)

    def _text_ids(self, text: str) -> list[int]:
        if any(a in text for a in self._added) or not text.isascii() and any(unicodedata.category(c) == "Cn" for c in text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return [i for word in _SPLIT.findall(text) for i in self._word(word)]

    def __call__(self, units: list[str | bytes]) -> list[list[int]]:
        # The garbage collector would look through the many new lists again and again, and they hold no cycles.
        collecting = gc.isenabled()
        gc.disable()
        try:
            return list(map(self._ids, units))
        finally:
            if collecting:
                gc.enable()


def byte_cache(path: str) -> TokenCache:
    """A cache for a byte-level vocabulary that takes the units of :func:`word_units`."""
    return _kept(_new_byte_cache, path)


def _new_byte_cache(path: str) -> TokenCache:
    return TokenCache(_ByteEncoder(path), limit=30_000_000)


def encode_texts(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all texts in order, and how many each text has.

    They are those of the library's own encoding of each whole text, without added special tokens.
    """
    cache = byte_cache(path)
    units, places, n_units = word_units(texts)
    ids, sizes = cache.tokens(cache.rows(units)[places])
    owner = np.repeat(np.arange(len(texts)), n_units)
    return ids, np.bincount(owner, weights=sizes, minlength=len(texts)).astype(np.int64)
