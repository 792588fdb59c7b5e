"""Personal data in documents: fixed patterns, and a labeller for what patterns miss.

Patterns find e-mail and IP addresses, card numbers and international phone numbers. A
conditional random field (:mod:`edulake.llm.crf`) adds names, other phone numbers, identity
numbers and secrets such as access tokens. It learns from a small table of labelled sentences
built here by rule. There names follow a form of address or a word that introduces a person, such
as "named" or "author:", so names without either are seldom found. A span that it adds never
overlaps one of a pattern.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.batches import as_texts, chunks, read_documents
from edulake.llm.crf import Crf, word_key
from edulake.llm.tokens import TokenCache

PATTERN_KINDS = ("email", "ip", "card", "phone")
LEARNT_KINDS = ("name", "local_phone", "identity", "secret")
KINDS = PATTERN_KINDS + LEARNT_KINDS

#: Distinct word keys whose scores a worker keeps before it starts anew.
KEPT_KEYS = 200_000

_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_SPACES = {c: " " for c in range(9, 14)}
#: Between a key and its value written without a space, as in ``TOKEN=abc``.
_CUT = re.compile(r"(?<=[^\W\d][=:])(?=[\w\"'])")
_TRIM = "\"'`,;:()[]{}<>=*_|.!?#$%&~^\\"

#: What a learnt span must hold besides its label.
_PLAUSIBLE = {
    "name": re.compile(r"(?=[^\W\d_a-z])(?:[^\W\d_]|['’.\s-])+(?<=[^\W\d_A-Z])\Z"),
    "local_phone": re.compile(r"(?:[^0-9]*[0-9]){7,12}[^0-9]*\Z"),
    "identity": re.compile(r"(?:[^0-9]*[0-9]){9}[^0-9]*\Z"),
    "secret": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[\w./+=-]{16,}\Z"),
}

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Found from each ``@`` outwards, which gives the leftmost matches without trying every start."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(end, at + 1))


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of each match, by kind and then by start."""
    found = list(_emails(text))
    if _DIGIT.search(text):
        small = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(small, m.groups()))]
        digits = lambda m: "".join(_DIGIT.findall(m[0]))
        found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return found


def labelled_sentences(seed: int = 7) -> list[tuple[list[str], list[str]]]:
    """The training table: sentences as words and labels, drawn from templates by a seeded rule.

    All names, numbers and secrets in it are invented.
    """
    rng = random.Random(seed)
    pick = rng.choice
    digits = lambda n: "".join(pick("0123456789") for _ in range(n))
    token = lambda letters, n: "".join(pick(letters) for _ in range(n))
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    encoded = lambda: token(alphabet + "+/", pick([38, 43, 62])) + pick(["", "=", "=="])
    signed = lambda: ".".join(["eyJ" + token(alphabet, 17), "eyJ" + token(alphabet, rng.randint(20, 40)), token(alphabet + "-_", 43)])
    syllables = "an ber co del er fra gul hen is jor ka lin mo nad or pel qui ros sten tor um vel wen".split()
    word = lambda: "".join(pick(syllables) for _ in range(rng.randint(1, 4)))
    small = "the of and to in a is was for with on at by from or that it be de la un les und die der el los".split()

    def prose(n: int) -> list[str]:
        """Words in sentences of uneven length, some of one word; now and then all in capitals or with noise."""
        found, start, style = [], True, rng.random()
        for _ in range(n):
            plain = pick(small) if rng.random() < 0.4 else word()
            mark = pick([".", ".", ",", "?", ";"]) if rng.random() < 0.3 else ""
            shown = plain.capitalize() if start or style > 0.8 and plain not in small and rng.random() < 0.6 else plain
            found.append(shown.upper() + "!!" if style < 0.06 else shown + pick(["***", "###", "$$$", "%%%"]) if style < 0.12 else shown + mark)
            start = mark in (".", "?")
        return found

    fill = {
        "name": lambda: [word().capitalize() for _ in range(rng.randint(1, 2))],
        "local_phone": lambda: pick([[f"({digits(3)})", f"{digits(3)}-{digits(4)}"], [f"{digits(3)}-{digits(3)}-{digits(4)}"], [f"{digits(3)}.{digits(3)}.{digits(4)}"]]),
        "identity": lambda: [f"{digits(3)}-{digits(2)}-{digits(4)}"],
        "secret": lambda: [pick(['"%s"', "%s", "'%s'"]) % pick([token("0123456789abcdef", pick([32, 40, 64])), "sk_live_" + token("abcdefghjkmnpqrstuvwxyz23456789", 24), "AKIA" + token("ABCDEFGHJKLMNPQRSTUVWXYZ234567", 16), encoded(), signed()])],
    }
    templates = {
        "name": [
            "Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Frau", "Herr", "Mme", "Sra.",
            "Name:", "Author:", "author:", "Contact:", "contact", "Signed:", "Regards,", "Sincerely,", "named",
        ],
        "local_phone": ["", "call", "Call me at", "phone:", "Tel."],
        "identity": ["", "SSN", "SSN:", "social security number"],
        "secret": ["", "token =", "api_key =", "password:", "secret =", "api_key=", "API_KEY=", "token:"],
    }
    ordinary = [
        lambda: digits(rng.randint(1, 12)), lambda: f"{digits(4)}-{digits(2)}-{digits(2)}", lambda: f"{digits(2)}:{digits(2)}", lambda: f"{digits(2)}.{digits(1)}",
        lambda: f"${digits(2)}.{digits(2)}", lambda: f"{digits(4)}-{digits(4)}", lambda: "|", lambda: word().upper() * 2,
        lambda: f"https://{word()}.com/{word()}/{digits(5)}", lambda: f"{word()}-{word()}", lambda: f"{word()}.{digits(2)}@{word()}.com", lambda: f"+{digits(1)}",
        lambda: f"{digits(3)}.{digits(3)}.{digits(2)}.{digits(3)}", lambda: word() * 3, lambda: f"Version {digits(1)}.{digits(1)}".split()[0],
    ]
    # Capitals that are no names: after a sentence of one short word, repeated words, and headings.
    capitals = [
        lambda: [(pick(small) if rng.random() < 0.5 else token("abcdefghilmnoprstuvz", rng.randint(2, 4))).capitalize() + ".", word().capitalize()],
        lambda: [word().capitalize()] * rng.randint(2, 6),
        lambda: [word().capitalize(), word().capitalize() + pick([".", ",", ""])],
    ]
    rows = []
    for n in range(3300):
        words = prose(rng.randint(0, 7))
        labels = ["other"] * len(words)
        kind = (*LEARNT_KINDS, "name", *[None] * 6)[n % 11]
        if kind:
            cue, found = pick(templates[kind]).split(), fill[kind]()
            while kind != "name" and rng.random() < 0.3:  # lists of such items
                found[-1] += pick([",", ",", ";", ""])
                found += fill[kind]()
            if kind == "name" and rng.random() < 0.3:
                found[-1] += pick([",", "."])
            words += cue + found
            labels += ["other"] * len(cue) + [kind] * len(found)
        elif n % 11 < 7:
            words += [pick(ordinary)() for _ in range(rng.randint(1, 3))]
        elif n % 11 < 10:
            words += pick(capitals)()
        tail = prose(rng.randint(1, 7))
        words += [tail[0].lower(), *tail[1:]]
        rows.append((words, labels + ["other"] * (len(words) - len(labels))))
    return rows


@lru_cache(maxsize=1)
def trained_labeller() -> Crf:
    return Crf.train(labelled_sentences(), ("other", *LEARNT_KINDS))


class Labeller:
    """Finds the learnt kinds in texts. Word keys and their scores are kept for later texts."""

    def __init__(self, crf: Crf):
        self._crf = crf
        # What a label other than the first can gain at most by its moves from and to its neighbours.
        gain = lambda moves: np.maximum(moves, 0).max(axis=0)
        self._gain = gain(crf.moves - crf.moves[:, :1]) + gain((crf.moves - crf.moves[:1]).T)
        self._clear()

    def _clear(self) -> None:
        self._words = TokenCache(lambda words: [()] * len(words), note=self._number)
        self._keys: dict[tuple[str, str, str], int] = {}
        self._new: list[np.ndarray] = []
        self._scores = np.zeros((0, 3, len(self._crf.labels)))

    def _number(self, word: str) -> int:
        key = word_key(word, self._crf.known)
        if key not in self._keys:
            self._keys[key] = len(self._keys)
            self._new.append(self._crf.key_scores(key))
        return self._keys[key]

    def _word_scores(self, words: list[str]) -> np.ndarray:
        """Scores that each word gives to the word after it, itself and the word before it."""
        if len(self._keys) > KEPT_KEYS:
            self._clear()
        rows = self._words.rows(words)
        if self._new:
            self._scores = np.concatenate([self._scores, self._new])
            self._new = []
        return self._scores[self._words.notes[rows]]

    def _labels(self, scores: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """The best label of each word; ``inner`` tells which have one before them in their line.

        Lines are cut between two words that are ordinary whatever their neighbours are, which changes no label.
        """
        ordinary = (scores[:, :1] - scores > self._gain)[:, 1:].all(axis=1)
        cut = ~inner
        cut[1:] |= ordinary[1:] & ordinary[:-1]
        starts = np.flatnonzero(cut)
        sizes = np.diff(starts, append=len(scores))
        open_runs = (sizes > 1) | ~ordinary[starts]
        return self._crf.decode(scores, starts[open_runs], sizes[open_runs])

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """Kind, start and end of each span of each text, without marks around it."""
        lines = [(n, line) for n, text in enumerate(texts) for line in text.split("\n")]
        words, joined, count = [], [], 0  # joined: words without a space after them
        for _, line in lines:
            row = line.translate(_SPACES).split(" ")
            if _CUT.search(line):
                parts = [_CUT.split(w) for w in row]
                ends = np.cumsum([len(p) for p in parts]).tolist()
                joined += [count + i for p, end in zip(parts, ends) for i in range(end - len(p), end - 1)]
                row = [w for p in parts for w in p]
            words.append(row)
            count += len(row)
        flat = [w for row in words for w in row]
        scores = self._word_scores(flat)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        heads = np.cumsum(sizes) - sizes
        total = scores[:, 1].copy()
        inner = np.ones(len(flat), dtype=bool)
        inner[heads] = False  # the first word of a line has none before it
        after = np.flatnonzero(inner)
        total[after] += scores[after - 1, 0]
        total[after - 1] += scores[after, 2]
        labels = self._labels(total, inner)
        found: list[list[Span]] = [[] for _ in texts]
        length = np.fromiter(map(len, flat), dtype=np.int64, count=len(flat)) + 1
        length[joined] -= 1
        begin = np.cumsum(length) - length
        marked = np.flatnonzero(labels)
        line_of = np.searchsorted(heads, marked, side="right") - 1
        text_begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
        previous = None
        for at, line in zip(marked.tolist(), line_of.tolist()):
            n = lines[line][0]
            start = int(begin[at] - text_begin[n])
            span = [self._crf.labels[labels[at]], start, start + len(flat[at])]
            if previous == (at - 1, line, span[0]) and _continues(texts[n], *found[n][-1], span[2]):
                found[n][-1][2] = span[2]
            else:
                found[n].append(span)
            previous = (at, line, span[0])
        return [[checked for kind, a, b in row if (checked := _checked(text, kind, a, b))] for text, row in zip(texts, found)]


def _continues(text: str, kind: str, start: int, middle: int, end: int) -> bool:
    """Whether the word up to ``end`` belongs to the item before it, rather than being the next of a list.

    An item is over at a mark that parts a list, or once it is whole and the word would be too much.
    """
    if not _checked(text, kind, start, middle):
        return True
    return text[middle - 1] not in ",;|/" and _checked(text, kind, start, end) is not None


def _checked(text: str, kind: str, start: int, end: int) -> Span | None:
    """The span without marks around it, or nothing if it can't be of its kind."""
    left = text[start:end].lstrip(_TRIM)
    kept = left.rstrip(_TRIM.replace("=", "") if kind == "secret" else _TRIM)  # encoded keys may end in =
    start = end - len(left)
    return (kind, start, start + len(kept)) if _PLAUSIBLE[kind].match(kept) else None


@lru_cache(maxsize=1)
def _labeller(crf: Crf) -> Labeller:
    return Labeller(crf)


def private_spans(texts: list[str], labeller: Labeller) -> list[list[Span]]:
    """All spans of each text, by kind in the order of :data:`KINDS`, then by start."""
    result = []
    for text, learnt in zip(texts, labeller.spans(texts)):
        fixed = pattern_spans(text)
        added = [s for s in learnt if all(s[2] <= a or b <= s[1] for _, a, b in fixed)]
        result.append(fixed + sorted(added, key=lambda s: (KINDS.index(s[0]), s[1])))
    return result


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start and end in characters, the end exclusive) of every row.

    Spans are ordered by kind as in :data:`KINDS`, then by start. A null text has none.
    """
    crf = docs.sparkSession.sparkContext.broadcast(trained_labeller())
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller = _labeller(crf.value)
        for part in chunks(batches):
            found = private_spans(as_texts(part["text"]), labeller)
            spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], kinds)
            yield pa.record_batch([part["doc_id"], spans], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of matches by pattern, a digest of their places, and all spans, of every document."""
    found = find_private_data(read_documents(spark, data_dir))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(written(of(*PATTERN_KINDS)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
