"""Token counts of the sections or fields of a document.

Encoding each section alone would count tokens that the whole text does not have. So the
whole text is encoded once, the character span of each token is joined to the spans of the
sections, and a token that crosses a boundary goes to one section by a rule:

* ``first``: the section of its first character;
* ``most``: the section with most of its characters, and the first of equals.

The counts of a text's sections always add up to its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edulake.llm.batches import as_texts, chunks, read_documents
from edulake.llm.tokens import BYTE_BPE, encode_texts, tokenizer_path

RULES = ("first", "most")


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> np.ndarray:
    """How many bytes each id of a byte-level vocabulary stands for."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    added = tokenizer.get_added_tokens_decoder()
    ids = range(tokenizer.get_vocab_size())
    return np.array([len(added[i].content.encode()) if i in added else len(tokenizer.id_to_token(i) or "") for i in ids])


def token_spans(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token and the one after its last, counted through all texts in a row.

    A character that several tokens share is part of each.
    """
    ids, _ = encode_texts(texts, path)
    ends = np.cumsum(_token_bytes(path)[ids])
    letters = np.frombuffer("".join(texts).encode(), dtype=np.uint8)
    character = np.cumsum((letters & 0xC0) != 0x80) - 1
    if not len(ids):
        return ends, ends
    return character[np.concatenate([[0], ends[:-1]])], character[ends - 1] + 1


def tokens_per_section(starts: np.ndarray, stops: np.ndarray, edges: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, given their spans and the sections' first characters in order.

    Sections follow each other without gaps. An empty one has no tokens.
    """
    first = np.searchsorted(edges, starts, side="right") - 1
    if rule == "most":
        last = np.searchsorted(edges, stops - 1, side="right") - 1
        for token in np.flatnonzero(first != last):
            inside = range(first[token], last[token] + 1)
            shared = lambda s: min(stops[token], edges[s + 1] if s < last[token] else stops[token]) - max(starts[token], edges[s])
            first[token] = max(inside, key=shared)
    return np.bincount(first, minlength=len(edges))


def count_section_tokens(docs: DataFrame, rule: str = "most", tokenizer_dir: str | None = None) -> DataFrame:
    """One row per line of each row of ``docs``, with its place and its tokens.

    Columns: ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (characters, the line break
    included) and ``n_tokens``. A null or empty text is one empty line.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = as_texts(part["text"])
            lines = [t.split("\n") for t in texts]
            n = np.fromiter(map(len, lines), dtype=np.int64, count=len(lines))
            sizes = np.fromiter((len(x) + 1 for row in lines for x in row), dtype=np.int64, count=int(n.sum()))
            heads = np.cumsum(n) - n
            sizes[heads + n - 1] -= 1  # no break after the last line
            edges = np.cumsum(sizes) - sizes
            owner = np.repeat(np.arange(len(texts)), n)
            tokens = tokens_per_section(*token_spans(texts, tokenizer_path(BYTE_BPE, tokenizer_dir)), edges, rule)
            start = edges - edges[heads][owner]
            columns = [part["doc_id"].take(pa.array(owner)), *map(pa.array, (np.arange(len(owner)) - heads[owner], start, start + sizes, tokens))]
            yield pa.record_batch(columns, names=["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, section long, start long, end long, n_tokens long")


def count_field_tokens(rows: DataFrame, fields: Sequence[str], joiner: str = "\n", rule: str = "most", tokenizer_dir: str | None = None) -> DataFrame:
    """``rows`` with ``n_tokens``, an array with the tokens of each text column in ``fields``.

    The fields are joined by ``joiner``, which belongs to the field before it, and encoded as
    one text. A null field is empty.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}")

    @F.pandas_udf("array<long>")
    def count(frame: pd.DataFrame) -> pd.Series:
        parts = [[(v or "") + joiner * (k < len(fields) - 1) for k, v in enumerate(row)] for row in frame.itertuples(index=False)]
        sizes = np.array([len(p) for row in parts for p in row], dtype=np.int64)
        spans = token_spans(["".join(row) for row in parts], tokenizer_path(BYTE_BPE, tokenizer_dir))
        return pd.Series(list(tokens_per_section(*spans, np.cumsum(sizes) - sizes, rule).reshape(-1, len(fields))))

    return rows.withColumn("n_tokens", count(F.struct(*fields)))


def document_section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded whole."""
    return count_section_tokens(read_documents(spark, data_dir))
