"""Vectors of whole numbers in numpy, for operators that compare vectors exactly."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sums up to this size are exact in doubles.
EXACT = 2**53


def is_usable(vector: str) -> Column:
    """Whether the array column ``vector`` and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < F.lit(math.inf)), F.lit(False))


def whole_numbers(vectors: pa.ListArray, scale: int, width: int) -> np.ndarray:
    """``floor(scale * x)`` of every component as doubles, a row of ``width`` for each vector.

    Zeros follow a shorter vector.
    """
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    table = np.zeros((len(vectors), width))
    table[np.arange(width) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return table


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with the rows of ``b``, exact within 64-bit integers."""
    most = lambda rows: np.sqrt(np.einsum("ij,ij->i", rows, rows).max(initial=0))
    if most(a) * most(b) < EXACT:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row of whole numbers, the columns of the ``k`` highest, in any order; of equal ones the leftmost."""
    n = scores.shape[1]
    if n <= k:
        return np.tile(np.arange(n), (len(scores), 1))
    limit = EXACT if scores.dtype.kind == "f" else 2**63
    if (float(np.abs(scores).max(initial=0)) + 1) * n < limit:
        return np.argpartition(scores * n - np.arange(n), n - k, axis=1)[:, n - k :]
    return np.argsort(-scores, axis=1, kind="stable")[:, :k]
