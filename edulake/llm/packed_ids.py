"""Word-aligned packing of token ids.

Each 64-bit word holds a selector in its top four bits and as many equally wide ids as
fit in the other sixty: from one of 60 bits to sixty of one bit. An id of more than 60
bits goes to a list of escapes, and its word holds the place in that list. Ids are packed
in blocks of :data:`BLOCK`, and the first word of each block is recorded, so any range
can be decoded alone and all words of a selector are decoded at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 256
#: How many ids a word holds, by selector; ids are ``60 // count`` bits wide.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
ESCAPE = len(COUNTS)

_SLACK = max(COUNTS)


#: Bit lengths of all 16-bit numbers.
_LENGTHS = np.repeat(np.arange(17, dtype=np.uint8), [1, *(1 << k for k in range(16))])


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    lengths = _LENGTHS[ids & np.uint64(0xFFFF)]
    for shift in (16, 32, 48):
        high = ids >> np.uint64(shift)
        if not high.any():
            break
        lengths = np.where(high > 0, _LENGTHS[high & np.uint64(0xFFFF)] + np.uint8(shift), lengths)
    return lengths


def _choose(widths: np.ndarray) -> np.ndarray:
    """The selector that packs most ids from each place; ``widths`` has a row per block and slack."""
    places = widths.shape[1] - _SLACK
    widest = {1: widths}
    for size in (2, 4, 8, 16, 32):
        half = widest[size // 2]
        widest[size] = np.maximum(half[:, : -(size // 2)], half[:, size // 2 :])
    chosen = np.full((len(widths), places), ESCAPE, dtype=np.uint8)
    for selector in reversed(range(len(COUNTS))):
        count = COUNTS[selector]
        size = 1 << (count.bit_length() - 1)
        # Two overlapping runs cover the ids of a word.
        run = np.maximum(widest[size][:, :places], widest[size][:, count - size : count - size + places])
        chosen[run <= 60 // count] = selector
    return chosen


@dataclass
class PackedIds:
    """Packed ids: their number, the words, the first word of each block, and the escapes."""

    size: int
    words: np.ndarray
    blocks: np.ndarray
    escapes: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray) -> "PackedIds":
        ids = np.ascontiguousarray(ids, dtype=np.uint64)
        n_blocks = -(-len(ids) // BLOCK)
        table = np.zeros((n_blocks, BLOCK + _SLACK), dtype=np.uint64)
        padded = np.zeros(n_blocks * BLOCK, dtype=np.uint64)
        padded[: len(ids)] = ids
        table[:, :BLOCK] = padded.reshape(-1, BLOCK)
        chosen = _choose(_bit_lengths(table))
        counts = np.array([*COUNTS, 1])
        # All blocks take their next word together.
        ends = np.full(n_blocks, BLOCK)
        if n_blocks:
            ends[-1] = len(ids) - BLOCK * (n_blocks - 1)
        open_blocks, at, taken = np.arange(n_blocks), np.zeros(n_blocks, dtype=np.int64), []
        while len(open_blocks):
            selector = chosen[open_blocks, at]
            taken.append((open_blocks, at, selector))
            at = at + counts[selector]
            rest = at < ends[open_blocks]
            open_blocks, at = open_blocks[rest], at[rest]
        block, place, selector = (np.concatenate(x) for x in zip(*taken)) if taken else (np.zeros(0, dtype=np.int64),) * 3
        order = np.argsort(block, kind="stable")
        block, selector = block[order], selector[order]
        source = block * table.shape[1] + place[order]
        flat, words, escapes = table.reshape(-1), selector.astype(np.uint64) << np.uint64(60), np.zeros(0, dtype=np.uint64)
        for number, count in enumerate(COUNTS):
            rows = np.flatnonzero(selector == number)
            for k in range(count):
                words[rows] |= flat[source[rows] + k] << np.uint64(k * (60 // count))
        rows = np.flatnonzero(selector == ESCAPE)
        if len(rows):
            escapes = flat[source[rows]]
            words[rows] |= np.arange(len(rows), dtype=np.uint64)
        return cls(len(ids), words, np.searchsorted(block, np.arange(n_blocks)).astype(np.uint32), escapes)

    def unpack(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, reading only the blocks that hold them."""
        stop = self.size if stop is None else min(stop, self.size)
        if start >= stop:
            return np.zeros(0, dtype=np.uint64)
        first, last = start // BLOCK, (stop - 1) // BLOCK + 1
        edges = np.append(self.blocks, len(self.words)).astype(np.int64)
        words = self.words[edges[first] : edges[last]]
        per_block = np.diff(edges[first : last + 1])
        selector = (words >> np.uint64(60)).astype(np.int64)
        counts = np.array([*COUNTS, 1])[selector]
        before = np.cumsum(counts) - counts
        heads = edges[first:last] - edges[first]
        target = before + np.repeat(np.arange(last - first) * (BLOCK + _SLACK) - before[heads], per_block)
        out = np.zeros((last - first) * (BLOCK + _SLACK), dtype=np.uint64)
        for number, count in enumerate(COUNTS):
            rows = np.flatnonzero(selector == number)
            width = 60 // count
            for k in range(count):
                out[target[rows] + k] = (words[rows] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
        rows = np.flatnonzero(selector == ESCAPE)
        if len(rows):
            out[target[rows]] = self.escapes[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
        return out.reshape(-1, BLOCK + _SLACK)[:, :BLOCK].reshape(-1)[start - first * BLOCK : stop - first * BLOCK]
