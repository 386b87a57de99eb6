"""Cuts texts into segments that tokenizers treat independently.

A segment ends where a single space stands between two characters that are no
white space; the space opens the next segment. No token of the vocabularies used
here reaches across such a place, so each distinct segment has to be encoded once
and its tokens can be put in place wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendscope.llm.words import text_buffers

BLOCK_BYTES = 1 << 23

# White space beyond ASCII, by the number of its bytes in UTF-8.
WIDE_SPACES = {2: (0x85, 0xA0), 3: (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)}


def _table(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_ASCII_SPACE = _table([0x20, *range(0x09, 0x0E)])
_LEADS = {n: _table(chr(c).encode()[0] for c in codes) for n, codes in WIDE_SPACES.items()}
_CODES = {n: np.array([int.from_bytes(chr(c).encode()) for c in codes]) for n, codes in WIDE_SPACES.items()}


@dataclass
class SegmentBlock:
    """Consecutive texts as segments: ``codes[first[i]:first[i + 1]]`` name the
    segments of text ``i`` among ``distinct``."""

    rows: slice
    codes: np.ndarray
    first: np.ndarray
    distinct: pa.Array

    def per_text(self, of_segment: np.ndarray) -> np.ndarray:
        """Adds up a number that is known for each distinct segment."""
        sums = np.concatenate([[0], np.cumsum(of_segment[self.codes])])
        return sums[self.first[1:]] - sums[self.first[:-1]]


def text_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a large binary array that starts at its buffers' start."""
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1), np.frombuffer(data or b"", np.uint8)


def taken(values: pa.Array, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of the binary ``values`` at the given places, one after the other."""
    return text_of(values.take(pa.array(at)))


def spread(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``first[i]``, ``first[i] + 1``, ... of runs of ``counts[i]``."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + counts, counts)


def white_space(data: np.ndarray) -> np.ndarray:
    """Marks every byte that belongs to a white-space character."""
    white = _ASCII_SPACE[data]
    for width, codes in _CODES.items():
        leads = np.flatnonzero(_LEADS[width][data[: len(data) - width + 1]])
        value = np.zeros(len(leads), dtype=np.int64)
        for i in range(width):
            value = value << 8 | data[leads + i]
        leads = leads[np.isin(value, codes)]
        for i in range(width):
            white[leads + i] = True
    return white


def segment_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, behind_space: bool = False) -> Iterator[SegmentBlock]:
    """Cut a text column, a block of whole texts at a time; null counts as empty.
    A text longer than ``block_bytes`` makes a block of its own. ``behind_space``
    puts a space before every text that isn't empty."""
    if not len(texts):
        return
    offsets, data = text_buffers(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        part = data[offsets[row] : offsets[end]]
        bounds = offsets[row : end + 1] - offsets[row]
        if behind_space:
            some = bounds[1:] > bounds[:-1]
            part = np.insert(part, bounds[:-1][some], 0x20)
            bounds = bounds + np.concatenate([[0], np.cumsum(some)])
        solid = ~white_space(part)
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[1:-2] = (part[1:-1] == 0x20) & solid[:-2] & solid[2:]
        cut[bounds] = True
        cuts = np.flatnonzero(cut)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(part))]
        found = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        yield SegmentBlock(slice(row, end), found.indices.to_numpy(), np.searchsorted(cuts, bounds), found.dictionary)
        row = end
