"""Words of many texts at once, as numpy arrays over Arrow's text buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. All of them are ASCII, so UTF-8 bytes can be split
without decoding. Every word is represented by a 64-bit hash of its bytes,
and a run of words by the hash of two shorter runs; the helpers work on blocks
of a few megabytes, whatever the size of a batch or a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 22

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Keeps the first n bytes of a little-endian 8-byte load.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_S29, _S32 = np.uint64(29), np.uint64(32)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two, order-sensitive."""
    h = a * _M1
    h ^= h >> _S32
    h += b
    h *= _M2
    h ^= h >> _S29
    return h


@dataclass
class Block:
    """Words of consecutive texts. ``first[i]:first[i + 1]`` are the words of
    text ``i``; ``starts`` and ``ends`` are byte positions in ``data``."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int64), self.n_words)

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word."""
        padded = np.concatenate([self.data, np.zeros(8, dtype=np.uint8)])
        loads = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
        left = self.ends - self.starts
        out = mix(left.astype(np.uint64), loads[self.starts] & _KEEP[np.minimum(left, 8)])
        more = np.flatnonzero(left > 8)
        at = 8
        while len(more):
            rest = left[more] - at
            out[more] = mix(out[more], loads[self.starts[more] + at] & _KEEP[np.minimum(rest, 8)])
            at += 8
            more = more[rest > 8]
        return out

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = pc.fill_null(texts, b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return offsets, np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)


def blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into words, a block of whole texts at a time. A text
    longer than ``block_bytes`` makes a block of its own."""
    if not len(texts):
        return
    offsets, data = text_buffers(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        part = data[offsets[row] : offsets[end]]
        part = _LOWER[part] if lower else part
        bounds = offsets[row : end + 1] - offsets[row]
        inside = ~_SEPARATOR[part]
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(part))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        starts = np.flatnonzero(begins)
        yield Block(slice(row, end), part, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))
        row = end


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, by position of its first word,
    built from runs of half that length. Runs near the end of ``words`` that
    would reach beyond it are left out."""
    if length == 1:
        return words
    half = length // 2
    if len(words) < length:
        return words[:0]
    part = run_hashes(words, half)
    n = len(words) - length + 1
    if length % 2 == 0:
        return mix(part[:n], part[half : half + n])
    return mix(mix(part[:n], part[half : half + n]), words[length - 1 : length - 1 + n])


def runs_inside(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of the first ``n`` runs of ``length`` words lie within one text."""
    room = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    return room >= length
