"""Counts the tokens of many texts under a fixed public byte-pair vocabulary.

Texts are cut at white space first; each distinct word is encoded once and its
count remembered, which gives the same total as encoding whole texts as long as
a word's own characters are no white space.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken

from spendscope.llm import words as W

# How the vocabulary splits text before merging bytes, as published with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 1_000_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class TokenCounter:
    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.spaces: dict[bytes, int] = {b"": 0, b" ": 1}

    @staticmethod
    def read_ranks(path: str) -> dict[bytes, int]:
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}

    def _space(self, run: bytes) -> int:
        if run not in self.spaces:
            if len(self.spaces) > 10_000:
                self.spaces = {b"": 0, b" ": 1}
            self.spaces[run] = len(self.encoding.encode_ordinary(run.decode()))
        return self.spaces[run]

    def count(self, texts: pa.Array) -> np.ndarray:
        totals = np.zeros(len(texts), dtype=np.int64)
        for block in W.blocks(texts):
            n = len(block.first) - 1
            text = block.text_of_word()
            offsets = np.concatenate([[0], np.cumsum(self._lengths(texts, block))])
            # White space before each word and after the last one of each text.
            begins = np.concatenate([[0], block.ends]) if len(text) else np.zeros(1, np.int64)
            before = np.maximum(begins[:-1], offsets[text]) if len(text) else begins[:0]
            spaced = (block.starts > before) & (block.data[np.maximum(block.starts - 1, 0)] == 0x20)
            found = np.zeros(n, dtype=np.int64)
            for i in np.flatnonzero(block.starts - before - spaced > 0):
                found[text[i]] += self._space(block.data[before[i] : block.starts[i] - spaced[i]].tobytes())
            tails = offsets[:-1].copy()
            some = block.n_words > 0
            tails[some] = block.ends[block.first[1:][some] - 1]
            for i in np.flatnonzero(offsets[1:] > tails):
                found[i] += self._space(block.data[tails[i] : offsets[i + 1]].tobytes())
            hashes, at, which = np.unique(
                W.mix(block.hashes(), spaced.astype(np.uint64)), return_index=True, return_inverse=True
            )
            new = ~np.isin(hashes, self.words, assume_unique=True)
            if len(self.words) + new.sum() > REMEMBERED_WORDS:
                self.words, self.counts, new = self.words[:0], self.counts[:0], np.ones(len(hashes), dtype=bool)
            fresh = [(" " if spaced[i] else "") + block.word(i).decode() for i in at[new]]
            lengths = [len(self.encoding.encode_ordinary(word)) for word in fresh]
            known = np.concatenate([self.words, hashes[new]])
            order = np.argsort(known)
            self.words, self.counts = known[order], np.concatenate([self.counts, np.array(lengths, np.int64)])[order]
            of_word = self.counts[np.searchsorted(self.words, hashes)][which] if len(which) else np.zeros(0)
            totals[block.rows] = found + np.bincount(text, of_word, n).astype(np.int64)
        return totals

    @staticmethod
    def _lengths(texts: pa.Array, block: W.Block) -> np.ndarray:
        offsets, _ = W.text_buffers(texts)
        return np.diff(offsets[block.rows.start : block.rows.stop + 1])
