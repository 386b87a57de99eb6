"""Byte-level byte-pair encoding and decoding by an index of pair occurrences.

The texts of a partition are cut into segments, and every distinct segment of a
block is encoded once. All of them lie in one array of symbols, which starts as
their bytes. An index holds, for each pair that the vocabulary merges, all places
where the two symbols stand side by side. The pairs are merged in the order of
their rank, each at all its places at once, and the places of the pairs that this
creates are added to the index. A merge only creates pairs of later rank, so one
pass over the active ranks gives what merging word by word gives.

Defined results for odd rows: null counts as empty text, which has no tokens;
rows that repeat an id are encoded each; other columns are left out.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.common import read_table
from spendscope.llm.segments import segment_blocks, spread, taken, text_of

# How byte-level vocabularies split text before merging, as published with them.
SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
    r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
)

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@dataclass
class Vocabulary:
    """Merges by rank, and the bytes of every token id."""

    tokens: list[bytes]
    of_byte: np.ndarray
    merges: np.ndarray
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Reads a byte-level vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        ids, alphabet = content["model"]["vocab"], byte_alphabet()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (max(chain(ids.values(), special.values())) + 1)
        for token, i in ids.items():
            tokens[i] = bytes(alphabet[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], dtype=np.int64)
        of_byte = np.zeros(256, dtype=np.int32)
        for char, byte in alphabet.items():
            of_byte[byte] = ids[char]
        made = np.full(len(tokens), -1)
        made[merges[:, 2]] = np.arange(len(merges))
        if len(np.unique(merges[:, 2])) < len(merges) or (made[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError(f"{path} merges tokens before they are made")
        return cls(tokens, of_byte, merges, special)


class PairEncoder:
    """Encodes segments. With ``special`` the vocabulary's special tokens are
    recognised in texts; otherwise their strings are ordinary text."""

    def __init__(self, vocabulary: Vocabulary, special: bool = True):
        self.vocabulary = vocabulary
        self.width = len(vocabulary.tokens) + 1
        keys = self._keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        self.rank_type = np.min_scalar_type(len(keys))
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.split = regex.compile(SPLIT)
        self.special = vocabulary.special if special else {}
        self.apart = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        byte_pairs = self._keys(*(x.astype(np.int64) for x in np.meshgrid(vocabulary.of_byte, vocabulary.of_byte, indexing="ij")))
        self.byte_ranks = self._rank(byte_pairs.ravel()).reshape(256, 256)

    def _keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * self.width + right + 1

    def _rank(self, keys: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 for pairs that are never merged."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def _pieces(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """The bytes at which the pieces of all segments end, each piece being
        merged on its own, and the (end, id) of those that are special tokens."""
        # A segment of ASCII letters behind its first byte, if that is a space, is one piece.
        others = ~_LETTER[data]
        others[bounds[:-1]] &= data[bounds[:-1]] != 0x20
        mixed = np.flatnonzero(np.add.reduceat(others, bounds[:-1]) > 0)
        sizes = np.diff(bounds)[mixed]
        part = data[spread(bounds[mixed], sizes)]
        text = part.tobytes().decode()
        chars = np.append(np.flatnonzero((part & 0xC0) != 0x80), len(part))
        part_bounds = np.concatenate([[0], np.cumsum(sizes)])
        breaks = np.searchsorted(chars, part_bounds).tolist()
        marked = self.apart is not None and self.apart.search(text) is not None
        lengths, special = [], []
        for start, end in zip(breaks, breaks[1:], strict=False):
            for mark in self.apart.finditer(text, start, end) if marked else ():
                lengths += map(len, self.split.findall(text, start, mark.start()))
                special.append((len(lengths), self.special[mark.group()]))
                lengths.append(len(mark.group()))
                start = mark.end()
            lengths += map(len, self.split.findall(text, start, end))
        ends = chars[np.cumsum(np.array(lengths, dtype=np.int64))]
        of_segment = np.searchsorted(part_bounds, ends) - 1
        ends += bounds[mixed[of_segment]] - part_bounds[of_segment]
        last = np.zeros(len(data) + 1, dtype=bool)
        last[bounds[1:]] = last[ends] = True
        return np.flatnonzero(last), [(int(ends[i]), token) for i, token in special]

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids of all segments (none of them empty), the byte at which each
        token ends, counted through all segments, and each segment's number of tokens."""
        if not len(segments):
            return np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds, data = text_of(segments)
        data = data[: bounds[-1]]
        ends, special = self._pieces(data, bounds)
        starts = np.append(0, ends[:-1])
        n = len(data)
        # The last place stands for "outside the piece"; its symbol matches nothing.
        symbols = np.append(self.vocabulary.of_byte[data], -1).astype(np.int64)
        after, before = np.append(np.arange(1, n + 1), n), np.arange(-1, n)
        after[ends - 1] = n
        before[starts] = n
        inside = np.ones(n, dtype=bool)
        inside[ends - 1] = False
        for end, token in special:
            start = starts[np.searchsorted(ends, end)]
            symbols[start:end] = -1
            symbols[start] = token
            inside[start:end] = False
        places = np.flatnonzero(inside)
        self._merge(symbols, before, after, places, self.byte_ranks[data[places], data[places + 1]])
        kept = np.flatnonzero(symbols[:n] >= 0)
        return symbols[kept].astype(np.int32), np.append(kept[1:], n), np.diff(np.searchsorted(kept, bounds))

    def _merge(self, symbols: np.ndarray, before: np.ndarray, after: np.ndarray, places: np.ndarray, ranks: np.ndarray) -> None:
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray, ranks: np.ndarray) -> None:
            known = ranks >= 0
            places, ranks = places[known], ranks[known]
            if not len(ranks):
                return
            order = np.argsort(ranks.astype(self.rank_type), kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, start, end in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:], strict=False):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[start:end])

        add(places, ranks)
        merges = self.vocabulary.merges
        while active:
            rank = heapq.heappop(active)
            left, right, made = merges[rank].tolist()
            at = np.concatenate(index.pop(rank))
            # Places whose symbols an earlier merge has used drop out here.
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right and len(at) > 1:
                # Of places that overlap, every second one counts, from the left.
                at = np.unique(at)
                heads = np.append(True, after[at[:-1]] != at[1:])
                steps = np.arange(len(at))
                at = at[(steps - np.maximum.accumulate(np.where(heads, steps, 0))) % 2 == 0]
            if not len(at):
                continue
            used = after[at]
            following = after[used]
            symbols[at], symbols[used] = made, -1
            after[at], before[following] = following, at
            touched = np.concatenate([before[at], at])
            add(touched, self._rank(self._keys(symbols[touched], symbols[after[touched]])))


def _encode(vocabulary: Vocabulary):
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairEncoder(vocabulary)
        for batch in batches:
            for block in segment_blocks(batch["text"]):
                ids, _, counts = encoder.encode(block.distinct)
                first = np.cumsum(counts) - counts
                of_text = ids[spread(first[block.codes], counts[block.codes])]
                offsets = np.concatenate([[0], np.cumsum(block.per_text(counts))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][block.rows], pa.ListArray.from_arrays(offsets, of_text)], names=["doc_id", "ids"]
                )

    return encode


def _decode(tokens: list[bytes]):
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = pa.array(tokens, pa.large_binary())
        for batch in batches:
            ids = batch["ids"]
            offsets, data = taken(values, ids.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(ids.value_lengths().fill_null(0).to_numpy())])
            bounds = offsets[ends]
            texts = [data[a:z].tobytes().decode(errors="replace") for a, z in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return decode


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The token ``ids`` of each document's whole text."""
    return _texts(docs).mapInArrow(_encode(Vocabulary.read(vocabulary or default_vocabulary())), "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Adds the ``text`` that the ``ids`` of each row stand for. Bytes that are no
    UTF-8 become replacement characters; null ids give an empty text."""
    tokens = Vocabulary.read(vocabulary or default_vocabulary()).tokens
    return encoded.select("doc_id", "ids").mapInArrow(_decode(tokens), "doc_id long, ids array<int>, text string")


def round_trip(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encodes every document and decodes it again: the number of tokens, and
    SHA-256 digests of the comma-separated ids and of the decoded text."""
    table = Vocabulary.read(vocabulary or default_vocabulary())
    encode, decode = _encode(table), _decode(table.tokens)
    # One Python worker does both, a block of texts at a time.
    return _texts(docs).mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, text string").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return round_trip(read_table(spark, data_dir, "documents"))
