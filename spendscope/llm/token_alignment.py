"""Aligns the tokens of two tokenizers over the same text.

The first tokenizer is a byte-level byte-pair vocabulary, the second a piece model
with byte fallback. Where a token of both ends at the same byte, the text is cut
into groups; tokens of one group are linked.

Both token rows are written as incidence matrices of tokens by bytes. Their
product has a cell for each pair of tokens that share bytes, and shows where a
group ends: where no token of the second row reaches from one token of the first
into the next. Incidence matrices of token ids by groups then give, as their
product, the number of links of each pair of ids. All this is done once for every
distinct segment of a block of texts.

How many documents link a pair of ids is counted over the whole corpus. Blocks send
the pairs they hold, each with its number of documents, to the pairs' owners as
compressed lists. Owners add them up and answer with the totals, so a pair
that stands in every document is one entry per block. What is kept per block fits
its texts; only the highest count of each id of the first vocabulary, as many
numbers as that has tokens, is known to every task.

Defined results for odd rows: texts that are null, empty or that a tokenizer
changes have no tokens, and zeros in all columns; rows that repeat an id are
aligned each and count as separate documents; other columns are left out.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import words as W
from spendscope.llm.byte_pairs import PairEncoder, Vocabulary, default_vocabulary
from spendscope.llm.common import read_table, written
from spendscope.llm.segments import SegmentBlock, segment_blocks, spread, taken, text_of
from spendscope.llm.sparse_rows import SparseRows

BLOCK_BYTES = 1 << 22
PAIRS_PER_OWNER = 4_000_000
OF_TEXT = ("n_a", "n_b", "n_groups", "n_links")


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Encodes segments that begin with a space by a piece model, which adds that
    space itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.tokens = pa.array([self._bytes(i) for i in pieces], pa.large_binary())

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all segments, and each segment's number of tokens."""
        texts = [segment[1:].decode() for segment in segments.to_pylist()]
        found = self.model.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((i for ids in found for i in ids), np.int64, int(counts.sum())), counts


@dataclass
class Aligned:
    """Distinct segments with the numbers of their tokens, groups and links, their
    groups as text, and the links of each by pair of ids. ``usable`` is false for
    segments that a tokenizer changes; they have no tokens."""

    usable: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: pa.Array
    pairs: np.ndarray
    links: SparseRows


def group_tokens(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of two rows that cover the same bytes, given the
    number of bytes of each token."""

    def incidence(sizes: np.ndarray) -> SparseRows:
        n = int(sizes.sum())
        return SparseRows(np.concatenate([[0], np.cumsum(sizes)]), np.arange(n), np.ones(n, dtype=np.int64), n)

    overlap = incidence(a_sizes).times(incidence(b_sizes).transposed())
    lowest, highest = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
    of_a = np.cumsum(np.append(False, highest[:-1] < lowest[1:])[: len(lowest)])
    of_b = np.zeros(len(b_sizes), dtype=np.int64)
    of_b[overlap.columns] = of_a[overlap.rows()]
    return of_a, of_b


def shared_groups(a_ids: np.ndarray, a_groups: np.ndarray, b_ids: np.ndarray, b_groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of ids that stand in a common group: the positions of one token of
    either row with these ids, and the pair's number of links in that group."""
    n = int(a_groups[-1]) + 1 if len(a_groups) else 0

    def by_group(ids: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, SparseRows]:
        # A row for each id of each group, so that rows of different groups never meet.
        width = int(ids.max(initial=0)) + 1
        keys, counts = np.unique(groups * width + ids, return_counts=True)
        return keys % width, SparseRows.of(np.arange(len(keys)), keys // width, counts, len(keys), n)

    a_rows, a = by_group(a_ids, a_groups)
    b_rows, b = by_group(b_ids, b_groups)
    links = a.times(b.transposed())
    rows = links.rows()
    return a.columns[rows], a_rows[rows], b_rows[links.columns], links.values


class Aligner:
    def __init__(self, vocabulary: Vocabulary, model: bytes):
        self.first = PairEncoder(vocabulary, special=False)
        self.second = PieceEncoder(model)
        n = max(len(vocabulary.tokens), len(self.second.tokens))
        # Every id followed by each of the three signs that may stand behind it.
        self.written = pa.array([f"{i}{sign}".encode() for sign in ",|;" for i in range(n)], pa.large_binary())
        self.n_ids = n

    def align(self, segments: pa.Array) -> Aligned:
        bounds, data = text_of(segments)
        a_ids, a_ends, n_a = self.first.encode(segments)
        b_ids, n_b = self.second.encode(segments)
        b_offsets, b_data = taken(self.second.tokens, b_ids)
        # Segments whose pieces stand for other bytes than their own.
        b_bounds = b_offsets[np.concatenate([[0], np.cumsum(n_b)])]
        usable = np.diff(b_bounds) == np.diff(bounds)
        sizes = np.diff(bounds) * usable
        differ = data[spread(bounds[:-1], sizes)] != b_data[spread(b_bounds[:-1], sizes)]
        wrong = np.repeat(np.arange(len(sizes)), sizes)[differ]
        usable[wrong] = False
        keep_a, keep_b = np.repeat(usable, n_a), np.repeat(usable, n_b)
        a_sizes, b_sizes = np.diff(a_ends, prepend=0)[keep_a], np.diff(b_offsets)[keep_b]
        a_ids, b_ids = a_ids[keep_a].astype(np.int64), b_ids[keep_b]
        n_a, n_b = n_a * usable, n_b * usable
        a_groups, b_groups = group_tokens(a_sizes, b_sizes)
        segment_of = np.zeros(int(a_groups[-1]) + 1 if len(a_groups) else 0, dtype=np.int64)
        segment_of[a_groups] = np.repeat(np.arange(len(n_a)), n_a)
        n_groups = np.bincount(segment_of, minlength=len(n_a))
        group, a_of, b_of, links = shared_groups(a_ids, a_groups, b_ids, b_groups)
        pairs, which = np.unique(a_of << 32 | b_of, return_inverse=True)
        return Aligned(
            usable,
            n_a,
            n_b,
            n_groups,
            self._groups_text(a_ids, a_groups, b_ids, b_groups, np.cumsum(n_a + n_b)),
            pairs,
            SparseRows.of(segment_of[group], which, links, len(n_a), max(len(pairs), 1)),
        )

    def _groups_text(
        self, a_ids: np.ndarray, a_groups: np.ndarray, b_ids: np.ndarray, b_groups: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Each segment's groups as ``a1,a2|b1;a3|b2,b3;``, with ids in order."""

        def signed(ids: np.ndarray, groups: np.ndarray, last_sign: int) -> np.ndarray:
            last = np.append(groups[1:] != groups[:-1], True)[: len(groups)]
            return ids + self.n_ids * last_sign * last

        order = np.argsort(np.concatenate([2 * a_groups, 2 * b_groups + 1]), kind="stable")
        offsets, data = taken(self.written, np.concatenate([signed(a_ids, a_groups, 1), signed(b_ids, b_groups, 2)])[order])
        offsets = offsets[np.concatenate([[0], ends])]
        return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, all first bytes before all second ones."""
    planes = np.ascontiguousarray(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<i8").ravel()


def _documents_per_pair(block: SegmentBlock, aligned: Aligned, whole: np.ndarray) -> np.ndarray:
    """In how many texts of the block each pair of ids is linked."""
    documents = np.zeros(len(aligned.pairs), dtype=np.int64)
    last = np.zeros(len(aligned.pairs), dtype=np.int64)
    starts, counts = aligned.links.starts, np.diff(aligned.links.starts)
    for i in np.flatnonzero(whole).tolist():
        codes = np.unique(block.codes[block.first[i] : block.first[i + 1]])
        pairs = aligned.links.columns[spread(starts[codes], counts[codes])]
        # Of equal pairs, only that written last finds its own place again.
        places = np.arange(len(pairs))
        last[pairs] = places
        documents[pairs[last[pairs] == places]] += 1
    return documents


BLOCK = pa.schema(
    [("block", pa.int64()), ("doc_id", pa.list_(pa.int64()))]
    + [(name, pa.list_(pa.int64())) for name in (*OF_TEXT, "n_segments")]
    + [("groups_sha256", pa.list_(pa.string()))]
    + [(name, pa.binary()) for name in ("segments", "link_counts", "link_pairs", "links", "pairs", "documents")]
    + [("n_pairs", pa.int64())]
)
BLOCKS = (
    "block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "n_segments array<long>, groups_sha256 array<string>, segments binary, link_counts binary, link_pairs binary, "
    "links binary, pairs binary, documents binary, n_pairs long"
)
MESSAGES = "owner int, block long, pairs binary, documents binary"
REPLIES = "owner int, block long, documents binary, highest array<struct<id:int,documents:long>>"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _aligned_blocks(
    aligner: Aligner, texts: pa.Array
) -> Iterator[tuple[SegmentBlock, Aligned, np.ndarray, list[memoryview]]]:
    """Blocks of texts with their aligned segments, which texts have tokens, and
    each text's groups."""
    for block in segment_blocks(texts, BLOCK_BYTES, behind_space=True):
        found = aligner.align(block.distinct)
        whole = (block.per_text(~found.usable) == 0) & (np.diff(block.first) > 0)
        offsets, groups = taken(found.groups, block.codes)
        bounds = offsets[block.first].tolist()
        ends = [z - 1 if ok else a for a, z, ok in zip(bounds, bounds[1:], whole.tolist(), strict=False)]
        yield block, found, whole, [groups[a:z].data for a, z in zip(bounds, ends, strict=False)]


def _groups(vocabulary: Vocabulary, model: bytes):
    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, model)
        for batch in batches:
            for block, _, _, texts in _aligned_blocks(aligner, batch["text"]):
                columns = [batch["doc_id"][block.rows], pa.array([str(t, "ascii") for t in texts], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "groups"])

    return groups


def _align(vocabulary: Vocabulary, model: bytes):
    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary, model)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block, found, whole, groups in _aligned_blocks(aligner, batch["text"]):
                n_links = found.links.times_vector(np.ones(found.links.width, dtype=np.int64))
                row = {name: block.per_text(x) * whole for name, x in zip(OF_TEXT, (found.n_a, found.n_b, found.n_groups, n_links), strict=True)}
                row |= {
                    "block": number,
                    "doc_id": batch["doc_id"][block.rows],
                    "n_segments": np.diff(block.first) * whole,
                    "groups_sha256": [hashlib.sha256(g).hexdigest() if len(g) else "" for g in groups],
                    "segments": packed(block.codes[np.repeat(whole, np.diff(block.first))]),
                    "link_counts": packed(np.diff(found.links.starts)),
                    "link_pairs": packed(found.links.columns),
                    "links": packed(found.links.values),
                    "pairs": packed(found.pairs),
                    "documents": packed(_documents_per_pair(block, found, whole)),
                    "n_pairs": len(found.pairs),
                }
                number += 1
                yield pa.RecordBatch.from_arrays([pa.array([row[f.name]], f.type) for f in BLOCK], schema=BLOCK)

    return align


def _owner(pairs: np.ndarray, owners: int) -> np.ndarray:
    return (W.mix(pairs.astype(np.uint64), np.zeros(len(pairs), dtype=np.uint64)) % np.uint64(owners)).astype(np.int64)


def _to_owners(owners: int):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, documents = unpacked(row["pairs"]), unpacked(row["documents"])
                to = _owner(pairs, owners)
                held = np.unique(to)
                yield pa.RecordBatch.from_pydict(
                    {
                        "owner": pa.array(held, pa.int32()),
                        "block": pa.array([row["block"]] * len(held), pa.int64()),
                        "pairs": pa.array([packed(pairs[to == o]) for o in held], pa.binary()),
                        "documents": pa.array([packed(documents[to == o]) for o in held], pa.binary()),
                    }
                )

    return send


def _total(messages: pa.Table) -> pa.Table:
    """Answers every message with the totals of its pairs. The first answer also
    carries the highest total of each first id that the owner holds."""
    lists = [unpacked(m) for m in messages["pairs"].to_pylist()]
    pairs, which = np.unique(np.concatenate(lists), return_inverse=True)
    counts = np.concatenate([unpacked(m) for m in messages["documents"].to_pylist()])
    totals = np.zeros(len(pairs), dtype=np.int64)
    np.add.at(totals, which, counts)
    firsts, heads = np.unique(pairs >> 32, return_index=True)
    highest = np.maximum.reduceat(totals, heads).tolist()
    ends = np.cumsum([len(x) for x in lists])
    answers = [packed(totals[w]) for w in np.split(which, ends[:-1])]
    first = [{"id": i, "documents": n} for i, n in zip(firsts.tolist(), highest, strict=True)]
    return pa.table(
        {
            "owner": messages["owner"],
            "block": messages["block"],
            "documents": pa.array(answers, pa.binary()),
            "highest": pa.array([first] + [None] * (len(lists) - 1), pa.list_(pa.struct([("id", pa.int32()), ("documents", pa.int64())]))),
        }
    )


def _score(highest: np.ndarray, owners: int):
    """Adds up the counts of each document's links, segment by segment."""

    def score(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        row = blocks.to_pylist()[0]
        pairs, starts = unpacked(row["pairs"]), np.concatenate([[0], np.cumsum(unpacked(row["link_counts"]))])
        links = SparseRows(starts, unpacked(row["link_pairs"]), unpacked(row["links"]), max(len(pairs), 1))
        to = _owner(pairs, owners)
        totals = np.zeros(len(pairs), dtype=np.int64)
        for reply in replies.select(["owner", "documents"]).to_pylist():
            totals[to == reply["owner"]] = unpacked(reply["documents"])
        segments = unpacked(row["segments"])
        ends = np.concatenate([[0], np.cumsum(np.array(row["n_segments"], dtype=np.int64))])

        def per_text(of_pair: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(links.times_vector(of_pair)[segments])])[ends]
            return sums[1:] - sums[:-1]

        columns = {name: row[name] for name in ("doc_id", *OF_TEXT)}
        columns |= {"n_best": per_text((totals == highest[pairs >> 32]).astype(np.int64)), "count_sum": per_text(totals)}
        columns = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        return pa.table(columns | {"groups_sha256": pa.array(row["groups_sha256"], pa.string())})

    return score


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_groups(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each document's groups as text: the first tokenizer's ids, a bar and the
    second one's, as in ``a1,a2|b1;a3|b2,b3``."""
    run = _groups(Vocabulary.read(vocabulary or default_vocabulary()), _read(pieces or default_pieces()))
    return _texts(docs).mapInArrow(run, "doc_id long, groups string")


def align_tokens(docs: DataFrame, vocabulary: str | None = None, pieces: str | None = None) -> DataFrame:
    """Per document the numbers of tokens, groups and links; how many links join an
    id of the first vocabulary to a partner that as many documents link it to as any
    other (``n_best``); the sum over its links of the documents that link the same
    two ids (``count_sum``); and a digest of its groups."""
    table = Vocabulary.read(vocabulary or default_vocabulary())
    blocks = written(_texts(docs).mapInArrow(_align(table, _read(pieces or default_pieces())), BLOCKS), "aligned")
    owners = max(1, -(-(blocks.agg(F.sum("n_pairs")).first()[0] or 0) // PAIRS_PER_OWNER))
    messages = blocks.where("n_pairs > 0").select("block", "pairs", "documents").mapInArrow(_to_owners(owners), MESSAGES)
    replies = written(messages.groupBy("owner").applyInArrow(_total, REPLIES), "link_totals")
    # One number for each id of the vocabulary, however large the corpus is.
    highest = np.zeros(len(table.tokens), dtype=np.int64)
    for row in replies.select(F.inline("highest")).groupBy("id").agg(F.max("documents").alias("documents")).collect():
        highest[row["id"]] = row["documents"]
    answers = replies.select("block", "owner", "documents")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(highest, owners), ALIGNED)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens under two public vocabularies, aligned."""
    return align_tokens(read_table(spark, data_dir, "documents"))
