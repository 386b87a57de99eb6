"""Removes passages that already stand earlier in the corpus.

A passage of ``window`` words is removed where the same words start earlier:
in a document of smaller id, or further up in the same one. The search doubles
the length it looks at. Runs of half a window are compared first, and only
runs that occur more than once are extended to whole windows; when none
survives, nothing is left to compare.

Half windows are thinned out without losing a repeat: of the half windows
inside one window only those with the smallest hash count (its anchors).
Equal windows have equal anchors, so a window whose anchors are unique is
unique itself.

Occurrences are compared by 64-bit hash. Every map task first compares the
occurrences it holds, then sends one of each hash to the hash's owner task, so
a passage that stands in a third of all documents is one message per map task.
Owners answer with positions, never with text, in one message for each shard of
documents.

Defined results for odd rows: a null or empty text has no words; a null id
counts as the largest one; rows that repeat id and text count as one document
and each return its result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import words as W
from spendscope.llm.common import LAST_ID, read_table, shuffle_partitions

MESSAGE = "owner int, shard int, places binary"
FLUSH_ENTRIES = 1 << 20
_NONE = np.uint64(2**64 - 1)

# One occurrence of a run of words. ``known`` marks a run that its sender has
# already found to be repeated.
ENTRY = np.dtype([("id", "<i8"), ("version", "<u2"), ("place", "<i4"), ("known", "?")])


def _sliding(values: np.ndarray, width: int, take: np.ufunc) -> np.ndarray:
    """``take`` (minimum or maximum) over each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = take(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return take(values[: len(values) - rest], values[rest:]) if rest else values


def _anchors(block: W.Block, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, half-window hashes, the smallest half-window hash of each
    window (none for windows that leave their text) and the anchor positions."""
    words = block.hashes()
    half = window // 2
    halves = W.run_hashes(words, half)
    width = window - half + 1
    if len(words) < window:
        return words, halves, halves[:0], np.zeros(0, dtype=np.int64)
    smallest = _sliding(halves, width, np.minimum)
    smallest = np.where(W.runs_inside(block.first, window, len(smallest)), smallest, 0)
    around = np.concatenate([np.zeros(width - 1, np.uint64), smallest, np.zeros(width - 1, np.uint64)])
    return words, halves, smallest, np.flatnonzero((_sliding(around, width, np.maximum) == halves) & (halves > 0))


def _pack(entries: np.ndarray, hashes: np.ndarray) -> bytes:
    order = np.lexsort((entries["place"], entries["id"]))
    entries = entries[order]
    steps = np.diff(entries["id"], prepend=np.int64(0))
    columns = (steps, entries["version"], entries["place"], entries["known"])
    packed = pa.compress(b"".join(np.ascontiguousarray(x).tobytes() for x in columns), codec="zstd", asbytes=True)
    return len(entries).to_bytes(8, "little") + len(packed).to_bytes(8, "little") + packed + hashes[order[: len(hashes)]].tobytes()


def _unpack(message: bytes) -> tuple[np.ndarray, np.ndarray]:
    n, end = int.from_bytes(message[:8], "little"), 16 + int.from_bytes(message[8:16], "little")
    rest = pa.decompress(message[16:end], decompressed_size=15 * n, codec="zstd", asbytes=True)
    entries = np.empty(n, dtype=ENTRY)
    entries["id"] = np.cumsum(np.frombuffer(rest, "<i8", n))
    entries["version"] = np.frombuffer(rest, "<u2", n, 8 * n)
    entries["place"] = np.frombuffer(rest, "<i4", n, 10 * n)
    entries["known"] = np.frombuffer(rest, "?", n, 14 * n)
    return entries, np.frombuffer(message, "<u8", offset=end)


def _addressed(to: np.ndarray, entries: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """One message for each address in ``to``."""
    order = np.argsort(to, kind="stable")
    to, entries = to[order], entries[order]
    hashes = hashes[order[: len(hashes)]]
    cuts = np.flatnonzero(np.append(True, to[1:] != to[:-1])) if len(to) else np.zeros(0, dtype=np.int64)
    ends = np.append(cuts[1:], len(to))
    return to[cuts], [_pack(entries[a:z], hashes[a:z]) for a, z in zip(cuts, ends, strict=False)]


def _to_shards(entries: np.ndarray, shards: int) -> tuple[np.ndarray, list[bytes]]:
    spread = W.mix(entries["id"].astype(np.uint64), np.zeros(len(entries), dtype=np.uint64))
    return _addressed((spread % np.uint64(shards)).astype(np.int32), entries, np.zeros(0, dtype=np.uint64))


def _by_document(table: pa.Table) -> pa.Table:
    """One row per document with its places as 32-bit integers."""
    found = np.concatenate([_unpack(m)[0] for m in table["places"].to_pylist()])
    found = found[np.lexsort((found["place"], found["version"], found["id"]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found["id"][1:] != found["id"][:-1]) | (found["version"][1:] != found["version"][:-1])
    heads = np.flatnonzero(new)
    offsets = (np.append(heads, len(found)) * 4).astype(np.int64)
    places = pa.py_buffer(np.ascontiguousarray(found["place"]).tobytes())
    places = pa.Array.from_buffers(pa.large_binary(), len(heads), [None, pa.py_buffer(offsets.tobytes()), places])
    return pa.table(
        {
            "id": pa.array(found["id"][heads]),
            "version": pa.array(found["version"][heads].astype(np.int32)),
            "found": places.cast(pa.binary()),
        }
    )


def _in_order(hashes: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both sorted by hash, then by place in the corpus; and where each hash starts."""
    order = np.lexsort((entries["place"], entries["version"], entries["id"], hashes))
    hashes, entries = hashes[order], entries[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return hashes, entries, new


def _repeats(new: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries whose hash occurs more than once."""
    return ~new | np.append(~new[1:], False)


def _later(new: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries that do not start where the first one of their hash starts."""
    if not len(entries):
        return new
    first = entries[np.flatnonzero(new)][np.cumsum(new) - 1]
    return (entries["id"] != first["id"]) | (entries["version"] != first["version"]) | (entries["place"] != first["place"])


class _Sender:
    """Compares the occurrences of one map task and addresses the rest to owners."""

    def __init__(self, owners: int, later_only: bool):
        # Two owners for each shard of documents: hashes outnumber documents.
        self.owners, self.shards, self.later_only = owners, owners // 2, later_only
        self.hashes: list[np.ndarray] = []
        self.entries: list[np.ndarray] = []
        self.held = 0

    def add(self, hashes: np.ndarray, ids: np.ndarray, versions: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        entries = np.zeros(len(hashes), dtype=ENTRY)
        entries["id"], entries["version"], entries["place"] = ids, versions, places
        self.hashes.append(hashes)
        self.entries.append(entries)
        self.held += len(hashes)
        if self.held >= FLUSH_ENTRIES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        hashes, entries, new = _in_order(np.concatenate(self.hashes), np.concatenate(self.entries))
        self.hashes, self.entries, self.held = [], [], 0
        told = (_later if self.later_only else _repeats)(new, entries)
        found = entries[told]
        if not self.later_only:
            entries["known"] = told
        hashes, entries = hashes[new], entries[new]
        # The high half of the product spreads hashes over owners evenly.
        to = ((hashes >> np.uint64(32)) * np.uint64(self.owners) >> np.uint64(32)).astype(np.int32)
        owners, messages = _addressed(to, entries, hashes)
        shards, decided = _to_shards(found, self.shards)
        # What is already decided rides along to any owner.
        anyone = np.arange(len(shards), dtype=np.int32) % self.owners
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([owners, anyone])),
                pa.array([None] * len(owners) + shards.tolist(), pa.int32()),
                pa.array(messages + decided, pa.binary()),
            ],
            names=["owner", "shard", "places"],
        )


def _half_window_messages(window: int, owners: int):
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(owners, later_only=False)
        for batch in batches:
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            for block in W.blocks(batch["text"]):
                _, halves, _, at = _anchors(block, window)
                text = np.searchsorted(block.first, at, side="right") - 1
                yield from sender.add(
                    halves[at], ids[block.rows][text], versions[block.rows][text], at - block.first[text]
                )
        yield from sender.flush()

    return send


def _window_messages(window: int, owners: int):
    """Whole windows around repeated half windows only."""

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(owners, later_only=True)
        half = window // 2
        for batch in batches:
            batch = batch.filter(batch["found"].is_valid())
            ids, versions, found = batch["id"].to_numpy(), batch["version"].to_numpy(), batch["found"]
            for block in W.blocks(batch["text"]):
                words, halves, smallest, _ = _anchors(block, window)
                if not len(smallest):
                    continue
                repeated = np.full(len(halves), _NONE)
                for i, row in enumerate(range(block.rows.start, block.rows.stop)):
                    at = np.frombuffer(found[row].as_py(), "<i4") + block.first[i]
                    at = at[at < min(block.first[i + 1], len(halves))]
                    repeated[at] = halves[at]
                at = np.flatnonzero((_sliding(repeated, window - half + 1, np.minimum) == smallest) & (smallest > 0))
                text = np.searchsorted(block.first, at, side="right") - 1
                whole = W.run_hashes(words, window)
                yield from sender.add(
                    whole[at], ids[block.rows][text], versions[block.rows][text], at - block.first[text]
                )
        yield from sender.flush()

    return send


def _judge(shards: int, later_only: bool):
    def judge(table: pa.Table) -> pa.Table:
        decided = table["shard"].is_valid()
        done = table.filter(decided).select(["shard", "places"])
        messages = [_unpack(m) for m in table.filter(pc.invert(decided))["places"].to_pylist()]
        if not messages:
            return done
        entries, hashes = (np.concatenate(x) for x in zip(*messages, strict=True))
        _, entries, new = _in_order(hashes, entries)
        found = entries[(_later if later_only else _repeats)(new, entries) & ~entries["known"]]
        to, answers = _to_shards(found, shards)
        return pa.concat_tables([done, pa.table({"shard": to, "places": answers}, schema=done.schema)])

    return judge


def _exchange(messages: DataFrame, owners: int, later_only: bool) -> DataFrame:
    """Places per document, one row each."""
    answers = messages.groupBy("owner").applyInArrow(_judge(owners // 2, later_only), "shard int, places binary")
    return answers.groupBy("shard").applyInArrow(_by_document, "id long, version int, found binary")


def _keep(window: int):
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept_texts = [], [], []
            for text, found in zip(batch["text"], batch["found"], strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                left = words
                if found.is_valid:
                    at = np.frombuffer(found.as_py(), "<i4")
                    at = at[at + window <= len(words)]
                    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    left = list(compress(words, (np.cumsum(change)[: len(words)] == 0).tolist()))
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept_texts.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept_texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return keep


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, ``n_removed`` and the ``kept``
    words, joined by one space, without passages of ``window`` or more words
    that also start earlier in the corpus."""
    owners = 2 * shuffle_partitions(docs.sparkSession)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.pmod(F.xxhash64("text"), F.lit(1 << 16)).cast("int").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    halves = _exchange(docs.select("id", "version", "text").mapInArrow(_half_window_messages(window, owners), MESSAGE), owners, False)
    # Both joins read the same shuffled documents.
    extended = docs.join(halves, ["id", "version"], "left").select("doc_id", "id", "version", "text", "found")
    windows = _exchange(extended.mapInArrow(_window_messages(window, owners), MESSAGE), owners, True)
    return (
        docs.join(windows, ["id", "version"], "left")
        .select("doc_id", "id", "version", "text", "found")
        .mapInArrow(_keep(window), "doc_id long, n_words long, n_removed long, kept string")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of what is left of every document once passages of 20 or more
    words that stand earlier in the corpus are removed."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))
