"""Exact duplicates, found by exchanging compressed fingerprints.

Every document gets a fingerprint of its text without white space. Documents
are dealt into blocks; a block sends its sorted fingerprints, as Golomb-coded
differences, to the tasks that own their ranges and gets back one bit for each:
does another block have it too? Only documents whose bit is set (or whose block
holds the fingerprint twice) are suspects, and only their texts are shuffled,
grouped by all of their bytes.

A fingerprint is sent once per block, however many copies the block holds, and
copies are counted before they are shuffled.

Defined results for odd rows: null text counts as empty; a null id counts as
the largest one; of rows that repeat id and text one is kept; other columns are
ignored, or passed on by ``drop_duplicates``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.common import LAST_ID, read_table, shuffle_partitions, spread_join, written

WHITE_SPACE = b" \t\n\v\f\r"
# Bits of a fingerprint beyond those that number the documents: one suspect in
# 2**16 shares its fingerprint by chance, and the comparison of bytes clears it.
SPARE_BITS = 16


def golomb_encode(values: np.ndarray, width: int) -> bytes:
    """Sorted distinct integers below 2**width as differences: the quotients by a
    power of two in unary, then the remainders."""
    steps = np.diff(values, prepend=np.uint64(0)).astype(np.uint64)
    rest = max(0, width - int(len(values)).bit_length())
    quotients = (steps >> np.uint64(rest)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), dtype=np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    bits = (steps[:, None] >> np.arange(rest, dtype=np.uint64)) & np.uint64(1)
    head = len(values).to_bytes(4, "little") + bytes([rest]) + len(unary).to_bytes(5, "little")
    return head + np.packbits(unary).tobytes() + np.packbits(bits.astype(np.uint8)).tobytes()


def golomb_decode(code: bytes) -> np.ndarray:
    n, rest, length = int.from_bytes(code[:4], "little"), code[4], int.from_bytes(code[5:10], "little")
    cut = 10 + (length + 7) // 8
    stops = np.flatnonzero(np.unpackbits(np.frombuffer(code[10:cut], np.uint8), count=length))
    quotients = np.diff(stops, prepend=-1) - 1
    bits = np.unpackbits(np.frombuffer(code[cut:], np.uint8), count=n * rest).reshape(n, rest)
    steps = (quotients.astype(np.uint64) << np.uint64(rest)) + (
        bits.astype(np.uint64) << np.arange(rest, dtype=np.uint64)
    ).sum(axis=1, dtype=np.uint64)
    return np.cumsum(steps, dtype=np.uint64)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, marks = [], []
        for text in batch["text"]:
            digest = hashlib.sha256(text.as_buffer().to_pybytes().translate(None, WHITE_SPACE))
            digests.append(digest.hexdigest())
            marks.append(int.from_bytes(digest.digest()[:8], "big") >> 1)
        yield pa.RecordBatch.from_arrays(
            [*[batch[c] for c in ("doc_id", "id", "version", "n_points")], pa.array(digests, pa.string()), pa.array(marks, pa.int64())],
            names=["doc_id", "id", "version", "n_points", "text_sha256", "mark"],
        )


def _without_white_space(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bare = [t.as_buffer().to_pybytes().translate(None, WHITE_SPACE) for t in batch["text"]]
        columns = [batch[c] for c in ("id", "version", "n_points", "text_sha256")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(bare, pa.binary())], names=["id", "version", "n_points", "text_sha256", "bare"]
        )


def _marks(table: pa.Table, width: int) -> np.ndarray:
    return table["mark"].to_numpy().astype(np.uint64) >> np.uint64(63 - width)


def _send(width: int, owners: int):
    def send(key: tuple, table: pa.Table) -> pa.Table:
        marks = np.unique(_marks(table, width))
        to = (marks * np.uint64(owners) >> np.uint64(width)).astype(np.int32)
        cuts = np.flatnonzero(np.append(True, to[1:] != to[:-1]))
        codes = [golomb_encode(marks[a:z], width) for a, z in zip(cuts, [*cuts[1:], len(marks)], strict=True)]
        return pa.table(
            {"owner": pa.array(to[cuts]), "block": pa.array([key[0].as_py()] * len(cuts), pa.int32()), "code": codes}
        )

    return send


def _answer(table: pa.Table) -> pa.Table:
    """For each block, a bitmap over the fingerprints it sent."""
    sent = [golomb_decode(code) for code in table["code"].to_pylist()]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = [np.packbits(counts[np.searchsorted(values, s)] > 1).tobytes() for s in sent]
    return pa.table({"owner": table["owner"], "block": table["block"], "bits": pa.array(shared, pa.binary())})


def _suspects(width: int, owners: int):
    def pick(key: tuple, documents: pa.Table, answers: pa.Table) -> pa.Table:
        marks = _marks(documents, width)
        values, which, counts = np.unique(marks, return_inverse=True, return_counts=True)
        shared = counts > 1
        to = (values * np.uint64(owners) >> np.uint64(width)).astype(np.int32)
        for owner, bits in zip(answers["owner"].to_pylist(), answers["bits"].to_pylist(), strict=True):
            a, z = np.searchsorted(to, [owner, owner + 1])
            shared[a:z] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=z - a).astype(bool)
        return documents.select(["id", "version", "text_sha256"]).filter(pa.array(shared[which]))

    return pick


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``. Texts are equal when they are the same but for
    white space; the longest original stays, then the smallest id. ``id``,
    ``version`` and ``copy`` tell apart rows that repeat an id."""
    spark = docs.sparkSession
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64("text").alias("version"),
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_points"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    features = written(
        docs.mapInArrow(_features, "doc_id long, id long, version long, n_points long, text_sha256 string, mark long"),
        "fingerprints",
    )
    parts = shuffle_partitions(spark)
    width = min(63, max(1, features.count()).bit_length() + SPARE_BITS)
    blocks = features.select(
        "id", "version", "text_sha256", "mark", F.pmod(F.xxhash64("id", "version"), F.lit(parts)).cast("int").alias("block")
    )
    sent = blocks.groupBy("block").applyInArrow(_send(width, parts), "owner int, block int, code binary")
    answers = sent.groupBy("owner").applyInArrow(_answer, "owner int, block int, bits binary")
    suspects = written(
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(_suspects(width, parts), "id long, version long, text_sha256 string")
        .distinct(),
        "suspects",
    )
    # The hint keeps one plan at every size: few suspects would be broadcast, many not.
    texts = docs.join(suspects.hint("merge"), ["id", "version"]).select("id", "version", "n_points", "text_sha256", "text")
    order = F.struct(-F.col("n_points"), F.col("id"), F.col("version"))
    same = (
        texts.mapInArrow(_without_white_space, "id long, version long, n_points long, text_sha256 string, bare binary")
        .groupBy("text_sha256", "bare")
        .agg(F.min(order).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
        .select("text_sha256", F.col("keep.id").alias("keep_id"), F.col("keep.version").alias("keep_version"), "group_size")
    )
    # Rows that repeat an id and its text become copies 1, 2, ... of one row.
    rows = features.groupBy("doc_id", "id", "version", "text_sha256").agg(F.count(F.lit(1)).cast("int").alias("n"))
    found = spread_join(rows, same, ["text_sha256"], F.struct("id", "version"))
    keeps = (F.coalesce("keep_id", "id") == F.col("id")) & (F.coalesce("keep_version", "version") == F.col("version"))
    keep_id = F.coalesce("keep_id", "id")
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), "n"))).select(
        "doc_id",
        F.when(keep_id != LAST_ID, keep_id).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keeps & (F.col("copy") == 1)).alias("kept"),
        "text_sha256",
        "id",
        "version",
        "copy",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without copies, all columns kept."""
    kept = duplicate_groups(docs).where("kept").select(F.col("id").alias("_id"), F.col("version").alias("_version"))
    keys = docs.withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), "_version": F.xxhash64("text")}
    )
    first = Window.partitionBy("_id", "_version").orderBy(F.lit(1))
    joined = keys.join(kept, ["_id", "_version"], "left_semi").withColumn("_copy", F.row_number().over(first))
    return joined.where("_copy = 1").select(*docs.columns)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays of those with its text."""
    return duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )
