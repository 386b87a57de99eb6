"""Packs documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut. Each sequence starts with
the longest piece left. Every permitted length is then filled on trial, always
with the longest piece left that still fits, and the one that costs least for
each token it holds is kept with its contents. So a long sequence is used where
it wastes less than short ones, and never where a shorter one holds the same.
The cost of a length is that of a transformer's step: a linear part and
attention's square.

Pieces are dealt to shards at random and packed shard by shard, so no task
holds more than about ``pieces_per_shard``; each shard leaves at most a few
sequences part empty.

Defined results for odd rows: null or empty text has no tokens and no piece;
null ids are packed like others; rows that repeat an id are packed each; other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm.common import read_table, shuffle_partitions, written
from spendscope.llm.token_counts import TokenCounter, default_vocabulary

CAPACITIES = (512, 1024, 2048, 4096, 8192)
SEQUENCES = (
    "sequence_id string, capacity int, n_tokens int, doc_ids array<long>, first_tokens array<long>, piece_tokens array<int>"
)


def step_cost(length: int, square_at: int = 16_384) -> float:
    """Cost of a sequence; its linear part and its square are equal at ``square_at``."""
    return length + length**2 / square_at


def _filling(room: int, waiting: int, places: dict[int, list[int]]) -> list[tuple[int, int]]:
    """Lengths, and how many pieces of each, that fill ``room`` longest first.
    Bit n of ``waiting`` is set while ``places`` has pieces of n tokens."""
    held = []
    while waiting := waiting & ((1 << room + 1) - 1):
        length = waiting.bit_length() - 1
        n = min(len(places[length]), room // length)
        held.append((length, n))
        room -= n * length
        waiting ^= 1 << length
    return held


def best_fit(lengths: list[int], capacities: tuple[int, ...] = CAPACITIES, cost=step_cost) -> list[tuple[int, list[int]]]:
    """(capacity, positions in ``lengths``) of each sequence."""
    places: dict[int, list[int]] = {}
    for i in range(len(lengths) - 1, -1, -1):
        places.setdefault(lengths[i], []).append(i)
    waiting = sum(1 << length for length in places)
    sequences = []
    while waiting:
        trials = [(c, _filling(c, waiting, places)) for c in sorted(capacities) if c >= waiting.bit_length() - 1]
        capacity, held = min(trials, key=lambda t: cost(t[0]) / sum(length * n for length, n in t[1]))
        sequences.append((capacity, [places[length].pop() for length, n in held for _ in range(n)]))
        waiting ^= sum(1 << length for length, _ in held if not places[length])
    return sequences


def _token_counts(ranks: dict[bytes, int]):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(ranks)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counter.count(batch["text"]))], names=["doc_id", "n_tokens"]
            )

    return count


def _pack_shard(capacities: tuple[int, ...]):
    def pack(key: tuple, pieces: pa.Table) -> pa.Table:
        order = np.lexsort((pieces["first_token"].to_numpy(), pieces["doc_id"].fill_null(-1).to_numpy()))
        pieces = pieces.take(pa.array(order))
        ids, firsts, lengths = (pieces[c].to_pylist() for c in ("doc_id", "first_token", "n_tokens"))
        packed = best_fit(lengths, capacities)
        pick = lambda values: [[values[i] for i in s] for _, s in packed]
        return pa.table(
            {
                "sequence_id": [f"{key[0].as_py()}-{n}" for n in range(len(packed))],
                "capacity": pa.array([c for c, _ in packed], pa.int32()),
                "n_tokens": pa.array([sum(x) for x in pick(lengths)], pa.int32()),
                "doc_ids": pa.array(pick(ids), pa.list_(pa.int64())),
                "first_tokens": pa.array(pick(firsts), pa.list_(pa.int64())),
                "piece_tokens": pa.array(pick(lengths), pa.list_(pa.int32())),
            }
        )

    return pack


def pack_lengths(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES, pieces_per_shard: int = 20_000) -> DataFrame:
    """Packs rows of (doc_id, n_tokens): one row per sequence with its ``capacity``,
    ``n_tokens`` and, for each piece, document, first token and length."""
    longest = max(capacities)
    pieces = written(
        lengths.where("n_tokens > 0")
        .withColumn("first_token", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_tokens") - 1, F.lit(longest).cast("long"))))
        .select("doc_id", "first_token", F.least(F.lit(longest), F.col("n_tokens") - F.col("first_token")).cast("int").alias("n_tokens")),
        "pieces",
    )
    shards = max(1, -(-pieces.count() // pieces_per_shard))
    shard = F.pmod(F.xxhash64("doc_id", "first_token", "n_tokens"), F.lit(shards)).cast("int").alias("shard")
    return pieces.select(shard, "*").groupBy("shard").applyInArrow(_pack_shard(tuple(capacities)), SEQUENCES)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """Packs ``docs`` by their length in tokens of the given vocabulary."""
    ranks = TokenCounter.read_ranks(vocabulary or default_vocabulary())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return pack_lengths(texts.mapInArrow(_token_counts(ranks), "doc_id long, n_tokens long"), capacities)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences that hold every token of every document once."""
    return pack_documents(read_table(spark, data_dir, "documents"))
