"""Joins documents whose sets of word shingles overlap.

Two documents link when the Jaccard similarity of their shingle sets reaches
``threshold``; linked documents form components.

1. Equal sets are merged first, so a group of copies is one member from here on.
2. Sets that may be similar are brought together in families. Each set has 64
   minimum hashes, cut into 21 keys of three; a pair at the threshold of 0.8
   misses all common keys once in three million. Sets under one key join a
   family only if their minimum hashes agree on more than half.
3. In each family, a search by T-occurrence finds the links: an inverted index
   maps shingles to the sets that hold them, and a set's partners are those
   that occur in at least T of its lists. Short lists are merged; the longest
   are not read but probed by binary search for the sets found in the short
   ones (DivideSkip). Sets that one component already holds are not checked
   again.

Keys and families of more than ``block_rows`` sets are cut into blocks, and each
two blocks are searched together, so one task holds a bounded number of sets
and every pair still meets.

Defined results for odd rows: null or empty text has an empty set and links with
nothing; a null id counts as the largest one; rows that repeat an id have the
same component if their texts link; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import words as W
from spendscope.llm.common import LAST_ID, read_table, shuffle_partitions, spread_join, written
from spendscope.llm.components import connected_components

SHINGLE = 5
HASHES, PER_KEY = 64, 3
# Estimated similarity at which sets join a family, and at which a set is so
# close to another that whatever links to it joins the family through the other.
FAMILY, COVERED = 0.55, 0.9
# Weight of a list's length when the lists to probe are chosen.
SKIP_WEIGHT = 0.05

_SEEDS = W.mix(np.arange(1, HASHES + 1, dtype=np.uint64), np.full(HASHES, 7, dtype=np.uint64))
_ZERO = np.zeros(1, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text with words."""
    for block in W.blocks(texts, lower=True):
        words = block.hashes()
        runs = W.run_hashes(words, SHINGLE)
        for i, (a, z) in enumerate(zip(block.first[:-1].tolist(), block.first[1:].tolist(), strict=True)):
            if z - a >= SHINGLE:
                yield block.rows.start + i, np.unique(runs[a : z - SHINGLE + 1])
            elif z > a:
                short = np.full(1, z - a, dtype=np.uint64)
                for word in words[a:z]:
                    short = W.mix(short, np.full(1, word))
                yield block.rows.start + i, short


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = len(batch)
        sizes, nodes = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
        lows = np.zeros((n, HASHES), dtype=np.uint64)
        for row, shingles in shingle_sets(batch["text"]):
            sizes[row] = len(shingles)
            nodes[row] = W.mix(shingles, _ZERO).sum(dtype=np.uint64).astype(np.int64)
            for k in range(HASHES):
                lows[row, k] = ((shingles ^ _SEEDS[k]) * (_SEEDS[k] | np.uint64(1))).min()
        keys = np.zeros((n, HASHES // PER_KEY), dtype=np.uint64)
        for k in range(keys.shape[1]):
            key = np.full(n, k, dtype=np.uint64)
            for j in range(PER_KEY):
                key = W.mix(key, lows[:, k * PER_KEY + j])
            keys[:, k] = key
        sketch = W.mix(lows, _ZERO).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                *[batch[c] for c in ("doc_id", "id", "version")],
                pa.array(sizes),
                pa.array(nodes),
                pa.FixedSizeListArray.from_arrays(pa.array(keys.astype(np.int64).ravel()), keys.shape[1]).cast(pa.list_(pa.int64())),
                pa.array([row.tobytes() for row in sketch], pa.binary()),
            ],
            names=["doc_id", "id", "version", "n_shingles", "node", "keys", "sketch"],
        )


def _in_blocks(rows: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Adds ``pair``: 0, or for groups above ``block_rows`` the numbers of all
    pairs of blocks that the row takes part in."""
    large = (
        rows.groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > block_rows)
        .select(group, F.ceil(F.col("n") * 2 / block_rows).cast("int").alias("blocks"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.greatest(own, other) * F.col("blocks") + F.least(own, other)
    )
    joined = spread_join(rows, large, [group], F.col("node"))
    return joined.withColumn("pair", F.explode(F.coalesce(pairs, F.array(F.lit(0))))).drop("blocks")


def _relatives(table: pa.Table) -> pa.Table:
    """Groups of sets that share a key and whose sketches mostly agree, as edges
    from each set to the first of its group."""
    keys, pairs, nodes = (table[c].to_numpy() for c in ("key", "pair", "node"))
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, HASHES)
    order = np.lexsort((nodes, pairs, keys))
    keys, pairs, nodes = keys[order], pairs[order], nodes[order]
    cuts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (pairs[1:] != pairs[:-1])))
    ends = np.append(cuts[1:], len(keys))
    edges = [np.zeros((0, 2), dtype=np.int64)]
    for i in np.flatnonzero(ends - cuts > 1):
        own = sketches[order[cuts[i] : ends[i]]]
        group, left = np.arange(len(own)), np.arange(len(own))
        while len(left) > 1:
            alike = (own[left] == own[left[0]]).mean(axis=1)
            joined = np.unique(group[left[alike >= FAMILY]])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
            left = left[alike < COVERED]
        rest = np.flatnonzero(group != np.arange(len(own)))
        edges.append(np.stack([nodes[cuts[i] + rest], nodes[cuts[i] + group[rest]]], axis=1))
    found = np.unique(np.concatenate(edges), axis=0)
    return pa.table({"node": found[:, 0], "other": found[:, 1]})


def _root(parents: list[int], i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sorted sets, enough to connect each component: pairs whose
    intersection is at least ``percent`` of their union."""
    ranks = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in ranks])
    members = np.repeat(np.arange(len(sets)), sizes)
    tokens, of = np.unique(np.concatenate([sets[i] for i in ranks]), return_inverse=True)
    # Inverted lists, one after another: list numbers and, in each, ranks in order.
    order = np.argsort(of, kind="stable")
    held = members[order]
    bounds = np.searchsorted(of[order], np.arange(len(tokens) + 1))
    postings = of[order] * len(sets) + held
    lists = np.split(of, np.cumsum(sizes)[:-1])
    parents, links = list(range(len(sets))), []
    for r, own in enumerate(lists):
        # A partner of lower rank is no larger, so it holds this share of the set.
        least = -(-percent * len(own) // 100)
        lengths = bounds[own + 1] - bounds[own]
        own, lengths = own[lengths > 1], lengths[lengths > 1]
        if len(own) < least:
            continue
        probed = int(min(least - 1, least / (SKIP_WEIGHT * np.log2(lengths.max()) + 1)))
        by_length = np.argsort(lengths, kind="stable")
        short, long = own[by_length[: len(own) - probed]], own[by_length[len(own) - probed :]]
        counts = bounds[short + 1] - bounds[short]
        at = np.arange(counts.sum()) + np.repeat(bounds[short] - np.cumsum(counts) + counts, counts)
        merged = np.bincount(held[at], minlength=r)[:r]
        candidates = np.flatnonzero(merged >= least - probed)
        for s in candidates[np.argsort(-merged[candidates], kind="stable")].tolist():
            a, b = _root(parents, r), _root(parents, s)
            if a == b:
                continue
            probes = long * len(sets) + s
            found = np.searchsorted(postings, probes)
            common = int(merged[s]) + int((postings[np.minimum(found, len(postings) - 1)] == probes).sum())
            if 100 * common >= percent * (sizes[r] + sizes[s] - common):
                parents[max(a, b)] = min(a, b)
                links.append((ranks[r], ranks[s]))
    return links


def _links(percent: int):
    def search(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        found = similar_sets(sets, percent)
        return pa.table(
            {
                "node": pa.array([nodes[a] for a, _ in found], pa.int64()),
                "other": pa.array([nodes[b] for _, b in found], pa.int64()),
            }
        )

    return search


def _packed_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed: list[bytes] = [b""] * len(batch)
        for row, shingles in shingle_sets(batch["text"]):
            packed[row] = shingles.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch["family"], batch["node"], pa.array(packed, pa.binary())], names=["family", "node", "shingles"]
        )


def similar_documents(docs: DataFrame, threshold: float = 0.8, block_rows: int = 2048) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. ``id`` and ``version``
    tell apart rows that repeat an id."""
    percent = round(100 * threshold)
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    features = written(
        docs.mapInArrow(
            _features,
            "doc_id long, id long, version long, n_shingles long, node long, keys array<long>, sketch binary",
        ),
        "shingle-sketches",
    )
    first = F.min(F.struct("id", "version", "keys", "sketch")).alias("first")
    sets = written(features.where("n_shingles > 0").groupBy("node").agg(first).select("node", "first.*"), "shingle-sets")
    owners = 4 * shuffle_partitions(docs.sparkSession)
    keyed = _in_blocks(sets.select("node", "sketch", F.explode("keys").alias("key")), "key", block_rows)
    relatives = (
        keyed.withColumn("owner", F.pmod(F.xxhash64("key", "pair"), F.lit(owners)))
        .groupBy("owner")
        .applyInArrow(_relatives, "node long, other long")
    )
    families = connected_components(relatives).withColumnRenamed("component", "family")
    members = written(sets.select("node", "id", "version").join(families, "node"), "families")
    # The hint keeps one plan at every size: few members would be broadcast, many not.
    texts = docs.join(members.hint("merge"), ["id", "version"]).select("family", "node", "text")
    packed = written(texts.mapInArrow(_packed_sets, "family long, node long, shingles binary").dropDuplicates(["node"]), "sets")
    links = (
        _in_blocks(packed, "family", block_rows)
        .groupBy("family", "pair")
        .applyInArrow(_links(percent), "node long, other long")
    )
    components = sets.select("node", "id").join(connected_components(links), "node", "left")
    components = components.withColumn("component", F.coalesce("component", "node"))
    smallest = components.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = spread_join(components.select("node", "component"), smallest, ["component"], F.col("node"))
    found = spread_join(features, of_set.select("node", "component_id"), ["node"], F.struct("id", "version"))
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        "doc_id", "n_shingles", F.when(component != LAST_ID, component).alias("component_id"), "id", "version"
    )


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each component, the one of smallest id."""
    groups = similar_documents(docs, threshold)
    kept = groups.where(F.coalesce("component_id", F.lit(LAST_ID)) == F.col("id")).select("id", "version").distinct()
    kept = kept.groupBy(F.col("id").alias("_id")).agg(F.min("version").alias("_version"))
    keys = docs.withColumns(
        {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)), "_version": F.xxhash64("text")}
    )
    return keys.join(kept, ["_id", "_version"], "left_semi").select(*docs.columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the size of its shingle set and its component."""
    return similar_documents(read_table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")
