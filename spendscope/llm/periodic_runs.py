"""Finds word sequences that repeat periodically, and collapses them.

A run is a stretch of words in which words ``period`` apart are identical. It is
reported with its smallest period if it holds at least ``times`` periods and
``shortest`` words, and is as long as it can be.

Every word of such a run occurs at least ``times`` times in it. So a word that is
rarer than that in its text can't lie in a run and splits the text; within the
parts more words are too rare, and splitting goes on until none is. Only the parts
that are left are scanned, lag by lag. A run of period q covers at least three
multiples of q whose words equal those q further on, so the scan looks at every
q-th word alone and compares a part in full only where three in a row agree.

Defined results for odd rows: null or empty text has no words, no runs and an
empty collapsed text; rows that repeat an id are searched each; other columns are
left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm import words as W
from spendscope.llm.segments import spread

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def frequent_parts(words: np.ndarray, first: np.ndarray, times: int, shortest: int) -> np.ndarray:
    """(start, end) of the parts of all texts in which every word occurs at least
    ``times`` times. Text ``i`` holds the words ``first[i]:first[i + 1]``."""
    part = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(words))
    kinds = int(words.max(initial=0)) + 1
    while len(at):
        _, which, counts = np.unique(part * kinds + words[at], return_inverse=True, return_counts=True)
        stays = counts[which] >= times
        stays &= np.bincount(part)[part] >= shortest
        if stays.all():
            break
        at, part = at[stays], part[stays]
        part = np.cumsum(np.append(False, (np.diff(at) > 1) | (np.diff(part) > 0))[: len(at)])
    heads = np.flatnonzero(np.append(True, np.diff(part) > 0)[: len(part)])
    tails = np.append(heads[1:], len(at)) - 1
    return np.column_stack([at[heads], at[tails[: len(heads)]] + 1])


def _stretches(same: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """(start, end) of every longest stretch of at least ``least`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= least
    return zip(starts[long].tolist(), ends[long].tolist(), strict=True)


def lag_scan(words: np.ndarray, parts: np.ndarray, times: int, shortest: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs within ``parts``."""
    runs: list[tuple[int, int, int]] = []
    if not len(parts):
        return runs
    # Longest parts first, so that those long enough for a lag lie together.
    parts = parts[np.argsort(parts[:, 0] - parts[:, 1], kind="stable")]
    sizes = parts[:, 1] - parts[:, 0]
    ends = np.cumsum(sizes)
    row = words[spread(parts[:, 0], sizes)]
    part_of = np.repeat(np.arange(len(parts)), sizes)
    # How far a run that was found with a smaller period reaches from each word.
    explained = np.zeros(len(row), dtype=np.int64)
    agree = times - 1
    for lag in range(1, int(sizes[0]) // times + 1):
        least = max(shortest, times * lag)
        n = ends[np.searchsorted(-sizes, -least, side="right") - 1] if sizes[0] >= least else 0
        sample = row[:n:lag]
        same = sample[1:] == sample[:-1]
        if len(same) < agree:
            continue
        hits = same[: len(same) - agree + 1].copy()
        for i in range(1, agree):
            hits &= same[i : len(same) - agree + 1 + i]
        hits = np.flatnonzero(hits) * lag
        last = hits + agree * lag
        hits = hits[(last < ends[part_of[hits]]) & (explained[hits] <= last)]
        for step in {1 % lag, lag // 2, lag - 1}:
            hits = hits[row[hits + step] == row[hits + step + lag]]
        for i in np.unique(part_of[hits]).tolist():
            start, end = int(ends[i] - sizes[i]), int(ends[i])
            for a, z in _stretches(row[start : end - lag] == row[start + lag : end], least - lag):
                a, z = start + a, start + z + lag
                if explained[a] < z:
                    explained[a:z] = np.maximum(explained[a:z], z)
                    runs.append((int(parts[i, 0]) + a - start, z - a, lag))
    return runs


def _find(times: int, shortest: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in W.blocks(batch["text"]):
                sizes = block.ends - block.starts
                # The words with one space behind each.
                spaced = np.append(block.data, np.uint8(0x20))[spread(block.starts, sizes + 1)]
                offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
                spaced[offsets[1:] - 1] = 0x20
                named = pa.Array.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(spaced)]
                ).dictionary_encode()
                words = named.indices.to_numpy().astype(np.int64)
                runs = np.array(lag_scan(words, frequent_parts(words, block.first, times, shortest), times, shortest))
                runs = runs.reshape(-1, 3).astype(np.int64)
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                text = np.searchsorted(block.first, runs[:, 0], side="right") - 1
                # Words behind the first period of any run are left out.
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.cumsum(edges)[:-1] == 0
                spaced = spaced[np.repeat(kept, sizes + 1)]
                bounds = np.concatenate([[0], np.cumsum((sizes + 1) * kept)])[block.first]
                collapsed = [spaced[a : max(a, z - 1)].tobytes() for a, z in zip(bounds, bounds[1:], strict=False)]
                fields = [runs[:, 0] - block.first[text], runs[:, 1], runs[:, 2]]
                of_text = np.searchsorted(text, np.arange(len(block.first))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"][block.rows],
                        pa.ListArray.from_arrays(of_text, pa.StructArray.from_arrays([pa.array(f) for f in fields], fields=list(RUN))),
                        pa.array(collapsed, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "runs", "collapsed"],
                )

    return find


def periodic_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """Each document's ``runs`` by start, then period, counted in words from 0, and
    its text ``collapsed`` to the first period of every run."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_find(times, shortest), RUNS)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one (of equals the first, then
    that of the smallest period), and digests of all runs and of the collapsed text."""
    first_if_equal = lambda r: F.struct(r.length, (-r.start).alias("before"), (-r.period).alias("shorter"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = periodic_runs(docs).select("*", F.array_max(F.transform("runs", first_if_equal)).alias("longest"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        "longest.length",
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
