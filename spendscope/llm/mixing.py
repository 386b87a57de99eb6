"""Samples documents so that sources, languages and topics reach target shares.

Words are counted per source, language and topic. Iterative proportional
fitting then rakes those counts: factors for sources, languages and topics are
adjusted in turn until the weighted counts have all three sets of target
shares. A document is kept with a probability proportional to its cell's
weight, decided by a hash of the document, so a rerun keeps the same ones. Where
that would pass 1, such cells are kept whole and the others are fitted again, so
that the sample itself has the target shares. A category with fewer words than
its target is kept whole and reported as a warning.

Targets are tempered shares: a category that holds the share s of all words is
to hold s ** exponent, scaled to add up to one. Sources may be many, so their
factors stay in Spark; languages and topics are few and theirs are plain
numbers. Topics are clusters of the word profiles of all documents.

Defined results for odd rows: null or empty text has no words, counts as one
word in its cell and is sampled like others; null source or language is a
category of its own; rows that repeat an id and text are kept or dropped
together; other columns are passed on by ``sample_mixture`` and else ignored.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import words as W
from spendscope.llm.common import read_table, spread_join, written

NONE, OTHER = "(none)", "(other)"
PROFILE = 256


def _profiles(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Rows, word counts and hashed word profiles of length one."""
    for block in W.blocks(texts, lower=True):
        n = len(block.first) - 1
        at = block.text_of_word() * PROFILE + (block.hashes() % np.uint64(PROFILE)).astype(np.int64)
        counts = np.log1p(np.bincount(at, minlength=n * PROFILE).reshape(n, PROFILE))
        yield block.rows, block.n_words, counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)


def _profiled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces ``text`` by its number of words and its profile in half precision."""
    for batch in batches:
        n_words, found = np.zeros(len(batch), np.int64), np.zeros((len(batch), PROFILE), np.float16)
        for rows, counts, profiles in _profiles(batch["text"]):
            n_words[rows], found[rows] = counts, profiles
        rest = [n for n in batch.schema.names if n != "text"]
        packed = pa.array([row.tobytes() for row in found], pa.binary())
        yield pa.RecordBatch.from_arrays([*[batch[n] for n in rest], pa.array(n_words), packed], names=[*rest, "n_words", "profile"])


def _points(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), np.float16).reshape(-1, PROFILE).astype(np.float32)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T.astype(np.float32) - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def _starts(points: np.ndarray, topics: int, rounds: int = 12) -> np.ndarray:
    centres = points[:topics]
    for _ in range(rounds):
        to = _nearest(points, centres)
        centres = np.stack([points[to == k].mean(axis=0) if (to == k).any() else centres[k] for k in range(len(centres))])
    return centres.astype(np.float64)


def fit_topics(profiles: DataFrame, topics: int = 16, rounds: int = 12, tolerance: float = 1e-3) -> np.ndarray:
    """Cluster centres of the column ``profile``. Some different profiles tell where
    they start; each round then moves them to the mean of all profiles next to them."""
    some = profiles.select("profile").distinct().orderBy(F.xxhash64("profile"), "profile").limit(100 * topics)
    first = some.toArrow()["profile"]
    centres = _starts(_points(first), topics) if len(first) else np.ones((1, PROFILE))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of a topic holds the number of its documents.
        total = np.zeros((len(centres), PROFILE + 1))
        for batch in batches:
            points = _points(batch["profile"])
            to = _nearest(points, centres)
            for k in np.unique(to):
                total[k] += np.append(points[to == k].sum(axis=0, dtype=np.float64), (to == k).sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    for _ in range(rounds if len(first) else 0):
        added = profiles.select("profile").mapInArrow(sums, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
        found = np.zeros(len(centres) * (PROFILE + 1))
        for r in added.collect():
            found[r["place"]] = r["total"]
        found = found.reshape(len(centres), PROFILE + 1)
        moved = np.where(found[:, -1:] > 0, found[:, :-1] / np.maximum(found[:, -1:], 1), centres)
        step, centres = np.abs(moved - centres).max(), moved
        if step <= tolerance:
            break
    return centres


def _topics(centres: np.ndarray):
    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = _nearest(_points(batch["profile"]), centres).astype(np.int32)
            rest = [n for n in batch.schema.names if n != "profile"]
            yield pa.RecordBatch.from_arrays([*[batch[n] for n in rest], pa.array(topic)], names=[*rest, "topic"])

    return assign


def _tempered(totals: np.ndarray, exponent: float) -> np.ndarray:
    """Target shares of categories with the given totals."""
    raised = (totals / totals.sum()) ** exponent
    return raised / raised.sum()


def _factor(column: str, names: list, factors: np.ndarray) -> Column:
    pairs = [F.lit(x) for name, factor in zip(names, factors.tolist(), strict=True) for x in (name, factor)]
    return F.element_at(F.create_map(*pairs), F.col(column))


def rake(cells: DataFrame, exponents: tuple[float, float, float], rounds: int = 30, tolerance: float = 1e-3) -> DataFrame:
    """Adds ``weight`` to a table of (source, lang, topic, total): how many words
    are wanted for each word at hand. Each round fits the sources, then the
    languages and topics; it ends when those two are within ``tolerance`` of
    their target shares right after the sources were fitted. Targets that no
    weights can meet together, such as a topic found in one language only, end
    after ``rounds`` with the sources exact and the others as close as they got."""
    grand = float(cells.agg(F.sum("total")).first()[0])
    tempered = F.pow(F.sum("total") / grand, F.lit(exponents[0]))
    scale = cells.groupBy("source").agg(tempered.alias("share")).agg(F.sum("share")).first()[0]
    table = cells.groupBy("lang", "topic").agg(F.sum("total").alias("total")).collect()
    langs, topics = sorted({r["lang"] for r in table}), sorted({r["topic"] for r in table})
    totals = np.zeros((len(langs), len(topics)))
    for r in table:
        totals[langs.index(r["lang"]), topics.index(r["topic"])] = r["total"]
    lang_shares, topic_shares = _tempered(totals.sum(axis=1), exponents[1]), _tempered(totals.sum(axis=0), exponents[2])
    by_lang, by_topic = np.ones(len(langs)), np.ones(len(topics))
    for _ in range(rounds):
        factors = _factor("lang", langs, by_lang) * _factor("topic", topics, by_topic)
        sources = cells.groupBy("source").agg((tempered / scale / F.sum(F.col("total") * factors)).alias("by_source"))
        weighted = cells.join(sources, "source").withColumn("weight", factors * F.col("by_source"))
        held = np.zeros_like(totals)
        for r in weighted.groupBy("lang", "topic").agg(F.sum(F.col("total") * F.col("weight")).alias("held")).collect():
            held[langs.index(r["lang"]), topics.index(r["topic"])] = r["held"]
        off = max(np.abs(held.sum(axis=1) / lang_shares - 1).max(), np.abs(held.sum(axis=0) / topic_shares - 1).max())
        if off <= tolerance:
            break
        lang_step, topic_step = np.ones(len(langs)), np.ones(len(topics))
        for _ in range(20):
            lang_step = lang_shares / (held @ topic_step)
            topic_step = topic_shares / (held.T @ lang_step)
        by_lang, by_topic = by_lang * lang_step, by_topic * topic_step
    return weighted.select("source", "lang", "topic", "total", (F.col("weight") * grand).alias("weight"))


def _scale_for(cells: DataFrame, keep_share: float) -> float:
    """The factor from weights to probabilities at which ``keep_share`` of all
    words are expected to stay; probabilities end at 1."""
    step = F.round(F.log2("weight") * 32)
    rows = cells.groupBy(step.alias("step")).agg(F.sum("total").alias("total"), F.avg("weight").alias("weight")).collect()
    totals, weights = (np.array([float(r[c]) for r in rows]) for c in ("total", "weight"))
    low, high = 0.0, 1 / weights.min()
    for _ in range(200):
        middle = (low + high) / 2
        if (np.minimum(1, weights * middle) * totals).sum() < keep_share * totals.sum():
            low = middle
        else:
            high = middle
    return high


def _reachable(totals: np.ndarray, exponent: float, kept: float) -> np.ndarray:
    """Words wanted of each category, ``kept`` together and never more than it has."""
    shares, low, high = _tempered(totals, exponent), 0.0, float(totals.sum())
    high /= shares.min()
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if np.minimum(totals, shares * middle).sum() < kept else (low, middle)
    return np.minimum(totals, shares * high)


def _step(wanted: np.ndarray, full: np.ndarray, free: np.ndarray) -> np.ndarray:
    """Factor for the cells that aren't full; the full ones can't grow."""
    some = free > 1e-9 * wanted
    return np.clip(np.where(some, (wanted - full) / np.where(some, free, 1), wanted / np.maximum(full, 1e-9)), 0.25, 4)


def fit_probabilities(
    weighted: DataFrame, exponents: tuple[float, float, float], keep_share: float, rounds: int = 30, tolerance: float = 2e-3
) -> DataFrame:
    """Adds ``probability`` to the result of ``rake``: at most 1, and such that the
    words expected to stay have the target shares as far as there are words."""
    grand = float(weighted.agg(F.sum("total")).first()[0])
    wanted = F.pow(F.sum("total") / grand, F.lit(exponents[0])) * grand
    sources = weighted.groupBy("source").agg(F.sum("total").alias("total"), (wanted / F.sum("total")).alias("weight"))
    level = _scale_for(sources, keep_share)
    reach = F.col("weight") * level
    kept, short = sources.agg(F.sum(F.least(F.lit(1.0), reach) * F.col("total")), F.count_if(reach > 1)).first()

    def fit_source(key: tuple, cells: pa.Table) -> pa.Table:
        total, factor = cells["total"].to_numpy().astype(float), cells["factor"].to_numpy()
        target = min(total.sum(), (total.sum() / grand) ** exponents[0] * grand * level)
        order = np.argsort(-factor, kind="stable")
        t, f = total[order], factor[order]
        # The scale if the cells before each one are full, and where that holds.
        scales = (target - np.cumsum(t) + t) / np.cumsum((f * t)[::-1])[::-1]
        fits = np.flatnonzero(scales * f <= 1)
        found = np.minimum(1, factor * scales[fits[0]]) if len(fits) else np.ones(len(factor))
        return cells.drop_columns(["factor"]).append_column("probability", pa.array(found))

    table = weighted.groupBy("lang", "topic").agg(F.sum("total").alias("total")).collect()
    langs, topics = sorted({r["lang"] for r in table}), sorted({r["topic"] for r in table})

    def by_cell(rows: list, column: str) -> np.ndarray:
        found = np.zeros((len(langs), len(topics)))
        for r in rows:
            found[langs.index(r["lang"]), topics.index(r["topic"])] = r[column]
        return found

    totals = by_cell(table, "total")
    of_langs, of_topics = (_reachable(totals.sum(axis=1 - k), exponents[1 + k], kept) for k in range(2))
    by_lang, by_topic = np.ones(len(langs)), np.ones(len(topics))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in weighted.schema) + ", probability double"
    is_full = F.col("probability") >= 1
    for _ in range(rounds):
        factor = F.col("weight") * _factor("lang", langs, by_lang) * _factor("topic", topics, by_topic)
        fitted = weighted.withColumn("factor", factor).groupBy("source").applyInArrow(fit_source, schema)
        stay = F.col("total") * F.col("probability")
        held = fitted.groupBy("lang", "topic").agg(
            F.sum(F.when(is_full, stay).otherwise(0.0)).alias("full"), F.sum(F.when(is_full, 0.0).otherwise(stay)).alias("free")
        ).collect()
        full, free = by_cell(held, "full"), by_cell(held, "free")
        off_langs = np.abs((full + free).sum(axis=1) / of_langs - 1)
        off_topics = np.abs((full + free).sum(axis=0) / of_topics - 1)
        if max(off_langs.max(), off_topics.max()) <= tolerance:
            break
        lang_step, topic_step = np.ones(len(langs)), np.ones(len(topics))
        for _ in range(20):
            lang_step = _step(of_langs, full.sum(axis=1), free @ topic_step)
            topic_step = _step(of_topics, full.sum(axis=0), free.T @ lang_step)
        by_lang, by_topic = by_lang * lang_step, by_topic * topic_step
    missed = [str(n) for names, off, wanted, has in (
        (langs, off_langs, of_langs, totals.sum(axis=1)), (topics, off_topics, of_topics, totals.sum(axis=0))
    ) for n, o, w, h in zip(names, off, wanted, has, strict=True) if o > tolerance or w >= h]
    if short or missed:
        logging.getLogger(__name__).warning(
            "targets out of reach: %d sources; languages and topics: %s", short, ", ".join(missed) or "none"
        )
    return fitted


def mixture(
    docs: DataFrame,
    exponents: tuple[float, float, float] = (0.7, 0.7, 0.7),
    keep_share: float = 0.6,
    topics: int = 16,
    most_languages: int = 200,
) -> DataFrame:
    """One row per row of ``docs``: its cell (``source``, ``lang``, ``topic``),
    ``n_words``, the cell's ``weight``, the ``probability`` to stay and whether it is
    ``kept``. ``exponents`` temper the shares of sources, languages and topics;
    languages beyond the ``most_languages`` largest share one category."""
    rows = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.coalesce("source", F.lit(NONE)).alias("source"),
        F.coalesce("lang", F.lit(NONE)).alias("lang"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join(f"{n} {k}" for n, k in kinds.items() if n != "text") + ", n_words long"
    profiled = written(rows.mapInArrow(_profiled, f"{schema}, profile binary"), "mixture-profiles")
    centres = fit_topics(profiled.where("n_words > 0"), topics)
    found = written(profiled.mapInArrow(_topics(centres), f"{schema}, topic int"), "mixture-rows")
    largest = found.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not largest:
        return found.select("*", F.lit(1.0).alias("weight"), F.lit(1.0).alias("probability"), F.lit(True).alias("kept"))
    known = F.col("lang").isin([r["lang"] for r in largest])
    found = found.withColumn("lang", F.when(known, F.col("lang")).otherwise(OTHER))
    cells = written(
        found.groupBy("source", "lang", "topic").agg(F.sum(F.greatest("n_words", F.lit(1))).alias("total")), "mixture-cells"
    )
    weighted = written(rake(cells, exponents), "mixture-weights")
    scale = _scale_for(weighted, keep_share)
    if weighted.agg(F.max("weight")).first()[0] * scale > 1:
        weighted = written(fit_probabilities(weighted, exponents, keep_share), "mixture-probabilities")
    else:
        weighted = weighted.withColumn("probability", F.col("weight") * scale)
    drawn = F.pmod(F.xxhash64("doc_id", "version", F.lit("mixture")), F.lit(1 << 30)) / float(1 << 30)
    return (
        spread_join(found, weighted.drop("total"), ["source", "lang", "topic"], F.struct("doc_id", "version"))
        .withColumn("kept", drawn < F.col("probability"))
    )


def sample_mixture(docs: DataFrame, **options) -> DataFrame:
    """``docs`` thinned out to the target shares, all columns kept; ``options`` are
    those of ``mixture``."""
    kept = mixture(docs, **options).where("kept").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version"))
    return docs.join(kept.hint("merge"), same, "left_semi")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and decision for every document."""
    return mixture(read_table(spark, data_dir, "documents")).drop("version")
