"""Learned operators against held-out rows, brute force and known answers."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendscope.llm import language_id, mixing, packing, recurrent_lm, vector_search

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "gen", "ost"]}


def sentence(rng, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(SYLLABLES[lang], 3)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(0)
    rows = [(i, sentence(rng, lang, 40), lang, f"s{i % 7 % 3}", 1) for i in range(200) for lang in [["aa", "bb"][i % 3 == 0]]]
    rows += [(900, None, "aa", None, None), (901, "", None, "s0", 0), (902, "123 ...", "bb", "s1", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int")


def test_held_out_languages_are_recognised(docs):
    model = language_id.fit_languages(docs.where(~language_id.is_held_out()))
    keys = {"doc_id": F.col("doc_id"), "lang": F.col("lang")}
    found = {r["doc_id"]: r for r in language_id.predict_languages(docs, model, keys).collect()}
    assert all(found[i]["lang_pred"] == found[i]["lang"] for i in range(200))
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert sorted(r[0] for r in language_id.drop_unidentified(docs).select("doc_id").collect()) == list(range(200))
    assert language_id.fit_languages(docs.limit(0)) is None


def test_word_probability_sums_over_all_segmentations():
    lattice = language_id.Lattice([b"a", b"b", b"ab", b" a"])
    pieces = np.zeros((lattice.n_pieces, 1))
    chosen = {b"a": 0.2, b"b": 0.3, b"ab": 0.1, b" a": 0.15, b" ": 0.25}
    for piece, probability in chosen.items():
        letters, lengths = language_id._letters([piece])
        *_, (_, _, _, ids) = (e for e in lattice.edges(letters, lengths) if e[:2] == (0, len(piece)))
        pieces[ids[0]] = probability
    model = language_id.LanguageModel(["x"], lattice, pieces)
    # " ab" as " |a|b", " |ab" and " a|b".
    assert math.isclose(math.exp(model.word_scores([b"ab"])[0, 0]), 0.25 * 0.2 * 0.3 + 0.25 * 0.1 + 0.15 * 0.3)


def test_raked_weights_reach_all_target_shares(spark):
    rng = np.random.default_rng(4)
    rows = [(f"s{s}", f"l{n}", t, int(rng.integers(1, 9000))) for s in range(30) for n in range(4) for t in range(5)]
    cells = spark.createDataFrame(rows, "source string, lang string, topic int, total long")
    found = mixing.rake(cells, (0.7, 0.5, 0.0)).toPandas()
    for name, exponent in (("source", 0.7), ("lang", 0.5), ("topic", 0.0)):
        shares = found.groupby(name)["total"].sum() / found["total"].sum()
        held = (found["total"] * found["weight"]).groupby(found[name]).sum() / found["total"].sum()
        assert np.allclose(held, shares**exponent / (shares**exponent).sum(), rtol=2e-3)


def test_sampling_keeps_the_wanted_share(docs):
    rows = mixing.mixture(docs, topics=3).toPandas()
    words = rows["n_words"].clip(lower=1)
    assert len(rows) == 203 and rows["probability"].between(0, 1).all()
    assert abs((words * rows["probability"]).sum() / words.sum() - 0.6) < 0.02
    kept = mixing.sample_mixture(docs, topics=3)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(rows[rows["kept"]]["doc_id"])
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_topics_are_the_means_of_all_documents(spark):
    # Invented profiles: more documents than any sample would hold, in two groups.
    rng, n = np.random.default_rng(3), 6000
    points = (np.arange(n)[:, None] % 3 == 0) * np.eye(1, mixing.PROFILE) + rng.uniform(0, 0.1, (n, mixing.PROFILE))
    table = spark.createDataFrame([(p.astype(np.float16).tobytes(),) for p in points], "profile binary")
    centres = mixing.fit_topics(table, topics=2, tolerance=1e-6)
    to = ((points[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
    for k in range(2):
        assert np.allclose(centres[k], points[to == k].mean(axis=0), atol=1e-4)


def test_sequences_hold_every_token_once(spark):
    lengths = [(i, int(n)) for i, n in enumerate(np.random.default_rng(2).integers(0, 9000, 400))] + [(1000, 100_000), (None, 5)]
    table = spark.createDataFrame(lengths, "doc_id long, n_tokens long")
    rows = packing.pack_lengths(table, pieces_per_shard=100).toPandas()
    held = Counter()
    for r in rows.itertuples():
        assert r.n_tokens == sum(r.piece_tokens) <= r.capacity
        assert r.capacity == min(c for c in packing.CAPACITIES if c >= r.n_tokens)
        for i, first, n in zip(r.doc_ids, r.first_tokens, r.piece_tokens, strict=True):
            held.update((i if i == i else None, t) for t in range(first, first + n))
    assert set(held.values()) == {1} and len(held) == sum(n for _, n in lengths)
    assert packing.pack_lengths(table.limit(0)).count() == 0


def test_token_counts_equal_whole_text_encoding(spark):
    counter = packing.TokenCounter(packing.TokenCounter.read_ranks(packing.default_vocabulary()))
    texts = ["", None, "Hello,  world\n\nagain ", " \t", "a", "don't\r\nstop  ", "éà ü" * 50]
    expected = [len(counter.encoding.encode_ordinary(t or "")) for t in texts]
    assert counter.count(pa.array(texts)).tolist() == expected


def test_vector_search_recall_and_ties(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 12)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[1000:1600] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [None] * 12), (None, [1.0] * 12), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = np.einsum("ij,j->i", vectors, vectors[query])
        scores[query] = -np.inf
        best = np.lexsort((np.arange(3000), -scores))[:10]
        group = group.sort_values("rank")
        assert group["rank"].tolist() == list(range(1, 11))
        assert np.allclose(group["score"], scores[group["vec_id"]], rtol=1e-12)
        hits += len(set(best) & set(group["vec_id"]))
    assert hits / (150 * 10) >= 0.9
    few = vector_search.nearest_neighbours(table.where("vec_id < 4"), F.col("vec_id") == 0, k=10)
    assert sorted(r["vec_id"] for r in few.collect()) == [1, 2, 3]
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("clustered", [True, False])
def test_vector_search_recall_on_vectors_of_very_different_lengths(spark, clustered):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((6000, 32))
    if clustered:
        vectors = rng.standard_normal((60, 32))[rng.integers(0, 60, 6000)] + 0.5 * vectors
    vectors *= np.exp(rng.standard_normal((6000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    # Short lists, so that there are many of them.
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, rows_per_list=20).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true = {(20 * q, int(i)) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :20]) for i in best}
    assert len(true & set(zip(found["query_id"], found["vec_id"]))) >= 0.95 * len(true)


def test_recurrent_model_gradients_match_differences():
    model, rng = recurrent_lm.GatedModel(100, size=4), np.random.default_rng(0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    words, starts = rng.integers(0, 101, (6, 3)), np.zeros((6, 3), bool)
    starts[0], starts[3, 1] = True, True
    found, _, _ = model.gradients(words, starts, np.zeros((3, 4)))
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weights.shape)
        losses = []
        for step in (1e-4, -2e-4):
            weights[at] += step
            losses.append(model.gradients(words, starts, np.zeros((3, 4)))[2])
        weights[at] += 1e-4
        assert math.isclose(found[name][at], (losses[0] - losses[1]) / 2e-4, rel_tol=2e-2)


def test_document_scores(docs):
    held_out = F.col("doc_id") % 5 == 1
    rows = recurrent_lm.score_documents(docs, held_out).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: (r["text"] or "").split() + [None] for r in docs.collect()}
    counts = Counter(w for i, t in texts.items() if i % 5 != 1 for w in t)
    total = sum(counts.values())
    for i, text in texts.items():
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in text)
        assert math.isclose(rows.loc[i, "base_score"], expected, rel_tol=1e-9)
        assert rows.loc[i, "n_tokens"] == len(text) and rows.loc[i, "n_known"] == sum(counts[w] > 0 for w in text)
    assert rows["train_tokens"].eq(total).all()
    apart = rows[rows["held_out"] & (rows["n_tokens"] > 1)]
    assert apart["score"].sum() > apart["base_score"].sum()
    assert recurrent_lm.score_documents(docs.limit(0), held_out).count() == 0


def test_scores_do_not_depend_on_neighbours():
    model, rng = recurrent_lm.GatedModel(50, size=4), np.random.default_rng(1)
    texts = [rng.integers(0, 51, n).astype(np.int32) for n in (1, 3, 200, 40, 41)]
    together = model.score(texts, lanes=2)
    assert np.allclose(together, [model.score([t])[0] for t in texts], rtol=1e-4)


def test_recurrent_model_learns_from_every_text_to_its_end(spark):
    # Each made-up text starts with 2,500 equal words; what follows has a fixed order.
    tail = ["one", "two", "three", "four"] * 300
    rows = [(i, " ".join(["same"] * 2500 + tail)) for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    corpus, _ = recurrent_lm.fit_corpus(table)
    numbers = {w: corpus.look_up(next(recurrent_lm.W.blocks(pa.array([w]))).hashes())[1][0] for w in tail[:4]}
    ordered = np.array([numbers[w] for w in tail[:200]], np.int32)
    shuffled = np.random.default_rng(0).permutation(ordered)
    assert corpus.model.score([ordered])[0] > corpus.model.score([shuffled])[0] + 50


def test_every_language_keeps_its_own_words(spark):
    # Made-up words: those of "zz" occur once each, as in a language written without spaces.
    rows = [(i, " ".join(f"k{i}x{j}" for j in range(40)) * 2, "aa") for i in range(10) for _ in range(2)]
    rows += [(100 + i, " ".join(f"é{i}ü{j}" for j in range(40)), "zz") for i in range(5)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), words_per_language=100)
    assert model.languages == ["aa", "zz"]
    assert model.word_scores(["é7ü7".encode()]).argmax() == 1


def test_sequence_length_follows_what_it_can_hold():
    # Three pieces of 1,100 tokens share a long sequence; one that is left over gets a shorter one.
    packed = packing.best_fit([1100] * 7)
    assert sorted((c, len(s)) for c, s in packed) == [(2048, 1), (4096, 3), (4096, 3)]
    assert packing.best_fit([500, 500, 12, 12]) == [(512, [0, 2]), (512, [1, 3])]
    assert [c for c, _ in packing.best_fit([300, 300, 300])] == [1024]


def test_sampled_words_reach_the_targets_of_uneven_sources(spark):
    sizes = {"s0": 1500, **{f"s{i}": 1 + 900 // i for i in range(1, 30)}}
    names = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i, f"w{i} " * 50, "rare" if i % 40 == 0 else "common", s) for i, s in enumerate(names)]
    found = mixing.mixture(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), topics=1).toPandas()
    for words, precision in ((found["n_words"] * found["probability"], 0.01), (found["n_words"] * found["kept"], 0.2)):
        for name in ("source", "lang"):
            totals, held = found.groupby(name)["n_words"].sum(), words.groupby(found[name]).sum()
            # Equal for all categories, except that one kept whole can't have more.
            level = held / totals**0.7
            large = level[totals > 5000]
            partly = large[found.groupby(name)["probability"].mean() < 0.999]
            assert partly.max() <= partly.min() * (1 + precision)
            assert large.max() <= partly.max() * (1 + precision)


def test_words_of_short_texts_are_looked_up_together():
    known = next(recurrent_lm.W.blocks(pa.array(["a"]))).hashes()
    corpus = recurrent_lm.Corpus(known, np.array([3]), np.array([0]), 3, 1, 0.5, recurrent_lm.GatedModel(1))
    look_up, calls = corpus.look_up, []
    corpus.look_up = lambda words: calls.append(len(words)) or look_up(words)
    batch = pa.RecordBatch.from_arrays([pa.array(["a b", None, "", "A"])], names=["text"])
    found = [(counts.tolist(), numbers.tolist()) for _, counts, numbers in corpus.texts(batch)]
    assert found == [([3, -1, -1], [0, 1, 1]), ([-1], [1]), ([-1], [1]), ([3, -1], [0, 1])]
    assert calls == [7]
