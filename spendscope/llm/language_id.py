"""Language identification with unigram pieces over every segmentation.

Each language is a unigram model over the pieces of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, which a
forward pass adds up position by position; a text's is the product over its
words. Piece probabilities are fitted by expectation maximisation on the word
counts of a bounded sample of labelled texts.

Words are scored once per block and remembered between blocks, many words at a
time. Words longer than ``LONGEST`` bytes are scored in parts.

Defined results for odd rows: a text that is null or holds no letter gets
``und`` and score 0, as does every text if there is nothing to learn from; rows
that repeat an id are predicted one by one; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import tee

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.llm import words as W
from spendscope.llm.common import read_table, written

UNKNOWN = "und"
LONGEST = 32
REMEMBERED_WORDS = 400_000
_START = np.uint64(0x51ED270B)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a vocabulary file of base64-coded pieces and their ranks."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class Lattice:
    """Finds the pieces at every position of many words."""

    def __init__(self, pieces: list[bytes]):
        pieces = [p for p in pieces if len(p) <= LONGEST + 1]
        # Every beginning of a piece has an entry, so a search knows when to stop.
        ids: dict[bytes, int] = {p[:n]: -1 for p in pieces for n in range(1, len(p) + 1)}
        ids |= {bytes([b]): -1 for b in range(256)}
        self.n_pieces = 0
        for p in sorted({*pieces, *(bytes([b]) for b in range(256))}):
            ids[p] = self.n_pieces
            self.n_pieces += 1
        data = np.frombuffer(b"".join(ids), np.uint8)
        lengths = np.array([len(p) for p in ids])
        starts = np.cumsum(lengths) - lengths
        hashes = np.full(len(ids), _START)
        for k in range(int(lengths.max())):
            on = np.flatnonzero(lengths > k)
            hashes[on] = W.mix(hashes[on], data[starts[on] + k].astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(list(ids.values()))[order]

    def edges(self, letters: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(start, end, words, pieces) by ascending start. ``letters`` holds a word
        of ``lengths`` bytes per row."""
        for start in range(letters.shape[1]):
            rows = np.flatnonzero(lengths > start)
            hashes = np.full(len(rows), _START)
            end = start
            while len(rows):
                hashes = W.mix(hashes, letters[rows, end].astype(np.uint64))
                end += 1
                at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
                known = self.hashes[at] == hashes
                rows, hashes, ids = rows[known], hashes[known], self.ids[at[known]]
                whole = ids >= 0
                if whole.any():
                    yield start, end, rows[whole], ids[whole]
                more = lengths[rows] > end
                rows, hashes = rows[more], hashes[more]


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(w) for w in words])
    width = int(lengths.max(initial=1))
    joined = b"".join(w.ljust(width, b"\0") for w in words)
    return np.frombuffer(joined, np.uint8).reshape(len(words), width), lengths


def _chunks(words: list[bytes], size: int = 5_000) -> list[np.ndarray]:
    """Positions of the words, shortest first, in chunks whose tables stay small."""
    order = np.argsort([len(w) for w in words], kind="stable")
    return np.array_split(order, -(-len(words) // size)) if words else []


def _parts(word: bytes) -> list[bytes]:
    """A word with its leading space, in parts of at most ``LONGEST`` bytes."""
    word = b" " + word
    return [word[i : i + LONGEST] for i in range(0, len(word), LONGEST)]


@dataclass
class LanguageModel:
    languages: list[str]
    lattice: Lattice
    # Piece probabilities, a column per language.
    pieces: np.ndarray

    def _forward(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        reached = np.zeros((letters.shape[1] + 1, len(letters), len(self.languages)))
        reached[0] = 1
        for start, end, rows, ids in self.lattice.edges(letters, lengths):
            reached[end, rows] += reached[start, rows] * self.pieces[ids]
        return reached

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word, a column per language."""
        parts = [_parts(w) for w in words]
        flat = [p for ps in parts for p in ps]
        scores = np.empty((len(flat), len(self.languages)))
        for chunk in _chunks(flat):
            letters, lengths = _letters([flat[i] for i in chunk])
            scores[chunk] = np.log(self._forward(letters, lengths)[lengths, np.arange(len(chunk))])
        firsts = np.cumsum([0] + [len(ps) for ps in parts[:-1]]) if parts else np.zeros(0, dtype=int)
        return np.add.reduceat(scores, firsts, axis=0) if parts else scores

    def refit(self, words: list[bytes], counts: np.ndarray, smoothing: float) -> None:
        """One step of expectation maximisation from word counts per language."""
        expected = np.full(self.pieces.shape, smoothing)
        for chunk in _chunks(words):
            letters, lengths = _letters([words[i] for i in chunk])
            edges = list(self.lattice.edges(letters, lengths))
            forward = self._forward(letters, lengths)
            whole = lengths, np.arange(len(chunk))
            backward = np.zeros_like(forward)
            backward[whole] = counts[chunk] / forward[whole]
            for start, end, rows, ids in sorted(edges, key=lambda e: -e[0]):
                gain = self.pieces[ids] * backward[end, rows]
                backward[start, rows] += gain
                np.add.at(expected, ids, gain * forward[start, rows])
        self.pieces = expected / expected.sum(axis=0)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in W.blocks(batch["text"], lower=True):
            if not len(block.starts):
                continue
            languages = batch["lang"].slice(block.rows.start, len(block.first) - 1).dictionary_encode()
            of = languages.indices.to_numpy()[block.text_of_word()].astype(np.uint64)
            _, at, counts = np.unique(W.mix(of, block.hashes()), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([languages.dictionary[int(of[i])].as_py() for i in at], pa.string()),
                    pa.array([block.word(i) for i in at], pa.binary()),
                    pa.array(counts, pa.int64()),
                ],
                names=["lang", "word", "n"],
            )


def fit_languages(
    labelled: DataFrame,
    vocabulary: str | None = None,
    texts_per_language: int = 500,
    words_per_language: int = 20_000,
    most_languages: int = 200,
    rounds: int = 4,
    smoothing: float = 0.01,
) -> LanguageModel | None:
    """Fits a model on rows with ``doc_id``, ``text`` and ``lang``; None without rows.

    What is learned from is bounded: the ``most_languages`` most frequent
    labels, about ``texts_per_language`` texts of each, drawn by hash of their
    id, and the ``words_per_language`` most frequent words of each language in those."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    totals = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()
    if not totals:
        return None
    share = F.create_map(*[F.lit(x) for r in totals for x in (r["lang"], min(1.0, texts_per_language / r["count"]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000
    words = labelled.where(drawn).select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n long")
    words = written(words.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    # Equally frequent words are taken by hash, so none is preferred for its letters.
    first = [F.desc("n"), F.xxhash64("word"), F.col("word")]
    rows = [
        r for t in totals for r in words.where(F.col("lang") == t["lang"]).orderBy(*first).limit(words_per_language).collect()
    ]
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    numbers: dict[bytes, int] = {}
    entries = [(numbers.setdefault(p, len(numbers)), languages.index(r["lang"]), r["n"]) for r in rows for p in _parts(bytes(r["word"]))]
    counts = np.zeros((len(numbers), len(languages)))
    np.add.at(counts, tuple(np.array([e[:2] for e in entries]).T), [e[2] for e in entries])
    lattice = Lattice(read_pieces(vocabulary or default_vocabulary()))
    model = LanguageModel(languages, lattice, np.full((lattice.n_pieces, len(languages)), 1 / lattice.n_pieces))
    for _ in range(rounds):
        model.refit(list(numbers), counts, smoothing)
    return model


def _predict(model: LanguageModel):
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = np.zeros(0, np.uint64), np.zeros((0, len(model.languages)))
        for batch in batches:
            totals = np.zeros((len(batch), len(model.languages)))
            for block in W.blocks(batch["text"], lower=True):
                hashes, at, which = np.unique(block.hashes(), return_index=True, return_inverse=True)
                new = ~np.isin(hashes, known, assume_unique=True)
                if len(known) + new.sum() > REMEMBERED_WORDS:
                    known, scores, new = known[:0], scores[:0], np.ones(len(hashes), dtype=bool)
                if new.any():
                    fresh = model.word_scores([block.word(i) for i in at[new]])
                    known = np.concatenate([known, hashes[new]])
                    order = np.argsort(known)
                    known, scores = known[order], np.concatenate([scores, fresh])[order]
                of_word = scores[np.searchsorted(known, hashes)][which]
                text = block.text_of_word()
                for k in range(len(model.languages)):
                    totals[block.rows, k] = np.bincount(text, of_word[:, k], len(block.first) - 1)
            best = totals.argmax(axis=1)
            sure = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
            lettered = batch["has_letter"].to_numpy(zero_copy_only=False)
            names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in batch.schema.names if c not in ("text", "has_letter")]]
                + [pa.array(names, pa.string()), pa.array(np.where(lettered, sure, 0.0))],
                names=[*[c for c in batch.schema.names if c not in ("text", "has_letter")], "lang_pred", "score"],
            )

    return predict


def predict_languages(docs: DataFrame, model: LanguageModel | None, keys: dict[str, Column]) -> DataFrame:
    """``keys`` of each row of ``docs`` with ``lang_pred`` and ``score``, the
    probability of that language among those learned."""
    if model is None:
        return docs.select(*[c.alias(n) for n, c in keys.items()], F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*[c.alias(n) for n, c in keys.items()], text.alias("text"), text.rlike(r"\p{L}").alias("has_letter"))
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in keys)
    return rows.mapInArrow(_predict(model), f"{kept}, lang_pred string, score double")


def is_held_out() -> Column:
    """A fifth of all documents, by checksum of the id; never learned from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def drop_unidentified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``docs`` without texts whose language can't be told, in one pass. With no
    labelled text to learn languages from, every text that holds a letter stays."""
    has_letter = F.coalesce("text", F.lit("")).rlike(r"\p{L}")
    model = fit_languages(docs.where(~is_held_out()).select("doc_id", "text", "lang"))
    if model is None:
        return docs.where(has_letter)

    def text_only(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = pc.fill_null(pc.struct_field(batch["row"], "text"), "")
        return pa.RecordBatch.from_arrays([text, batch["has_letter"]], names=["text", "has_letter"])

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, texts = tee(batches)
        for batch, languages in zip(whole, _predict(model)(map(text_only, texts)), strict=True):
            sure = languages["score"].to_numpy() >= least_score
            known = batch["has_letter"].to_numpy(zero_copy_only=False)
            yield batch.select(["row"]).filter(pa.array(sure & known))

    rows = docs.select(F.struct(*docs.columns).alias("row"), has_letter.alias("has_letter"))
    return rows.mapInArrow(keep, T.StructType([T.StructField("row", docs.schema)])).select("row.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~is_held_out()).select("doc_id", "text", "lang"))
    found = predict_languages(docs, model, {"doc_id": F.col("doc_id").cast("long"), "held_out": is_held_out()})
    return found.select("doc_id", "held_out", "lang_pred", "score")
