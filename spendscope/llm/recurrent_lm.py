"""Scores whole documents with a gated recurrent language model.

The model reads words one by one and predicts the next from its state. Its
output is factored: first the class of the next word, then the word within the
class. Words outside its vocabulary form a class of their own and are told
apart by their counts in the corpus.

Word counts cover every learnable document. They are exact, live in a Spark
table and grow with the corpus; only the ``frequent_words`` most frequent ones
travel to every task, and the others are looked up by a join. The weights are
fitted on the whole text of the same documents, in numpy by backpropagation
through windows of ``WINDOW`` words. In each pass every task starts from the same
weights and trains over its own partition; the mean of the tasks' weights, by
words read, starts the next pass.

Documents are scored side by side in lanes of equal length. A lane's state is
carried from window to window and starts anew with each document, so a
document's score doesn't depend on its neighbours or on where windows end.

Defined results for odd rows: null or empty text is the end mark alone; a null
id counts as learnable; rows that repeat an id are scored each; with nothing to
learn from, every word is as likely as a word never seen; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import words as W
from spendscope.llm.common import read_table, written

END = np.uint64(0)  # Stands for the end of a document where words are hashes.
CLASS_WORDS = 64
WINDOW = 32
COUNT_FLUSH = 1 << 21
WEIGHTS_PER_ROW = 1024
STEP_BLOCK = 1 << 13  # Weights moved at once; a few such blocks fit a core's cache.


def _softmax(x: np.ndarray, at: np.ndarray, gradient: bool) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the place ``at`` of each column, and with ``gradient`` that
    of its negative. Overwrites ``x``."""
    columns = np.arange(x.shape[1])
    x -= x.max(axis=0)
    found = x[at, columns]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    if gradient:
        x *= 1 / total
        x[at, columns] -= 1
    return found - np.log(total), x


@dataclass
class GatedModel:
    """A gated recurrent unit over word numbers 0 to ``words``; the last number
    stands for all words outside the vocabulary and is a class of its own.

    Weights into the unit are kept apart for its three gates (update, reset, new
    state), so that each gate's values lie together in memory."""

    words: int
    size: int = 24
    seed: int = 1
    weights: dict[str, np.ndarray] = field(init=False)

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.classes = -(-self.words // CLASS_WORDS)
        self.weights = {
            "input": draw(3, self.words + 1, self.size),
            "state": draw(3, self.size, self.size),
            "class": draw(self.size, self.classes + 1),
            "class_bias": np.zeros(self.classes + 1, np.float32),
            "word": draw(self.classes, self.size, CLASS_WORDS),
            "word_bias": np.zeros((self.classes, CLASS_WORDS), np.float32),
        }
        # Places of the last class that no word fills are never likely.
        self.weights["word_bias"][-1, self.words - (self.classes - 1) * CLASS_WORDS :] = -30

    def set_frequencies(self, counts: np.ndarray) -> None:
        """Start from the words' own frequencies; the last count is of all others."""
        logs = np.log(counts + 0.5)
        for c in range(self.classes):
            own = logs[: self.words][c * CLASS_WORDS : (c + 1) * CLASS_WORDS]
            self.weights["word_bias"][c, : len(own)] = own - own.max()
            self.weights["class_bias"][c] = np.log(np.exp(own - own.max()).sum()) + own.max()
        self.weights["class_bias"][-1] = logs[-1]
        self.weights["class_bias"] -= self.weights["class_bias"].max()

    def read(self, words: np.ndarray, starts: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """States before each word of a window (time by lanes), the state after it,
        and what the backward pass needs. ``starts`` marks first words."""
        recurrent = self.weights["state"]
        gates = np.take(self.weights["input"], words, axis=1)
        before, kept = (np.empty((*words.shape, self.size), gates.dtype) for _ in range(2))
        going_on = (~starts[..., None]).astype(gates.dtype)
        for t in range(len(words)):
            held = np.multiply(state, going_on[t], out=before[t])
            of_state = np.matmul(held, recurrent)
            both, (update, reset, new) = gates[:2, t], gates[:, t]
            both += of_state[:2]
            np.negative(both, out=both)
            np.exp(both, out=both)
            both += 1
            np.reciprocal(both, out=both)
            kept[t] = of_state[2]
            new += np.multiply(reset, kept[t], out=of_state[2])
            np.tanh(new, out=new)
            state = held - new
            state *= update
            state += new
        return before, state, (gates, kept, going_on)

    def log_probabilities(self, states: np.ndarray, words: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """Natural log probability of each word given its state. With ``gradients``,
        adds those of the output weights and stores the states' under ``states``."""
        kind = np.where(words == self.words, self.classes, words // CLASS_WORDS)
        of_class = self.weights["class"].T @ states.T
        of_class += self.weights["class_bias"][:, None]
        logs, back = _softmax(of_class, kind, gradients is not None)
        logs = logs.astype(np.float64)
        if gradients is not None:
            gradients["class"] += states.T @ back.T
            gradients["class_bias"] += back.sum(axis=1)
            of_states = back.T @ self.weights["class"].T
        order = np.argsort(kind.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[c] : cuts[c + 1]]
            read, weights = states[own], self.weights["word"][c]
            of_word = weights.T @ read.T
            of_word += self.weights["word_bias"][c][:, None]
            found, back = _softmax(of_word, words[own] - c * CLASS_WORDS, gradients is not None)
            logs[own] += found
            if gradients is not None:
                gradients["word"][c] += read.T @ back.T
                gradients["word_bias"][c] += back.sum(axis=1)
                of_states[own] += back.T @ weights.T
        if gradients is not None:
            gradients["states"] = of_states
        return logs

    def gradients(self, words: np.ndarray, starts: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients of the mean loss over one window, the state after it, the loss."""
        found = {k: np.zeros_like(v) for k, v in self.weights.items()}
        before, after, (gates, kept, going_on) = self.read(words, starts, state)
        flat = before.reshape(-1, self.size)
        loss = -self.log_probabilities(flat, words.ravel(), found).mean()
        outer = found.pop("states").reshape(before.shape)
        update, reset, new = gates
        # What a change of the state after a word does to the inputs of the new state, of
        # update and reset, and to what the new state takes from the old one. The first
        # three come from the word and the last three from the state, so both lie together.
        d = np.empty((*before.shape[:2], 4, self.size), before.dtype)
        to_new = np.multiply(1 - update, 1 - new * new, out=d[:, :, 0])
        np.multiply((before - new) * update, 1 - update, out=d[:, :, 1])
        to_kept = np.multiply(to_new, reset, out=d[:, :, 3])
        np.multiply(to_kept * kept, 1 - reset, out=d[:, :, 2])
        back = np.zeros_like(before[0])
        recurrent = np.concatenate(self.weights["state"].transpose(0, 2, 1))
        for t in range(len(words) - 1, -1, -1):
            d[t] *= back[:, None]
            back *= update[t]
            back += outer[t]
            back += d[t, :, 1:].reshape(-1, 3 * self.size) @ recurrent
            back *= going_on[t]
        d = d.reshape(-1, 4 * self.size)
        found["state"] += (flat.T @ d[:, self.size :]).reshape(self.size, 3, self.size).swapaxes(0, 1)
        order = np.argsort(words.ravel().astype(np.uint16) if self.words < 1 << 16 else words.ravel(), kind="stable")
        read, firsts = np.unique(words.ravel()[order], return_index=True)
        by_word = np.add.reduceat(d[:, : 3 * self.size][order], firsts, axis=0).reshape(-1, 3, self.size)
        found["input"][:, read] = np.roll(by_word, -1, axis=1).swapaxes(0, 1)
        for gradient in found.values():
            gradient /= words.size
        return found, after, float(loss)

    @staticmethod
    def _step(weights: np.ndarray, gradient: np.ndarray, first: np.ndarray, second: np.ndarray, step: int, rate: float) -> None:
        """One step of Adam, block by block. Overwrites ``gradient``. Both running sums
        are kept without their factors 0.1 and 0.01, which go into two numbers here."""
        flat = [x.reshape(-1) for x in (weights, gradient, first, second)]
        scale = 10 * np.sqrt(1 - 0.99**step)
        least, pace = 1e-6 * float(scale), 0.1 * rate / (1 - 0.9**step) * float(scale)
        for at in range(0, weights.size, STEP_BLOCK):
            w, g, m, v = (x[at : at + STEP_BLOCK] for x in flat)
            m *= 0.9
            m += g
            v *= 0.99
            v += np.square(g, out=g)
            move = np.sqrt(v, out=g)
            move += least
            np.divide(m, move, out=move)
            move *= pace
            w -= move

    def fit(self, batches: Iterable[list[np.ndarray]], rate: float) -> int:
        """One pass of Adam over all windows of the texts; returns the words read."""
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step = n_words = 0
        for texts in batches:
            held = sum(map(len, texts))
            if not held:
                continue
            n_words += held
            # Wide windows are fast, but few words need narrow ones for enough steps.
            words, starts, _ = in_lanes(texts, min(256, max(32, held // (100 * WINDOW))), self.words)
            state = np.zeros((words.shape[1], self.size), np.float32)
            for t in range(0, len(words), WINDOW):
                found, state, _ = self.gradients(words[t : t + WINDOW], starts[t : t + WINDOW], state)
                step += 1
                for k in found:
                    self._step(self.weights[k], found[k], first[k], second[k], step, rate)
        return n_words

    def score(self, texts: list[np.ndarray], lanes: int = 512) -> np.ndarray:
        """Natural log probability of each text."""
        words, starts, text = in_lanes(texts, lanes, self.words)
        totals, state = np.zeros(len(texts) + 1), np.zeros((words.shape[1], self.size), np.float32)
        for t in range(0, len(words), WINDOW):
            window = words[t : t + WINDOW]
            before, state, _ = self.read(window, starts[t : t + WINDOW], state)
            found = self.log_probabilities(before.reshape(-1, self.size), window.ravel())
            totals += np.bincount(text[t : t + WINDOW].ravel(), found, len(texts) + 1)
        return totals[:-1]


def in_lanes(texts: list[np.ndarray], lanes: int, filler: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts end to end in lanes of about equal length: word numbers, marks of
    first words and text numbers, each time by lanes. ``filler`` pads the ends and
    belongs to the text number after the last."""
    lengths = np.array([len(t) for t in texts])
    lanes = int(max(1, min(lanes, -(-lengths.sum() // lengths.max()))))
    ends, at = np.zeros(lanes, np.int64), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        lane = int(ends.argmin())
        at.append((i, lane, ends[lane]))
        ends[lane] += lengths[i]
    words = np.full((lanes, ends.max()), filler, np.int32)
    starts, text = np.zeros(words.shape, bool), np.full(words.shape, len(texts), np.int32)
    for i, lane, begin in at:
        words[lane, begin : begin + lengths[i]] = texts[i]
        text[lane, begin : begin + lengths[i]] = i
        starts[lane, begin] = True
    return tuple(np.ascontiguousarray(x.T) for x in (words, starts, text))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(counts)], names=["word", "n"])

    held: list[np.ndarray] = []
    for batch in batches:
        held.append(np.full(len(batch), END))
        for block in W.blocks(batch["text"], lower=True):
            held.append(block.hashes())
        if sum(map(len, held)) > COUNT_FLUSH:
            yield counted(held)
            held = []
    if held:
        yield counted(held)


@dataclass
class Corpus:
    """What tasks know of the corpus: its frequent words by hash, their counts and
    model numbers, and how much the rest of its words holds."""

    hashes: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    tokens: int
    distinct: int
    outside: float
    model: GatedModel

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not frequent) and model number of each word."""
        if not len(self.hashes):
            return np.full(len(words), -1), np.full(len(words), self.model.words, np.int32)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        known = self.hashes[at] == words
        return np.where(known, self.counts[at], -1), np.where(known, self.numbers[at], self.model.words)

    def texts(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Word hashes of each text, with the end mark, and their ``look_up``. Words of
        many short texts are looked up at once."""
        for block in W.blocks(batch["text"], lower=True):
            words = np.insert(block.hashes(), block.first[1:], END)
            cuts = block.first[1:-1] + np.arange(1, len(block.first) - 1)
            yield from zip(*[np.split(x, cuts) for x in (words, *self.look_up(words))])


def _train(corpus: Corpus, rate: float):
    """One pass over a partition: the weights after it, end to end in numbered rows."""

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = corpus.model
        n_words = model.fit(([number for _, _, number in corpus.texts(batch)] for batch in batches), rate)
        if n_words:
            flat = np.concatenate([w.ravel() for w in model.weights.values()])
            rows = [flat[i : i + WEIGHTS_PER_ROW] for i in range(0, len(flat), WEIGHTS_PER_ROW)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(rows)), pa.int32()), pa.array([n_words] * len(rows), pa.int64()), pa.array([x.tobytes() for x in rows])],
                names=["part", "n_words", "weights"],
            )

    return train


def _mean_weights(key: tuple, rows: pa.Table) -> pa.Table:
    weights = np.stack([np.frombuffer(w, np.float32) for w in rows["weights"].to_pylist()])
    mean = np.average(weights, axis=0, weights=rows["n_words"].to_numpy()).astype(np.float32)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "weights": [mean.tobytes()]})


def fit_weights(corpus: Corpus, texts: DataFrame, rates: tuple[float, ...] = (0.03, 0.01)) -> None:
    """Trains the corpus's model on every word of ``texts``, once at each learning
    rate. A falling rate gets nearly as far in two passes as an even one in three."""
    for rate in rates:
        trained = texts.mapInArrow(_train(corpus, rate), "part int, n_words long, weights binary")
        means = trained.groupBy("part").applyInArrow(_mean_weights, "part int, weights binary").collect()
        if not means:
            return
        flat = np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(means, key=lambda r: r["part"])), np.float32)
        for k, w in corpus.model.weights.items():
            corpus.model.weights[k], flat = flat[: w.size].reshape(w.shape).copy(), flat[w.size :]


def fit_corpus(learnable: DataFrame, vocabulary: int = 2048, frequent_words: int = 1 << 18) -> tuple[Corpus, DataFrame]:
    """Counts all words of rows (doc_id, text) and fits the model on them. Returns
    what tasks need and the table of all counts (word, n)."""
    texts = learnable.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts, "word-counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    # The least count at which words are frequent, to an eighth of a doubling.
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    held, least = 0, 1 << 30
    for r in levels:
        held += r["count"]
        if held > frequent_words:
            break
        least = r["level"]
    frequent = counts.where(level >= least).toArrow()
    hashes, n = frequent["word"].to_numpy().astype(np.uint64), frequent["n"].to_numpy()
    order = np.lexsort((hashes, -n))
    order = np.concatenate([order[hashes[order] == END], order[hashes[order] != END]]).astype(np.int64)
    hashes, n = hashes[order], n[order]
    inside = min(vocabulary, len(n))
    tokens, distinct = total["tokens"] or 0, total["distinct"]
    # Words outside the vocabulary, and one never seen, share the last class.
    outside = float(tokens - n[:inside].sum() + 0.5 * (distinct - inside + 1))
    numbers = np.where(np.arange(len(n)) < inside, np.arange(len(n)), inside).astype(np.int32)
    model = GatedModel(max(1, inside))
    if inside:
        model.set_frequencies(np.append(n[:inside], outside))
    numbers[inside:] = model.words
    order = np.argsort(hashes)
    corpus = Corpus(hashes[order], n[order], numbers[order], tokens, distinct, outside, model)
    fit_weights(corpus, texts)
    return corpus, counts


def _score(corpus: Corpus):
    """Known sums of each text, and the words whose counts are still to be joined."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, n_tokens, known, logs, rare = [], [], [], [], []
            for words, counts, number in corpus.texts(batch):
                found = counts > 0
                numbers.append(number)
                n_tokens.append(len(words))
                known.append(int(found.sum()))
                logs.append((np.log10(counts[found] + 0.5).sum(), np.log10(counts[found & (number == corpus.model.words)] + 0.5).sum()))
                rare.append(words[~found].astype(np.int64))
            scores = corpus.model.score(numbers) / np.log(10) if numbers else np.zeros(0)
            outside = np.array([int((n == corpus.model.words).sum()) for n in numbers])
            scores = scores - outside * np.log10(max(corpus.outside, 0.5))
            sums = np.array(logs).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    *[batch[c] for c in ("doc_id", "held_out")],
                    pa.array(n_tokens, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(sums[:, 0]),
                    pa.array(scores + sums[:, 1]),
                    pa.array(rare, pa.list_(pa.int64())),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "rare"],
            )

    return score


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every row of ``docs`` under the recurrent model
    (``score``) and under word frequencies alone (``base_score``), learned from the
    rows that ``held_out`` leaves."""
    corpus, counts = fit_corpus(docs.where(~held_out))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.coalesce("text", F.lit("")).alias("text")
    )
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double, rare array<long>"
    # Once written, a row's number stays the same however often the table is read.
    scored = written(
        rows.mapInArrow(_score(corpus), schema).withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.hint("merge"), "word", "left")
    unseen = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = rare.groupBy("row").agg(F.sum(unseen).alias("rare_logs"), F.count("n").alias("rare_known"))
    mass = float(np.log10(corpus.tokens + 0.5 * (corpus.distinct + 1)))
    more = F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(corpus.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * mass).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document, learning from the four fifths that a checksum of
    the id doesn't hold out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_documents(read_table(spark, data_dir, "documents"), held_out)
