"""Scores for documents from a small neural language model.

The model is log-bilinear: the vectors of the last two frequent words, weighted by
place, predict the next word. It knows the most frequent words one by one; all others share one
outcome, within which they follow their counts. Trainers on separate shares of
the corpus fit it by noise-contrastive estimation and average their weights after each round.
When it scores, probabilities are normalised over all outcomes, so they can be compared with those of word counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import stage

# Words with outcomes and vectors of their own.
FREQUENT_WORDS = 1000
# Words whose counts every task holds; counts of other words come from a join.
LISTED_WORDS = 100_000
SIZE = 24
TRAINERS = 8
ROUNDS = 3
BATCH = 2048
# A small corpus is gone through as often as it takes to give the trainers so many lessons.
LEAST_LESSONS = 12_000_000
# A lesson stands for so many occurrences of an example at most.
LESSON = 16
TRAINER_LESSONS = 10_000_000
NOISE = 128
RATE = 0.15
# Text whose words are held at once when documents are judged; as Python objects they take ten times as much.
JUDGED_BYTES = 4_000_000
END = xxhash.xxh64_intdigest(b"\n") - (1 << 63)


def word_key(word: bytes) -> int:
    """A word's number; white space can't occur in words, so END is the number of none."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return (text or "").encode().lower().split()


@dataclass
class Model:
    """Weights of the log-bilinear model over outcomes 0 (all rare words), 1, 2, ..."""

    context: np.ndarray  # vectors of context words
    place: np.ndarray  # a weight vector for each of the two places
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray) -> Model:
        rng = np.random.default_rng(0)
        size = (len(counts), SIZE)
        return cls(rng.normal(0, 0.3, size), np.full((2, SIZE), 0.7), rng.normal(0, 0.1, size),
                   np.log(counts / counts.sum()))

    def weights(self) -> list[np.ndarray]:
        return [self.context, self.place, self.target, self.bias]

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        return self.context[contexts[:, 0]] * self.place[0] + self.context[contexts[:, 1]] * self.place[1]

    def log_totals(self, nearest: int) -> np.ndarray:
        """The logarithms that normalise the scores of all outcomes after ``nearest`` and each word before it."""
        context, place, target, bias = (w.astype(np.float32) for w in self.weights())
        scores = (context[nearest] * place[0] + context * place[1]) @ target.T + bias
        highest = scores.max(axis=1, keepdims=True)
        scores -= highest
        return np.log(np.exp(scores, out=scores).sum(axis=1, dtype=np.float64)) + highest[:, 0]

    def log10_probabilities(self, contexts: np.ndarray, outcomes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Of each of ``outcomes`` after its pair of context words; ``totals`` has log_totals of every word."""
        found = np.empty(len(outcomes))
        for at in range(0, len(outcomes), 1 << 15):
            pairs, own = contexts[at:at + (1 << 15)], outcomes[at:at + (1 << 15)]
            scores = np.einsum("ij,ij->i", self.predicted(pairs), self.target[own]) + self.bias[own]
            found[at:at + (1 << 15)] = scores - totals[pairs[:, 0], pairs[:, 1]]
        return found / np.log(10)

    def learn(self, lessons: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], noise: np.ndarray, seed: int) -> None:
        """Tell the words of ``lessons`` (contexts, targets, weights of mean 1) from words drawn by their share ``noise``."""
        rng = np.random.default_rng(seed)
        others = np.cumsum(noise)
        offset = np.log(NOISE * noise).astype(self.bias.dtype)
        past = [np.full_like(w, 1e-2) for w in self.weights()]
        for context, true, weight in lessons:
            false = np.minimum(np.searchsorted(others, rng.random(NOISE)), len(noise) - 1)
            guess = self.predicted(context)
            right = (guess * self.target[true]).sum(axis=1) + self.bias[true] - offset[true]
            wrong = guess @ self.target[false].T + self.bias[false] - offset[false]
            right = weight / (1 + np.exp(np.clip(right, -30, 30)))
            wrong = -weight[:, None] / (1 + np.exp(-np.clip(wrong, -30, 30)))
            back = right[:, None] * self.target[true] + wrong @ self.target[false]
            changes = [np.zeros_like(w) for w in self.weights()]
            for i in range(2):
                np.add.at(changes[0], context[:, i], back * self.place[i])
                changes[1][i] = (back * self.context[context[:, i]]).sum(axis=0)
            np.add.at(changes[2], true, right[:, None] * guess)
            np.add.at(changes[2], false, wrong.T @ guess)
            np.add.at(changes[3], true, right)
            np.add.at(changes[3], false, wrong.sum(axis=0))
            for own, change, total in zip(self.weights(), changes, past, strict=True):
                change /= BATCH
                total += change * change
                own += RATE * change / np.sqrt(total)


def _contexts(outcomes: np.ndarray) -> np.ndarray:
    """For each place of a text, the last two frequent words before it (0: none), nearest first."""
    where = np.flatnonzero(outcomes)
    before = np.searchsorted(where, np.arange(len(outcomes)))
    frequent = np.r_[0, 0, outcomes[where]]
    return np.stack([frequent[before + 1], frequent[before]], axis=1)


def _outcomes(text_words: list[bytes], known: dict[bytes, int], end: int) -> np.ndarray:
    return np.array([*[known.get(w, 0) for w in text_words], end])


def _in_parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, cut where the texts in ``column`` exceed a multiple of JUDGED_BYTES."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // JUDGED_BYTES)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0):
            counts.update(words(text.as_py()))
        yield pa.RecordBatch.from_pydict({
            "word": pa.array([END, *map(word_key, counts)], pa.int64()), "n": pa.array([len(batch), *counts.values()], pa.int64()),
            # Only words that may turn out frequent carry their text.
            "text": pa.array([None, *[w if n > 1 else None for w, n in counts.items()]], pa.binary())})


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) with the model's and the word counts' log10 probability of its text.

    doc_id, held_out, n_tokens (words and one end), n_known (tokens that occur in training), train_tokens,
    base_score (from word counts alone) and score. Words and model are learned from the rows where ``held_out`` is not
    true. A null text is empty. Without training rows every token is unknown and both scores are equal.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                            F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.filter("NOT held_out").select("text")
    vocabulary = stage(training.mapInArrow(_count_words, "word long, n long, text binary")
                       .groupBy("word").agg(F.sum("n").alias("n"), F.max("text").alias("text")), "word-counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = vocabulary.orderBy(F.desc("n"), "word").limit(LISTED_WORDS).collect()
    listed = {r.word: r.n for r in top}
    # Outcome 0 stands for all words that are not frequent.
    frequent = [r for r in top if r.text is not None or r.word == END][:FREQUENT_WORDS]
    if END not in {r.word for r in frequent}:
        frequent += [r for r in top if r.word == END]
    known = {bytes(r.text): i for i, r in enumerate(frequent, 1) if r.text is not None}
    end = next((i for i, r in enumerate(frequent, 1) if r.word == END), 0)
    own = [r.n for r in frequent]
    rare_mass = total - sum(own) + 0.5 * (distinct - len(own) + 1)
    counts = np.array([rare_mass, *own], dtype=float)
    model = _train(training, known, end, counts) if total else Model.start(counts)
    totals = _all_totals(documents.sparkSession, model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_parts(batches, 2):
            texts = [words(t.as_py()) for t in batch.column(2)]
            numbers = {w: word_key(w) for w in set().union(*texts)}
            logs = {w: np.log10(listed[k] + 0.5) for w, k in numbers.items() if k in listed}
            end_log = np.log10(listed.get(END, 0) + 0.5)
            outcomes = [_outcomes(t, known, end) for t in texts]
            contexts = np.concatenate([_contexts(o) for o in outcomes])
            found = model.log10_probabilities(contexts, np.concatenate(outcomes), totals)
            ends = np.cumsum([len(o) for o in outcomes])
            neural = np.add.reduceat(found, ends - [len(o) for o in outcomes])
            columns: list[list] = [[], [], [], [], []]
            for text, outcome in zip(texts, outcomes, strict=True):
                own_logs = [logs[w] for w in text if w in logs]
                values = (len(outcome), len(own_logs) + (END in listed), sum(own_logs) + end_log,
                          sum(logs[w] for w in text if w in logs and w not in known) + (0 if end else end_log),
                          [numbers[w] for w in text if w not in logs])
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            rare = [int((o == 0).sum()) for o in outcomes]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64()),
                 pa.array(columns[4], pa.list_(pa.int64())), pa.array(neural), pa.array(rare, pa.int64())],
                ["doc_id", "held_out", "n_tokens", "n_known", "logs", "rare_logs", "unlisted", "neural", "n_rare"])

    judged = stage(rows.select("doc_id", "held_out", "text").mapInArrow(
        judge, "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, rare_logs double, "
               "unlisted array<long>, neural double, n_rare long")
        .withColumn("row", F.monotonically_increasing_id()), "judged-documents")
    rest = (judged.select("row", F.explode("unlisted").alias("word"))
            .join(vocabulary.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.count("n").alias("more_known"),
                                F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs")))
    more = F.coalesce("more_logs", F.lit(0.0))
    return judged.join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (F.col("neural") + F.col("rare_logs") + more - F.col("n_rare") * float(np.log10(rare_mass))).alias("score"))


def _all_totals(spark: SparkSession, model: Model) -> np.ndarray:
    """log_totals of every word: outcomes squared, however large the corpus, so each is worked out once."""

    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "totals": [model.log_totals(i) for i in batch["id"]]})
    rows = spark.range(len(model.bias)).mapInPandas(normalise, "id long, totals array<double>").toPandas()
    return np.stack(rows.sort_values("id")["totals"])


def lessons(counted: DataFrame, total: int) -> DataFrame:
    """Every example of ``counted`` (example, n; ``total`` is the sum of n) in one or more rows.

    example, weight (over an example's rows they sum up to its n) and order, a number that mixes the rows.
    """
    copies = F.ceil(F.col("n") / F.lit(min(LESSON, total / LEAST_LESSONS)))
    return (counted.select("example", (F.col("n") / copies).alias("weight"), F.explode(F.sequence(F.lit(1), copies)).alias("copy"))
            .select("example", "weight", F.xxhash64("example", "copy").alias("order")))


def _train(training: DataFrame, known: dict[bytes, int], end: int, counts: np.ndarray) -> Model:
    """Fit a model to all of ``training``, counted by two context words and the word that follows.

    Every example is learned from, as much as it occurs. There are at most as many different ones as outcomes to
    the third power, however large the corpus.
    """
    base = len(counts)

    def keys_of(text: str | None) -> np.ndarray:
        outcomes = _outcomes(words(text), known, end)
        contexts = _contexts(outcomes)
        return (contexts[:, 0] * base + contexts[:, 1]) * base + outcomes

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, n = np.unique(np.concatenate([keys_of(t.as_py()) for t in batch.column(0)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["example", "n"])

    counted = stage(training.mapInArrow(examples, "example long, n long").groupBy("example")
                    .agg(F.sum("n").alias("n")), "language-model-examples")
    total = counted.agg(F.sum("n")).first()[0]
    rows = lessons(counted, total)
    number = rows.count()
    trainers = max(TRAINERS, number // (ROUNDS * TRAINER_LESSONS) + 1)
    model = Model.start(counts)
    noise = counts / counts.sum()

    def trainer(model: Model, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen = 0.0

            def parts() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
                nonlocal seen
                for batch in batches:
                    for at in range(0, len(batch), BATCH):
                        keys, weights = (c.to_numpy() for c in batch.slice(at, BATCH).columns)
                        seen += weights.sum()
                        yield (np.stack([keys // base // base, keys // base % base], axis=1), keys % base,
                               (weights * (number / total)).astype(np.float32))

            own = Model(*[w.astype(np.float32) for w in model.weights()])
            own.learn(parts(), noise, seed)
            if seen:
                yield pa.RecordBatch.from_pydict({"seen": [seen], "weights": [
                    np.concatenate([w.ravel() for w in own.weights()]).astype(float)]})
        return fit

    for turn in range(ROUNDS):
        fitted = (rows.filter(F.pmod("order", F.lit(ROUNDS)) == turn).repartition(trainers, "order")
                  .sortWithinPartitions("order", "example").select("example", "weight")
                  .mapInArrow(trainer(model, turn), "seen double, weights array<double>").collect())
        if not fitted:
            continue
        fitted.sort(key=lambda r: (r.seen, r.weights[0]))
        mean = np.average([r.weights for r in fitted], axis=0, weights=[r.seen for r in fitted])
        cuts = np.cumsum([w.size for w in model.weights()])[:-1]
        model = Model(*[part.reshape(w.shape) for part, w in zip(np.split(mean, cuts), model.weights(), strict=True)])
    return model
