"""A quality classifier that learns which passages decide a document's label.

Labels belong to whole documents, but junk may fill only part of one. So a document is a bag of
passages: each passage is encoded by a small network, a gated attention layer learns from the
document labels how much each passage counts, and the weighted sum of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSAGE_BYTES = 1000
PASSAGES_AT_ONCE = 500
LABELLED_DOCUMENTS = 12_000
LABELLED_PASSAGES = 60_000

_KINDS = 16
_TRIGRAMS = 256
_VARIETY = 1024
FEATURES = _KINDS * _KINDS + _TRIGRAMS + 3

# Bytes by kind: lower case, upper case, digits, parts of other letters, white space, then punctuation.
_KIND = np.array([3 if b >= 128 else 0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
                  else 4 if b in b" \t\r\n" else 5 + b % 11 for b in range(256)], dtype=np.int64)


def _counts(passage: np.ndarray, bucket: np.ndarray, passages: int, buckets: int) -> np.ndarray:
    return np.bincount(passage * buckets + bucket, minlength=passages * buckets).reshape(passages, buckets)


def passage_features(passages: list[bytes]) -> np.ndarray:
    """One row of numbers for each passage: pairs of byte kinds, hashed trigrams, variety, repeats and length."""
    data = np.frombuffer(b"".join(passages) + b"\0" * 8, dtype=np.uint8).astype(np.int64)
    lengths = np.array([len(p) for p in passages])
    size = int(lengths.sum())
    passage = np.repeat(np.arange(len(passages)), lengths)
    # How many bytes follow within the passage, so that no n-gram runs into the next one.
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
    kind = _KIND[data]
    lower = np.where((data >= 65) & (data <= 90), data + 32, data)
    pair, three, eight = left >= 2, left >= 3, left >= 8
    pairs = _counts(passage[pair], (kind[:size] * _KINDS + kind[1:size + 1])[pair], len(passages), _KINDS * _KINDS)
    trigram = (lower[:size] * 961 + lower[1:size + 1] * 31 + lower[2:size + 2]) * 2654435761 >> 12
    trigrams = _counts(passage[three], (trigram % _TRIGRAMS)[three], len(passages), _TRIGRAMS)
    long_gram = sum(lower[i:size + i] * 31 ** i for i in range(8)) * 2654435761 >> 12
    seen = _counts(passage[eight], (long_gram % _VARIETY)[eight], len(passages), _VARIETY)
    # The share of buckets met, against that of as many different strings: low where text repeats itself.
    expected = 1 - np.exp(-np.maximum(lengths - 7, 1) / _VARIETY)
    variety = (seen > 0).mean(axis=1) / expected
    words = [p.lower().split() for p in passages]
    stutter = np.array([sum(map(eq, w, w[1:])) / max(len(w), 1) for w in words])
    share = np.maximum(lengths, 1)[:, None]
    return np.hstack([np.sqrt(pairs / share), np.sqrt(trigrams / share), variety[:, None], stutter[:, None],
                      (lengths / PASSAGE_BYTES)[:, None]]).astype(np.float32)


def cut(text: str | None) -> list[bytes]:
    """The whole text in passages of nearly equal length; an empty text is one empty passage."""
    data = (text or "").encode("utf-8")
    parts = max(-(-len(data) // PASSAGE_BYTES), 1)
    ends = [len(data) * i // parts for i in range(parts + 1)]
    return [data[a:b] for a, b in zip(ends, ends[1:])]


class AttentionModel:
    """Passage encoder, gated attention and document score, trained with Adam."""

    def __init__(self, features: int = FEATURES, width: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)

        def layer(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"encode": layer(features, width), "encode_bias": np.zeros(width, np.float32),
                        "view": layer(width, width), "gate": layer(width, width), "attend": layer(width),
                        "score": layer(width), "score_bias": np.zeros(1, np.float32)}

    def encode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encoding, view, gate and attention (before it is normalised) of every passage."""
        w = self.weights
        code = np.tanh(features @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        return code, view, gate, (view * gate) @ w["attend"]

    def _documents(self, code: np.ndarray, attention: np.ndarray, starts: np.ndarray):
        """Attention shares, weighted encoding and probability of documents whose passages start at ``starts``."""
        lengths = np.diff(np.append(starts, len(attention)))
        share = np.exp(attention - np.repeat(np.maximum.reduceat(attention, starts), lengths))
        share /= np.repeat(np.add.reduceat(share, starts), lengths)
        pooled = np.add.reduceat(share[:, None] * code, starts)
        return lengths, share, pooled, 1 / (1 + np.exp(-(pooled @ self.weights["score"] + self.weights["score_bias"])))

    def gradients(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        w = self.weights
        code, view, gate, attention = self.encode(features)
        lengths, share, pooled, probability = self._documents(code, attention, starts)
        error = (probability - labels) / len(labels)
        back = np.repeat(error, lengths)
        # A passage's pull on the score, less the document's mean pull, moves its attention.
        pull = code @ w["score"] - np.repeat(pooled @ w["score"], lengths)
        to_attention = back * share * pull
        to_view = to_attention[:, None] * w["attend"] * gate * (1 - view ** 2)
        to_gate = to_attention[:, None] * w["attend"] * view * gate * (1 - gate)
        to_code = ((back * share)[:, None] * w["score"] + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
        return {"encode": features.T @ to_code, "encode_bias": to_code.sum(axis=0), "view": code.T @ to_view,
                "gate": code.T @ to_gate, "attend": (view * gate).T @ to_attention, "score": pooled.T @ error,
                "score_bias": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 1500,
            batch: int = 128, rate: float = 0.003, seed: int = 0) -> AttentionModel:
        rng = np.random.default_rng(seed)
        ends = np.append(starts[1:], len(features))
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        batch = min(batch, len(starts))
        order = np.concatenate([rng.permutation(len(starts)) for _ in range(steps * batch // len(starts) + 1)])
        for step in range(1, steps + 1):
            chosen = order[(step - 1) * batch:step * batch]
            rows = np.concatenate([np.arange(starts[d], ends[d]) for d in chosen])
            begins = np.concatenate(([0], np.cumsum(ends[chosen] - starts[chosen])[:-1]))
            for name, slope in self.gradients(features[rows], begins, labels[chosen]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope ** 2 - square[name])
                self.weights[name] -= (rate * (mean[name] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[name] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self

    def probabilities(self, texts: list[str | None]) -> list[float]:
        """The probability of label 1 for every text, whatever its length."""
        codes, attentions, starts, waiting, total = [], [], [], [], 0

        def flush() -> None:
            if waiting:
                code, _, _, attention = self.encode(passage_features(waiting))
                codes.append(code)
                attentions.append(attention)
                waiting.clear()
        for text in texts:
            starts.append(total)
            for passage in cut(text):
                waiting.append(passage)
                total += 1
                if len(waiting) == PASSAGES_AT_ONCE:
                    flush()
        flush()
        if not starts:
            return []
        found = self._documents(np.concatenate(codes), np.concatenate(attentions), np.array(starts))
        return found[-1].astype(float).tolist()


def _trained(rows: DataFrame) -> AttentionModel | None:
    """A model of ``rows`` (text, label), learned in one task; None without both labels."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, starts, labels, total = [], [], [], 0
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                passages = cut(text.as_py())
                if total + len(passages) > LABELLED_PASSAGES:
                    continue
                features += [passage_features(passages[a:a + PASSAGES_AT_ONCE])
                             for a in range(0, len(passages), PASSAGES_AT_ONCE)]
                starts.append(total)
                labels.append(label)
                total += len(passages)
        if len(set(labels)) == 2:
            model = AttentionModel().fit(np.concatenate(features), np.array(starts), np.array(labels, np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(model.weights)), pa.array([w.tobytes() for w in model.weights.values()])],
                ["name", "weights"])

    # Sorted, so that the same rows give the same model.
    learned = (rows.select("text", F.col("label").cast("double")).repartition(1)
               .sortWithinPartitions(F.xxhash64("text"), "text", "label")
               .mapInArrow(fit, "name string, weights binary").collect())
    if not learned:
        return None
    model = AttentionModel()
    for name, weights in learned:
        model.weights[name] = np.frombuffer(weights, np.float32).reshape(model.weights[name].shape)
    return model


def score(documents: DataFrame, labels: DataFrame, held_out, threshold: float = 0.3,
          sample: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Score all ``documents`` (doc_id, text) as ``labels`` (doc_id, label 0 or 1) mark them.

    Returns doc_id, held_out, score (the probability of label 1) and predicted (1 from ``threshold`` on).
    The model learns from at most ``sample`` labelled documents that ``held_out`` doesn't hold for,
    chosen by a hash of doc_id, and leaves out those that would exceed 60,000 passages in all.
    Every document is scored over its whole text.

    Null and empty texts are one empty passage. Rows without a doc_id are scored like others and never
    learned from; repeated rows get the same score. Null labels are ignored. If the labelled
    documents don't show both labels, every score is 0.5. An empty table gives no rows.
    """
    apart = F.coalesce(held_out, F.lit(False))
    known = documents.filter(~apart & F.col("doc_id").isNotNull()).select("doc_id")
    chosen = (labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
              .join(known, "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    model = _trained(documents.select("doc_id", "text").join(chosen, "doc_id"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            found = model.probabilities(texts) if model else [0.5] * len(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.float64()),
                 pa.array([int(p >= threshold) for p in found], pa.int32())],
                ["doc_id", "held_out", "score", "predicted"])

    return (documents.select(F.col("doc_id").cast("long").alias("doc_id"), apart.alias("held_out"), "text")
            .mapInArrow(judge, "doc_id long, held_out boolean, score double, predicted int"))
