"""Drawing documents so that the sample resembles a target collection.

A document's features are its runs of one to three words, hashed into buckets. Buckets that are
more common in the target than in the corpus weigh for a document, others against it. The weights
plus a repeatable noise for each document rank the corpus; the first ranks are the sample, as if
documents had been drawn without replacement in proportion to their importance.

The ranks come from parallel sorting by regular sampling: every task sorts its own rows into a
run, evenly spaced rows of all runs become splitters, rows move to the segment between two
splitters, and the number of rows in earlier segments is added to the place within the segment.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage

BUCKETS = 10_000
LONGEST_RUN = 3
SEGMENT_ROWS = 250_000
SAMPLES_PER_SEGMENT = 8
_PIECE_BYTES = 1 << 20
_NO_ID = -(1 << 63)

# Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

_SCORED = "doc_id long, n_features long, n_words long, weight long, score long"


def _word_lists(text: str) -> Iterator[list[bytes]]:
    """The words of ``text`` in lists of bounded size."""
    plain = text.encode("utf-8").translate(_PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + _PIECE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of ``text``: its number of words and the bucket of every feature that ends in it."""
    last: list[bytes] = []
    for words in _word_lists(text or ""):
        before = len(last)
        words = last + words
        spaced = [b" " + word for word in words]
        # A checksum can be carried on from the words before, so no run is ever joined.
        sums = list(map(crc32, words))
        found = [sums[before:]]
        for length in range(1, LONGEST_RUN):
            sums = list(map(crc32, spaced[length:], sums))
            found.append(sums[max(before - length, 0):])
        yield len(words) - before, np.array([s for part in found for s in part], dtype=np.int64) % buckets
        last = words[-(LONGEST_RUN - 1):]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``texts`` (text) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, found in feature_buckets(text.as_py(), buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    # One row for each bucket comes to the driver, however large the corpus.
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The smoothed log ratio of every bucket's share in the target to that in the corpus, in thousandths."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, the same in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _scores(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                features = n_words = weight = 0
                for new_words, found in feature_buckets(text.as_py(), len(gains)):
                    n_words += new_words
                    features += len(found)
                    weight += int(gains[found].sum())
                rows.append((doc_id, features, n_words, weight, weight + noise(seed, doc_id)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "n_features", "n_words", "weight", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, _SCORED)


def importance_sample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20,
                      seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Rank the ``percent`` of ``documents`` (doc_id, text) that resemble the texts of ``target`` (text) most.

    Returns doc_id, n_features, weight, score and rank for every row. Only documents of ``min_words``
    words or more can be drawn; those that aren't have a null rank. Equal scores go to the smaller
    doc_id. Null texts have no words; rows without a doc_id count, score and rank like others, before
    them where scores are equal; repeated rows are ranked one after another; empty tables give no rows.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    fit = F.col("n_words") >= min_words
    runs = stage(_scores(documents, gains, seed)
                 .sortWithinPartitions(F.when(fit, F.col("score")).desc_nulls_last(), "doc_id")
                 .withColumn("place", F.monotonically_increasing_id()), "sorted-runs")
    return _ranked(runs, fit, percent)


def _ranked(runs: DataFrame, fit, percent: int) -> DataFrame:
    """Exact ranks for the first ``percent`` of the ``fit`` rows of sorted ``runs``."""
    step = SEGMENT_ROWS // SAMPLES_PER_SEGMENT
    # Every step-th row of each run; runs start at different offsets, so short ones are sampled too.
    run, place = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    regular = (runs.filter(fit & (F.pmod(place + F.pmod(F.xxhash64(run), F.lit(step)), F.lit(step)) == 0))
               .select("score", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id")).toArrow())
    samples = sorted(zip(pc.negate(regular["score"]).to_pylist(), regular["doc_id"].to_pylist(), strict=True))
    splitters = samples[SAMPLES_PER_SEGMENT - 1::SAMPLES_PER_SEGMENT]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(pc.negate(batch["score"]).to_pylist(), pc.fill_null(batch["doc_id"], _NO_ID).to_pylist(),
                       strict=True)
            yield batch.append_column("segment", pa.array([bisect_right(splitters, key) for key in keys], pa.int64()))

    columns = ["doc_id", "n_features", "weight", "score"]
    schema = "doc_id long, n_features long, weight long, score long, {} long"
    segments = runs.filter(fit).select(*columns).mapInArrow(dealt, schema.format("segment"))
    sizes = dict(segments.groupBy("segment").count().collect())
    before = list(accumulate((sizes.get(s, 0) for s in range(len(splitters) + 1)), initial=0))
    drawn = percent * before[-1] // 100

    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        # Each run's rows come sorted, and a stable sort merges sorted runs.
        order = np.lexsort((pc.fill_null(rows["doc_id"], _NO_ID).to_numpy(), -rows["score"].to_numpy()))
        ranks = before[key[0].as_py()] + 1 + np.arange(len(order))
        return rows.take(pa.array(order)).select(columns).append_column("rank", pa.array(ranks, mask=ranks > drawn))

    # Segments behind the last drawn rank need no order, so their rows stay where they are.
    needed = sum(offset < drawn for offset in before[:-1])
    ranked = (segments.filter(F.col("segment") < needed).groupBy("segment")
              .applyInArrow(merge, schema.format("rank")))
    rest = segments.filter(F.col("segment") >= needed).unionByName(
        runs.filter(~fit).select(*columns, F.lit(None).cast("long").alias("segment")))
    return ranked.unionByName(rest.select(*columns, F.lit(None).cast("long").alias("rank")))
