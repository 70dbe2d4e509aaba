"""Hard negatives for contrastive training: rows of other labels that score nearly like a positive.

Vectors hold whole numbers and scores are exact inner products. To get several scores from one
multiplication, the components of several candidates are packed into one wide number: a bias makes
them non-negative, and each gets a field of its own, wide enough for a whole inner product. An
anchor's component then multiplies all fields at once, and the sums are read from the fields.

Candidates are dealt to shards of bounded size. Each task packs a shard once and lets all anchors
pass by in batches, first to find their positives, then to find negatives in the range that the
positives set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import stage

SHARD_COMPONENTS = 2_000_000
SCORES_AT_ONCE = 4_000_000
_DOUBLE_BITS = 53


class PackedVectors:
    """Rows of whole numbers, packed so that one multiplication serves several rows."""

    def __init__(self, vectors: np.ndarray, largest: int):
        """``largest`` bounds the size of every component, of these rows and of all that are multiplied with them."""
        self.rows, size = vectors.shape
        self.bias = largest
        self.width = max((size * (2 * largest) ** 2).bit_length(), 1)
        # Doubles hold whole numbers of 53 bits exactly and multiply fastest; wider fields need Python's integers.
        self.fields = _DOUBLE_BITS // self.width or 4
        self.type = np.float64 if self.width <= _DOUBLE_BITS else object
        self.sums = vectors.sum(axis=1)
        biased = np.zeros((-(-self.rows // self.fields) * self.fields, size), dtype=np.int64)
        biased[:self.rows] = vectors + self.bias
        self.packed = sum(biased[field::self.fields].astype(object if self.type is object else np.int64)
                          << (self.width * field) for field in range(self.fields)).astype(self.type)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner products of all rows of ``anchors`` with all packed rows."""
        products = (anchors + self.bias).astype(self.type) @ self.packed.T
        if self.type is not object:
            products = products.astype(np.int64)
        out = np.empty((len(anchors), self.packed.shape[0] * self.fields), dtype=np.int64)
        mask = (1 << self.width) - 1
        # (a + b)(c + b) = ac + b(a + c) + bb, summed over all components.
        extra = self.bias * (anchors.sum(axis=1) + anchors.shape[1] * self.bias)
        for field in range(self.fields):
            out[:, field::self.fields] = ((products >> (self.width * field)) & mask) - extra[:, None]
        return out[:, :self.rows] - self.bias * self.sums


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of ``size`` whole numbers; shorter vectors end in zeros."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


class Shard:
    """Candidates of one task, in order of label and id."""

    def __init__(self, batches: list[pa.RecordBatch], size: int, largest: int):
        table = pa.Table.from_batches(batches).sort_by([("label", "ascending"), ("vec_id", "ascending")])
        self.labels, self.ids, self.rows = (table[c].to_numpy() for c in ("label", "vec_id", "row"))
        self.largest = largest
        self.vectors = _matrix(table["vector"].combine_chunks(), size)

    @cached_property
    def every(self) -> PackedVectors:
        return PackedVectors(self.vectors, self.largest)

    @cached_property
    def by_label(self) -> dict[int, tuple[int, PackedVectors]]:
        """Where the rows of each label start, and these rows packed."""
        labels, starts = np.unique(self.labels, return_index=True)
        return {label: (a, PackedVectors(self.vectors[a:b], self.largest)) for label, a, b in
                zip(labels.tolist(), starts.tolist(), [*starts[1:].tolist(), len(self.labels)], strict=True)}


def _best(scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` by falling score, equal ones by rising id."""
    return rows[np.lexsort((ids[rows], -scores[rows]))]


def _positives(shard: Shard, anchors: pa.RecordBatch, vectors: np.ndarray, k: int) -> list[tuple]:
    """(anchor row, vec_id, score) of each anchor's k best other rows with its label."""
    found = []
    labels, own = anchors["label"].to_numpy(), anchors["row"].to_numpy()
    for label in np.unique(labels).tolist():
        if label not in shard.by_label:
            continue
        start, packed = shard.by_label[label]
        ids = shard.ids[start:start + packed.rows]
        others = shard.rows[start:start + packed.rows]
        chosen = np.flatnonzero(labels == label)
        for row, scores in zip(own[chosen].tolist(), packed.scores(vectors[chosen]), strict=True):
            best = _best(scores, ids, np.flatnonzero(others != row))[:k]
            found += [(row, i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist(), strict=True)]
    return found


def _negatives(shard: Shard, anchors: pa.RecordBatch, vectors: np.ndarray, k: int, low: int, high: int) -> list[tuple]:
    """(anchor row, place of the positive, vec_id, score) of the k best fitting rows for each positive."""
    found = []
    for row, label, positives, scores in zip(anchors["row"].to_pylist(), anchors["label"].to_pylist(),
                                             anchors["positive_scores"].to_pylist(), shard.every.scores(vectors),
                                             strict=True):
        # Whole-number bounds of low * positive <= 100 * negative <= high * positive.
        ranges = [(-(-low * p // 100), high * p // 100) for p in positives]
        fits = (scores >= min(a for a, _ in ranges)) & (scores <= max(b for _, b in ranges)) & (shard.labels != label)
        best = _best(scores, shard.ids, np.flatnonzero(fits))
        falling = -scores[best]
        for place, (least, most) in enumerate(ranges):
            first, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, side="right")
            chosen = best[first:min(end, first + k)]
            found += [(row, place, i, s) for i, s in
                      zip(shard.ids[chosen].tolist(), scores[chosen].tolist(), strict=True)]
    return found


def _meet(candidates: DataFrame, anchors: DataFrame, shards: int, size: int, largest: int,
          match: Callable[[Shard, pa.RecordBatch, np.ndarray], list[tuple]], schema: str) -> DataFrame:
    """Apply ``match`` to every shard of ``candidates`` and all ``anchors``."""
    extra = [c for c in anchors.columns if c not in candidates.columns]
    rows = (candidates.select("*", *[F.lit(None).cast(anchors.schema[c].dataType).alias(c) for c in extra],
                              F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"),
                              F.lit(False).alias("is_anchor"))
            .unionByName(anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                        F.lit(True).alias("is_anchor"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted: of every shard first the candidates, then the anchors.
        current, held, shard = None, [], None
        for batch in batches:
            group = batch["shard"].to_numpy() * 2 + batch["is_anchor"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                number, is_anchor = divmod(int(group[a]), 2)
                if number != current:
                    current, held, shard = number, [], None
                if not is_anchor:
                    held.append(batch.slice(a, b - a))
                    continue
                if held:
                    shard, held = Shard(held, size, largest), []
                if shard is None:
                    continue
                step = max(SCORES_AT_ONCE // len(shard.ids), 1)
                for at in range(a, b, step):
                    part = batch.slice(at, min(step, b - at))
                    found = match(shard, part, _matrix(part["vector"], size))
                    if found:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                         [name.split()[0] for name in schema.split(", ")])

    return (rows.repartition(shards, "shard").sortWithinPartitions("shard", "is_anchor").mapInArrow(run, schema))


def mine(vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, low: int = 30,
         high: int = 90) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label, vector of whole numbers) that ``is_anchor`` holds for.

    An anchor's positives are the other rows of its label with the highest inner products. For each,
    the best rows of other labels are returned whose score is ``low`` to ``high`` percent of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Equal scores go to the smaller vec_id.

    Rows with a null id, label, vector or component take no part. Repeated rows and ids are
    rows of their own, also as positives of each other. Empty tables, and anchors without positives or
    fitting negatives, give no rows. Shorter vectors count as ending in zeros. Scores must fit 64 bits.
    """
    sound = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = stage(vectors.filter(sound).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor")), "whole-vectors")
    size, largest, count = rows.agg(F.max(F.size("vector")), F.max(F.greatest(
        F.array_max("vector"), -F.array_min("vector"))), F.count("*")).first()
    size, largest = size or 0, largest or 0
    shards = count * size // SHARD_COMPONENTS + 1
    candidates = rows.drop("anchor")
    anchors = rows.filter("anchor").drop("anchor")

    found = _meet(candidates, anchors, shards, size, largest,
                  lambda shard, part, own: _positives(shard, part, own, positives),
                  "row long, positive_id long, positive_score long")
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (found.withColumn("place", F.row_number().over(best) - 1).filter(F.col("place") < positives))
    listed = chosen.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    known = stage(anchors.join(listed, "row"), "anchors-with-positives")

    asked = known.select("row", "vec_id", "label", "vector", F.col("positives.positive_score").alias("positive_scores"))
    fitting = _meet(candidates, asked, shards, size, largest,
                    lambda shard, part, own: _negatives(shard, part, own, negatives, low, high),
                    "row long, place long, negative_id long, negative_score long")
    order = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = fitting.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    names = known.select("row", F.col("vec_id").alias("anchor_id"), F.posexplode("positives").alias("place", "positive"))
    return (ranked.join(names, ["row", "place"])
            .select("anchor_id", F.col("positive.positive_id").alias("positive_id"), "rank", "negative_id",
                    F.col("positive.positive_score").alias("positive_score"), "negative_score"))
