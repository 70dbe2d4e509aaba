import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import hard_negatives
from tagloom.llm.hard_negatives import PackedVectors


@pytest.mark.parametrize("largest", [0, 3, 150, 5000, 10 ** 6])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(0)
    rows, anchors = rng.integers(-largest, largest + 1, (11, 6)), rng.integers(-largest, largest + 1, (4, 6))
    rows[0], anchors[0] = largest, -largest
    assert (PackedVectors(rows, largest).scores(anchors) == anchors @ rows.T).all()


def expected(rows, positives=2, negatives=3):
    found = []
    for a, (anchor_id, label, vector) in enumerate(rows):
        if anchor_id % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, lab) for b, (i, lab, v) in enumerate(rows) if b != a)
        for p, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            found += [(anchor_id, positive_id, n, i, -p, -s) for n, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_COMPONENTS", 200)
    monkeypatch.setattr(hard_negatives, "SCORES_AT_ONCE", 100)
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(4)), rng.integers(-4, 5, 4).tolist()) for i in range(300)]
    rows += [(i, i % 2, [2, 2, 1, 0]) for i in range(300, 380)]  # many equal scores
    rows += [(400, 1, [3, 3]), (400, 1, [3, 3]), (410, 77, [1, 1, 1, 1])]  # short, repeated, and a label of its own
    odd = [(500, 1, None), (501, None, [1, 1, 1, 1]), (502, 1, [1, None]), (None, 1, [1, 1, 1, 1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumn("row", F.lit("x"))
    padded = [(i, label, v + [0] * (4 - len(v))) for i, label, v in rows]
    found = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, positives=2, negatives=3)
    assert sorted(map(tuple, found.collect())) == expected(padded)
    assert hard_negatives.mine(vectors.limit(0), F.lit(True)).count() == 0
