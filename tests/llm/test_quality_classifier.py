import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import quality_classifier
from tagloom.llm.quality_classifier import AttentionModel, cut, passage_features


def test_gradients_match_small_changes_of_the_loss():
    rng = np.random.default_rng(1)
    model = AttentionModel(features=5, width=3)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    features, starts, labels = rng.standard_normal((7, 5)), np.array([0, 2, 3]), np.array([1., 0., 1.])

    def loss():
        code, _, _, attention = model.encode(features)
        p = model._documents(code, attention, starts)[-1]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))
    for name, slope in model.gradients(features, starts, labels).items():
        weights = model.weights[name]
        for at in np.ndindex(weights.shape):
            old = weights[at]
            weights[at] = old + 1e-6
            above = loss()
            weights[at] = old - 1e-6
            below = loss()
            weights[at] = old
            assert slope[at] == pytest.approx((above - below) / 2e-6, abs=1e-6)


def test_passages_cover_whole_texts():
    for text in ["", "a", "é" * 5000, "word " * 4001]:
        assert b"".join(cut(text)) == text.encode()
        assert max(map(len, cut(text))) <= quality_classifier.PASSAGE_BYTES
    assert cut(None) == [b""]
    alone = passage_features([b"some text here"])
    assert np.allclose(passage_features([b"zzzz", b"some text here", b""])[1], alone[0])


def test_finds_junk_in_part_of_held_out_documents(spark):
    # Made-up documents; in the bad ones one of several passages is full of symbols.
    rng = random.Random(4)
    rows = []
    for i in range(500):
        parts = [" ".join(rng.choice("river stone cloud maple under quiet".split()) for _ in range(150))
                 for _ in range(rng.randint(1, 5))]
        if i % 3 == 0:
            parts[rng.randrange(len(parts))] = " ".join(rng.choice(["$$#", "@@!", "##%"]) for _ in range(200))
        rows.append((i, " ".join(parts), int(i % 3 != 0)))
    odd = [(1000, None), (1001, ""), (1002, "river " * 200_000), (None, "river stone"), (4, rows[4][1])]
    documents = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").withColumn(
        "score", F.lit("a clashing column"))
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, None), (None, 1)], "doc_id long, label int")
    held_out = F.col("doc_id") % 5 == 0
    found = quality_classifier.score(documents, labels, held_out).collect()
    assert len(found) == len(rows) + len(odd)
    truth = {i: y for i, _, y in rows}
    judged = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(judged) == 100
    assert sum(r.predicted == truth[r.doc_id] for r in judged) >= 97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert len({r.score for r in found if r.doc_id == 4}) == 1
    assert quality_classifier.score(documents.limit(0), labels, held_out).count() == 0
    assert {r.score for r in quality_classifier.score(documents, labels.limit(0), held_out).collect()} == {0.5}
