import math
import re
import zlib
from collections import Counter

import pytest

from tagloom.llm import resampling


def features(text, longest=3):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


@pytest.mark.parametrize("segment_rows", [8, 64, 250_000])
def test_ranks_equal_a_plain_sort(spark, monkeypatch, segment_rows):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", segment_rows)
    monkeypatch.setattr(resampling, "_PIECE_BYTES", 40)
    texts = {i: f"Text {i % 17} of the {i % 5}th SERIES, with été/{i % 3} and more words " * (i % 4 + 1) for i in range(300)}
    texts |= {500: None, 501: "", 502: "- ! -", 503: "Ünder_score x" * 3000}
    rows = [*texts.items(), (7, texts[7])]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string").repartition(7)
    target = spark.createDataFrame([("the 3th series with more",), (None,)], "text string")
    found = resampling.importance_sample(documents, target, percent=20).collect()

    corpus, wanted = Counter(), Counter(features("the 3th series with more")[1])
    for _, text in rows:
        corpus.update(features(text)[1])
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    expected = []
    for doc_id, text in rows:
        n_words, held = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in held)
        expected.append((n_words, (doc_id, len(held), weight, weight + resampling.noise(42, doc_id))))
    fit = sorted((r for n, r in expected if n >= 20), key=lambda r: (-r[3], r[0]))
    drawn = fit[:20 * len(fit) // 100]
    assert sorted(tuple(r)[:4] for r in found) == sorted(r for _, r in expected)
    ranked = sorted((r for r in found if r["rank"] is not None), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(drawn) + 1))
    assert [tuple(r)[:4] for r in ranked] == drawn


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resampling.importance_sample(documents.limit(0), documents).count() == 0
    assert [r["rank"] for r in resampling.importance_sample(documents, documents.limit(0)).collect()] == [None]
