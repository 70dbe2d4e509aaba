import collections
import hashlib
import random

import pytest

from tagloom.llm import repeats


def brute(texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.mark.parametrize("chunk", [repeats.CHUNK_BYTES, 700])
def test_removes_what_a_plain_search_finds(spark, monkeypatch, chunk):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk)
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choice("abcdé fgh\n") for _ in range(n))
    shared = [prose(n) for n in (150, 199, 201, 260, 900)]
    texts = [prose(rng.randrange(50)) + rng.choice(shared) + prose(rng.randrange(300)) + rng.choice(shared)[:rng.randrange(400)]
             + prose(rng.randrange(40)) for _ in range(80)]
    texts += [None, "", "a" * 199, "b" * 201, "ab" * 600, texts[3], texts[3], shared[4], shared[2][:200]]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = repeats.without_repeats(rows.repartition(5)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found] == brute(texts)
    assert repeats.without_repeats(rows.limit(0)).count() == 0
    kept = repeats.remove_repeats(rows)
    assert kept.columns == rows.columns
    texts_kept = {r.doc_id: r.text for r in kept.collect()}
    assert len(texts_kept) == len(texts)
    assert texts_kept[80] is None and texts_kept[82] == "a" * 199 and texts_kept[85] == ""
