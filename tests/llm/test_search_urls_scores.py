import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagloom.llm import language_model, packing, token_files, urls, vector_search


def test_search_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(vector_search, "LEAF", 8)
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-3, 4, 5).astype(float).tolist() for i in range(400)}
    vectors |= {i: [1.0, 2.0, 0.0, 0.0, 1.0] for i in range(400, 520)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (None, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<double>")
    found = {}
    for r in vector_search.top_k(rows, rows.filter("vec_id % 10 = 0 or vec_id > 899"), 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    expected = {}
    for q in range(0, 520, 10):
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        expected[q] = {n: (i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert found == expected
    few = rows.filter("vec_id in (1, 2)")
    assert vector_search.top_k(few, few, 5).count() == 2
    assert vector_search.top_k(rows.limit(0), rows, 5).count() == 0


def test_url_parts_and_rules(spark):
    texts = [None, "", "example.org/en/", "http://A.Example.ORG/en/12?x#y", "https://example.org/de", "ftp://b.org",
             "http://notexample.org/es/", "http://x.com#/fr/", "a://b://c/d"]
    rules = {"org/": "allow", "example.org/en/1": "block"}
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "page_id long, url string, host string")
    found = [tuple(r)[:4] for r in urls.judge(rows, rules).orderBy("page_id").collect()]
    assert found == [
        (0, "", "", None), (1, "", "", None), (2, "", "", None), (3, "a.example.org", "/en/12", "example.org/en/1"),
        (4, "example.org", "/de", "org/"), (5, "b.org", "", None), (6, "notexample.org", "/es/", "org/"),
        (7, "x.com", "", None), (8, "b:", "//c/d", None)]
    assert urls.judge(rows.limit(0), rules).count() == 0


def test_classifier_finds_held_out_spam(spark):
    # Made-up URLs: one kind has long numeric paths and many parameters.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        spam = i % 3 == 0
        name = "".join(rng.choice("abcdefgh") for _ in range(rng.randint(4, 9)))
        tail = f"{rng.randrange(10 ** 9)}?a={rng.random()}&b=1&c=2" if spam else "about"
        section = rng.choice(["new", "bad" if spam else "good"])
        rows.append((i, f"http://{name}.example.com/{section}/{tail}", spam))
    pages = spark.createDataFrame(rows, "page_id long, url string, spam boolean")
    judged = urls.judge(pages, {"com/bad/": "block", "com/good/": "allow"}).join(pages, "page_id")
    held_out = judged.filter("rule is null")
    right = held_out.filter((F.col("verdict") == "block") == F.col("spam")).count()
    assert right >= 0.95 * held_out.count() > 100


def test_language_model_beats_word_counts_on_held_out_text(spark):
    # Made-up text in which each word decides the next but one in ten.
    rng = random.Random(2)
    names = [f"w{i}" for i in range(40)]

    def text():
        out, at = [], rng.randrange(40)
        for _ in range(200):
            at = (at * 7 + 3) % 40 if rng.random() < 0.9 else rng.randrange(40)
            out.append(names[at])
        return " ".join(out)
    rows = [(i, text()) for i in range(300)] + [(1000, None), (1001, "never met words"), (1002, "W1")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score(documents, F.col("doc_id") % 5 == 1).collect()
    held_out = [r for r in found if r.held_out and r.doc_id < 300]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    train = [f"{t or ''}".lower().split() for i, t in rows if i % 5 != 1]
    counts = {}
    for w in (w for t in train for w in [*t, None]):
        counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in found:
        tokens = [*(dict(rows)[r.doc_id] or "").lower().split(), None]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert r.base_score == pytest.approx(base)
    assert language_model.score(documents.limit(0), F.lit(True)).count() == 0


def test_documents_are_judged_a_bounded_amount_of_text_at_a_time(monkeypatch):
    monkeypatch.setattr(language_model, "JUDGED_BYTES", 100)
    texts = ["ab " * 10, None, "", "x" * 250, *["short text"] * 40]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    parts = list(language_model._in_parts(iter([batch, batch.slice(0, 0)]), 1))
    assert pa.Table.from_batches(parts).to_pylist() == batch.to_pylist()
    assert all(sum(len(t or "") for t in part.column(1).to_pylist()[1:]) <= 100 for part in parts)


def test_language_model_learns_from_every_example_as_often_as_it_occurs(spark, monkeypatch):
    monkeypatch.setattr(language_model, "LEAST_LESSONS", 500)
    counts = {i: 1 + i % 7 for i in range(1000)} | {1000: 100_000}
    rows = spark.createDataFrame(list(counts.items()), "example long, n long")
    found = language_model.lessons(rows, sum(counts.values())).groupBy("example").agg(
        F.sum("weight"), F.max("weight"), F.count_distinct("order")).collect()
    assert {r[0]: round(r[1], 6) for r in found} == counts
    assert max(r[2] for r in found) <= 16 and max(r[3] for r in found) == 100_000 / 16


def test_packing_is_gapless_and_close_to_the_least(spark):
    rng = random.Random(3)
    rows = [(i, min(rng.choice([3, 40, 300]) * rng.randint(1, 9), 1000)) for i in range(900)] + [(5, 10), (5, 10)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length long"), 1000).collect()
    assert sorted((r.doc_id, r.length) for r in packed) == sorted(rows)
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1000
    assert len(by_sequence) <= 1.02 * sum(n for _, n in rows) / 1000 + 1


def test_token_files_give_single_documents_back(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {7: "a long text " * 400, 3: None, 9: "", 1: " odd  spaces \n", -4: "first", None: "no id"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    token_files.write_token_files(documents, str(tmp_path / "ids"), path, end_id=2, files=3)
    tokenizer = Tokenizer.from_file(path)
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    found = token_files.read_token_files(spark, str(tmp_path / "ids"), wanted=[7, 9]).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == {7: ids[7], 9: ids[9]}
    start = 0
    index = {r.doc_id: r for r in token_files.token_file_index(spark, str(tmp_path / "ids")).collect()}
    for doc_id in [None, -4, 1, 3, 7, 9]:
        assert (index[doc_id].start, index[doc_id].n_tokens) == (start, len(ids[doc_id]))
        start += len(ids[doc_id])
    part = max((tmp_path / "ids").glob("part-*"), key=lambda p: p.stat().st_size)
    content = bytearray(part.read_bytes())
    content[12] ^= 255
    with pytest.raises(Exception):
        list(token_files.documents_in(bytes(content)))
