import collections
import random
import re

import corpus_pipeline
from tagloom.llm import quality

WORD = re.compile("[^\x20\x09-\x0d]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
            len(covered))


def test_counts_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "a b c d e", "a a a a a a a", "é ü |x|\n\nb\nb\n \n \n"]
    texts += ["".join(rng.choice("ab #\n ") for _ in range(rng.randrange(120))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    found = quality.judge(rows).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in found] == [counts(t) for t in texts]
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    assert quality.judge(rows.limit(0)).count() == 0


def test_outliers_are_rejected_although_a_fifth_of_the_group_is_junk(spark):
    rng = random.Random(2)

    def text(junk):
        word = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 400))]
        return " ".join(w + ("&&&" if junk else "") for w in word)
    rows = [(i, text(i % 5 == 0), "en", "s", i % 5 == 0) for i in range(400)]
    # Sources and languages too small for a picture of their own.
    rows += [(1000 + i, text(i % 5 == 0), lang, source, i % 5 == 0)
             for i, (lang, source) in enumerate([("en", "small")] * 10 + [("fr", None)] * 10 + [(None, "s")] * 10)]
    found = quality.judge(spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, kept boolean"))
    judged = found.collect()
    assert [r.doc_id for r in judged if r.kept == (r.doc_id % 5 == 0)] == []
    assert [r.doc_id for r in judged if r.distance is None] == []


def test_rows_are_dropped_by_their_own_text_whatever_their_id(spark):
    good = " ".join(f"word{i}" for i in range(40))
    rows = [(None, "short", "en", "s", 1), (None, good, "en", "s", 2), (7, "short", "en", "s", 3), (7, good, "en", "s", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    kept = corpus_pipeline.quality_rules(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r.n_words for r in kept.collect()) == [2, 4]


def test_filtering_writes_no_copy_of_the_texts(spark, monkeypatch):
    written, stage = [], quality.stage
    monkeypatch.setattr(quality, "stage", lambda df, name: written.append(df.columns) or stage(df, name))
    good = " ".join(f"word{i}" for i in range(40))
    documents = spark.createDataFrame([(1, good, "en", "s"), (2, "short", "en", "s")],
                                      "doc_id long, text string, lang string, source string")
    assert [r.doc_id for r in quality.keep(documents).collect()] == [1]
    assert written and not any({"row", "text"} & set(columns) for columns in written)
