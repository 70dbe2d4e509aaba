import os
import random

import numpy as np
import pytest
import tiktoken

from tagloom.llm import byte_bpe


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_ids_equal_the_library_s_and_decode_to_the_text(spark, rank_file):
    rng = random.Random(1)
    texts = [None, "", " ", "the cat, the  cat\n\n", "naïve Ünïcode 12345 's it's  \t x", "\0 a\0", "a" * 500,
             "<|endoftext|>", "日本語 text", "zq" * 40_000]
    texts += ["-" * 6_000, "zq" * 10_000, " " * 65_000 + "x", "ab" * 35_000, "e" * 6_000 + "日本" * 4_000]
    texts += ["".join(rng.choice("etaoinshrdlu語") for _ in range(n)) for n in (99, 100, 101, 250, 2_000)]
    texts += ["".join(rng.choice(" \n\t\x1c　ab'sé1.,ΣТи") for _ in range(rng.randrange(40))) for _ in range(400)]
    codec = byte_bpe.codec(rank_file)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=codec.ranks, special_tokens={})
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    encoded = byte_bpe.encode(rows, rank_file)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    assert ids == {i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_bpe.decode(encoded, rank_file).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts)}
