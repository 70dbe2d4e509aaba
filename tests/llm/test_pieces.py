"""Texts encoded piece by piece have the ids that the library gives for whole texts."""

import os
import random
from array import array

import pytest

from tagloom.llm.pieces import library_encoder

# Made-up odd text: marks, spaces, contractions and letters that change when lower-cased.
PARTS = ["a", "B", "th", "'", "'s", "'ll", " ", "  ", "\n", "\t", "\r", ".", ",", "...", "!", "é", "É", "é", "́", "Σ",
         "σ", "İ", "ß", "中", "1", "²", "½", "ª", "_", "-", "\xa0", "　", "😀", "<|endoftext|>", "</w>", "\0", "×", "~", "Ж"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_whole_texts(name):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(20_000)]
    texts += [" ".join("".join(rng.choices("abéßΣжİ中e", k=rng.randrange(1, 9))) for _ in range(300)) for _ in range(200)]
    whole = [array("I", e.ids).tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    encoder = library_encoder(path)
    assert list(encoder.encode_texts(texts)) == whole
    # Forgetting pieces changes no ids.
    encoder._most = 10_000
    assert list(encoder.encode_texts(t for text in texts for t in (text, None))) == [i for ids in whole for i in (ids, b"")]
