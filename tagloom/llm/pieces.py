"""Tokenising long texts by encoding each different piece once.

The tokenizers used here never join characters across the start of a white-space
run. A text can therefore be cut before a space and its pieces encoded on their
own. Arrow finds the different pieces of many texts and puts their ids back in place; the ids of pieces
met lately are remembered instead of computed again. New pieces are cut
once more where a word meets punctuation or a line ends, so a word is encoded once whatever follows it.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A space before more white space or the end may belong to a longer run: no safe place to cut.
_IRREGULAR = re.compile(r" (?:\s|\Z)")
_SAFE_CUT = re.compile(r"(?<=\S)(?= )")
# Without İ, whose lower case ends in a mark that joins what follows.
_LETTER = "A-Za-z0-9À-ÖØ-öø-įı-ž"
# No cut before an apostrophe, which may start a token such as 's.
_INNER_CUT = re.compile(rf"(?<=[{_LETTER}])(?=[!-&(-/:-@\[-`{{-~])|(?<=\S)(?=\n)|(?<=\S\n)(?=[{_LETTER}])")
_TEXT_CHARS = 4_000_000
_REMEMBERED_BYTES = 100_000_000
# What Python adds to a piece and its ids.
_ENTRY_BYTES = 200
_WORDS_AT_ONCE = 64


def cut(text: str, mark: str) -> str:
    """``text`` with ``mark``, which it doesn't hold, between pieces that can be encoded independently."""
    if _IRREGULAR.search(text):
        return _SAFE_CUT.sub(mark, text)
    return text.replace(" ", mark + " ")


class PieceEncoder:
    """Encodes texts with ``encode``, which turns a list of pieces into packed 32-bit ids.

    Pieces are remembered in about ``remembered`` bytes; beyond that only those of the latest texts stay.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], remembered: int = _REMEMBERED_BYTES):
        self._encode = encode
        self._most = remembered
        self._known: dict[str, bytes] = {}
        self._size = 0

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The little-endian unsigned 32-bit ids of each text, a bounded amount of text at a time."""
        waiting: list[str] = []
        chars = 0
        for text in texts:
            waiting.append(text or "")
            chars += len(text or "")
            if chars >= _TEXT_CHARS:
                yield from self._encode_some(waiting)
                waiting, chars = [], 0
        if waiting:
            yield from self._encode_some(waiting)

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        mark = next(c for c in map(chr, range(0x110000)) if not any(c in text for text in texts))
        pieces = pc.split_pattern(pa.array([cut(text, mark) for text in texts], pa.large_string()), mark)
        found = pieces.flatten().dictionary_encode()
        ids = pa.array(self._ids(found.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(found.indices)
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int64)[pieces.offsets.to_numpy()].tolist()
        for a, b in pairwise(ends):
            yield data[a:b].to_pybytes() if b > a else b""

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of different ``pieces``."""
        ids = list(map(self._known.get, pieces))
        new = [i for i, found in enumerate(ids) if found is None]
        for i, found in zip(new, self._learn([pieces[i] for i in new]), strict=True):
            ids[i] = found
        if self._size > self._most:
            self._known, self._size = {}, 0
            self._remember(pieces, ids)
        return ids

    def _learn(self, pieces: list[str]) -> list[bytes]:
        known, words, parts, inner = self._known, [], set(), {}
        for piece in pieces:
            if not piece[1:].isalpha() and len(own := _INNER_CUT.split(piece)) > 1:
                inner[piece] = own
                parts.update(own)
            else:
                words.append(piece)
        words += [part for part in parts if part not in known]
        self._remember(words, list(self._encode(words)))
        self._remember(list(inner), [b"".join(map(known.__getitem__, own)) for own in inner.values()])
        return list(map(known.__getitem__, pieces))

    def _remember(self, pieces: list[str], ids: list[bytes]) -> None:
        self._known.update(zip(pieces, ids, strict=True))
        self._size += sum(map(len, pieces)) + sum(map(len, ids)) + _ENTRY_BYTES * len(ids)


_ENCODERS: dict[str, PieceEncoder] = {}


def library_encoder(tokenizer_file: str) -> PieceEncoder:
    """An encoder for a ``tokenizers`` JSON file, loaded once per Python worker.

    Strings of special tokens in a text count as ordinary text.
    """
    if tokenizer_file not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True
        vocabulary = tokenizer.get_vocab()
        # Tokens that only start a word after a space, or only end a word.
        starts, ends = (np.zeros(max(vocabulary.values()) + 1, dtype=bool) for _ in range(2))
        starts[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

        def encode_all(pieces: list[str]) -> Iterator[list[int]]:
            for at in range(0, len(pieces), 1000):
                for found in tokenizer.encode_batch_fast(pieces[at:at + 1000], add_special_tokens=False):
                    yield found.ids

        def encode(pieces: list[str]) -> list[bytes]:
            """Plain words are encoded many at once, and their ids cut apart where words start or end."""
            out: list = [None] * len(pieces)
            plain = [i for i, piece in enumerate(pieces) if piece[:1] == " " and piece[1:].isalpha()]
            groups = [plain[at:at + _WORDS_AT_ONCE] for at in range(0, len(plain), _WORDS_AT_ONCE)]
            for group, found in zip(groups, encode_all(["".join([pieces[i] for i in group]) for group in groups]),
                                    strict=True):
                ids = np.array(found, dtype="<u4")
                cuts = [*np.flatnonzero(starts[ids]).tolist(), len(ids)]
                if len(cuts) <= len(group):
                    cuts = [0, *(np.flatnonzero(ends[ids]) + 1).tolist()]
                # Some letters turn into several words; those groups are encoded piece by piece.
                if len(cuts) == len(group) + 1:
                    packed = ids.tobytes()
                    for i, (a, b) in zip(group, pairwise(cuts), strict=True):
                        out[i] = packed[4 * a:4 * b]
            rest = [i for i, found in enumerate(out) if found is None]
            for i, ids in zip(rest, encode_all([pieces[i] for i in rest]), strict=True):
                out[i] = array("I", ids).tobytes()
            return out
        _ENCODERS[tokenizer_file] = PieceEncoder(encode)
    return _ENCODERS[tokenizer_file]
