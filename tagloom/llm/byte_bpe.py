"""Byte-level BPE encoding and decoding as recursive queries inside each task.

Encoding keeps a table of tokens by word and place. One step joins neighbouring tokens to the
merge table and contracts, in each word, the leftmost pair of least rank; steps repeat until no
word has a pair left. Long words contract many places of that pair in one step, and only their current
tokens are kept after a bounded number of steps. Decoding joins ids to their bytes and aggregates them in order.
Both run in DuckDB on the different words of a task's texts, of which frequent ones are remembered.
"""

from __future__ import annotations

import base64
import hashlib
import tempfile
from collections.abc import Iterator

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .pieces import PieceEncoder

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WORDS_AT_ONCE = 50_000
_REMEMBERED = 400_000
# Bytes from which a word counts as long, and rows that a recursion may hold.
_LONG = 100
_ROWS = 3_000_000

# letters: word, place, token. A merged token's id is also its rank. Finished words drop out of the recursion,
# so each word's last step has its result.
ENCODE_SQL = """
WITH RECURSIVE tokens(word, place, token, step) AS (
  SELECT word, place, token, 0 FROM letters
  UNION ALL
  SELECT word, place, CASE WHEN place = chosen % 65536 THEN chosen // 65536 ELSE token END, step + 1
  FROM (
    SELECT word, place, token, step, before,
           min(merged * 65536 + place) OVER (PARTITION BY word) AS chosen
    FROM (
      SELECT word, place, token, step, lead(token) OVER (PARTITION BY word ORDER BY place) AS following,
             lag(place) OVER (PARTITION BY word ORDER BY place) AS before
      FROM tokens
    ) LEFT JOIN merges ON token = first AND following = second
  )
  WHERE chosen IS NOT NULL AND before IS DISTINCT FROM chosen % 65536
)
SELECT word, token FROM tokens
QUALIFY step = max(step) OVER (PARTITION BY word)
ORDER BY word, place
"""

# The same for long words, up to the step ``last``: all places of the chosen pair contract at once, every other one where
# they overlap. After a place whose new token makes a pair of lesser rank with a neighbour, the rest wait, as that goes first.
ENCODE_LONG_SQL = """
WITH RECURSIVE tokens(word, place, token, step) AS (
  SELECT word, place, token, 0 FROM letters
  UNION ALL
  SELECT word, place, CASE WHEN taken THEN least ELSE token END, step + 1
  FROM (
    SELECT word, place, token, step, least, taken, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY place) AS gone
    FROM (
      SELECT word, place, token, step, least,
             turn AND place <= coalesce(min(CASE WHEN turn AND lesser THEN place END) OVER (PARTITION BY word), place) AS taken
      FROM (
        SELECT word, place, token, step, least, twice OR l.first IS NOT NULL OR r.first IS NOT NULL AS lesser,
               chosen IS NOT NULL AND (number - coalesce(max(CASE WHEN chosen IS NULL THEN number END) OVER (
                 PARTITION BY word ORDER BY place ROWS UNBOUNDED PRECEDING), 0)) % 2 = 1 AS turn
        FROM (
          SELECT *, CASE WHEN merged = least THEN least END AS chosen
          FROM (
            SELECT word, place, token, step, number, before, later, merged, twice,
                   min(merged) OVER (PARTITION BY word) AS least
            FROM (
              SELECT word, place, token, step, lag(token) OVER own AS before, lead(token) OVER own AS following,
                     lead(token, 2) OVER own AS later, row_number() OVER own AS number
              FROM tokens WHERE step < $last WINDOW own AS (PARTITION BY word ORDER BY place)
            ) LEFT JOIN merges ON token = first AND following = second
          )
          WHERE least IS NOT NULL
        )
        LEFT JOIN lesser_merges l ON l.first = before AND l.second = chosen AND l.merged < chosen
        LEFT JOIN lesser_merges r ON r.first = chosen AND r.second = later AND r.merged < chosen
      )
    )
  )
  WHERE NOT gone
)
SELECT word, place, token, step FROM tokens
QUALIFY step = max(step) OVER (PARTITION BY word)
ORDER BY word, place
"""

DECODE_SQL = """
SELECT run, string_agg(bytes, '' ORDER BY place) AS text
FROM ids JOIN vocabulary USING (token) GROUP BY run ORDER BY run
"""


def _groups(words: list[bytes], sizes: list[int], most: int) -> Iterator[list[bytes]]:
    """``words`` in groups whose ``sizes`` sum to at most ``most``; a larger word is a group of its own."""
    group, total = [], 0
    for word, size in zip(words, sizes, strict=True):
        if group and total + size > most:
            yield group
            group, total = [], 0
        group.append(word)
        total += size
    if group:
        yield group


class Codec:
    """Encodes and decodes with the ranks of a .tiktoken file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)])
        self.starts_word = np.zeros(max(self.ranks.values()) + 1, dtype=bool)
        self.starts_word[[rank for token, rank in self.ranks.items() if token[:1] == b" "]] = True
        merges = [(self.ranks[token[:i]], self.ranks[token[i:]], rank) for token, rank in self.ranks.items()
                  for i in range(1, len(token)) if token[:i] in self.ranks and token[i:] in self.ranks]
        # Only words of millions of bytes need it.
        self.spilled = tempfile.TemporaryDirectory(prefix="byte-bpe-")
        self.session = duckdb.connect(config={
            "threads": 1, "memory_limit": "400MB", "temp_directory": self.spilled.name})
        # twice: the merged token and another one like it make a pair of lesser rank.
        twice = {first for first, second, rank in merges if first == second and rank < first}
        self._table("merges", pd.DataFrame([(*m, m[2] in twice) for m in merges],
                                           columns=["first", "second", "merged", "twice"]))
        self._table("lesser_merges", pd.DataFrame([m for m in merges if m[2] < max(m[:2])],
                                                  columns=["first", "second", "merged"]).astype("int64"))
        # Each byte stands as the character of the same number.
        self._table("vocabulary", pd.DataFrame({"token": self.ranks.values(),
                                                "bytes": [t.decode("latin-1") for t in self.ranks]}))
        self.encoder = PieceEncoder(self._encode_pieces)
        self._runs: dict[bytes, bytes] = {}

    def _table(self, name: str, rows: pd.DataFrame) -> None:
        self.session.register("incoming", rows)
        self.session.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.session.unregister("incoming")

    def _letters(self, words: list[bytes]) -> pd.DataFrame:
        lengths = np.array([len(w) for w in words])
        ends = np.cumsum(lengths)
        letters = np.frombuffer(b"".join(words), dtype=np.uint8)
        return pd.DataFrame({
            "word": np.repeat(np.arange(len(words)), lengths),
            "place": np.arange(len(letters)) - np.repeat(ends - lengths, lengths), "token": self.letters[letters]})

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word, which is not empty."""
        self._table("letters", self._letters(words))
        found = self.session.execute(ENCODE_SQL).fetchnumpy()
        packed = found["token"].astype("<u4").tobytes()
        cuts = (4 * np.searchsorted(found["word"], np.arange(len(words) + 1))).tolist()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def _merge_long(self, words: list[bytes]) -> list[bytes]:
        """The same for words of any length: finished ones leave after each bounded recursion."""
        packed = [b""] * len(words)
        tokens = self._letters(words)
        while len(tokens):
            last = max(1, _ROWS // len(tokens))
            self._table("letters", tokens)
            found = self.session.execute(ENCODE_LONG_SQL, {"last": last}).df()
            unfinished = found["step"] == last
            for word, own in found[~unfinished].groupby("word")["token"]:
                packed[word] = own.to_numpy().astype("<u4").tobytes()
            tokens = found[unfinished].drop(columns="step")
        return packed

    def _encode_pieces(self, pieces: list[str]) -> Iterator[bytes]:
        for at in range(0, len(pieces), _WORDS_AT_ONCE):
            split = [[w.encode() for w in SPLIT.findall(p)] for p in pieces[at:at + _WORDS_AT_ONCE]]
            words = {w: self.ranks.get(w) for w in set().union(*split)}
            known = {w: rank.to_bytes(4, "little") for w, rank in words.items() if rank is not None}
            new = [w for w, rank in words.items() if rank is None]
            short, long = [w for w in new if len(w) < _LONG], [w for w in new if len(w) >= _LONG]
            # A short word of n bytes takes up to n * (n + 1) / 2 rows.
            for own in _groups(short, [len(w) * (len(w) + 1) // 2 for w in short], _ROWS):
                known.update(zip(own, self._merge(own), strict=True))
            for own in _groups(long, [len(w) for w in long], _ROWS // 30):
                known.update(zip(own, self._merge_long(own), strict=True))
            yield from (b"".join(map(known.__getitem__, s)) for s in split)

    def decode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The bytes that packed ids stand for; ids are cut where a token starts with a space."""
        runs = []
        for packed in texts:
            ids = np.frombuffer(packed, dtype="<u4")
            cuts = (4 * np.flatnonzero(self.starts_word[ids])).tolist()
            runs.append([packed[a:b] for a, b in zip([0, *cuts], [*cuts, len(packed)]) if a < b])
        if len(self._runs) > _REMEMBERED:
            self._runs = {}
        new = list(set().union(*runs).difference(self._runs))
        for at in range(0, len(new), _WORDS_AT_ONCE):
            group = new[at:at + _WORDS_AT_ONCE]
            lengths = np.array([len(r) // 4 for r in group])
            self._table("ids", pd.DataFrame({
                "run": np.repeat(np.arange(len(group)), lengths), "place": np.arange(lengths.sum()),
                "token": np.frombuffer(b"".join(group), dtype="<u4").astype(np.int64)}))
            found = self.session.execute(DECODE_SQL).fetchnumpy()["text"]
            self._runs.update(zip(group, [t.encode("latin-1") for t in found], strict=True))
        for own in runs:
            yield b"".join(map(self._runs.__getitem__, own))


_CODECS: dict[str, Codec] = {}


def codec(rank_file: str) -> Codec:
    """A codec for ``rank_file``, built once per Python worker."""
    if rank_file not in _CODECS:
        _CODECS[rank_file] = Codec(rank_file)
    return _CODECS[rank_file]


def encode(documents: DataFrame, rank_file: str) -> DataFrame:
    """doc_id and ids (packed little-endian unsigned 32-bit integers) of every row of ``documents`` (doc_id, text).

    A null text is empty and an empty text has no ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = codec(rank_file).encoder.encode_texts(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encoded, "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Rows of ``encode`` with the bytes that their ids stand for; null ids are none."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids = [x or b"" for x in part.column(1).to_pylist()]
                data = list(codec(rank_file).decode(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in ids]), pa.array(data, pa.binary())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decoded, "doc_id long, n_tokens long, ids_sha256 string, decoded binary")
