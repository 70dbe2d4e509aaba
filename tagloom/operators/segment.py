"""Dictionary word segmentation by forward longest match, as a Spark job.

At each position the longest dictionary word starting there is taken, else a
single character, and segmentation resumes after it. The dictionary goes to every
task as a trie, which is walked once along each text, so texts are never shuffled.
A dictionary too large to hand to every task is joined instead: every (position,
length) substring meets the dictionary, and the left-to-right walk over the matches
runs as an ``aggregate`` over the positions of each text. Both give the same words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The largest dictionary, in bytes of text, that every task gets whole.
TRIE_BYTES = 16_000_000
_END = ""


def build_trie(words: Iterable[str]) -> dict:
    """Nested dictionaries, one level for each character; ``""`` marks the end of a word."""
    root: dict = {}
    for word in words:
        node = root
        for character in word:
            node = node.setdefault(character, {})
        node[_END] = None
    return root


def longest_matches(text: str, trie: dict) -> list[str]:
    """Cut ``text`` from left to right into the longest words of ``trie``, else single characters."""
    words, start = [], 0
    while start < len(text):
        node, at, end = trie, start, start + 1
        while at < len(text) and text[at] in node:
            node = node[text[at]]
            at += 1
            if _END in node:
                end = at
        words.append(text[start:end])
        start = end
    return words


def longest_match_words(texts: DataFrame, text_col: str, dictionary: DataFrame,
                        word_col: str = "word", out_col: str = "words", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Add ``out_col``, the segmentation of ``text_col``, to a table of texts.

    Empty or null texts get an empty array. Concatenating the words gives the text back.
    """
    words = dictionary.select(F.col(word_col).alias("__w")).filter(F.length("__w") > 1).distinct()
    size = words.agg(F.sum(F.octet_length("__w"))).first()[0] or 0
    if size > trie_bytes:
        return _joined_words(texts, text_col, words, out_col)
    listed = texts.sparkSession.sparkContext.broadcast([row[0] for row in words.collect()])

    @F.pandas_udf("array<string>")
    def segment(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = build_trie(listed.value)
        for column in columns:
            yield column.map(lambda text: longest_matches(text or "", trie))

    return texts.withColumn(out_col, segment(F.col(text_col)))


_WALK = """
aggregate(sequence(1, length({t})),
          named_struct('nxt', 1, 'words', cast(array() as array<string>)),
          (acc, i) -> if(i = acc.nxt,
                         named_struct('nxt', i + coalesce(try_element_at({m}, i), 1),
                                      'words', array_append(acc.words,
                                                            substring({t}, i, coalesce(try_element_at({m}, i), 1)))),
                         acc),
          acc -> acc.words)
"""


def _joined_words(texts: DataFrame, text_col: str, words: DataFrame, out_col: str) -> DataFrame:
    # The longest word bounds the substrings to try; a scalar subquery, null without such words.
    max_len = words.select(F.max(F.length("__w"))).scalar()
    has_text = F.coalesce(F.length(F.col(text_col)) > 0, F.lit(False))
    base = texts.select(F.col(text_col).alias("__t")).filter(F.length("__t") > 0).distinct()
    positions = (base.select("__t", F.explode(F.sequence(F.lit(1), F.length("__t"))).alias("__i"))
                 .withColumn("__room", F.least(max_len, F.length("__t") - F.col("__i") + 1))
                 .filter(F.col("__room") >= 2))
    candidates = (positions
                  .select("__t", "__i", F.explode(F.sequence(F.lit(2), F.col("__room"))).alias("__len"))
                  .withColumn("__w", F.substring(F.col("__t"), F.col("__i"), F.col("__len"))))
    matches = (candidates.join(words, "__w")
               .groupBy("__t", "__i").agg(F.max("__len").alias("__len"))
               .groupBy("__t").agg(F.map_from_entries(
                   F.collect_list(F.struct("__i", "__len"))).alias("__m")))
    segmented = (base.join(matches, "__t", "left")
                 .select("__t", F.expr(_WALK.format(t="__t", m="__m")).alias(out_col)))
    # Rows without text (possibly many) skip the join back instead of meeting on one key.
    empty = F.array().cast("array<string>")
    with_text = (texts.filter(has_text).join(segmented, texts[text_col] == segmented["__t"], "left")
                 .withColumn(out_col, F.coalesce(F.col(out_col), empty)).drop("__t"))
    without_text = texts.filter(~has_text).withColumn(out_col, empty)
    return with_text.unionByName(without_text)
