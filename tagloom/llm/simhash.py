"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint summarises a document's word shingles in 64 bits. Fingerprints
link when at most ``max_distance`` bits differ, and linked documents form one
component, however long the chain of links.

Links are found without comparing all fingerprints. The bits are cut into
``segments`` so few and so wide that two linked fingerprints agree in one of
them up to a single bit. Every segment is indexed once for each of its bits with
that bit left out, so such a pair shares an index value; an equality on the index
finds it and the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .components import components
from .staging import stage

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if over half of the text's shingle hashes have it.

    Words are cut at ASCII white space and lower-cased in A-Z; a text with fewer
    words than a shingle is one shingle, and one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(words) - shingle_words, 0)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:last + 1].tolist(), (ends[-(last + 1):] - 1).tolist())], dtype=np.uint64)
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The bits set in over half of ``hashes``."""
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with a fingerprint (a signed long) in place of ``text``."""
    others = documents.drop("text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(0)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found.view(np.int64))],
                                             [*batch.schema.names[1:], "fingerprint"])

    return documents.select("text", *others.columns).mapInArrow(
        hashed, StructType([*others.schema.fields, StructField("fingerprint", LongType())]))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def segment_masks(max_distance: int) -> list[int]:
    """Bit masks of the fewest segments of which two linked fingerprints share one up to a single bit."""
    count = max_distance // 2 + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a > b) of different fingerprints of ``prints`` (fingerprint) with few differing bits, each once."""
    masks = segment_masks(max_distance)
    variants = F.array(*[F.struct(F.lit(bit).alias("bit"),
                                  F.col("fingerprint").bitwiseAND(F.lit(_signed(mask & ~(1 << bit)))).alias("rest"))
                         for mask in masks for bit in range(BITS) if mask >> bit & 1])
    index = prints.select("fingerprint", F.explode(variants).alias("v")).select("fingerprint", "v.*")
    left = index.withColumnRenamed("fingerprint", "a")
    right = index.withColumnRenamed("fingerprint", "b")
    # A pair shares many index values; it counts in its first fitting segment, at its differing or else lowest bit.
    differ = F.col("a").bitwiseXOR(F.col("b"))
    place = F.lit(None).cast("int")
    for mask in reversed(masks):
        inside = differ.bitwiseAND(F.lit(_signed(mask)))
        lowest = (mask & -mask).bit_length() - 1
        # The number of zeros below the only differing bit; the sign bit has 63.
        at = F.when(inside < 0, F.lit(BITS - 1)).otherwise(F.bit_count(inside - 1))
        place = (F.when(inside == 0, F.lit(lowest)).when(F.bit_count(inside) == 1, at).otherwise(place))
    return (left.join(right.hint("merge"), ["bit", "rest"])
            .filter((F.col("a") > F.col("b")) & (F.bit_count(differ) <= max_distance) & (F.col("bit") == place))
            .select("a", "b"))


def _groups(hashed: DataFrame, max_distance: int) -> DataFrame:
    """fingerprint, root (the same for all of a component) and component_id (its least doc_id)."""
    # Exact copies share a fingerprint, so only different ones are compared. These tables grow with the corpus,
    # so joins merge sorted shares of them; a broadcast would gather them in the driver.
    prints = stage(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "different-fingerprints")
    found = components(links(prints.select("fingerprint"), max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = stage(prints.join(found.hint("merge"), "fingerprint", "left")
                   .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "roots")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return stage(rooted.join(names.hint("merge"), "root").select("fingerprint", "root", "component_id"), "members")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (a signed long) and component_id of every row of ``documents`` (doc_id, text).

    component_id is the least doc_id that links lead to, the document's own included. Null and
    empty texts have fingerprint 0 and link like others. Rows without a doc_id take part, and a
    component of nothing else has a null id. Repeated rows stay; no rows give no rows.
    """
    hashed = stage(fingerprints(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), shingle_words),
                   "fingerprints")
    return hashed.join(_groups(hashed, max_distance).hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each component of ``documents``: the one with the least doc_id, rows without an id last.

    Rows are told apart by doc_id and text: different texts that share an id both stay, and of
    repeated rows one does. Null and empty texts are near duplicates of each other; no rows give no rows.
    """
    doc_id, text_key = F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key")
    hashed = stage(fingerprints(documents.select(doc_id, text_key, "text"), shingle_words), "fingerprints")
    rows = (hashed.join(_groups(hashed, max_distance).hint("merge"), "fingerprint")
            .groupBy("root", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key", "n"))
    kept = stage(rows.groupBy("root").agg(first.alias("first")).select("first.*"), "kept-rows")

    keyed = documents.select(F.struct("*").alias("document"), doc_id, text_key)

    def chosen(rows: DataFrame) -> DataFrame:
        return keyed.join(rows.hint("merge"), keyed["doc_id"].eqNullSafe(rows["doc_id"]) & (keyed["text_key"] == rows["text_key"]),
                          "left_semi")

    result = chosen(kept.filter("n = 1"))
    if not kept.filter("n > 1").isEmpty():
        result = result.unionByName(chosen(kept.filter("n > 1")).dropDuplicates(["doc_id", "text_key"]))
    return result.select("document.*")
