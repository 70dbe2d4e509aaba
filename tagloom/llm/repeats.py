"""Removing long passages that occur more than once anywhere in a corpus.

A byte goes when a string of ``length`` bytes covers it that also starts somewhere else.
Equal strings are brought together without moving the corpus for each of its suffixes:

1. Every string of ``length`` bytes has an anchor, the short gram in it with the least hash. Neighbouring
   strings with the same anchor travel as one stretch of text, to a part chosen by the anchor's hash;
   equal strings have equal anchors and meet.
2. In a part, stretches lie so that their anchors start on a cover of every eighth byte. The ranks of all cover
   positions by the 128 bytes that follow are computed by doubling. Suffixes are then sorted one bucket at
   a time (by distance to the next cover position); ranks decide between them, however long they agree.
   A bucket's keys are two numbers for each suffix, which bounds the memory.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage

LENGTH = 200
GRAM = 32
STEP = 8
NAMED = 128
# Bytes of documents for each part, and bytes of text that a task cuts up at once.
PART_BYTES = 6_000_000
CHUNK_BYTES = 4_000_000
_PLACE = np.uint64((1 << 24) - 1)
_SPANS = "doc_id long, text_key long, start long, end long"


def _stretches(text: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start, anchor and anchor hash of each stretch; ``usable`` marks the possible starts."""
    grams = text.astype(np.uint64) + np.uint64(1)
    width = 1
    while width < GRAM:
        grams = grams[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + grams[width:]
        grams ^= grams >> np.uint64(29)
        width *= 2
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    window, width = LENGTH - GRAM + 1, 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if window > width:
        least = np.minimum(least[:width - window], least[window - width:])
    anchors = (least & _PLACE).astype(np.int64)
    starts = np.flatnonzero(usable[:len(anchors)])
    if not len(starts):
        return starts, starts, starts, grams[:0]
    new = np.flatnonzero((np.diff(starts) != 1) | (np.diff(anchors[starts]) != 0)) + 1
    first, last = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]]
    return first, last, anchors[first], grams[anchors[first]]


def _cut(documents: list[tuple[int | None, int, bytes, int]], parts: int) -> Iterator[tuple]:
    """Rows (part, doc_id, text_key, start, end, packed stretches) for some texts (doc_id, key, bytes, place in document).

    Stretches that are equal among these documents are settled here: their spans go out at once, and a
    single copy travels on for others to find.
    """
    if not documents:
        return
    text = np.frombuffer(b"".join(d[2] for d in documents), dtype=np.uint8)
    ends = np.cumsum([len(d[2]) for d in documents])
    begins = ends - [len(d[2]) for d in documents]
    bases = np.array([d[3] for d in documents], dtype=np.int64)
    usable = np.ones(len(text), dtype=bool)
    for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
        usable[max(begin, end - LENGTH + 1):end] = False
    if not usable.any():
        return
    first, last, anchors, hashes = _stretches(text, usable)
    owners = np.searchsorted(ends, first, side="right")
    data = text.tobytes()
    seen: dict[bytes, int] = {}
    repeated: dict[int, list[int]] = {}
    single = []
    for i, (a, b) in enumerate(zip(first.tolist(), (last + LENGTH).tolist(), strict=True)):
        at = seen.setdefault(data[a:b], i)
        if at == i:
            single.append(i)
        else:
            repeated.setdefault(at, [at]).append(i)
    for group in repeated.values():
        for i in group:
            doc_id, key, _, base = documents[owners[i]]
            begin = begins[owners[i]] - base
            yield i % parts, doc_id, key, int(first[i] - begin), int(last[i] - begin) + LENGTH, None
    single = np.array(single)
    part = (hashes[single] % np.uint64(parts)).astype(np.int64)
    single = single[np.argsort(part, kind="stable")]
    part = np.sort(part)
    compressor = zstandard.ZstdCompressor(level=3)
    for rows in np.split(single, np.flatnonzero(np.diff(part)) + 1):
        own = owners[rows]
        packed = pickle.dumps((
            [documents[o][0] for o in own], np.array([documents[o][1] for o in own], dtype=np.int64),
            first[rows] - begins[own] + bases[own], (last - first)[rows] + 1, (anchors - first)[rows], hashes[rows],
            np.array([i in repeated for i in rows.tolist()]),
            b"".join(data[a:b] for a, b in zip(first[rows].tolist(), (last[rows] + LENGTH).tolist(), strict=True))))
        yield int(hashes[rows[0]] % np.uint64(parts)), None, None, None, None, compressor.compress(packed)


def repeated_starts(texts: list[bytes], anchors: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """For each text, which of its first ``counts`` starts begin a string of LENGTH bytes that is not the only one.

    Equal strings must lie equally far from the anchors of their texts.
    """
    # Anchors go to multiples of STEP.
    lead = -anchors % STEP
    sizes = np.array([len(t) for t in texts]) + lead
    padded = -(-sizes // STEP) * STEP
    begins = np.cumsum(padded) - padded + lead
    text = np.frombuffer(b"".join(b"\0" * a + t + b"\0" * (p - s) for a, t, p, s in zip(
        lead.tolist(), texts, padded.tolist(), sizes.tolist(), strict=True)) + b"\0" * (LENGTH + NAMED), dtype=np.uint8)
    blocks = np.frombuffer(text.tobytes()[:len(text) // STEP * STEP], dtype="<u8")
    ranks = np.unique(blocks, return_inverse=True)[1].astype(np.uint64)
    width = 1
    while width * STEP < NAMED:
        ranks = np.unique((ranks[:-width] << np.uint64(32)) | ranks[width:], return_inverse=True)[1].astype(np.uint64)
        width *= 2
    offsets = np.cumsum(counts) - counts
    starts = np.repeat(begins - offsets, counts) + np.arange(counts.sum())
    found = np.zeros(len(starts), dtype=bool)
    for ahead in range(STEP):
        bucket = np.flatnonzero(-starts % STEP == ahead)
        at = starts[bucket]
        inner = (LENGTH - ahead) // STEP * STEP
        block = (at + ahead) // STEP
        key = (ranks[block] << np.uint64(32)) | ranks[block + (inner - NAMED) // STEP]
        edge = np.zeros(len(at), dtype=np.uint64)
        for i in [*range(ahead), *range(ahead + inner, LENGTH)]:
            edge = (edge << np.uint64(8)) | text[at + i]
        order = np.lexsort((edge, key))
        same = (np.diff(key[order]) == 0) & (np.diff(edge[order]) == 0)
        found[bucket[order[1:][same]]] = True
        found[bucket[order[:-1][same]]] = True
    return np.split(found, offsets[1:])


def _match(part: pa.Table) -> pa.Table:
    """The repeated spans of one part."""
    settled = part.filter(pa.compute.is_null(part["packed"])).select(["doc_id", "text_key", "start", "end"])
    decompressor = zstandard.ZstdDecompressor()
    packed = part["packed"].drop_null()
    heads = [pickle.loads(decompressor.decompress(x.as_py())) for x in packed]
    if not heads:
        return settled
    hashes = np.concatenate([h[5] for h in heads])
    values, count = np.unique(hashes, return_counts=True)
    common = values[count > 1]
    # Equal stretches are settled without sorting; one of them stays for others to find.
    seen: dict[bytes, int] = {}
    texts, owners, counts, anchors, settled_here, rows = [], [], [], [], [], []
    for doc_ids, text_keys, first, number, anchor, own, known, data in heads:
        ends = np.cumsum(number + LENGTH - 1)
        for i in np.flatnonzero(np.isin(own, common)).tolist():
            text = data[ends[i] - number[i] - LENGTH + 1:ends[i]]
            owner = (doc_ids[i], int(text_keys[i]), int(first[i]))
            at = seen.setdefault(text, len(texts))
            if at == len(texts):
                texts.append(text)
                owners.append(owner)
                counts.append(int(number[i]))
                anchors.append(int(anchor[i]))
                settled_here.append(bool(known[i]))
                continue
            if not known[i]:
                rows.append((*owner, owner[2] + len(text)))
            if not settled_here[at]:
                rows.append((*owners[at], owners[at][2] + len(text)))
                settled_here[at] = True
    if texts:
        for i, found in enumerate(repeated_starts(texts, np.array(anchors), np.array(counts))):
            if found.any() and not settled_here[i]:
                edges = np.flatnonzero(np.diff(np.r_[False, found, False])).reshape(-1, 2) + owners[i][2]
                rows += [(*owners[i][:2], a, b + LENGTH - 1) for a, b in edges.tolist()]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.concat_tables([settled, pa.table([pa.array(c, pa.int64()) for c in columns], names=settled.column_names)])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans of bytes to remove (doc_id, text_key, start, end), which may overlap, of ``documents``
    (doc_id, text, text_key)."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "doc_id", "text_key", "start", "end", "packed"]
        kinds = [pa.int64()] * 5 + [pa.binary()]

        def rows(held: list) -> pa.RecordBatch:
            columns = list(zip(*_cut(held, parts), strict=True)) or [[]] * 6
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        held, waiting = [], 0
        for batch in batches:
            for doc_id, text, key in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                data = (text or "").encode()
                # Pieces of a long text overlap so that each start of a string lies in exactly one.
                for base in range(0, len(data) - LENGTH + 1, CHUNK_BYTES):
                    piece = data[base:base + CHUNK_BYTES + LENGTH - 1]
                    held.append((doc_id, key, piece, base))
                    waiting += len(piece)
                    if waiting >= CHUNK_BYTES:
                        yield rows(held)
                        held, waiting = [], 0
        yield rows(held)

    return (documents.select("doc_id", "text", "text_key")
            .mapInArrow(cut, f"part long, {_SPANS}, packed binary")
            .groupBy("part").applyInArrow(_match, _SPANS))


def _with_spans(documents: DataFrame) -> DataFrame:
    """``documents`` as a struct ``row``, its ``text`` (never null) and the ``spans`` to remove, in order."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    keyed = documents.select(row.alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                             F.coalesce("text", F.lit("")).alias("text"))
    keyed = keyed.withColumn("text_key", F.xxhash64("text"))
    spans = stage(repeated_spans(keyed).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")), "repeated-spans")
    found = spans.withColumnsRenamed({"doc_id": "span_id", "text_key": "span_key"})
    return keyed.join(found, keyed.doc_id.eqNullSafe(found.span_id) & (keyed.text_key == found.span_key),
                      "left").select("row", "text", "spans")


def _remove(data: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """``data`` without the spans, and the number of gaps that leaves."""
    kept, at, runs = [], 0, 0
    for span in () if spans is None else spans:
        if span["start"] > at or not runs:
            kept.append(data[at:span["start"]])
            runs += 1
        at = max(at, span["end"])
    return b"".join([*kept, data[at:]]), runs


def without_repeats(documents: DataFrame) -> DataFrame:
    """What stays of every row of ``documents`` (doc_id, text) when repeated passages go.

    doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256 (of the remaining bytes). A
    null text is empty. Rows that repeat a text of at least LENGTH bytes lose all of it.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                data = text.encode()
                kept, runs = _remove(data, spans)
                rows.append((doc_id, len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.string()], strict=True)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return (_with_spans(documents).select(F.col("row.doc_id").cast("long").alias("doc_id"), "text", "spans")
            .mapInArrow(describe, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all other columns and all rows stay.

    Where a passage begins or ends inside a character, the rest of that character goes too.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_remove(t.encode(), s)[0].decode(errors="ignore") for t, s in zip(texts, spans, strict=True)])

    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut("text", "spans"))
    return _with_spans(documents).select(
        *[text.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in documents.columns])
