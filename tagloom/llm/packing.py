"""Packing tokenised documents into as few fixed-length training sequences as possible.

A grouping genetic algorithm works on whole sequences instead of single documents.
A child takes over well-filled sequences of one parent, keeps those of the other
parent that don't hold the same documents, and puts displaced documents where they
fit best. Documents are dealt to blocks of bounded size. Several islands evolve each
block apart from one another and start their next era from the best solutions of all.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pieces import library_encoder
from .staging import stage

BLOCK_ITEMS = 4000
ISLANDS = 2
ERAS = 2
POPULATION = 6
GENERATIONS = 8
MOST_TASKS = 20_000
_MAX_BINS = 1 << 20

Bins = list[list[int]]


def best_fit(lengths: list[int], capacity: int, items: list[int], bins: Bins) -> Bins:
    """Put ``items``, in this order, each into the fullest of ``bins`` that has room, or a new one."""
    free = sorted((capacity - sum(lengths[i] for i in held), k) for k, held in enumerate(bins))
    for item in items:
        at = bisect_left(free, (lengths[item], -1))
        room, k = free.pop(at) if at < len(free) else (capacity, len(bins))
        if k == len(bins):
            bins.append([])
        bins[k].append(item)
        insort(free, (room - lengths[item], k))
    return bins


def crossover(lengths: list[int], capacity: int, parent: Bins, donor: Bins, rng: np.random.Generator) -> Bins:
    """A child of ``parent`` that takes over about half of the best-filled half of ``donor``'s bins."""
    by_fill = sorted(donor, key=lambda held: -sum(lengths[i] for i in held))
    chosen = [held for held in by_fill[:len(donor) // 2 + 1] if rng.random() < 0.5]
    taken = {i for held in chosen for i in held}
    kept = [held for held in parent if taken.isdisjoint(held)]
    placed = taken.union(*kept)
    displaced = sorted((i for held in parent for i in held if i not in placed), key=lambda i: -lengths[i])
    return best_fit(lengths, capacity, displaced, [list(held) for held in chosen + kept])


def evolve(lengths: list[int], capacity: int, immigrants: list[list[int]], seed: int) -> list[int]:
    """The bin of every item in the best solution found; ``immigrants`` are earlier solutions.

    Stops early once no packing can have fewer bins.
    """
    rng = np.random.default_rng(seed)
    least = -(-sum(lengths) // capacity)

    def cost(bins: Bins) -> tuple[int, int]:
        return len(bins), -sum(sum(lengths[i] for i in held) ** 2 for held in bins)

    population = []
    for solution in immigrants:
        bins: Bins = [[] for _ in range(max(solution) + 1)]
        for item, k in enumerate(solution):
            bins[k].append(item)
        population.append(bins)
    while len(population) < POPULATION and (not population or min(map(len, population)) > least):
        noise = rng.random(len(lengths)) * (0.2 * capacity if population else 0)
        order = np.argsort(-(np.asarray(lengths) + noise), kind="stable").tolist()
        population.append(best_fit(lengths, capacity, order, []))
    population.sort(key=cost)
    for _ in range(GENERATIONS):
        if len(population[0]) <= least:
            break
        children = []
        for parent in population:
            donor = population[int(rng.integers(len(population)))]
            children.append(crossover(lengths, capacity, parent, donor, rng))
        population = sorted(population + children, key=cost)[:POPULATION]
    found = [0] * len(lengths)
    for k, held in enumerate(population[0]):
        for item in held:
            found[item] = k
    return found


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to ``items``, rows with a ``length`` of at most ``capacity``.

    The items of a sequence lie one after another from offset 0 without gaps. Repeated
    rows are packed as often as they occur; a table without rows stays empty.
    """
    names = items.columns
    items = stage(items, "packing-items")
    count = items.filter(F.col("length") < capacity).count()
    blocks = count // BLOCK_ITEMS + 1
    # Items that fill a sequence need no search.
    whole = (items.filter(F.col("length") >= capacity)
             .select(*names, (F.monotonically_increasing_id() * 2 + 1).alias("sequence_id")))
    item = F.struct("length", *[n for n in names if n != "length"])
    dealt = stage(items.filter(F.col("length") < capacity)
                  .groupBy(F.pmod(F.xxhash64(*names), F.lit(blocks)).alias("block"))
                  .agg(F.sort_array(F.collect_list(item)).alias("items")), "packing-blocks")

    @F.pandas_udf("array<int>")
    def island(lengths: pd.Series, elites: pd.Series, seed: pd.Series) -> pd.Series:
        return pd.Series([evolve(x.tolist(), capacity, [y.tolist() for y in e], int(s))
                          for x, e, s in zip(lengths, elites, seed, strict=True)])

    # Named, since so few rows would otherwise be merged into few tasks.
    tasks = min(blocks * ISLANDS, MOST_TASKS)
    lengths = F.col("items.length").alias("lengths")
    state = dealt.select("block", lengths, F.expr("cast(array() as array<array<int>>)").alias("elites"))
    for era in range(ERAS):
        seed = F.hash("block", "island", F.lit(era)).cast("long") + (1 << 31)
        state = stage(state.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
                      .repartition(tasks, "block", "island")
                      .select("block", "lengths", island("lengths", "elites", seed).alias("elite"))
                      .groupBy("block").agg(F.first("lengths").alias("lengths"),
                                            F.sort_array(F.collect_list("elite")).alias("elites")), "packing-era")
    best = state.select("block", F.expr(
        "array_sort(elites, (a, b) -> array_max(a) - array_max(b))[0]").alias("bins"))
    packed = (dealt.join(best, "block")
              .select("block", F.explode(F.arrays_zip("items", "bins")).alias("x"))
              .select(*[F.col(f"x.items.{n}").alias(n) for n in names],
                      ((F.col("block") * _MAX_BINS + F.col("x.bins")) * 2).alias("sequence_id")))
    order = Window.partitionBy("sequence_id").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    return whole.withColumn("offset", F.lit(0).cast("long")).unionByName(
        packed.withColumn("offset", F.coalesce(F.sum("length").over(order), F.lit(0)).cast("long")))


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and cut those longer than ``capacity``.

    doc_id, piece (from 0), start (the document's ids before it), length and ids_crc32 (of the
    ids as little-endian unsigned 32-bit integers). ``end_id`` ends each document; a null text is empty.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_texts(batch.column(1).to_pylist()),
                                   strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of all ``documents`` with the sequence and offset where each one goes."""
    return pack(token_pieces(documents, tokenizer_file, end_id, capacity), capacity)
