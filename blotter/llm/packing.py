"""Packs tokenised documents into fixed-length training sequences with little padding.

Documents give full sequences as long as they last. What is left of them is
packed by Karmarkar-Karp differencing: each piece starts as a partition of its
own into k windows, and the two most uneven partitions merge, the fullest
windows of one with the emptiest of the other, until one partition is left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import bound_batches, read_documents
from blotter.llm.tokens import tokenizer

CAPACITY = 1024
#: What is left of a document is cut into pieces of this many tokens at most; small pieces balance better.
PIECE = 256
#: Windows balanced at once, and how full: differencing needs some room to keep all of them within capacity.
WINDOWS = 32
FILL = 0.97
END_ID = 0
PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): each document's ids and an end id, cut into pieces.

    ``ids`` holds little-endian 32-bit ids. A NULL text is an empty one, which
    leaves the end id alone.
    """
    bound_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_dir).ids
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                full = total - total % capacity
                rest = -(-(total - full) // PIECE)
                cuts = [*range(0, full, capacity), *(full + (total - full) * i // max(rest, 1) for i in range(rest)), total]
                rows += [(doc_id, a, b - a, total, ids[4 * a:4 * b]) for a, b in zip(cuts, cuts[1:])]
            if rows:
                yield pa.record_batch([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(zip(*rows))],
                                      ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, PIECES_DDL)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Items in ``windows`` groups of nearly equal sums, by the largest differencing method."""
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, item, sums, [[item], *([] for _ in range(windows - 1))]))
    heapq.heapify(heap)
    for _ in range(len(heap) - 1):
        _, order, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heap[0]
        merged = a + b[::-1]  # sums are kept in falling order
        by_size = np.argsort(-merged, kind="stable")
        merged = merged[by_size]
        groups = [in_a[i] + in_b[-1 - i] for i in by_size.tolist()]
        heapq.heapreplace(heap, (int(merged[-1] - merged[0]), order, merged, groups))
    return heap[0][3]


def balance(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items in as few windows as differencing can fill without going over ``capacity``."""
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = difference(sizes, windows)
        if max(sum(sizes[i] for i in g) for g in groups) <= capacity:
            return groups
        windows += 1


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; all their columns stay.

    Pieces (doc_id, start, length, ...) are dealt out by hash and packed within
    each partition, some windows at a time, so nothing depends on how many
    there are. ``length`` is from 1 to ``capacity``.
    """
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    key = F.xxhash64("doc_id", "start")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 33
        held: list[pa.RecordBatch] = []
        tokens, block = 0, int(WINDOWS * capacity * FILL)

        def place(table: pa.Table) -> pa.RecordBatch:
            nonlocal following
            sizes = table["length"].to_pylist()
            full = [[i] for i, n in enumerate(sizes) if n == capacity]
            partial = [i for i, n in enumerate(sizes) if n < capacity]
            groups = [[partial[i] for i in g] for g in balance([sizes[i] for i in partial], capacity)] if partial else []
            sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
            for group in full + groups:
                at = 0
                for i in group:
                    sequence[i], offset[i] = following, at
                    at += sizes[i]
                following += 1
            return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

        for batch in batches:
            held.append(batch)
            lengths = batch["length"].to_numpy()
            tokens += int(lengths[lengths < capacity].sum())
            while tokens >= 2 * block:
                table = pa.Table.from_batches(held)
                lengths = table["length"].to_numpy()
                upto = int(np.searchsorted(np.cumsum(np.where(lengths < capacity, lengths, 0)), block, side="right"))
                yield from place(table.slice(0, upto)).to_batches()
                held = table.slice(upto).to_batches()
                tokens -= int(lengths[:upto][lengths[:upto] < capacity].sum())
        if held:
            yield from place(pa.Table.from_batches(held)).to_batches()

    return pieces.repartition(key).sortWithinPartitions(key, "doc_id", "start").mapInArrow(packed, schema)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids, sequence_id, offset): the sequences' pieces with their token ids."""
    return pack_pieces(cut_documents(docs, capacity, tokenizer_dir), capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens, with a checksum of its ids."""
    pieces = cut_documents(read_documents(spark, tables_dir, "doc_id", "text"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
