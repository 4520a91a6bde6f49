"""Removes every byte that lies in a long string which also starts earlier.

Where texts may repeat is found first (see ``repeats``). What is left to compare
are short pieces of text around a common anchor. They are sorted column by
column, after Bauer, Cox and Rosone (2013), "Lightweight algorithms for
constructing and inverting the BWT of string collections": each round puts one
more symbol before every string, and a stable sort by it updates the order of
all suffixes and the common prefixes of neighbours. As the pieces are lined up
at their anchors, only the suffixes of the last round are needed, and equal
strings are neighbours with a long enough common prefix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import bound_batches, read_documents
from blotter.llm.repeats import (Names, Windows, copied_windows, covered, mixed, open_regions, settle_regions, sliding_lowest,
                                 stage_texts, unpack, with_spans)

WIDTH = 100
#: Bytes of an anchor. Shorter ones are in more texts that share nothing else.
GRAM = 24
#: Pieces sorted together, if no anchor has more.
PIECES = 20_000
#: Pieces of one anchor that a task can sort. Where an anchor has more, all their strings are sorted whole, over many tasks.
CROWDED = 100_000
BYTE_NAMES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_names(text: bytes) -> np.ndarray:
    return BYTE_NAMES[np.frombuffer(text, np.uint8)]


def string_anchors(width: int) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """For each string of ``width`` bytes, the name and place of the group of bytes in it that has the lowest name."""
    gram = max(1, min(GRAM, width // 2))

    def anchors(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.arange(len(names) - gram + 1)
        grams = Names(names).of(first, first + gram)
        places = sliding_lowest(grams, width - gram + 1)
        return grams[places], places

    return anchors


def _range_lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The lowest value from each ``first`` up to and with its ``last``; most ranges are short."""
    found = values[last].copy()
    open_ranges, rows, span = np.flatnonzero(first < last), values, 1
    while len(open_ranges):
        a, b = first[open_ranges], last[open_ranges]
        short = b - a + 1 < 2 * span
        done = open_ranges[short]
        found[done] = np.minimum(rows[a[short]], rows[b[short] - span + 1])
        open_ranges = open_ranges[~short]
        if len(open_ranges):
            rows, span = np.minimum(rows[:-span], rows[span:]), 2 * span
    return found


def repeated_strings(groups: np.ndarray, texts: list[bytes], shifts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(piece, start) of every string of ``width`` bytes that an earlier piece of its group has at the same place from the anchor.

    Pieces come by group, the earliest first; ``shifts`` tells where in each
    its anchor starts.
    """
    pieces = len(texts)
    left, sizes = int(shifts.max()), np.array([len(t) for t in texts])
    columns = left + int((sizes - shifts).max())
    symbols = np.zeros((columns, pieces), np.int16)  # 0 where a piece has no byte
    flat = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 1
    piece = np.repeat(np.arange(pieces), sizes)
    symbols[np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(left - shifts, sizes), piece] = flat
    group_keys = np.cumsum(np.append(0, groups[1:] != groups[:-1])).astype(np.int32) * 257
    order = np.arange(pieces)
    agree = np.where(np.append(True, groups[1:] != groups[:-1]), -1, columns)  # column up to which a suffix equals the one before it
    found_piece, found_start = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for column in range(columns - 1, -1, -1):
        inserted = symbols[column, order]
        keys = group_keys[order] + inserted
        by_symbol = np.argsort(keys, kind="stable")
        same = np.append(False, (keys[by_symbol[1:]] == keys[by_symbol[:-1]]) & (inserted[by_symbol[1:]] > 0))
        at = np.flatnonzero(same)
        following = np.full(pieces, column)
        following[at] = _range_lowest(agree, by_symbol[at - 1] + 1, by_symbol[at])
        # Pieces without a byte here have no common suffix yet: they agree up to this column only.
        order, agree = order[by_symbol], following
        equal = agree - column >= width
        if equal.any():
            run = np.flatnonzero(~equal)
            earliest = np.repeat(np.minimum.reduceat(order, run), np.diff(np.append(run, pieces)))
            later = np.flatnonzero(order != earliest)
            found_piece.append(order[later])
            found_start.append(column - left + shifts[order[later]])
    return np.concatenate(found_piece), np.concatenate(found_start)


def _sorted_copies(texts: DataFrame, regions: DataFrame, width: int) -> DataFrame:
    """(row, at, n): strings in the open regions that also start earlier, found by sorting the pieces of each anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(anchor, doc, row, at, shift, text[at:at + n + width - 1])
                    for row, doc, text, *lists in zip(batch["row"].to_pylist(), batch["doc"].to_pylist(), unpack(batch["packed"]), *(
                        batch[c].to_pylist() for c in ("anchors", "starts", "counts", "shifts")))
                    for anchor, at, n, shift in zip(*lists)]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (*[pa.int64()] * 3, pa.int32(), pa.int32(), pa.binary()))],
                                      ["anchor", "doc", "row", "at", "shift", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(table: pa.Table) -> Iterator[pa.RecordBatch]:
            piece, start = repeated_strings(table["anchor"].to_numpy(), table["piece"].to_pylist(), table["shift"].to_numpy().astype(np.int64), width)
            by_place = np.lexsort((start, piece))
            piece, start = piece[by_place], start[by_place]
            first = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1))[:len(piece)])
            if len(first):
                counts = np.diff(np.append(first, len(piece)))
                yield pa.record_batch([pa.array(table["row"].to_numpy()[piece[first]]), pa.array((table["at"].to_numpy()[piece[first]] + start[first]).astype(np.int32)),
                                       pa.array(counts.astype(np.int32))], ["row", "at", "n"])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= PIECES:
                table = pa.Table.from_batches(held)
                anchors = table["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    yield from repeated(table.slice(0, whole))
                    held, rows = table.slice(whole).to_batches(), len(anchors) - whole
        if rows:
            yield from repeated(pa.Table.from_batches(held))

    pieces = open_regions(texts, regions).mapInArrow(cut, "anchor long, doc long, row long, at int, shift int, piece binary")
    return pieces.repartition("anchor").sortWithinPartitions("anchor", "doc", "row", "at").mapInArrow(compare, "row long, at int, n int")


def drop_repeated_bytes(docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without those that repeat.

    A byte goes if it lies in a string of ``width`` bytes that also starts
    earlier: in a text with a smaller id, or further ahead in the same text.
    Strings may overlap, and count as they are in the input. ``n_spans`` counts
    the removed runs. A NULL text is an empty one. Of rows that share an id
    the first read is earlier, and a NULL id counts as larger than all others.
    """
    def keys(text: bytes) -> Callable[[np.ndarray], pa.Array]:
        strings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), width)
        return lambda at: pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(at), [None, pa.py_buffer(strings[at].tobytes())]).cast(pa.binary())

    windows = Windows(width, byte_names, string_anchors(width), keys, "binary")
    texts = stage_texts(docs, "repeats-texts", id_col, text_col)
    regions = settle_regions(texts, windows, True, "repeats-regions", staged=False)  # as large as the texts
    unsettled = regions.where("not copied")
    crowded = unsettled.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")
    copied = regions.where("copied").select("row", "at", "n")
    if crowded.isEmpty():
        copied = copied.unionByName(_sorted_copies(texts, unsettled, width))
    else:
        copied = copied.unionByName(_sorted_copies(texts, unsettled.join(crowded, "anchor", "left_anti"), width)).unionByName(
            copied_windows(texts, unsettled.join(crowded, "anchor", "left_semi"), windows, True, "repeats-crowded"))
    bound_batches(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, counts in zip(unpack(batch["packed"]), batch["starts"].to_pylist(), batch["counts"].to_pylist()):
                gone = covered(len(text), width, starts, counts)
                spans = int(np.count_nonzero(gone[1:] > gone[:-1]) + gone[:1].sum())
                rows.append((len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text))
            if rows:
                yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(texts, copied).mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier strings of 100 bytes, and a checksum of the rest."""
    left = drop_repeated_bytes(read_documents(spark, tables_dir, "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
