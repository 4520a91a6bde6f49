"""Finds long passages that documents share, by names that depend on content alone.

A text is a row of units, words or bytes, each with a 64-bit name. The anchor of
a window is the lowest name of any short group of units in it. Neighbours often
have the same one, and such a run of windows is a region; its block is the text
that these windows cover. Regions whose
blocks are equal have the same windows, so one of them answers for all. Only
where blocks with the same anchor differ are windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import bound_batches, stage

#: Sorted regions handed to a worker at once; they are small.
REGION_ROWS = 50_000
#: What a sorted window is: a copy, one that may have begun in the range before, or the first of its range's last key.
COPIED, OPEN, BEGAN = range(3)
FACTOR = 0x9E3779B97F4A7C15
_powers = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor**2, ... modulo 2**64, at least ``n`` of them."""
    known = _powers.get(factor)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16) * 2, factor, np.uint64)
        known[0] = 1
        _powers[factor] = known = np.multiply.accumulate(known)
    return known


class Names:
    """Names for all parts of one text, from the running sum of its units times powers of a factor."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * powers(FACTOR, len(units))[:len(units)], out=self.sums[1:])
        self.back = powers(pow(FACTOR, -1, 1 << 64), len(units) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def lowest(names: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The lowest of ``names`` from each ``first`` up to and with its ``last``."""
    level = np.log2(last - first + 1).astype(np.int64)
    found, rows = np.empty(len(first), np.uint64), names
    for k in range(int(level.max(initial=0)) + 1):
        here = level == k
        found[here] = np.minimum(rows[first[here]], rows[last[here] - (1 << k) + 1])
        rows = np.minimum(rows[:-(1 << k)], rows[1 << k:])
    return found


def sliding_lowest(names: np.ndarray, reach: int) -> np.ndarray:
    """The place of the lowest of every ``reach`` neighbours, the last place where several are equal."""
    def lower(values: np.ndarray, places: np.ndarray, step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
        left, right = values[:n], values[step:step + n]
        return np.minimum(left, right), np.where(right <= left, places[step:step + n], places[:n])

    values, places, span = names, np.arange(len(names), dtype=np.int32), 1
    while 2 * span <= reach:
        values, places = lower(values, places, span, len(values) - span)
        span *= 2
    return lower(values, places, reach - span, len(names) - reach + 1)[1]


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``width`` units in a row.

    ``units`` gives the 64-bit names of a text's units, and ``anchors`` the
    name of each window's anchor and, where needed, its place in the text. The
    window alone must tell both its anchor and where that lies in it. ``keys``
    gives what the windows of a text that start at some places are compared by.
    """

    width: int
    units: Callable[[bytes], np.ndarray]
    anchors: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray | None]]
    keys: Callable[[bytes], Callable[[np.ndarray], pa.Array]]
    key_type: str = "long"


def stage_texts(docs: DataFrame, job: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, packed): every text compressed, under a number of its own, as ids may repeat."""
    bound_batches(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            packed = [squeeze((t.as_py() or "").encode()) for t in batch["text"]]
            yield pa.record_batch([batch["row"], batch["doc_id"], pa.array(packed, pa.binary())], ["row", "doc_id", "packed"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return stage(rows.mapInArrow(pack, "row long, doc_id long, packed binary"), job)


def unpack(packed: pa.Array) -> Iterator[bytes]:
    expand = zstandard.ZstdDecompressor().decompress
    return (expand(p.as_py()) for p in packed)


def _regions(texts: DataFrame, windows: Windows) -> DataFrame:
    """(anchor, block, doc, row, at, n, shift): each region, its ``n`` windows from ``at``, the anchor ``shift`` behind."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, doc, text in zip(batch["row"].to_pylist(), batch["doc"].to_pylist(), unpack(batch["packed"])):
                units = windows.units(text)
                if len(units) < windows.width:
                    continue
                anchors, places = windows.anchors(units)
                new = anchors[1:] != anchors[:-1] if places is None else places[1:] != places[:-1]
                first = np.flatnonzero(np.append(True, new))
                last = np.append(first[1:], len(anchors)) - 1
                names = anchors[first]
                blocks = Names(units).of(first, last + windows.width)
                found.append((names.view(np.int64), blocks.view(np.int64), np.full(len(first), doc), np.full(len(first), row),
                              first.astype(np.int32), (last - first + 1).astype(np.int32),
                              np.zeros(len(first), np.int32) if places is None else (places[first] - first).astype(np.int32)))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["anchor", "block", "doc", "row", "at", "n", "shift"])

    ordered = texts.select("row", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc"), "packed")
    return ordered.mapInArrow(cut, "anchor long, block long, doc long, row long, at int, n int, shift int")


def settle_regions(texts: DataFrame, windows: Windows, within: bool, job: str, staged: bool = True) -> DataFrame:
    """(anchor, doc, row, at, n, shift, copied): regions that repeat an earlier one, and those whose windows must be compared.

    ``within`` tells whether a text may repeat itself; otherwise only texts
    with smaller ids are earlier. Regions are sorted by anchor, block and
    place, over sampled ranges, so a passage that a third of all texts share
    spreads over many tasks. A range's first region of each block answers for
    the others there. It has to be compared if its anchor has other blocks, or
    may have them in the next range. Regions that repeat nothing are left out.

    Sampling the ranges reads all regions once more. ``staged`` writes them
    for that; otherwise they are found twice, which takes more time and less disk.
    """
    def settled(anchor, block, doc, row, at, n, shift, edge) -> pa.RecordBatch:
        head = np.append(True, (anchor[1:] != anchor[:-1]) | (block[1:] != block[:-1]))
        first = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
        copied = ~head if within else doc > doc[first]
        new = np.append(True, anchor[1:] != anchor[:-1])
        group = np.cumsum(new) - 1
        several = np.bincount(group, head)[group] > 1
        if edge:
            several |= (anchor == anchor[-1]) if edge == "last" else (anchor == anchor[0])
        keep = copied | several
        return pa.record_batch([pa.array(c[keep]) for c in (anchor, doc, row, at, n, shift, copied)],
                               ["anchor", "doc", "row", "at", "n", "shift", "copied"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []  # regions of the last anchor so far
        at_start = True
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cut = int(np.searchsorted(columns[0], columns[0][-1]))
            if cut == 0 and (not held or held[-1][0][-1] == columns[0][0]):
                held.append(columns)
                continue
            done = [np.concatenate(c) for c in zip(*held, [c[:cut] for c in columns])]
            yield settled(*done, "first" if at_start else None)
            held, at_start = [[c[cut:] for c in columns]], False
        if held:
            yield settled(*[np.concatenate(c) for c in zip(*held)], "last")

    order = ["anchor", "block", "doc", "row", "at"]
    found = _regions(texts, windows)
    sorted_regions = (stage(found, f"{job}-found") if staged else found).repartitionByRange(*order).sortWithinPartitions(*order)
    bound_batches(texts.sparkSession, REGION_ROWS)
    settled_rows = stage(sorted_regions.mapInArrow(neighbours, "anchor long, doc long, row long, at int, n int, shift int, copied boolean"), job)
    bound_batches(texts.sparkSession)
    return settled_rows


def open_regions(texts: DataFrame, regions: DataFrame) -> DataFrame:
    """(row, doc, packed, anchors, starts, counts, shifts): each text with the regions to compare in it."""
    of_text = regions.where("not copied").groupBy("row", "doc").agg(F.collect_list(F.struct("anchor", "at", "n", "shift")).alias("r"))
    return of_text.join(texts.select("row", "packed"), "row").select(
        "row", "doc", "packed", F.col("r.anchor").alias("anchors"), F.col("r.at").alias("starts"), F.col("r.n").alias("counts"),
        F.col("r.shift").alias("shifts"))


def copied_windows(texts: DataFrame, regions: DataFrame, windows: Windows, within: bool, job: str) -> DataFrame:
    """(row, at, n): single windows in the open regions that also start earlier.

    Windows are sorted by key and place over sampled ranges, so a window that
    very many texts share spreads over many tasks, and each is compared with the
    first of its key. Only a range's first key may have begun before. Each range
    tells where its last key began, one row a range, and that settles the rest.
    """
    spark = texts.sparkSession

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            for row, doc, text, anchors, starts, counts in zip(*(batch[c].to_pylist() for c in ("row", "doc")), unpack(batch["packed"]),
                                                               *(batch[c].to_pylist() for c in ("anchors", "starts", "counts"))):
                counts, keys = np.array(counts), windows.keys(text)
                every = np.repeat(np.array(starts) - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                of = np.repeat(np.array(anchors), counts)
                for first in range(0, len(every), REGION_ROWS):
                    at = every[first:first + REGION_ROWS]
                    found.append((keys(at), of[first:first + REGION_ROWS], np.full(len(at), doc), np.full(len(at), row), at.astype(np.int32)))
                    rows += len(at)
                    if rows >= REGION_ROWS:
                        yield joined(found)
                        found, rows = [], 0
            if found:
                yield joined(found)

    def joined(found: list[tuple]) -> pa.RecordBatch:
        keys, *numbers = zip(*found)
        return pa.record_batch([pa.concat_arrays(keys), *(pa.array(np.concatenate(c)) for c in numbers)], ["key", "anchor", "doc", "row", "at"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, began, groups = None, None, 0  # the row before, the first row of its key, and how many keys there were
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([before, batch]) if before else batch
            new = np.zeros(rows.num_rows, bool)
            for c in ("key", "anchor"):
                new[1:] |= pc.not_equal(rows[c][1:], rows[c][:-1]).to_numpy(zero_copy_only=False)
            new = new[1:] if before else np.append(True, new[1:])
            heads, group = np.flatnonzero(new), np.cumsum(new)
            doc = batch["doc"].to_numpy()
            firsts = np.append(began["doc"][0].as_py() if began else 0, doc[heads])
            copied = ~new if within else doc > firsts[group]
            keep = copied | (group + groups == 1)
            yield told(batch.filter(pa.array(keep)), np.where(copied[keep], COPIED, OPEN))
            if len(heads):
                began = batch.slice(int(heads[-1]), 1)
            before, groups = batch.slice(batch.num_rows - 1), groups + len(heads)
        if began:
            yield told(began, np.array([BEGAN]))

    def told(rows: pa.RecordBatch, state: np.ndarray) -> pa.RecordBatch:
        # Only open and first windows are looked up by key again.
        keys = rows["key"].take(pa.array(np.arange(len(state)), mask=state == COPIED))
        return pa.record_batch([keys, *rows.columns[1:], pa.array(state.astype(np.int32))], [*rows.schema.names, "state"])

    columns = f"key {windows.key_type}, anchor long, doc long, row long, at int"
    every = stage(open_regions(texts, regions).mapInArrow(keyed, columns), job)
    order = ["key", "anchor", "doc", "row", "at"]
    bound_batches(spark, REGION_ROWS)
    compared = stage(every.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours, f"{columns}, state int"), f"{job}-compared")
    bound_batches(spark)
    place = F.struct("doc", "row", "at") if within else F.struct("doc")
    # One row for each range at most, so it can be sent to every task.
    begins = compared.where(F.col("state") == BEGAN).groupBy("key", "anchor").agg(F.min(place).alias("first"))
    late = compared.where(F.col("state") == OPEN).join(F.broadcast(begins), ["key", "anchor"]).where(F.col("first") < place)
    return compared.where(F.col("state") == COPIED).select("row", "at").unionByName(late.select("row", "at")).withColumn("n", F.lit(1))


def with_spans(texts: DataFrame, copied: DataFrame) -> DataFrame:
    """(doc_id, packed, starts, counts): every text with its copied windows, (row, at, n) of ``copied``."""
    spans = copied.groupBy("row").agg(F.collect_list(F.struct("at", "n")).alias("s"))
    return texts.join(spans, "row", "left").select(
        "doc_id", "packed", F.col("s.at").alias("starts"), F.col("s.n").alias("counts"))


def covered(units: int, width: int, starts: list[int] | None, counts: list[int] | None) -> np.ndarray:
    """Which units lie in a window that starts at one of ``counts`` places from each of ``starts``."""
    change = np.zeros(units + 1, np.int64)
    if starts:
        first = np.array(starts)
        np.add.at(change, first, 1)
        np.add.at(change, first + np.array(counts) + width - 1, -1)
    return np.cumsum(change[:-1]) > 0
