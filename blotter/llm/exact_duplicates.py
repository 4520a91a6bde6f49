"""Exact duplicates by sorting contents: equal texts end up side by side and are compared in full."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import BLANKS, bound_batches, keep_rows, read_documents, stage

#: Characters of the text that lead the sort key.
PREFIX = 24
MARKS = pa.schema([("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("first", pa.bool_()),
                   ("open", pa.bool_()), ("part", pa.int32()), ("digest", pa.binary())])
MARKS_DDL = "doc_id long, keep_id long, group_size long, first boolean, open boolean, part int, digest binary"
FLUSH_ROWS = 20_000


def normalised(text: Column) -> Column:
    """Every run of blanks as one space; NULL as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in one sorted partition.

    Rows come by key, text and id, so the first id of a run is its smallest.
    Only ids and digests are held, never more than one text. ``open`` marks
    the runs under the first and the last key, which may go on in the
    partitions beside this one.
    """
    out: list[tuple] = []
    waiting: list[tuple[bytes, list]] = []  # runs under the current key
    first_key, key, text, opened = None, None, None, True
    part = TaskContext.get().partitionId()

    def close(is_open: bool) -> None:
        for digest, ids in waiting:
            out.extend((i, ids[0], len(ids), n == 0, is_open, part, digest) for n, i in enumerate(ids))
        waiting.clear()

    def flush() -> Iterator[pa.RecordBatch]:
        for start in range(0, len(out), FLUSH_ROWS):
            columns = zip(*out[start:start + FLUSH_ROWS])
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, MARKS)], schema=MARKS)
        out.clear()

    for batch in batches:
        for k, doc_id, content in zip(batch["key"].to_pylist(), batch["id"].to_pylist(), batch["content"]):
            content = content.as_buffer()
            if k != key or text is None:
                close(opened)
                if first_key is None:
                    first_key = k
                key, text, opened = k, None, k == first_key
            if text is None or not text.equals(content):
                text = pa.py_buffer(content.to_pybytes())
                waiting.append((hashlib.sha256(text).digest(), []))
            waiting[-1][1].append(doc_id)
        if len(out) >= FLUSH_ROWS:
            yield from flush()
    close(True)
    yield from flush()


def mark_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per row of ``docs``.

    Texts are equal when they are the same after every run of blanks is
    replaced by one space; NULL counts as empty. The smallest id of a group
    stays; of rows that repeat it, one. A NULL id sorts last, so it stays only
    where no row of its group has an id. An empty table gives an empty result.

    Spark samples splitters over the start of the text, its hash and the id,
    deals rows out by range and sorts each partition externally. The id among
    the splitters lets a large group of copies spread over many partitions;
    the few runs at partition ends are then merged by digest.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), normalised(F.col(text_col)).alias("content"))
    keyed = rows.select("id", F.substring("content", 1, PREFIX).alias("prefix"), F.xxhash64("content").alias("key"),
                        F.col("content").cast("binary").alias("content"))
    last = F.col("id").asc_nulls_last()
    ordered = keyed.repartitionByRange("prefix", "key", last).sortWithinPartitions("prefix", "key", "content", last)
    marks = stage(ordered.select("key", "id", "content").mapInArrow(_mark_runs, MARKS_DDL), "equal-texts")
    # At most a few runs per partition, however many rows they hold.
    ends = marks.where("open and first").groupBy("digest").agg(
        F.min(F.struct(F.col("keep_id").isNull().alias("no_id"), "keep_id", "part")).alias("head"),
        F.sum("group_size").alias("all_size"),
    ).select(F.col("digest").alias("end_digest"), F.col("head.keep_id").alias("all_keep"),
             F.col("head.part").alias("all_part"), "all_size")
    merged = marks.join(F.broadcast(ends), F.col("open") & (F.col("digest") == F.col("end_digest")), "left")
    alone = F.col("end_digest").isNull()
    keep = F.when(alone, F.col("keep_id")).otherwise(F.col("all_keep"))
    return merged.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("first") & (alone | (F.col("part") == F.col("all_part")))).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: that with the smallest id. All columns stay."""
    kept = mark_equal_texts(docs, id_col, text_col).where("kept").select("doc_id", "text_sha256")
    return keep_rows(docs, kept, F.sha2(normalised(F.col(text_col)), 256), id_col)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return mark_equal_texts(read_documents(spark, tables_dir, "doc_id", "text"))
