"""Removes passages of many words that an earlier document has too.

The idea of recompression (Jez 2016, "Recompression: a simple and powerful
technique for word equations"): in each round every symbol is a left or a right
one by its name alone, and a left one followed by a right one becomes a new
symbol, named by the two. So equal passages get equal symbols but for a few at
their ends. Shared symbols show where texts may repeat, and windows there are
compared by names built in the same way.

Runs of one symbol stay as they are. A run that a passage's end cuts would get
a name of its own, however long it is, and hide the repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents
from blotter.llm.repeats import Names, Windows, copied_windows, covered, lowest, mixed, settle_regions, stage_texts, unpack, with_spans

WORDS = 50
#: Rounds of pairing. Each may cost a passage a symbol at either end, of up to 2**round words.
ROUNDS = 1
#: Symbols that make an anchor together; single ones are too common.
SYMBOLS = 5


def word_names(text: bytes) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in text.split()], np.uint64)


def compress(names: np.ndarray, starts: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """One round: names and starts of the symbols after left ones have joined the right ones behind them."""
    right = mixed(names + np.uint64(level + 1)) >> np.uint64(63) == 1
    joins = np.append(~right[:-1] & right[1:], False)
    following = np.append(names[1:], np.uint64(0))
    paired = np.where(joins, mixed(mixed(names) + following * np.uint64(2 * level + 3)), names)
    stays = np.append(True, ~joins[:-1])
    return paired[stays], starts[stays]


def passage_anchors(words: int) -> Callable[[np.ndarray], tuple[np.ndarray, None]]:
    """For each window of ``words`` words, the lowest name of any symbols in a row that it surely determines."""
    lost = 2 ** ROUNDS - 1  # words at either end whose symbols may depend on what is outside
    group = max(1, min(SYMBOLS, (words - 2 * lost) // 2 ** ROUNDS - 1))

    def anchors(names: np.ndarray) -> tuple[np.ndarray, None]:
        starts, n = np.arange(len(names)), len(names)
        for level in range(ROUNDS):
            names, starts = compress(names, starts, level)
        first = np.arange(len(names) - group + 1)
        grouped = Names(names).of(first, first + group)
        ends = np.append(starts, n)[group:]
        window = np.arange(n - words + 1)
        return lowest(grouped, np.searchsorted(starts, window + lost), np.searchsorted(ends, window + words - lost, side="right") - 1), None

    return anchors


def drop_shared_passages(docs: DataFrame, words: int = WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words of passages that an earlier one has.

    Words are what blanks separate. A word goes if it lies in ``words`` words
    in a row that also start in a text with a smaller id, whatever is removed
    there. ``kept`` joins the others by single spaces. A NULL text has no words;
    rows that share an id don't remove each other's words, and a NULL id counts
    as larger than all others.
    """
    def keys(text: bytes) -> Callable[[np.ndarray], pa.Array]:
        names = Names(word_names(text))
        return lambda at: pa.array(names.of(at, at + words).view(np.int64))

    windows = Windows(words, word_names, passage_anchors(words), keys)
    texts = stage_texts(docs, "shared-texts", id_col, text_col)
    regions = settle_regions(texts, windows, False, "shared-regions")
    copied = regions.where("copied").select("row", "at", "n").unionByName(copied_windows(texts, regions, windows, False, "shared-windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, counts in zip(unpack(batch["packed"]), batch["starts"].to_pylist(), batch["counts"].to_pylist()):
                found = text.split()
                gone = covered(len(found), words, starts, counts)
                kept = b" ".join(w for w, g in zip(found, gone.tolist()) if not g) if starts else b" ".join(found)
                rows.append((len(found), int(gone.sum()), kept.decode()))
            if rows:
                yield pa.record_batch([batch["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_removed", "kept"])

    return with_spans(texts, copied).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def without_shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of 50 words, and a checksum of the rest."""
    left = drop_shared_passages(read_documents(spark, tables_dir, "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
