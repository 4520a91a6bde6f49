"""Text quality by a generalised additive model with pairwise interactions.

The model of Lou et al. (2013), "Accurate Intelligible Models with Pairwise
Interactions": small trees are boosted one feature at a time, round after
round, and each feature's trees add up to one lookup table over its bins. The
strongest pairs of features then get tables of their own. A score is the sum
of the looked-up values.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import bound_batches, read_documents
from blotter.sources.tables import read_table

#: Score from which a document counts as good.
GOOD = 0.7
#: Labelled rows the model is fitted on at most; those with the lowest hashes of their ids are taken.
FIT_ROWS = 20_000
BINS = 32
ROUNDS = 120
PAIR_ROUNDS = 60
PAIRS = 6
PAIR_BINS = 8
LEARNING_RATE = 0.1
#: Split points of each tree.
CUTS = 3
#: Rows' worth of evidence against a leaf that has few of them.
SHRINKAGE = 5.0

FEATURES = ("log_length", "mean_word_length", "upper_share", "digit_share", "mark_share", "repeated_mark_share",
            "blank_share", "line_length", "distinct_line_share", "distinct_word_share", "ends_as_sentence",
            "non_ascii_share", "compressed_share", "longest_word", "capital_word_share", "mark_variety")

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
BLANK = b" \t\n\r\x0b\x0c"
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
SENTENCE_MARKS = b".,;:'\"-()?"
HIGH = bytes(range(128, 256))
REPEATED_MARKS = re.compile(rb"([^\w\s\x80-\xff])\1+")


def features(text: str | None) -> list[float]:
    """What the model sees of a whole text; an empty or NULL text gives zeros."""
    raw = (text or "").encode()
    if not raw.strip():
        return [0.0] * len(FEATURES)
    size = len(raw)
    count = lambda kind: size - len(raw.translate(None, kind))
    words, lines = raw.split(), [x for x in raw.split(b"\n") if x]
    marks = count(MARKS)
    return [
        float(np.log1p(size)), size / len(words), count(UPPER) / size, count(DIGITS) / size, marks / size,
        sum(len(m.group()) for m in REPEATED_MARKS.finditer(raw)) / size, count(BLANK) / size,
        float(np.log1p(size / len(lines))), len(set(lines)) / len(lines), len(set(words)) / len(words) ** 0.9,
        sum(x.rstrip()[-1:] in (b".", b"!", b"?") for x in lines) / len(lines), count(HIGH) / size,
        len(zlib.compress(raw, 1)) / size, float(np.log1p(max(map(len, words)))),
        sum(w[:1].isupper() for w in words) / len(words), (marks - count(SENTENCE_MARKS)) / size]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features: one for each feature, and one for each chosen pair."""

    edges: list[np.ndarray]
    pair_edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(x), self.base)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f])]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[np.searchsorted(self.pair_edges[a], x[:, a]), np.searchsorted(self.pair_edges[b], x[:, b])]
        return _chance(total)


def _chance(total: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _gain(rest: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return rest ** 2 / (weight + SHRINKAGE)


def _tree(rest: np.ndarray, weight: np.ndarray, cuts: int) -> np.ndarray:
    """A shallow tree over ordered bins, as the value of each bin. Each cut is where it gains most."""
    rests, weights = np.append(0, np.cumsum(rest)), np.append(0, np.cumsum(weight))
    ends = [0, len(rest)]
    for _ in range(cuts):
        best = (1e-9, None)
        for a, b in zip(ends, ends[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                gain = (_gain(rests[at] - rests[a], weights[at] - weights[a]) + _gain(rests[b] - rests[at], weights[b] - weights[at])
                        - _gain(rests[b] - rests[a], weights[b] - weights[a]))
                best = max(best, (gain.max(), int(at[gain.argmax()])), key=lambda g: g[0])
        if best[1] is None:
            break
        ends = sorted([*ends, best[1]])
    return np.repeat([(rests[b] - rests[a]) / (weights[b] - weights[a] + SHRINKAGE) for a, b in zip(ends, ends[1:])], np.diff(ends))


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fits the model to features ``x`` and labels ``y`` of 0 and 1. Without rows every score is one half."""
    n_features = len(FEATURES)
    if not len(y):
        return AdditiveModel([np.empty(0)] * n_features, [np.empty(0)] * n_features, 0.0, [np.zeros(1)] * n_features, [], [])
    edges = [_edges(x[:, f], BINS) for f in range(n_features)]
    pair_edges = [_edges(x[:, f], PAIR_BINS) for f in range(n_features)]
    bins = [np.searchsorted(edges[f], x[:, f]) for f in range(n_features)]
    coarse = [np.searchsorted(pair_edges[f], x[:, f]) for f in range(n_features)]
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    total, tables = np.full(len(y), base), [np.zeros(len(e) + 1) for e in edges]
    for _ in range(ROUNDS):
        for f, b in enumerate(bins):
            p = _chance(total)
            value = LEARNING_RATE * _tree(np.bincount(b, y - p, len(tables[f])), np.bincount(b, p * (1 - p), len(tables[f])), CUTS)
            tables[f] += value
            total += value[b]

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        return coarse[a] * shape[1] + coarse[b], shape

    p = _chance(total)

    def strength(pair: tuple[int, int]) -> float:
        cell, shape = cells(*pair)
        return _gain(np.bincount(cell, y - p, shape[0] * shape[1]), np.bincount(cell, p * (1 - p), shape[0] * shape[1])).sum()

    pairs = sorted(combinations(range(n_features), 2), key=strength, reverse=True)[:PAIRS]
    pair_tables = [np.zeros(cells(*pair)[1]) for pair in pairs]
    for _ in range(PAIR_ROUNDS):
        for pair, table in zip(pairs, pair_tables):
            cell, shape = cells(*pair)
            p = _chance(total)
            rest = np.bincount(cell, y - p, table.size).reshape(shape)
            weight = np.bincount(cell, p * (1 - p), table.size).reshape(shape)
            # One cut of the first feature, then a shallow tree over the second on either side.
            cut = int(np.argmax([_gain(rest[:i].sum(0), weight[:i].sum(0)).sum() + _gain(rest[i:].sum(0), weight[i:].sum(0)).sum()
                                 for i in range(1, shape[0])])) + 1 if shape[0] > 1 else 0
            value = np.vstack([np.tile(_tree(rest[rows].sum(0), weight[rows].sum(0), 1), (len(rest[rows]), 1))
                               for rows in (slice(0, cut), slice(cut, None)) if len(rest[rows])])
            table += LEARNING_RATE * value
            total += LEARNING_RATE * value.ravel()[cell]
    return AdditiveModel(edges, pair_edges, base, tables, pairs, pair_tables)


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, x): the features of every document."""
    bound_batches(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([features(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.record_batch([batch["doc_id"], x], ["doc_id", "x"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        measure, "doc_id long, x array<double>")


def is_held_out(doc_id: Column) -> Column:
    """A quarter of all ids, told by a hash, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """A model fitted on the texts of ``docs`` and the labels (doc_id, quality), without held-out ids.

    At most ``fit_rows`` labelled rows are used, chosen by a hash of the id.
    Repeated labels of an id count once; ids whose labels disagree, and NULL
    labels, don't count.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~is_held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.min("quality").alias("label"), F.max("quality").alias("other")).where("label = other")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).select("doc_id", "label")
    # Bounded by fit_rows, so it can be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = _measured(texts, "doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("x", "label").limit(2 * fit_rows).collect()
    return fit(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.label for r in rows], float))


def score_documents(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, score): how likely each whole text is good, from 0 to 1. Empty texts are scored like any others."""
    bound_batches(docs.sparkSession)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array([features(t.as_py()) for t in batch["text"]])
                yield pa.record_batch([batch["doc_id"], pa.array(model.score(x))], ["doc_id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scored, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = GOOD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``. All columns stay."""
    bound_batches(docs.sparkSession)
    at = docs.columns.index(text_col)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.filter(pa.array(model.score(np.array([features(t.as_py()) for t in batch.column(at)])) >= least))

    return docs.mapInArrow(good, docs.schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model that learns from three quarters of the labels."""
    docs = read_documents(spark, tables_dir, "doc_id", "text")
    model = train(docs, read_table(spark, tables_dir, "labels", ["doc_id", "quality"]))
    return score_documents(docs, model).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
