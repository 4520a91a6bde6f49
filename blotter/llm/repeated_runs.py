"""Finds stretches of a text in which the same words come round again and again, and keeps one round of each.

A run is a stretch whose words equal those one period before, as far as that
holds. Squares, the same words twice in a row, show where runs are. They are
found with a suffix automaton of the words: its link tree has every substring,
and each node knows where its substrings ended last. Appending a word recolours
the path from the new prefix to the root. A path segment that ended last
``d`` words ago and holds substrings of ``d`` words or more gives a square of
period ``d``. A link-cut tree keeps the segments, so a word
recolours few of them on average (Sleator and Tarjan 1983).

The automaton costs some microseconds a word in Python. It is only built where a run can be: in a run, short
groups of words repeat in row after row, at distances below half the row's
length. That is looked up for all texts of a batch at once, and no run escapes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import bound_batches

MIN_WORDS = 24
MIN_PERIODS = 3
#: Words in the groups that tell where a run can be.
GROUP_WORDS = 8
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Automaton:
    """The suffix automaton of a row of words: the link of each state, its longest length, and the state of each prefix."""

    def __init__(self, words: list[int]):
        steps: list[dict[int, int]] = [{}]
        self.link, self.length, self.prefixes = [-1], [0], []
        link, length, last = self.link, self.length, 0
        for word in words:
            new, state = len(steps), last
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            while state >= 0 and word not in steps[state]:
                steps[state][word] = new
                state = link[state]
            if state >= 0:
                target = steps[state][word]
                if length[target] > length[state] + 1:
                    shorter = len(steps)
                    steps.append(steps[target].copy())
                    length.append(length[state] + 1)
                    link.append(link[target])
                    link[target] = shorter
                    while state >= 0 and steps[state].get(word) == target:
                        steps[state][word] = shorter
                        state = link[state]
                    target = shorter
                link[new] = target
            self.prefixes.append(new)
            last = new


class Paths:
    """A tree cut into paths that each have one colour; every path is a splay tree ordered by depth."""

    def __init__(self, parents: list[int]):
        self.up = parents[:]  # in the splay tree; from its root, to the path above
        self.low, self.high = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)  # valid at the roots of splay trees

    def _rotate(self, x: int) -> None:
        up, low, high = self.up, self.low, self.high
        parent = up[x]
        above = up[parent]
        if low[parent] == x:
            moved = low[parent] = high[x]
            high[x] = parent
        else:
            moved = high[parent] = low[x]
            low[x] = parent
        if moved >= 0:
            up[moved] = parent
        if above >= 0:
            if low[above] == parent:
                low[above] = x
            elif high[above] == parent:
                high[above] = x
        up[x], up[parent] = above, x

    def _splay(self, x: int) -> None:
        up, low, high = self.up, self.low, self.high
        top = x
        while (parent := up[x]) >= 0 and (low[parent] == x or high[parent] == x):
            above = up[parent]
            top = parent
            if above >= 0 and (low[above] == parent or high[above] == parent):
                top = above
                self._rotate(parent if (low[above] == parent) == (low[parent] == x) else x)
            self._rotate(x)
        self.colour[x] = self.colour[top]

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Makes the way from ``node`` to the root one path of ``colour``. Returns (old colour, deepest node) of each segment on it."""
        found, below, x = [], -1, node
        while x >= 0:
            self._splay(x)
            if self.colour[x] >= 0:
                found.append((self.colour[x], x))
            if self.high[x] >= 0:
                self.colour[self.high[x]] = self.colour[x]
            self.high[x] = below
            below, x = x, self.up[x]
        self._splay(node)
        self.colour[node] = colour
        return found


def repeated_stretches(words: list[int]) -> dict[tuple[int, int], int]:
    """(start, period) -> end of every longest stretch that has its smallest period at least twice."""
    automaton = Automaton(words)
    paths, length, ends = Paths(automaton.link), automaton.length, {}
    for at, node in enumerate(automaton.prefixes):
        for before, deepest in paths.recolour(node, at):
            period = at - before
            if length[deepest] >= period:
                ends[at - length[deepest] - period + 1, period] = at + 1
    return ends


def _previous(names: np.ndarray) -> np.ndarray:
    """How far back each name occurred before; the largest number if it didn't."""
    order = np.argsort(names, kind="stable")
    back = np.full(len(names), np.iinfo(np.int64).max)
    same = names[order[1:]] == names[order[:-1]]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    return back


def likely_stretches(codes: np.ndarray, text: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """(start, end) of parts that hold all runs. ``codes`` are the words of several texts, ``text`` tells which.

    A run of L words and period q has L - q - group + 1 groups in a row that
    occur q words before too, and q is at most L / min_periods.
    """
    group = max(1, min(GROUP_WORDS, min_words - min_words // min_periods))
    if len(codes) < min_words:
        return []
    factor, names = np.uint64(0x9E3779B97F4A7C15), np.zeros(len(codes) - group + 1, np.uint64)
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    for k in range(group):
        names = names * factor + mixed[k:len(names) + k]
    back, first = _previous(names), np.searchsorted(text, text[:len(names)])
    repeats = back <= np.arange(len(names)) - first
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate([[False], repeats, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        longest = (ends - starts + group - 1) // (min_periods - 1)  # period that a run with so many repeats can have
        good = ends - starts >= min_words - min_words // min_periods - group + 1
        keep = np.zeros(len(names), bool)
        within = np.repeat(np.where(good, longest, 0), ends - starts)
        at = np.flatnonzero(repeats)
        keep[at] = back[at] <= within
        if (keep == repeats).all():
            break
        repeats = keep
    parts: list[tuple[int, int]] = []
    for start, end, reach in zip(starts.tolist(), ends.tolist(), longest.tolist()):
        start, end = max(start - reach, int(first[start])), min(end + group - 1, int(np.searchsorted(text, text[start], "right")))
        while parts and start < parts[-1][1]:
            start, end = min(start, parts[-1][0]), max(end, parts.pop()[1])
        parts.append((start, end))
    return parts


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, equal for equal words, and the text that it is in."""
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    real = pc.not_equal(words, pa.scalar("", words.type))
    return words.filter(real).dictionary_encode().indices.to_numpy(), text[real.to_numpy(zero_copy_only=False)]


def runs_of(texts: pa.Array, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs in each text, by start and period."""
    codes, text = _words(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for start, end in likely_stretches(codes, text, min_words, min_periods):
        of, shift = int(text[start]), start - int(np.searchsorted(text, text[start]))
        for (at, period), stop in repeated_stretches(codes[start:end].tolist()).items():
            if stop - at >= max(min_words, min_periods * period):
                found[of].append((at + shift, stop - at, period))
    return [sorted(runs) for runs in found]


def collapse(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words of ``text``, joined by one space, without those of a run that come after its first period."""
    words = text.encode().split()
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [w for w, d in zip(words, np.cumsum(dropped).tolist()) if not d]
    return b" ".join(words).decode()


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed): one row per row of ``docs``.

    ``runs`` has the start, length and period in words of every run of at least
    ``min_words`` words and ``min_periods`` periods, ordered by start and period.
    ``collapsed`` is the text with one period of each run left, its words joined by one space.

    Words are separated by ASCII white space and compared as they are. A NULL or
    empty text has no runs and an empty ``collapsed``. Ids may repeat or be NULL; each
    row stands for itself. Texts are handled apart, each in one task, which holds a
    few hundred bytes for each word of its longest repetitive part.
    """
    bound_batches(docs.sparkSession)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = runs_of(batch["text"], min_words, min_periods)
            texts = [collapse(t or "", r) for t, r in zip(batch["text"].to_pylist(), runs)]
            rows = [[{"start": s, "length": n, "period": p} for s, n, p in r] for r in runs]
            yield pa.record_batch([batch["doc_id"], pa.array(rows, RUNS), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(collapsed, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def strongest_run(runs: Column) -> Column:
    """The run with the most periods, compared exactly; ties go to the first one."""
    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), stronger)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the strongest of them, and SHA-256 digests of all runs and of the collapsed text.

    Without a run, the columns of the strongest one are NULL.
    """
    best = F.col("best")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("best", strongest_run(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"), best["length"].alias("length"),
        best["period"].alias("period"), F.floor(best["length"] * 1000 / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
