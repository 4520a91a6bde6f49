"""Near-duplicate documents by SimHash: fingerprints that differ in few bits are linked.

Pairs are found by the generalised pigeonhole principle of Qin et al. (2018),
"GPH: Similarity Search in Hamming Space". The 64 bits are cut into parts, and
each part gets a threshold of its own. If the thresholds add up to the allowed
distance less the number of parts, plus one, then any two fingerprints within
that distance meet the threshold in some part. Bits that go together share a
part, and each fingerprint takes the thresholds that promise it the fewest
candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import bound_batches, keep_rows, read_documents, stage
from blotter.operators.graph import connected_components

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Numbers of parts that are tried. Fewer and wider parts take more probes, but each meets fewer candidates among many fingerprints.
PARTS = (2, 3, 4)
#: Fingerprints on which the cost of each number of parts is estimated.
COST_ROWS = 2_000
#: What a probe costs beside a candidate that it finds: it is sent over the network and joined.
PROBE_COST = 1.0


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bits that over half of the hashes of the text's word shingles have; 0 without words.

    A-Z count as lower case. Repeated shingles count each time, and fewer
    words than a shingle has are one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = zip(*(words[i:] for i in range(width)))
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], np.uint64)
    bits = _bits(hashes)
    # 255 rows at once can be added in single bytes.
    counts = sum(bits[i:i + 255].sum(axis=0, dtype=np.uint8).astype(np.int64) for i in range(0, len(bits), 255))
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view(np.uint64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text",
                 key: Column | None = None) -> DataFrame:
    """(doc_id, fp): the SimHash of every document, as a signed long. A string ``key`` is added as it is."""
    bound_batches(docs.sparkSession)
    others = [] if key is None else ["key"]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.record_batch([batch["doc_id"], pa.array(fps.view(np.int64)), *(batch[c] for c in others)], ["doc_id", "fp", *others])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *(key.alias(c) for c in others))
    return rows.mapInArrow(hashed, ", ".join(["doc_id long, fp long", *(f"{c} string" for c in others)]))


def bit_relations(fps: DataFrame) -> np.ndarray:
    """How strongly each two of the 64 bits are correlated.

    How often two bits are both set is counted over all fingerprints, in each
    task first, so 2,080 sums come to the driver whatever the input.
    """
    upper = np.triu_indices(BITS)

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy()).astype(np.float32)
            counts, rows = counts + bits.T @ bits, rows + len(bits)
        if rows:
            cells = np.arange(len(upper[0]) + 1)
            yield pa.record_batch([pa.array(cells), pa.array(np.append(counts[upper], rows).astype(np.int64))], ["cell", "n"])

    sums = dict(fps.select("fp").mapInArrow(together, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect())
    both = np.zeros((BITS, BITS))
    rows = max(sums.pop(len(upper[0]), 0), 1)
    for cell, n in sums.items():
        i, j = upper[0][cell], upper[1][cell]
        both[i, j] = both[j, i] = n / rows
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs((both - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    return related


def bit_parts(related: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of like size, correlated bits together."""
    free, groups = set(range(BITS)), []
    for part in range(parts):
        width = BITS // parts + (part < BITS % parts)
        group = [max(sorted(free), key=lambda b: related[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < width:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.remove(group[-1])
        groups.append(group)
    return groups


def _packed(bits: np.ndarray, places: list[int]) -> np.ndarray:
    """The bits at ``places`` as one number for each row."""
    return bits[:, places].astype(np.int64) @ (1 << np.arange(len(places), dtype=np.int64))


def _masks(width: int, flips: int) -> np.ndarray:
    """Every number of ``width`` bits with ``flips`` of them set."""
    return np.array([sum(1 << b for b in c) for c in combinations(range(width), flips)], np.int64)


def value_shares(fps: DataFrame, groups: list[list[int]], max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each half of each part, the share of fingerprints at distance 0, 1, ... from every value.

    The halves have at most 2**16 values each for two parts, so the counts
    that come to the driver don't grow with the input.
    """
    halves = [half for g in groups for half in (g[:len(g) // 2], g[len(g) // 2:])]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(1 << len(h), np.int64) for h in halves]
        for batch in batches:
            bits = _bits(batch["fp"].to_numpy())
            for c, h in zip(counts, halves):
                c += np.bincount(_packed(bits, h), minlength=len(c))
        for k, c in enumerate(counts):
            at = np.flatnonzero(c)
            yield pa.record_batch([pa.array(np.full(len(at), k)), pa.array(at), pa.array(c[at])], ["half", "value", "n"])

    shares = [np.zeros(1 << len(h)) for h in halves]
    for half, value, n in fps.select("fp").mapInArrow(counted, "half long, value long, n long").groupBy("half", "value").agg(F.sum("n")).collect():
        shares[half][value] = n
    tables = []
    for share, half in zip(shares, halves):
        values = np.arange(len(share))
        tables.append(np.array([sum(share[values ^ m] for m in _masks(len(half), d)) for d in range(max_distance + 1)]) / max(share.sum(), 1))
    return list(zip(tables[::2], tables[1::2]))


def allocate_thresholds(cost: np.ndarray, total: int) -> np.ndarray:
    """Thresholds from -1 for each part that add up to ``total`` at the least cost, by dynamic programming.

    ``cost[row, part, t + 1]`` is what threshold ``t`` costs; one row of
    thresholds comes back for each row.
    """
    rows, parts, choices = cost.shape
    room = total + parts  # thresholds count from -1, so what can be given out is larger by one for each part
    best = np.full((rows, room + 1), np.inf)
    best[:, 0] = 0
    chosen = np.zeros((parts, rows, room + 1), np.int64)
    for part in range(parts):
        following = np.full_like(best, np.inf)
        for given in range(min(choices, room + 1)):
            trial = np.full_like(best, np.inf)
            trial[:, given:] = best[:, :room + 1 - given] + cost[:, part, given, None]
            better = trial < following
            following[better], chosen[part][better] = trial[better], given
        best = following
    thresholds, left, every = np.empty((rows, parts), np.int64), np.full(rows, room), np.arange(rows)
    for part in reversed(range(parts)):
        thresholds[:, part] = chosen[part][every, left] - 1
        left = left - chosen[part][every, left]
    return thresholds


class Probes:
    """The parts of a fingerprint, and what it costs to look for others near it in each."""

    def __init__(self, groups: list[list[int]], shares: list[tuple[np.ndarray, np.ndarray]], rows: int, max_distance: int):
        self.groups, self.shares, self.rows, self.max_distance = groups, shares, rows, max_distance
        self.masks = [[_masks(len(g), d) for d in range(max_distance - len(groups) + 2)] for g in groups]

    def values(self, fp: np.ndarray) -> list[np.ndarray]:
        bits = _bits(fp)
        return [_packed(bits, g) for g in self.groups]

    def costs(self, values: list[np.ndarray]) -> np.ndarray:
        """Cost for each fingerprint and part of the thresholds from -1 up."""
        cost = np.zeros((len(values[0]), len(self.groups), len(self.masks[0]) + 1))
        for p, (g, (low, high)) in enumerate(zip(self.groups, self.shares)):
            cut = len(g) // 2
            a, b = low[:, values[p] & ((1 << cut) - 1)], high[:, values[p] >> cut]
            for d, masks in enumerate(self.masks[p]):
                at = sum(a[i] * b[d - i] for i in range(d + 1)) * self.rows + PROBE_COST * len(masks)
                cost[:, p, d + 1] = cost[:, p, d] + at
        return cost

    def thresholds(self, values: list[np.ndarray]) -> tuple[np.ndarray, float]:
        """The cheapest thresholds for each fingerprint, and what they cost on average."""
        cost = self.costs(values)
        chosen = allocate_thresholds(cost, self.max_distance - len(self.groups) + 1)
        return chosen, float(np.take_along_axis(cost, chosen[:, :, None] + 1, axis=2).sum() / max(len(chosen), 1))


def cheapest_probes(fps: DataFrame, max_distance: int, parts: Sequence[int] = PARTS) -> Probes:
    """The number of parts that costs least on a sample of fingerprints. It changes how pairs are found, but not which."""
    related, rows = bit_relations(fps), fps.count()
    sample = fps.select("fp").where(F.pmod(F.xxhash64("fp"), F.lit(max(1, rows // COST_ROWS))) == 0).toArrow()["fp"].to_numpy()
    tried = []
    for n in parts:
        if n <= max_distance + 1:
            groups = bit_parts(related, n)
            probes = Probes(groups, value_shares(fps, groups, max_distance - n + 1), rows, max_distance)
            tried.append((probes.thresholds(probes.values(sample))[1], n, probes))
    return min(tried)[2]


def similar_pairs(fps: DataFrame, max_distance: int = MAX_DISTANCE, parts: Sequence[int] = PARTS) -> DataFrame:
    """(src, dst): all pairs of different fingerprints within ``max_distance`` bits, each at least once.

    ``fps`` has distinct fingerprints (fp). One of the numbers of ``parts`` must be at most ``max_distance`` + 1.
    """
    bound_batches(fps.sparkSession)
    probes = cheapest_probes(fps, max_distance, parts)

    def keys(part: int, values: np.ndarray) -> np.ndarray:
        return (np.int64(part) << 40) | values

    def batch_of(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["key", "fp"])

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch["fp"].to_numpy()
            yield batch_of([(keys(p, v), fp) for p, v in enumerate(probes.values(fp))])

    def probing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch["fp"].to_numpy()
            values = probes.values(fp)
            thresholds, _ = probes.thresholds(values)
            found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
            for p, masks in enumerate(probes.masks):
                for d, flips in enumerate(masks):
                    near = thresholds[:, p] >= d
                    found.append((keys(p, values[p][near, None] ^ flips).ravel(), np.repeat(fp[near], len(flips))))
            yield batch_of(found)

    index = fps.select("fp").mapInArrow(indexed, "key long, fp long").toDF("key", "dst")
    around = fps.select("fp").mapInArrow(probing, "key long, fp long").toDF("key", "src")
    near = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance)
    return around.join(index, "key").where(near).select("src", "dst")


def _rooted(firsts: DataFrame, max_distance: int) -> DataFrame:
    """(fp, root, first): the distinct fingerprints of ``firsts``, with one fingerprint that stands for their component."""
    pairs = stage(similar_pairs(firsts.select("fp"), max_distance), "simhash-pairs")  # read more than once
    linked = connected_components(pairs).toDF("fp", "root")
    return firsts.join(linked, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"), "first")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``max_distance`` bits; ``component_id`` is the smallest id that can be
    reached over links. Texts without words have fingerprint 0 and link like
    any others. Only distinct fingerprints are compared, so copies cost
    nothing, however many there are. Rows with a NULL id get the component of
    their fingerprint, or NULL where it has no id at all.
    """
    marked = stage(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    firsts = stage(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    rooted = _rooted(firsts, max_distance)
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    components = rooted.join(lowest, "root").select("fp", "component_id")
    return marked.join(components, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each SimHash component: that with the smallest id. All columns stay.

    A NULL id counts as larger than all others. Documents that share an id, or
    have none, are told apart by a hash of their text.
    """
    text_hash = F.sha2(F.col(text_col), 256)
    marked = stage(fingerprints(docs, shingle_words, id_col, text_col, text_hash), "simhash")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first")
    firsts = stage(marked.groupBy("fp").agg(first), "simhash-distinct")
    kept = _rooted(firsts, max_distance).groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.key")
    return keep_rows(docs, kept, text_hash, id_col)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash_components(read_documents(spark, tables_dir, "doc_id", "text"))
