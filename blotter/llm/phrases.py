"""Finds word sequences that stick together, from the counts of all sequences of up to three words.

Counts come from suffix trees built in parts, after the vertical partitioning
of ERA (Mansour et al. 2011). Every place in a text starts a suffix, cut
after three words. Suffixes with the same first words go to the same part, and each part
builds its subtree by itself: the total below a node is the count of its words. A word that starts more suffixes
than a part may hold is lengthened by the next word, and if need be by the third, so
no part depends on how frequent a word is.

Words travel as 64-bit hashes. If two words share one, all is counted again with another seed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.common import bound_batches, read_documents, stage

MIN_COUNT = 10
TOP = 2_000
#: A phrase goes if a longer one that holds it occurs at least this often, in percent.
COVERED_PERCENT = 50
#: Suffixes that a part's tree may hold; some 50 bytes each while it is built.
PART_SUFFIXES = 1 << 20
#: Bound on the prefixes of each length that are lengthened, 8 bytes each. Parts grow beyond it, at 10**12 words.
MAX_LENGTHENED = 1 << 20
#: Bytes of text counted at once in a task.
CHUNK_BYTES = 8 << 20
NO_LANG = "und"
PIECE_ENDS = r"[.,;:!?\n-\r]"
COUNTS = pa.schema([("lang", pa.string()), ("n1", pa.int64()), ("n2", pa.int64()), ("n3", pa.int64()), ("f", pa.int64())])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(words, codes, piece): the distinct words of ``texts``, and for each place its word and the piece of text it is in."""
    lists = pc.ascii_split_whitespace(pc.split_pattern_regex(pc.ascii_lower(texts), pattern=PIECE_ENDS).flatten())
    piece = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    real = pc.not_equal(words, pa.scalar("", words.type))
    coded = words.filter(real).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy().astype(np.int64), piece[real.to_numpy(zero_copy_only=False)]


def names_of(words: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words)).view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    """(lang, texts): the texts of each language, from as many batches as make a chunk."""
    def by_lang(held: list[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
        table = pa.Table.from_batches(held)
        for lang in table["lang"].unique().to_pylist():
            yield lang, table.filter(pc.equal(table["lang"], lang))["text"].cast(pa.large_string()).combine_chunks()

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= CHUNK_BYTES:
            yield from by_lang(held)
            held, size = [], 0
    if held:
        yield from by_lang(held)


def totals(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of ``keys``, small whole numbers, in order, and the sum of ``counts`` for each."""
    if not len(counts):
        return keys, counts
    rank, firsts = keys[0], None
    for key in keys[1:]:
        packed = rank * (int(key.max()) + 1) + key
        _, firsts, rank = np.unique(packed, return_index=True, return_inverse=True)
    return [k[firsts] for k in keys], np.bincount(rank, counts).astype(np.int64)


def suffixes(codes: np.ndarray, piece: np.ndarray) -> list[np.ndarray]:
    """Three columns, the words from each place on as code + 1; 0 after the end of its piece."""
    columns = [codes + 1]
    for ahead in (1, 2):
        following = np.zeros_like(codes)
        following[:-ahead] = np.where(piece[ahead:] == piece[:-ahead], codes[ahead:] + 1, 0)
        columns.append(following)
    return columns


def mixed(*names: np.ndarray) -> np.ndarray:
    """One 64-bit number for each row of names."""
    out = np.zeros(len(names[0]), np.uint64)
    for name in names:
        out = (out ^ name.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return out


def word_counts(docs: DataFrame, seed: int) -> DataFrame:
    """(lang, name, word, n, clash): how often each word occurs; ``clash`` if others have the same name."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _chunks(batches):
            words, codes, _ = split_words(texts)
            n = np.bincount(codes, minlength=len(words)).astype(np.int64)
            yield pa.record_batch([pa.array([lang] * len(words), pa.string()), pa.array(names_of(words, seed)), words.cast(pa.string()), pa.array(n)],
                                  ["lang", "name", "word", "n"])

    rows = docs.mapInArrow(counted, "lang string, name long, word string, n long")
    clash = (F.min("word") != F.max("word")) | (F.col("name") == 0)
    return rows.groupBy("lang", "name").agg(F.min("word").alias("word"), F.sum("n").alias("n"), clash.alias("clash"))


def _lengthened(prefixes: DataFrame, limit: int) -> np.ndarray:
    """The prefixes (key, n) that start over ``limit`` suffixes, as sorted numbers."""
    found = prefixes.where(F.col("n") > limit).select("key").toArrow()["key"].to_numpy()
    return np.sort(found.view(np.uint64))


def _is_in(keys: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(keys), bool)
    return ordered[np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)] == keys


def _lang_name(lang: str) -> np.int64:
    return np.uint64(xxhash.xxh64_intdigest(lang)).view(np.int64)


def _prefix_keys(lang: str, names: list[np.ndarray]) -> np.ndarray:
    return mixed(np.full(len(names[0]), _lang_name(lang)), *names)


def long_prefixes(docs: DataFrame, words: DataFrame, seed: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the single words and of the word pairs that start over ``limit`` suffixes. Pairs are only counted after such words."""
    def word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array([_lang_name(x) for x in batch["lang"].to_pylist()], np.int64)
            yield pa.record_batch([pa.array(mixed(langs, batch["name"].to_numpy()).view(np.int64)), batch["n"]], ["key", "n"])

    singles = _lengthened(words.where(F.col("n") > limit).select("lang", "name", "n").mapInArrow(word_keys, "key long, n long"), limit)
    if not len(singles):
        return singles, singles

    def pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _chunks(batches):
            found, codes, piece = split_words(texts)
            names = np.append(0, names_of(found, seed))
            frequent = np.append(False, _is_in(_prefix_keys(lang, [names[1:]]), singles))
            first, second, _ = suffixes(codes, piece)
            keep = frequent[first]
            (first, second), n = totals([first[keep], second[keep]], np.ones(keep.sum(), np.int64))
            yield pa.record_batch([pa.array(_prefix_keys(lang, [names[first], names[second]]).view(np.int64)), pa.array(n)], ["key", "n"])

    return singles, _lengthened(docs.mapInArrow(pair_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), limit)


def phrase_counts(docs: DataFrame, words: DataFrame, seed: int, min_count: int, part_suffixes: int = PART_SUFFIXES) -> DataFrame:
    """(lang, n1, n2, n3, f): the names of all phrases of two words (``n3`` 0) or three that occur ``min_count`` times."""
    places = words.agg(F.sum("n")).first()[0] or 0
    limit = max(part_suffixes, places // MAX_LENGTHENED)
    parts = np.uint64(places // limit + 1)
    singles, pairs = long_prefixes(docs, words, seed, limit)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for lang, texts in _chunks(batches):
            found, codes, piece = split_words(texts)
            if not len(codes):
                continue
            names = np.append(0, names_of(found, seed))
            columns, n = totals(suffixes(codes, piece), np.ones(len(codes), np.int64))
            named = [names[c] for c in columns]
            key = _prefix_keys(lang, named[:1])
            for depth, lengthened in ((2, singles), (3, pairs)):
                longer = _is_in(key, lengthened)
                key[longer] = _prefix_keys(lang, [c[longer] for c in named[:depth]])
            part = (key % parts).astype(np.int64)
            order = np.argsort(part, kind="stable")
            edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
            packed = []
            for rows in np.split(order, edges[1:-1]):
                used = np.unique(np.concatenate([c[rows] for c in columns]))
                local = [np.searchsorted(used, c[rows]) for c in columns]
                packed.append(squeeze(b"".join([np.int64(len(used)).tobytes(), names[used].tobytes(),
                                                np.array([*local, n[rows]], np.int32).tobytes()])))
            yield pa.record_batch([pa.array([lang] * len(packed), pa.string()), pa.array(part[order][edges[:-1]]), pa.array(packed, pa.binary())],
                                  ["lang", "part", "packed"])

    def subtree(table: pa.Table) -> pa.Table:
        lang, expand = table["lang"][0].as_py(), zstandard.ZstdDecompressor().decompress
        named, local = [], []
        for packed in table["packed"]:
            content = expand(packed.as_py())
            used = int(np.frombuffer(content, np.int64, 1)[0])
            named.append(np.frombuffer(content, np.int64, used, 8))
            local.append(np.frombuffer(content, np.int32, offset=8 + 8 * used).reshape(4, -1))
        names = np.unique(np.concatenate(named))
        columns = [np.concatenate([np.searchsorted(names, own)[rows[k]] for own, rows in zip(named, local)]) for k in range(3)]
        leaves, n = totals(columns, np.concatenate([rows[3] for rows in local]).astype(np.int64))
        nodes, below = totals(leaves[:2], n)
        # A pair's suffixes can lie in several parts only if it was lengthened; its totals are added up later.
        split = _is_in(_prefix_keys(lang, [names[c] for c in nodes]), pairs)
        out = []
        for found, f, keep in ((leaves, n, n >= min_count), ([*nodes, None], below, (below >= min_count) | split)):
            rows = [np.zeros(len(f), np.int64) if c is None else names[c] for c in found]
            keep = keep & (rows[1] != 0) & ((rows[2] != 0) | (found[2] is None))
            out.append([*(r[keep] for r in rows), f[keep]])
        columns = [np.concatenate(c) for c in zip(*out)]
        return pa.Table.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *map(pa.array, columns)], schema=COUNTS)

    trees = docs.mapInArrow(dealt, "lang string, part long, packed binary").groupBy("lang", "part")
    found = trees.applyInArrow(subtree, "lang string, n1 long, n2 long, n3 long, f long")
    return found.groupBy("lang", "n1", "n2", "n3").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)


def _score(a: str, left: str, right: str) -> Column:
    """1,000,000 a**2 / (left * right), rounded down, in exact arithmetic."""
    whole: Callable[[str], str] = lambda c: f"CAST({c} AS DECIMAL(38, 0))"
    return F.expr(f"(1000000 * {whole(a)} * {whole(a)}) DIV ({whole(left)} * {whole(right)})")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = TOP,
                 part_suffixes: int = PART_SUFFIXES) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): for each language the ``top`` phrases of two or three words that stick together most.

    ``docs`` has (text, lang). A-Z count as lower case, and phrases don't reach over punctuation or line breaks.
    ``a`` is how often the phrase occurs, at least ``min_count`` times, ``l`` and ``r`` how often its
    two halves do, and ``n`` the number of words of the language. The score is
    1,000,000 a**2 / (l r), for the cut that gives the lowest; of equal cuts the first.
    Phrases inside a longer one that occurs ``covered_percent`` as often are left
    out. Ties in score go to the more frequent phrase, then by the bytes of the text.

    NULL texts are empty, and a NULL language is 'und'. Repeated rows count each time.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    for seed in count():
        words = stage(word_counts(texts, seed), "phrase-words")
        if words.where("clash").isEmpty():
            break
    counts = stage(phrase_counts(texts, words, seed, min_count, part_suffixes), "phrase-counts")
    pairs, triples = counts.where("n3 = 0").drop("n3"), counts.where("n3 != 0")
    longer = triples.select("lang", "n1", "n2", "f").unionByName(triples.select("lang", F.col("n2").alias("n1"), F.col("n3").alias("n2"), "f"))
    covering = longer.groupBy("lang", "n1", "n2").agg(F.max("f").alias("longer"))
    free = pairs.join(covering, ["lang", "n1", "n2"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("f"))).drop("longer")
    front, back = pairs.toDF("lang", "n1", "n2", "front"), pairs.toDF("lang", "n2", "n3", "back")
    phrases = free.withColumns({"n3": F.lit(0).cast("long"), "front": F.lit(None).cast("long"), "back": F.lit(None).cast("long")}).unionByName(
        triples.join(front, ["lang", "n1", "n2"]).join(back, ["lang", "n2", "n3"]))
    frequent = words.where(F.col("n") >= min_count)
    for k, how in ((1, "inner"), (2, "inner"), (3, "left")):
        phrases = phrases.join(frequent.select("lang", F.col("name").alias(f"n{k}"), F.col("word").alias(f"w{k}"), F.col("n").alias(f"f{k}")), ["lang", f"n{k}"], how)
    first, second = _score("f", "f1", "coalesce(back, f2)"), _score("f", "front", "f3")
    later = F.coalesce(second < first, F.lit(False))
    scored = phrases.select(
        "lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), F.col("f").alias("a"), F.when(later, F.col("front")).otherwise(F.col("f1")).alias("l"),
        F.when(later, F.col("f3")).otherwise(F.coalesce("back", "f2")).alias("r"), F.when(later, second).otherwise(first).alias("score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language in the documents that stick together most."""
    return collocations(read_documents(spark, tables_dir, "text", "lang"))
