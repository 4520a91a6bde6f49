"""Finds licence notices: lines, sentences, paragraphs and whole documents compared with licence texts by the word pairs they share."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.common import read_documents
from blotter.llm.licence_texts import TEMPLATES

#: Dice coefficient from which a passage counts as a licence text.
SIMILARITY = 0.8
#: By how much bounds that come before the comparison are loosened, so that rounding never costs a match on the bound.
SLACK = 1e-9
#: Groups of words that are looked for before the comparison. More of them would let fewer texts through, but cost time on every text.
WORD_GROUPS = 3
LETTER = r"[\p{L}\p{N}]"
#: Words that most texts have, so that looking for them tells little.
EVERYDAY = {"all", "and", "any", "by", "can", "for", "from", "in", "into", "is", "may", "not", "of", "one", "or", "that", "the", "this", "to", "under", "with", "without"}


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits; all else only separates them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(words: Column) -> Column:
    """The different pairs of neighbouring words."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    first = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.array_distinct(F.zip_with(first, following, lambda a, b: F.concat(a, F.lit(" "), b)))


def template_pairs(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """Licence and word pairs of each template that has any, cut into words just as documents are."""
    texts = spark.range(1).select(F.posexplode(F.array(*[F.lit(text) for _, text in templates])))
    rows = texts.select("pos", word_pairs(words_of(F.col("col"))).alias("pairs")).collect()
    return [(templates[r.pos][0], r.pairs) for r in sorted(rows) if r.pairs]


def telling_words(pairs: Sequence[str], least: float) -> list[list[str]]:
    """Up to ``WORD_GROUPS`` groups of words; every passage similar to ``pairs`` has at least one word of each group.

    Such a passage shares ``least / (2 - least)`` of the pairs or more, so a
    group is complete when fewer pairs than that are without its words. Long
    words are taken first, as they are rare elsewhere.
    """
    words = sorted({w for p in pairs for w in p.split(" ")}, key=lambda w: (-len(w), w))
    needed = len(pairs) * least / (2 - least) * (1 - SLACK)
    groups = []
    while words and len(groups) < WORD_GROUPS:
        group, without = [], [p.split(" ") for p in pairs]
        while words and len(without) >= needed:
            group.append(words.pop(0))
            without = [p for p in without if group[-1] not in p]
        if len(without) < needed:
            groups.append(group)
    return groups


def any_word(words: Iterable[str]) -> str:
    """Pattern that finds any of ``words`` as a whole word; 'sa' isn't found in 'said'. Words with the same first letter are tried together."""
    starts = (f"{letter}(?:{'|'.join(w[1:] for w in same)})" for letter, same in groupby(sorted(set(words)), lambda w: w[0]))
    return rf"(?<!{LETTER})(?:{'|'.join(starts)})(?!{LETTER})"


def rarest(groups: Sequence[list[str]]) -> list[str]:
    """The group with the fewest everyday words, then the fewest words."""
    return min(groups, key=lambda g: (sum(w in EVERYDAY for w in g), len(g)))


def may_match(text: Column, known: Sequence[tuple[str, list[str]]], least: float) -> Column:
    """Whether ``text`` has the words that a match with any of the licence texts needs.

    One pattern with the rarest group of every licence text goes over all texts. Only those with a word of it are
    searched for all words that count.
    """
    groups = [found for _, pairs in known if (found := telling_words(pairs, least))]
    if len(groups) < len(known):
        return F.lit(True)
    if not groups:
        return F.lit(False)

    every = F.lit(any_word(w for needed in groups for group in needed for w in group))

    def has_groups(present: Column) -> Column:
        return reduce(or_, [reduce(and_, [F.arrays_overlap(present, F.lit(group)) for group in needed]) for needed in groups])

    def has_words(lower: Column) -> Column:
        present = F.array_distinct(F.regexp_extract_all(lower, every, F.lit(0)))
        return lower.rlike(any_word(w for needed in groups for w in rarest(needed))) & F.exists(F.array(present), has_groups)

    # Arrays of one element and lambdas, so that Spark lowers and searches each text once.
    return F.exists(F.array(F.lower(text)), has_words)


def passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kind, place, passage): the parts of each text that may be a notice. ``place`` counts each kind from 1.

    These are every line, every paragraph of several lines, every sentence
    that shares a line with others, and the document if it has several
    paragraphs. Lines without words part paragraphs, so those in comments are
    found too. Sentences within a line are counted before those that go over
    several.
    """
    text = F.regexp_replace(F.col(text_col), r"\r\n?", "\n")
    lines, blocks = F.split(text, "\n"), F.split(text, r"\n[^\p{L}\p{N}]*\n")

    def sentences(of: Column) -> Column:
        parts = F.transform(of, lambda p: F.split(p, r"(?<=[.!?])\s+"))
        return F.flatten(F.filter(parts, lambda p: F.size(p) > 1))

    def several_lines(p: Column) -> Column:
        return F.instr(F.trim(p), "\n") > 0

    def placed(kind: str, parts: Column) -> Column:
        return F.transform(parts, lambda p, i: F.struct(F.lit(kind).alias("kind"), (i + 1).alias("place"), p.alias("passage")))

    return docs.select(F.col(id_col).alias("doc_id"), F.inline(F.concat(
        placed("line", lines),
        F.filter(placed("paragraph", blocks), lambda s: several_lines(s.passage)),
        placed("sentence", F.concat(sentences(lines), F.filter(sentences(blocks), several_lines))),
        placed("document", F.when(F.size(blocks) > 1, F.array(text)).otherwise(F.array().cast("array<string>"))))))


def find_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = SIMILARITY,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kind, place, licence, similarity, passage): each passage that is a licence text.

    Similarity is the Dice coefficient of the sets of word pairs. Of several
    licences the most similar counts, then the first of the list. NULL and
    empty texts have no passages, and passages of one word no pairs, so they
    give no rows. Repeated rows give their findings each time.

    Two sets can only be similar enough if their sizes are, so a passage meets
    only the templates within those bounds. Before that, texts and passages
    without the words that a match must have are left aside.
    """
    known = template_pairs(docs.sparkSession, templates) if templates else []
    reach = (2 - least) / least * (1 + SLACK)
    hopeful = docs.where(may_match(F.col(text_col), known, least))

    def closest(own: Column) -> Column:
        n, best = F.size(own), F.lit(None).cast("struct<similarity:double,rank:int,licence:string>")
        for i, (licence, pairs) in enumerate(known):
            near = (n <= len(pairs) * reach) & (n * reach >= len(pairs))
            best = F.greatest(best, F.when(near, F.struct(
                (2 * F.size(F.array_intersect(own, F.lit(pairs))) / (n + len(pairs))).alias("similarity"), F.lit(-i).alias("rank"),
                F.lit(licence).alias("licence"))))
        return best

    # As in may_match, so that each passage is cut into words once.
    best = F.transform(F.transform(F.array(words_of(F.col("passage"))), word_pairs), closest)
    found = passages(hopeful, id_col, text_col).where(may_match(F.col("passage"), known, least))
    return found.select("*", F.explode(F.filter(best, lambda b: b["similarity"] >= least)).alias("best")).select(
        "doc_id", "kind", "place", "best.licence", "best.similarity", "passage")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents, with the passage that holds them."""
    return find_licences(read_documents(spark, tables_dir, "doc_id", "text"))
