"""From raw documents to packed training sequences: quality, exact and near copies, mixture, packing.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of tables. Its result is written as Parquet and read
again as the next one's documents, so stages can be run and restarted one by
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.common import stage
from blotter.llm.exact_duplicates import drop_equal_texts
from blotter.llm.mixing import mix_documents
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.packing import pack_documents
from blotter.llm.quality import keep_good, train
from blotter.sources.tables import read_table

#: Share of all words that the mixture keeps.
MIXTURE_SHARE = 0.8


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts. It learns from the labels of these documents."""
    return keep_good(docs, train(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"])))


def different_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_equal_texts(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A choice of documents whose text lengths, languages and sources come near the target weights."""
    return mix_documents(docs, token_share=MIXTURE_SHARE)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, cut and packed into sequences of equal length."""
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", different_documents),
    ("near duplicates", dissimilar_documents),
    ("mixture", mixed_documents),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
