"""A corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data folder) and returns a
DataFrame; all but the last keep the columns of ``docs``.  ``run`` writes each stage's result
as Parquet to the shared checkpoint folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsense.llm.common import read_corpus, stored
from roomsense.llm.language_id import fit_language_model, keep_clear_language
from roomsense.llm.packing import pack_documents
from roomsense.llm.quality import MAX_LABELLED, fit_quality_model, keep_good_texts, labelled_sample
from roomsense.llm.repeated_passages import remove_repeated_passages
from roomsense.llm.simhash import drop_near_duplicates

#: Words that a repeated passage may have and still stay.
REPEATED_WORDS = 50


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is clear."""
    return keep_clear_language(docs, *fit_language_model(docs))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that the labelled ones nearest to them speak for."""
    labels = read_corpus(spark, data_dir, "labels")
    return keep_good_texts(docs, fit_quality_model(*labelled_sample(docs, labels, MAX_LABELLED)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts."""
    return remove_repeated_passages(docs, words=REPEATED_WORDS)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
