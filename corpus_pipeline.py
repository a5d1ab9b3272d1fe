"""From raw documents to packed training sequences.

Each stage takes a Spark session, the documents its predecessor kept and the
folder of the input tables. All but the last return the columns they were
given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.llm import exact_dedup, jobs, near_duplicates, packing, quality_classifier, quality_rules
from orderlens.llm.frames import stored, table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose id is not among ``dropped``, a list that grows with them."""
    return docs.join(dropped.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the classifier takes for poor or toxic."""
    model = quality_classifier.fit_on_ratings(docs, jobs.ratings(spark, data_dir))
    return quality_classifier.classify_quality(docs, model).where("kept").select(docs.columns)


def plausible_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop very short or repetitive texts, and those unlike the trusted ones."""
    trusted = jobs.ratings(spark, data_dir).where("grade = 2")
    return quality_rules.judge_quality(docs, trusted).where("kept").select(docs.columns)


def unique_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _without(docs, exact_dedup.exact_groups(docs).where("NOT kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).where("doc_id != component_id"))


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences, with token ids."""
    return packing.pack_documents(docs, jobs.tokenizer("word_bpe_49k.json"), jobs.END_ID)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", plausible_documents),
    ("exact duplicates", unique_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored before the next."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "corpus_pipeline")
    return STAGES[-1][1](spark, docs, data_dir)
