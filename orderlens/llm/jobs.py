"""The corpus operators as complete jobs over the tables of a data folder.

Each job takes a Spark session and the folder that holds ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet tables, and
returns one row per document, page, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from orderlens.llm import (
    centroid_clusters,
    decontamination,
    exact_dedup,
    lm_scores,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    sharding,
    token_counts,
    url_filter,
)
from orderlens.llm.frames import table

DOCUMENT_SHARDS = 24
END_ID = 2

#: Hosts and paths that are allowed or blocked whatever their text.
URL_RULES = [
    url_filter.UrlRule("org", "/", "allow"),
    url_filter.UrlRule("example.org", "/es/", "block"),
    url_filter.UrlRule("example.org", "/en/1", "block"),
    url_filter.UrlRule("com", "/fr/", "allow"),
    url_filter.UrlRule("com", "/de/", "block"),
]


def tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels as grades: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule figures and verdict of every document, the good labelled ones being the target."""
    trusted = ratings(spark, data_dir).where("grade = 2")
    return quality_rules.judge_quality(_texts(spark, data_dir), trusted).drop("text")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece pieces of every document, and whether decoding restores its text."""
    coded = sentence_pieces.encode_pieces(_texts(spark, data_dir), tokenizer("piece_bpe_32k.model"), decoded_col="decoded")
    return coded.select(
        "doc_id",
        (F.octet_length("piece_ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("piece_ids").alias("ids_crc32"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def document_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_scores.score_documents(_texts(spark, data_dir), held_out)


def document_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document under a model fitted on the labels."""
    docs = _texts(spark, data_dir)
    model = quality_classifier.fit_on_ratings(docs, ratings(spark, data_dir))
    return quality_classifier.classify_quality(docs, model).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in the training sequences."""
    pieces = packing.pack_documents(_texts(spark, data_dir), tokenizer("word_bpe_49k.json"), END_ID)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.col("sequence_offset").alias("offset"),
    )


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and slot for every document; equal texts are linked."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _texts(spark, data_dir)
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.balanced_shards(sized, docs.select("doc_id", F.xxhash64(text).alias("link")), DOCUMENT_SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates each document belongs to."""
    return near_duplicates.near_duplicate_groups(_texts(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 1,024 tokens."""
    return token_counts.count_tokens(_texts(spark, data_dir), tokenizer("byte_bpe_50k.json")).drop("text")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts each document belongs to, and the one that stays."""
    groups = exact_dedup.exact_groups(_texts(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One of eight clusters for every embedding vector."""
    return centroid_clusters.cluster_vectors(table(spark, data_dir, "embeddings"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark, and of which items."""
    found = decontamination.find_passages(_texts(spark, data_dir), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
