"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All stages except the last
preserve their input columns. Every stage accepts an empty DataFrame, which produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.functions.text import ASCII_WHITESPACE, is_blank
from flawmill.llm.jaccard import JaccardJoin
from flawmill.llm.quality import filter_by_quality
from flawmill.llm.queries import read_corpus_table, training_pieces
from flawmill.llm.repeats import remove_repeats
from flawmill.sources.scratch import scratch_folder, short_lived_scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the current quality policy, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ID in each group. Rows with no words are always kept."""
    return JaccardJoin(words=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document, then drop documents that are left blank."""
    deduped_df = remove_repeats(docs, min_bytes=50).where(
        ~is_blank("text", ASCII_WHITESPACE)
    )
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their IDs and positions in the training sequences."""
    return training_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = scratch_folder(spark, name)
        with short_lived_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
