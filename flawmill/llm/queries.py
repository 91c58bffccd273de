"""Named queries, each applying one operator with its standard settings to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.llm import quality
from flawmill.llm.byte_bpe import encode_texts
from flawmill.llm.jaccard import JaccardJoin
from flawmill.llm.licenses import LicenseScan
from flawmill.llm.lm_scoring import score_documents
from flawmill.llm.packing import PackingConfig, pack_documents
from flawmill.llm.repeats import find_repeats
from flawmill.llm.tasks import stored
from flawmill.llm.top_k import quantize, search_top_k
from flawmill.llm.url_filter import build_rule_index, apply_url_rules
from flawmill.llm.vocabularies import resolve_tokenizer_path
from flawmill.sources.tables import table_path

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return LicenseScan(_read_documents(spark, data_dir)).summary()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL filter rules to each page. Pages that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    ).coalesce(1)
    verdicts_df = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_index(rules_df)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on 80% of the corpus, split by a checksum of the id."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_documents(_read_documents(spark, data_dir), is_held_out)


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of an earlier document, and hash the remaining text."""
    return find_repeats(_read_documents(spark, data_dir), min_bytes=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return JaccardJoin(words=3, threshold=0.9).components(
        _read_documents(spark, data_dir)
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir)
    return encode_texts(
        _read_documents(spark, data_dir), ranks_path, decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbors of every 100th embedding, with vectors quantized to steps of 1/1024."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return search_top_k(vectors_df.where(F.col("vec_id") % 100 == 0), vectors_df, k=10)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, with flags for failing the minimal policy and passing the current one."""
    metrics_df = stored(
        quality.evaluate_quality_rules(_read_documents(spark, data_dir)).drop("text")
    )
    verdicts_df = quality.apply_policy(metrics_df).withColumn(
        "base_failed", quality.MINIMAL_POLICY.rejects(F.col("failures"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return verdicts_df.select(*leading_cols, *verdicts_df.drop(*leading_cols).columns)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into training sequences and return each document chunk with its token ids and their checksum."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    chunks_df = pack_documents(
        docs, tokenizer_path, END_OF_DOCUMENT, PackingConfig(SEQUENCE_TOKENS)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    placement_cols = "sequence_id", "offset", "size_class"
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *placement_cols, "ids"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return training_pieces(_read_documents(spark, data_dir), tokenizer_dir).drop("ids")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
