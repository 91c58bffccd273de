"""Train a context-mixing model on a corpus and use it to score every document.

The model's context is limited to a token and its lead (the type of boundary before it), so identical tokens have the
same code length. The corpus is therefore aggregated into distinct tokens with counts, and the bit-level work scales
with vocabulary size rather than corpus size:

1. Count bits in each vocabulary shard and sum the counters.
2. Train the mixer online on each shard and average the parameters (McDonald et al., 2010).
3. Score each distinct token once, then sum the scores per document within each pack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.llm.context_mixing import (
    NUM_PARAMETERS,
    NUM_PREDICTORS,
    ContextMixer,
    count_bits,
    initial_parameters,
    table_size,
)
from flawmill.llm.kernels import (
    mix64,
    range_offsets,
    range_ids,
    range_positions,
    range_sums,
    stable_argsort,
    run_start_mask,
)
from flawmill.llm.packs import (
    PACK_BYTES,
    Pack,
    Packs,
    read_response_columns,
    hash_to_bucket,
)
from flawmill.llm.tasks import group_round_robin, map_groups, stored, task_count
from flawmill.llm.texts import (
    byte_lengths,
    concat_bytes,
    numbers,
    split_words,
    word_hashes,
)
from flawmill.sources.scratch import checkpoint

SCORE_SCHEMA = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double,
    score double, n_bytes long, bits_per_byte double"""

# A token's lead is the type of boundary that precedes it.
TEXT_START, SENTENCE_END, CLAUSE_END, WORD_END = LEADS = range(4)
LEAD_BY_PREVIOUS_BYTE = np.full(256, WORD_END, np.uint8)
LEAD_BY_PREVIOUS_BYTE[list(b".!?")], LEAD_BY_PREVIOUS_BYTE[list(b",;:")] = (
    SENTENCE_END,
    CLAUSE_END,
)

# The counters are broadcast and take 40 bytes for each of the 2**table_bits contexts.
TABLE_BITS, MAX_TABLE_BITS = 20, 24

# Bytes of distinct tokens per training shard, and array elements summed per task.
SHARD_BYTES, SUMMED_NUMBERS = 4 << 20, 1 << 16
SMOOTHING = 0.5


class Tokens(NamedTuple):
    """Dictionary-encoded tokens: distinct (word, lead) pairs, with ``ids`` mapping each occurrence to its pair."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    leads: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: pa.Array, word_ids: np.ndarray, leads: np.ndarray
    ) -> Tokens:
        codes = word_ids.astype(np.int64) * len(LEADS) + leads
        is_present = np.zeros(len(vocabulary) * len(LEADS), bool)
        is_present[codes] = True
        return cls(
            vocabulary,
            *np.divmod(np.flatnonzero(is_present), len(LEADS)),
            np.cumsum(is_present)[codes] - 1,
        )

    def words(self) -> pa.Array:
        return self.vocabulary.take(self.word_ids)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.ids, values, len(self.leads)).astype(np.int64)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    table_bits: int = TABLE_BITS,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. ``score`` is the
    model's log10 probability of the tokens' ``n_bytes`` bytes, also reported as ``bits_per_byte``. ``base_score`` is
    a unigram baseline: the log10 probability of the ``n_tokens`` tokens given their counts among the
    ``train_tokens``, with additive smoothing of 0.5. ``n_known`` counts the tokens that were seen in training.

    Null or empty text yields only the end-of-text token, and long text is not truncated. A null ``held_out`` is
    treated as false. Duplicate rows are each used for training and scored. With no training data, each byte costs
    8 bits. Other columns are ignored.
    """
    if not 8 <= table_bits <= MAX_TABLE_BITS:
        raise ValueError(f"table_bits must be from 8 to {MAX_TABLE_BITS}")
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    packs = Packs(
        docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), is_held_out
        ),
        pack_bytes,
    )
    n_buckets = packs.buckets
    requests = checkpoint(packs.ask(lambda pack: _token_counts(pack, n_buckets)))
    vocabulary = stored(
        packs.summarize(
            requests,
            _training_tokens,
            "word binary, lead byte, count long, is_new boolean",
        )
    )
    totals = vocabulary.agg(
        F.sum("count"), F.count_if("is_new"), F.count("*"), F.sum(F.length("word"))
    ).first()
    n_tokens, n_words, n_pairs, n_bytes = (total or 0 for total in totals)

    spark = docs.sparkSession
    n_shards = max(
        min(spark.sparkContext.defaultParallelism, 32 * n_bytes // SHARD_BYTES),
        n_bytes // SHARD_BYTES + 1,
    )
    example_weight = max(1, 4 * n_tokens // max(n_pairs, 1))
    examples = _shard_examples(vocabulary, n_shards, example_weight)
    counters = spark.sparkContext.broadcast(_count(examples, n_shards, table_bits))
    parameters = _train_mixer(examples, n_shards, example_weight, counters)

    def score_tokens(questions: pa.Table) -> pa.Table:
        tokens, counts = _aggregate_token_counts(questions)
        bits = ContextMixer(counters.value, parameters).code_lengths(
            tokens.words(), tokens.leads
        )
        word_counts = np.bincount(tokens.word_ids, counts).astype(np.int64)[
            tokens.word_ids
        ]
        return pa.table(
            {
                "count": word_counts[tokens.ids],
                "bits": bits.astype(np.float32)[tokens.ids],
            }
        )

    responses = packs.answer(requests, score_tokens)
    return packs.revisit(
        responses, lambda *args: _score_pack(*args, n_tokens, n_words), SCORE_SCHEMA
    )


def _tokenize_pack(pack: Pack) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return a pack's tokens ordered by word hash, the word hashes, and the token count of each document."""
    words = split_words(pack.rows["text"], lower=True)
    vocabulary = pa.concat_arrays([words.vocabulary.cast(pa.binary()), pa.array([b""])])
    last_bytes = concat_bytes(words.vocabulary)[
        range_offsets(byte_lengths(words.vocabulary))[1:] - 1
    ]
    word_ids = np.insert(words.ids, np.cumsum(words.counts), len(words.vocabulary))
    leads = np.roll(
        np.append(LEAD_BY_PREVIOUS_BYTE[last_bytes], TEXT_START)[word_ids], 1
    )
    hashes = word_hashes(vocabulary)
    order = stable_argsort(hashes >> 32)
    return (
        Tokens.of(vocabulary.take(order), stable_argsort(order)[word_ids], leads),
        hashes[order],
        words.counts + 1,
    )


def _token_counts(pack: Pack, n_buckets: int) -> pa.Table:
    tokens, hashes, lengths = _tokenize_pack(pack)
    in_training = np.repeat(~numbers(pack.rows["held_out"]), lengths)
    return pa.table(
        {
            "bucket": hash_to_bucket(hashes, n_buckets)[tokens.word_ids],
            "word": tokens.words(),
            "lead": tokens.leads.astype(np.uint8),
            "count": tokens.sums(in_training).astype(np.uint32),
        }
    )


def _aggregate_token_counts(questions: pa.Table) -> tuple[Tokens, np.ndarray]:
    """Return a bucket's distinct tokens and their counts in the training data."""
    encoded = questions["word"].combine_chunks().dictionary_encode()
    tokens = Tokens.of(
        encoded.dictionary, numbers(encoded.indices), numbers(questions["lead"])
    )
    return tokens, tokens.sums(numbers(questions["count"]))


def _training_tokens(questions: pa.Table) -> pa.Table:
    tokens, counts = _aggregate_token_counts(questions)
    seen = pa.table(
        {"word": tokens.words(), "lead": tokens.leads, "count": counts}
    ).filter(counts > 0)
    return seen.append_column(
        "is_new", pa.array(run_start_mask(tokens.word_ids[counts > 0]))
    )


def _shard_examples(
    vocabulary: DataFrame, n_shards: int, example_weight: int
) -> DataFrame:
    """Split the counts of frequent tokens across shards so that each shard is representative of the corpus."""
    n_parts = F.least(F.ceil(F.col("count") / example_weight), F.lit(n_shards))
    return vocabulary.withColumn(
        "part", F.explode(F.sequence(F.lit(0), n_parts - 1))
    ).select(
        (
            (F.pmod(F.xxhash64("word", "lead"), F.lit(n_shards)) + F.col("part"))
            % n_shards
        ).alias("shard"),
        "word",
        "lead",
        F.call_function("div", F.col("count") + F.col("part"), n_parts).alias("count"),
    )


def _count(examples: DataFrame, n_shards: int, table_bits: int) -> np.ndarray:
    def count_shard_bits(shard: pa.Table) -> np.ndarray:
        return count_bits(
            shard["word"].combine_chunks(),
            numbers(shard["lead"]),
            numbers(shard["count"]),
            table_bits,
        )

    return _sum_over_shards(
        examples, n_shards, count_shard_bits, (NUM_PREDICTORS, table_size(table_bits))
    )


def _train_mixer(
    examples: DataFrame,
    n_shards: int,
    example_weight: int,
    counters: Broadcast[np.ndarray],
) -> np.ndarray:
    """Train one mixer per shard and average the parameters, weighting each by its root sum of squared gradients."""

    def train_shard(shard: pa.Table) -> np.ndarray:
        words = shard["word"].combine_chunks()
        leads = numbers(shard["lead"])
        counts = numbers(shard["count"])
        repeats = -(-counts // example_weight)
        token_ids = range_ids(repeats)
        shuffle_keys = word_hashes(words)[token_ids] ^ mix64(
            range_positions(0, repeats) * len(LEADS) + leads[token_ids]
        )
        shuffled_ids = token_ids[np.argsort(shuffle_keys)]
        model = ContextMixer(counters.value, initial_parameters())
        model.learn(
            words.take(shuffled_ids),
            leads[shuffled_ids],
            (counts / repeats)[shuffled_ids],
        )
        weights = np.sqrt(model.squared_gradients)
        return np.stack([weights * model.parameters, weights])

    weighted_sum, total_weight = _sum_over_shards(
        examples, n_shards, train_shard, (2, NUM_PARAMETERS)
    )
    return np.divide(
        weighted_sum, total_weight, out=initial_parameters(), where=total_weight > 0
    )


def _sum_over_shards(
    examples: DataFrame,
    n_shards: int,
    compute: Callable[[pa.Table], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum one fixed-shape array per shard. Chunks are reduced on the executors, so only the total is collected."""

    def compress(values: np.ndarray) -> bytes:
        return zstandard.compress(values.astype(np.float32), 1)

    def compute_chunks(shard: pa.Table) -> Iterator[pa.Table]:
        values = compute(shard).ravel()
        contents = [
            compress(values[start : start + SUMMED_NUMBERS])
            for start in range(0, len(values), SUMMED_NUMBERS)
        ]
        yield pa.table({"section": range(len(contents)), "content": contents})

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.float64(0)
        for batch in batches:
            chunk_id = batch["section"][:1]
            for content in batch["content"].to_pylist():
                total = total + np.frombuffer(zstandard.decompress(content), np.float32)
        yield pa.record_batch({"section": chunk_id, "content": [compress(total)]})

    schema = "section long, content binary"
    result = np.zeros(shape, np.float32)
    chunks = map_groups(examples, "shard", n_shards, compute_chunks, schema)
    sums = group_round_robin(
        chunks, "section", task_count(chunks.sparkSession)
    ).applyInArrow(sum_chunks, schema)
    for chunk_id, content in sums.collect():
        values = np.frombuffer(zstandard.decompress(content), np.float32)
        result.reshape(-1)[chunk_id * SUMMED_NUMBERS :][: len(values)] = values
    return result


def _score_pack(
    pack: Pack, responses: pa.Table, train_tokens: int, vocab_size: int
) -> pa.Table:
    tokens, _, lengths = _tokenize_pack(pack)
    counts, bits = read_response_columns(responses, "count", "bits")
    unigram_log_probs = np.log10(
        (counts + SMOOTHING) / (train_tokens + SMOOTHING * (vocab_size + 1))
    )
    total_bits = range_sums(bits[tokens.ids], lengths, np.float64)
    n_bytes = range_sums(
        (byte_lengths(tokens.vocabulary) + 1)[tokens.word_ids][tokens.ids], lengths
    )
    return pa.table(
        {
            "doc_id": pack.rows["doc_id"],
            "held_out": pack.rows["held_out"],
            "n_tokens": lengths,
            "n_known": range_sums((counts > 0)[tokens.ids], lengths),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": range_sums(
                unigram_log_probs[tokens.ids], lengths, np.float64
            ),
            "score": -np.log10(2) * total_bits,
            "n_bytes": n_bytes,
            "bits_per_byte": total_bits / n_bytes,
        }
    )
