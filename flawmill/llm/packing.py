"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and no longer than ``capacity / k`` belongs to size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. No decision depends on another piece's length, so each worker packs
its own documents without shuffling any tokens.

Two steps reduce padding. A piece that would waste too much of its slot is split to exactly fill a slot of the next
class. Pieces that are too short for any class, or that do not complete a sequence of their class, are packed
contiguously.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flawmill.llm.kernels import (
    range_offsets,
    range_ids,
    range_positions,
    stable_argsort,
)
from flawmill.llm.tasks import make_schema_caster, select_documents, ensure_parallelism
from flawmill.llm.texts import (
    WordEncoder,
    to_binary_array,
    as_lists,
    list_lengths,
    numbers,
    split_words,
    text_slices,
)
from flawmill.llm.vocabularies import make_cached_loader

PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    size_class int, ids binary"""

TOKEN_ID_DTYPE = np.dtype("<u4")
MIXED_SIZE_CLASS = 0

# Bytes of text per packing batch. Only the last sequence of a batch may be underfilled.
PACKING_BATCH_BYTES = 8 << 20
WORDS_PER_CALL = 512


class PackingConfig(NamedTuple):
    """Sequence ``capacity`` in tokens, number of size ``classes``, and padding fraction allowed per slot (``max_waste``)."""

    capacity: int = 4096
    classes: int = 64
    max_waste: float = 0.03


class Pieces(NamedTuple):
    doc: np.ndarray
    start: np.ndarray
    length: np.ndarray

    def take(self, selection: np.ndarray) -> Pieces:
        return Pieces(*(column[selection] for column in self))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and pack the tokens into sequences, returning one row per piece.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens
    in total. ``ids`` stores them as little-endian 32-bit integers. The piece is placed at ``offset`` in
    ``sequence_id``, and ``size_class`` is 0 for contiguously packed sequences. Sequence ids are unique but not
    consecutive.

    Null or empty text yields only the EOS token, and long text spans as many sequences as needed. Special-token
    strings in the input are encoded as ordinary text. Duplicate rows and rows with a null id are each packed. Other
    columns are ignored.
    """
    if config.capacity < 1 or config.classes < 1 or not 0 <= config.max_waste <= 1:
        raise ValueError(f"{config} is not a possible layout")
    load_encoder = make_cached_loader(docs.sparkSession, tokenizer_path, _build_encoder)
    cast_to_schema = make_schema_caster(PIECE_SCHEMA)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder()
        next_sequence_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row_slice in text_slices(batch["text"], PACKING_BATCH_BYTES):
                pieces = _pack_batch(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    eos_id,
                    config,
                    next_sequence_id,
                )
                next_sequence_id = int(numbers(pieces["sequence_id"]).max()) + 1
                yield from cast_to_schema(pieces).to_batches()
                # The word cache is copied as it grows, and Arrow's memory pool would retain the pages of every old copy.
                pa.default_memory_pool().release_unused()

    rows = ensure_parallelism(select_documents(docs))
    # Sort so that a retried task produces the same sequences.
    return rows.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = PackingConfig().capacity
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and its pieces' ``doc_ids``, ``offsets`` and ``ids``.

    The ids are concatenated and padded to ``capacity``, unless the token count is a power of two, which a trainer can
    batch without padding.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    token_bytes = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.rpad(
            token_bytes,
            padded_length * TOKEN_ID_DTYPE.itemsize,
            F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
        ).alias("ids"),
    )


def _pack_batch(
    doc_ids: pa.Array,
    tokens: pa.ListArray,
    eos_id: int,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.Table:
    doc_lengths = list_lengths(tokens) + 1
    ids = np.insert(
        numbers(tokens.flatten()).astype(TOKEN_ID_DTYPE),
        np.cumsum(doc_lengths - 1),
        eos_id,
    )
    pieces = _split_into_size_classes(doc_lengths, config)
    by_class, remaining = _pack_size_classes(pieces, config, first_sequence_id)
    next_sequence_id = (
        int(by_class["sequence_id"].max(initial=first_sequence_id - 1)) + 1
    )
    mixed = _pack_contiguously(remaining, config.capacity, next_sequence_id)
    packed = {name: np.concatenate([by_class[name], mixed[name]]) for name in by_class}
    doc_order = stable_argsort(packed["doc"], packed["start"])
    packed = {name: column[doc_order] for name, column in packed.items()}
    token_bytes = to_binary_array(
        ids.view(np.uint8), packed["length"] * TOKEN_ID_DTYPE.itemsize
    )
    doc_indices = packed.pop("doc")
    return pa.table(
        {
            **packed,
            "doc_id": doc_ids.take(doc_indices),
            "doc_tokens": doc_lengths[doc_indices],
            "ids": token_bytes,
        }
    )


def _split_into_size_classes(doc_lengths: np.ndarray, config: PackingConfig) -> Pieces:
    capacity = config.capacity
    n_full, remainder = np.divmod(doc_lengths, capacity)
    splits = [
        Pieces(
            range_ids(n_full),
            range_positions(0, n_full) * capacity,
            np.full(n_full.sum(), capacity),
        )
    ]
    remaining = Pieces(np.arange(len(n_full)), n_full * capacity, remainder).take(
        remainder > 0
    )
    while len(remaining.doc):
        size_class = capacity // remaining.length
        fits = (size_class > config.classes) | (
            remaining.length * size_class >= (1 - config.max_waste) * capacity
        )
        split_length = np.where(fits, remaining.length, capacity // (size_class + 1))
        splits.append(Pieces(remaining.doc, remaining.start, split_length))
        remaining = Pieces(
            remaining.doc,
            remaining.start + split_length,
            remaining.length - split_length,
        ).take(~fits)
    return Pieces(*map(np.concatenate, zip(*splits)))


def _pack_size_classes(
    pieces: Pieces, config: PackingConfig, first_sequence_id: int
) -> tuple[dict[str, np.ndarray], Pieces]:
    """Pack pieces of size class ``k`` into sequences of ``k`` pieces, and return the packed and remaining pieces."""
    pieces = pieces.take(stable_argsort(config.capacity // pieces.length))
    size_class = config.capacity // pieces.length
    class_counts = np.bincount(size_class)
    rank = range_positions(0, class_counts)
    in_full_sequence = (size_class <= config.classes) & (
        rank // size_class < class_counts[size_class] // size_class
    )
    packed = pieces.take(in_full_sequence)
    is_sequence_start = (rank % size_class == 0)[in_full_sequence]
    sequence_indices = np.cumsum(is_sequence_start) - 1
    global_offsets = range_offsets(packed.length)[:-1]
    assignments = {
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": global_offsets - global_offsets[is_sequence_start][sequence_indices],
        "size_class": size_class[in_full_sequence],
    }
    return packed._asdict() | assignments, pieces.take(~in_full_sequence)


def _pack_contiguously(
    pieces: Pieces, capacity: int, first_sequence_id: int
) -> dict[str, np.ndarray]:
    """Fill sequences to capacity, splitting any piece that crosses a sequence boundary."""
    bounds = range_offsets(pieces.length)
    split_points = np.union1d(bounds, np.arange(0, bounds[-1], capacity))
    source = np.searchsorted(bounds, split_points[:-1], "right") - 1
    packed = Pieces(
        pieces.doc[source],
        pieces.start[source] + split_points[:-1] - bounds[source],
        np.diff(split_points),
    )
    sequence_indices, offsets = np.divmod(split_points[:-1], capacity)
    assignments = {
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": offsets,
        "size_class": np.full(len(source), MIXED_SIZE_CLASS),
    }
    return packed._asdict() | assignments


def _build_encoder(definition: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ids. Tokenizers that drop whitespace run once per distinct word."""
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def encode_words(words: pa.Array) -> pa.ListArray:
        ids, lengths = [], []
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = numbers(words[start : start + WORDS_PER_CALL]).tolist()
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return as_lists(np.concatenate(ids), np.concatenate(lengths))

    if not _drops_whitespace(tokenizer):
        return encode_texts
    word_encoder = WordEncoder(encode_words)
    return lambda texts: word_encoder(split_words(texts))


def _drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether every kind of ASCII whitespace only separates letters, digits and punctuation, and is discarded."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    if tokenizer.pre_tokenizer is None:
        return False
    if any(
        token.content.split() != [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    words = ["a", "b", "1", "2", "!", "?", "c"]
    expected = list(chain.from_iterable(map(pre_tokenize, words)))
    return all(
        pre_tokenize(space + space.join(words) + space) == expected
        for space in [*" \t\n\x0b\x0c\r", "  "]
    )
