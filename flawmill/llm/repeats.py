"""Exact substring deduplication against earlier documents, using a sharded suffix array.

A window is a substring of ``min_bytes`` bytes. Only suffixes that start with the same window need to be co-located,
so the corpus suffix array is built in shards, and a suffix's shard depends only on its first window:

1. A window's anchor is its minimizer: the half-length substring with the smallest hash. Adjacent windows usually
   share an anchor.
2. Anchors are aggregated across the corpus. If an anchor occurs in only one document, none of its windows can be a
   duplicate. Otherwise they are sharded by the location of the anchor's first occurrence, which keeps a copied
   passage together. Windows of a frequent anchor are sharded by the anchor instead. Windows of a hot (``CROWDED``)
   anchor are first deduplicated within their pack, and the remainder are sharded by their own content.
3. Each shard sorts its suffixes with the difference cover (DC3) algorithm and compares adjacent prefixes to find the
   first document containing each window.

Hashes are used only for partitioning. Window equality is always checked byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.llm.kernels import (
    Groups,
    bounded_slices,
    mix64,
    range_offsets,
    range_ids,
    range_positions,
    range_sums,
    run_start_mask,
    rolling_hashes,
    rolling_min,
)
from flawmill.llm.packs import (
    PACK_BYTES,
    Pack,
    Packs,
    read_response_columns,
    hash_to_bucket,
)
from flawmill.llm.suffix_array import prefix_change_mask, suffix_array
from flawmill.llm.tasks import select_documents, map_groups, restored, stored
from flawmill.llm.texts import (
    to_binary_array,
    as_lists,
    byte_lengths,
    concat_bytes,
    numbers,
)

RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, length: long>>, kept binary"
REPEAT_SPAN_SCHEMA = "pack long, start long, stop long"
PASSAGE_SCHEMA = f"shard long, {REPEAT_SPAN_SCHEMA}, doc_id long, content binary"

SHARDS_PER_BUCKET = 8
UNSHARED, CROWDED = -1, -2

# Window counts above which an anchor is frequent (corpus total) or hot (average per pack).
FREQUENT_WINDOWS = 2048
CROWDED_WINDOWS_PER_PACK = 256

# Size of the byte range around an anchor's first occurrence that maps to one shard, and maximum windows per passage.
PLACE_BYTES, PASSAGE_WINDOWS = 2048, 4096

# Batch sizes in bytes for hashing (small enough for the CPU cache) and for sorting a pack's hot-anchor passages.
HASHED_BYTES, SORTED_BYTES = 1 << 15, 1 << 19


class Spans(NamedTuple):
    """Byte ranges in a pack's concatenated texts, each with its target shard."""

    start: np.ndarray
    stop: np.ndarray
    shard: np.ndarray

    @classmethod
    def unassigned(cls, start: np.ndarray, stop: np.ndarray) -> Spans:
        return cls(start, stop, np.zeros_like(start))

    @classmethod
    def joined(cls, parts: list[Spans]) -> Spans:
        return cls(*map(np.concatenate, zip(*parts)))

    @property
    def length(self) -> np.ndarray:
        return self.stop - self.start

    def take(self, selection: np.ndarray | slice) -> Spans:
        return Spans(*(column[selection] for column in self))


class _PackText:
    """A pack's texts concatenated into a single byte array."""

    def __init__(self, pack: Pack) -> None:
        self.doc_ids = pack.rows["doc_id"]
        self.lengths = byte_lengths(pack.rows["text"])
        self.data, self.offsets = concat_bytes(pack.rows["text"]), range_offsets(
            self.lengths
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def contents(self, spans: Spans) -> pa.Array:
        batches = map(spans.take, bounded_slices(spans.length, SORTED_BYTES))
        chunks = [
            self.data[range_positions(batch.start, batch.length)] for batch in batches
        ]
        return to_binary_array(np.concatenate([self.data[:0], *chunks]), spans.length)

    def merged(self, spans: Spans) -> Spans:
        """Merge overlapping or adjacent spans within the same shard and document."""
        group_offset = spans.shard * (len(self.data) + len(self.offsets)) + self.row_at(
            spans.start
        )
        order = np.argsort(spans.start + group_offset, kind="stable")
        spans = spans.take(order)
        group_offset = group_offset[order]
        prev_max_stop = np.concatenate(
            [[-1], np.maximum.accumulate(spans.stop + group_offset)]
        )[:-1]
        run_starts = np.flatnonzero(spans.start + group_offset > prev_max_stop)
        return Spans(
            spans.start[run_starts],
            np.maximum.reduceat(spans.stop, run_starts),
            spans.shard[run_starts],
        )


def find_repeats(
    docs: DataFrame, min_bytes: int = 50, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 size ``n_bytes``, ``n_removed``, ``removed`` spans and ``kept`` bytes.

    A byte is removed if it is part of a substring of ``min_bytes`` bytes that also occurs in a document with a smaller
    id. Substrings are matched against the original input, may overlap and never cross document boundaries.

    Null and empty texts have zero bytes, and long texts are searched in full. Rows with the same id are never
    deduplicated against each other, even if identical. Rows with a null id are excluded from matching on both sides.
    Other columns are ignored.
    """
    return _deduplicate_substrings(
        select_documents(docs), min_bytes, pack_bytes, whole_characters=False
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 50, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    Spans are widened to UTF-8 character boundaries.
    """
    deduped_df = _deduplicate_substrings(
        select_documents(docs, with_others=True),
        min_bytes,
        pack_bytes,
        whole_characters=True,
    )
    return restored(deduped_df, F.col("kept").cast("string"))


def _deduplicate_substrings(
    docs: DataFrame, window: int, pack_bytes: int, whole_characters: bool
) -> DataFrame:
    if window < 2:
        raise ValueError("min_bytes must be at least 2")
    packs = Packs(docs, pack_bytes)
    n_buckets = packs.buckets
    n_shards = SHARDS_PER_BUCKET * packs.buckets
    hot_threshold = max(FREQUENT_WINDOWS, CROWDED_WINDOWS_PER_PACK * packs.count)

    requests = packs.ask(lambda pack: _build_anchor_requests(pack, window, n_buckets))
    routes = packs.answer(
        requests, lambda anchors: _route_anchors(anchors, n_shards, hot_threshold)
    )
    passages = packs.revisit(
        routes,
        lambda *args: _shard_passages(*args, window, n_buckets, n_shards),
        PASSAGE_SCHEMA,
    )
    duplicates = stored(
        map_groups(
            passages,
            "shard",
            n_buckets,
            lambda shard: _search_shard(shard, window),
            REPEAT_SPAN_SCHEMA,
        )
    )
    schema = StructType([*docs.drop("text").schema, *StructType.fromDDL(RESULT_SCHEMA)])
    return packs.revisit(
        duplicates, lambda *args: _remove_pack_spans(*args, whole_characters), schema
    )


def _anchored_spans(
    text: _PackText, window: int, n_buckets: int
) -> tuple[Spans, np.ndarray, Groups]:
    """Return the byte spans of consecutive windows sharing an anchor, their anchor hashes and a grouping by anchor."""
    ngram_size = window // 2
    n_windows = len(text.data) - window + 1
    boundaries = np.union1d(text.offsets, text.offsets - window + 1)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, n_windows, HASHED_BYTES):
        ngram_hashes = rolling_hashes(
            text.data[offset : offset + HASHED_BYTES + window - 1], ngram_size
        )
        min_hashes = rolling_min(ngram_hashes, window - ngram_size + 1)
        is_start = run_start_mask(min_hashes)
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [offset, offset + len(min_hashes)]))
            ]
            - offset
        ] = True
        run_starts = np.flatnonzero(is_start)
        starts.append(offset + run_starts)
        anchors.append(min_hashes[run_starts])
    start = np.concatenate(starts)
    spans = Spans.unassigned(start, np.append(start, n_windows)[1:] + window - 1)
    row = text.row_at(start)
    is_valid = (spans.stop <= text.offsets[row + 1]) & numbers(text.doc_ids.is_valid())[
        row
    ]
    hashes = mix64(np.concatenate(anchors)[is_valid])
    return (
        spans.take(is_valid),
        hashes,
        Groups(hash_to_bucket(hashes, n_buckets), hashes.astype(np.uint32)),
    )


def _build_anchor_requests(pack: Pack, window: int, n_buckets: int) -> pa.Table:
    text = _PackText(pack)
    spans, hashes, anchors = _anchored_spans(text, window, n_buckets)
    first_idx = anchors.firsts()
    row = text.row_at(spans.start)
    return pa.table(
        {
            "bucket": hash_to_bucket(hashes[first_idx], n_buckets),
            "anchor": hashes[first_idx].astype(np.uint32),
            "place": (spans.start[first_idx] // PLACE_BYTES).astype(np.uint16),
            "windows": anchors.reduce(np.add, spans.length - window + 1).astype(
                np.uint32
            ),
            "in_several_rows": anchors.reduce(np.maximum, row) > row[first_idx],
        }
    )


def _route_anchors(requests: pa.Table, n_shards: int, hot_threshold: int) -> pa.Table:
    anchor, pack, block, window_counts, in_multiple_rows = (
        numbers(requests[name])
        for name in ("anchor", "pack", "place", "windows", "in_several_rows")
    )
    anchors = Groups(anchor)
    total = anchors.reduce(np.add, window_counts.astype(np.int64))
    key = np.where(
        total > FREQUENT_WINDOWS,
        anchor[anchors.firsts()],
        anchors.reduce(np.minimum, pack << 16 | block),
    )
    shard = np.where(
        total > hot_threshold, CROWDED, hash_to_bucket(mix64(key), n_shards)
    )
    is_shared = (anchors.sizes() > 1) | in_multiple_rows[anchors.firsts()]
    return pa.table(
        {"shard": np.where(is_shared, shard, UNSHARED).astype(np.int32)[anchors.ids]}
    )


def _shard_passages(
    pack: Pack, responses: pa.Table, window: int, n_buckets: int, n_shards: int
) -> pa.Table:
    """Assign the pack's passages to shards. Duplicate spans already found within the pack have null ``content``."""
    text = _PackText(pack)
    spans, _, anchors = _anchored_spans(text, window, n_buckets)
    spans = spans._replace(
        shard=read_response_columns(responses, "shard")[0].astype(np.int64)[anchors.ids]
    )
    hot_spans = spans.take(spans.shard == CROWDED)
    hot_spans = _build_passages(
        text, Spans.unassigned(hot_spans.start, hot_spans.stop), window
    )

    routed = [spans.take(spans.shard >= 0)]
    resolved = [spans.take(slice(0))]
    for batch in map(hot_spans.take, bounded_slices(hot_spans.length, SORTED_BYTES)):
        contents = text.contents(batch)
        is_duplicate = _repeated_windows(
            contents, numbers(text.doc_ids.take(text.row_at(batch.start))), window
        )
        resolved.append(_covered_spans(batch, is_duplicate, window)[0])
        counts = batch.length - window + 1
        start = range_positions(batch.start, counts)[~is_duplicate]
        hashes = rolling_hashes(concat_bytes(contents), window)[
            range_positions(range_offsets(batch.length)[:-1], counts)
        ]
        routed.append(
            text.merged(
                Spans(
                    start,
                    start + window,
                    hash_to_bucket(mix64(hashes[~is_duplicate]), n_shards),
                )
            )
        )

    passages = _build_passages(text, Spans.joined(routed), window)
    duplicates = Spans.joined(resolved)
    rows = Spans.joined(
        [
            passages,
            duplicates._replace(
                shard=hash_to_bucket(mix64(duplicates.start), n_shards)
            ),
        ]
    )
    content = pa.concat_arrays(
        [text.contents(passages), pa.nulls(len(duplicates.start), pa.binary())]
    )
    source_cols = {
        "pack": np.full(len(content), pack.number),
        "doc_id": text.doc_ids.take(text.row_at(rows.start)),
    }
    return pa.table({**rows._asdict(), **source_cols, "content": content})


def _build_passages(text: _PackText, spans: Spans, window: int) -> Spans:
    """Merge the spans, then split long ones so that every window falls in exactly one passage."""
    spans = text.merged(spans)
    passage_counts = (spans.length - window) // PASSAGE_WINDOWS + 1
    parent_spans = spans.take(range_ids(passage_counts))
    start = parent_spans.start + range_positions(0, passage_counts) * PASSAGE_WINDOWS
    return Spans(
        start,
        np.minimum(start + PASSAGE_WINDOWS + window - 1, parent_spans.stop),
        parent_spans.shard,
    )


def _search_shard(rows: pa.Table, window: int) -> Iterator[pa.Table]:
    yield rows.filter(rows["content"].is_null())
    passages = rows.filter(rows["content"].is_valid())
    is_duplicate = _repeated_windows(
        passages["content"].combine_chunks(), numbers(passages["doc_id"]), window
    )
    spans = Spans.unassigned(numbers(passages["start"]), numbers(passages["stop"]))
    duplicates, passage_idx = _covered_spans(spans, is_duplicate, window)
    yield pa.table(
        {
            "pack": passages["pack"].take(passage_idx),
            "start": duplicates.start,
            "stop": duplicates.stop,
        }
    )


def _repeated_windows(
    passages: pa.Array, doc_ids: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over all passage windows, marking those that also occur in a passage with a smaller document id."""
    encoded = passages.dictionary_encode()
    codes = numbers(encoded.indices)
    lengths = byte_lengths(encoded.dictionary)
    data = concat_bytes(encoded.dictionary)
    min_doc_id = np.repeat(Groups(codes).reduce(np.minimum, doc_ids), lengths)
    starts = range_offsets(lengths)[:-1]
    counts = lengths - window + 1
    is_window_start = np.zeros(len(data), bool)
    is_window_start[range_positions(starts, counts)] = True

    suffixes = suffix_array(data)
    suffixes = suffixes[is_window_start[suffixes]]
    is_new = prefix_change_mask(data, suffixes, window)
    min_doc_id[suffixes] = np.minimum.reduceat(
        min_doc_id[suffixes], np.flatnonzero(is_new)
    )[np.cumsum(is_new) - 1]
    return min_doc_id[range_positions(starts[codes], counts[codes])] < np.repeat(
        doc_ids, counts[codes]
    )


def _covered_spans(
    passages: Spans, is_duplicate: np.ndarray, window: int
) -> tuple[Spans, np.ndarray]:
    """Return the byte span and passage index of each run of duplicate windows."""
    offsets = range_offsets(passages.length - window + 1)
    is_start = run_start_mask(is_duplicate)
    is_start[offsets[:-1]] = True
    bounds = np.append(np.flatnonzero(is_start), len(is_duplicate))
    run_starts = bounds[:-1][is_duplicate[bounds[:-1]]]
    run_stops = bounds[1:][is_duplicate[bounds[:-1]]]
    passage_idx = np.searchsorted(offsets, run_starts, "right") - 1
    shift = passages.start[passage_idx] - offsets[passage_idx]
    return (
        Spans.unassigned(run_starts + shift, run_stops + shift + window - 1),
        passage_idx,
    )


def _remove_pack_spans(
    pack: Pack, duplicates: pa.Table, whole_characters: bool
) -> pa.Table:
    text = _PackText(pack)
    start = numbers(duplicates["start"])
    stop = numbers(duplicates["stop"])
    if whole_characters:
        is_continuation = np.append(text.data & 0xC0 == 0x80, False)
        is_continuation[text.offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            stop = stop + is_continuation[stop]
    removed = text.merged(Spans.unassigned(start, stop))
    row = text.row_at(removed.start)
    n_spans = np.bincount(row, minlength=len(text.lengths))
    n_removed = range_sums(removed.length, n_spans)

    run_lengths = np.diff(
        np.column_stack([removed.start, removed.stop]).ravel(),
        prepend=0,
        append=len(text.data),
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_structs = pa.StructArray.from_arrays(
        [removed.start - text.offsets[row], removed.length], ["start", "length"]
    )
    results = {
        "n_bytes": text.lengths,
        "n_removed": n_removed,
        "removed": as_lists(span_structs, n_spans),
        "kept": to_binary_array(text.data[keep_mask], text.lengths - n_removed),
    }
    return pa.table(dict(zip(pack.rows.column_names, pack.rows.columns)) | results)
