"""Byte-level BPE as DuckDB queries, run on each partition in an in-memory database of its worker.

Texts are split into words by a pattern, and a worker remembers what it has encoded. A word starts as one row per
byte. A recursive query joins the rows to the merge table and contracts each word's leftmost pair of least rank,
until no word has a pair left. Decoding joins ids to the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawmill.llm.kernels import (
    bounded_slices,
    range_offsets,
    range_ids,
    range_positions,
    stable_argsort,
)
from flawmill.llm.tasks import ensure_parallelism, with_struct_fields
from flawmill.llm.texts import (
    WordEncoder,
    Words,
    to_binary_array,
    as_lists,
    byte_lengths,
    concat_bytes,
    list_lengths,
    numbers,
    text_slices,
)
from flawmill.llm.vocabularies import make_cached_loader

# The words of GPT-2's tokenizer and its relatives: contractions, runs of letters, digits or marks, and white space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The token rows of one query, which bound the memory of the database.
ENCODED_ROWS, DECODED_ROWS = 1 << 19, 1 << 16

# The query takes one pass over a word for each merge, so longer words are contracted through a heap instead.
MAX_SQL_WORD_LENGTH = 1024

# Any two tokens whose bytes together are a token merge into it. A token's id is its rank.
CREATE_MERGES_SQL = """
CREATE TABLE merges AS
SELECT head.id AS token, tail.id AS following, cuts.id AS merged
FROM (SELECT id, digits, unnest(range(2, length(digits), 2)) AS cut FROM vocabulary) AS cuts
JOIN vocabulary AS head ON head.digits = cuts.digits[:cut]
JOIN vocabulary AS tail ON tail.digits = cuts.digits[cut + 1:]
"""

# A row is a token from byte `start` to `stop` of its word, with the token that follows it. A contraction deletes the
# row of the pair, and writes the merged token into the rows on both sides. A word that is itself a token is not split.
ENCODE_WORDS_SQL = """
WITH RECURSIVE
whole AS MATERIALIZED (SELECT word, id FROM words JOIN vocabulary ON vocabulary.digits = hex(words.content)),
tokens(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM letters ANTI JOIN whole USING (word)
    UNION ALL
    SELECT
        word,
        CASE WHEN tokens.start = best.stop THEN best.start ELSE tokens.start END,
        tokens.stop,
        CASE WHEN tokens.start = best.stop THEN best.merged ELSE token END,
        CASE WHEN tokens.stop = best.start THEN best.merged ELSE following END,
        best.merged IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (pair >> 32)::INTEGER AS merged, (pair >> 16 & 65535)::INTEGER AS start,
            (pair & 65535)::INTEGER AS stop
        FROM (
            SELECT word, min((merged::BIGINT << 32) + (start::BIGINT << 16) + stop) AS pair
            FROM tokens JOIN merges USING (token, following)
            WHERE NOT settled
            GROUP BY word
        )
    ) AS best USING (word)
    WHERE NOT settled AND tokens.start IS DISTINCT FROM best.start
)
SELECT word, start, token FROM tokens WHERE settled
UNION ALL
SELECT word, 0, id FROM whole
"""

DECODE_TEXTS_SQL = """
SELECT text, CASE WHEN count(digits) = count(*) THEN unhex(string_agg(digits, '' ORDER BY place)) END
FROM occurrences LEFT JOIN vocabulary USING (id)
GROUP BY text
"""


class BpeCodec:
    """The encoder and decoder of one worker. Its database holds bytes as hexadecimal ``digits``, which are text."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        self._by_stretch = WordEncoder(self._encode_stretches)
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # DuckDB cannot tell the size of an Arrow table, so the joins keep the sides that they are written with.
        self._database.execute(
            "SET disabled_optimizers = 'join_order,build_side_probe_side'"
        )
        self._database.register(
            "ranks",
            pa.table(
                {"content": list(ranks), "id": pa.array(ranks.values(), pa.int32())}
            ),
        )
        self._database.execute(
            "CREATE TABLE vocabulary AS SELECT id, hex(content) AS digits FROM ranks"
        )
        self._database.execute(CREATE_MERGES_SQL)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._splitter.pattern == SPLIT_PATTERN:
            return self._by_stretch(_split_segments(texts))
        return self._encode_stretches(texts.fill_null(""))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        decoded = [b"" if is_list else None for is_list in lists.is_valid().to_pylist()]
        lengths = list_lengths(lists)
        for part in bounded_slices(lengths, DECODED_ROWS):
            ids = lists[part].flatten()
            text = (part.start + range_ids(lengths[part])).astype(np.int32)
            place = np.arange(len(ids), dtype=np.int32)
            self._database.register(
                "occurrences", pa.table({"text": text, "place": place, "id": ids})
            )
            for row, content in self._database.execute(DECODE_TEXTS_SQL).fetchall():
                decoded[row] = content
        return pa.array(decoded, pa.binary())

    def _encode_stretches(self, stretches: pa.Array) -> pa.ListArray:
        words, counts = [], []
        for stretch in numbers(stretches):
            counts.append(
                len(matches := self._splitter.findall(stretch, concurrent=False))
            )
            words += matches
        return WordEncoder(self._encode_words)(
            Words.of(pa.array(words, pa.string()), np.array(counts, int))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.binary())
        is_long = byte_lengths(words) > MAX_SQL_WORD_LENGTH
        usual = words.filter(~is_long)
        long = words.filter(is_long).to_pylist()
        queried = [
            self._contract(usual[part]) for part in text_slices(usual, ENCODED_ROWS)
        ]
        heaped = pa.array(
            [encode_long_word(word, self._ranks) for word in long], pa.list_(pa.int32())
        )
        return pa.concat_arrays([*queried, heaped]).take(
            stable_argsort(stable_argsort(is_long))
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        lengths = byte_lengths(words)
        tokens = self._byte_ids[concat_bytes(words)]
        word = range_ids(lengths).astype(np.int32)
        start = range_positions(0, lengths).astype(np.int32)
        following = np.where(
            start + 1 < lengths[word], np.roll(tokens, -1), np.int32(-1)
        )
        letters = pa.table(
            {"word": word, "start": start, "token": tokens, "following": following}
        )
        self._database.register("letters", letters)
        self._database.register(
            "words",
            pa.table({"word": np.arange(len(words), dtype=np.int32), "content": words}),
        )
        settled = self._database.execute(ENCODE_WORDS_SQL).fetchnumpy()
        in_order = stable_argsort(settled["word"], settled["start"])
        return as_lists(
            settled["token"][in_order],
            np.bincount(settled["word"], minlength=len(words)),
        )


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False
) -> DataFrame:
    """Add ``token_ids``, the encoding of ``text`` by a file of ranks in tiktoken's format, without special tokens.

    With ``decode``, the same pass also adds what :func:`decode_tokens` would.

    A null or empty text has no ids, and texts and words of any length are encoded whole. Every row is encoded on
    its own, whether it is repeated or not. Columns named like a result are replaced.
    """
    codec = make_cached_loader(
        docs.sparkSession,
        ranks_path,
        lambda content: BpeCodec(read_ranks(content), pattern),
    )
    schema = StructType.fromDDL("token_ids array<int>" + ", decoded binary" * decode)

    @F.arrow_udf(schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in text_slices(texts):
                ids = codec().encode(texts[part])
                yield pa.StructArray.from_arrays(
                    [ids, codec().decode(ids)] if decode else [ids], schema.names
                )

    # Otherwise every use of a result would get a copy of the call.
    return with_struct_fields(
        ensure_parallelism(docs),
        encode.asNondeterministic()(F.col("text").cast("string")),
        schema.names,
    )


def decode_tokens(rows: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``; null if the list is null or holds a null or an unknown id."""
    codec = make_cached_loader(
        rows.sparkSession, ranks_path, lambda content: BpeCodec(read_ranks(content))
    )

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return codec().decode(lists)

    return rows.withColumn("decoded", decode.asNondeterministic()("token_ids"))


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The ranks of a file with one token per line, in base64, followed by its rank."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.strip().splitlines())
    }
    if not all(bytes([value]) in ranks for value in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    return ranks


def encode_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The contractions of the recursive query in the same order, in time that is almost linear in the word."""
    if word in ranks:
        return [ranks[word]]
    stops = list(range(1, len(word) + 1))
    starts = list(range(-1, len(word)))
    pairs: list[tuple[int, int, int]] = []

    def pair_stop(start: int) -> int | None:
        return (
            stops[stops[start]] if start >= 0 and 0 < stops[start] < len(word) else None
        )

    def offer(start: int) -> None:
        if (stop := pair_stop(start)) and (
            rank := ranks.get(word[start:stop])
        ) is not None:
            heapq.heappush(pairs, (rank, start, stop))

    for start in range(len(word)):
        offer(start)
    while pairs:
        _, start, stop = heapq.heappop(pairs)
        if pair_stop(start) == stop:
            absorbed = stops[start]
            stops[absorbed], stops[start], starts[stop] = 0, stop, start
            offer(starts[start])
            offer(start)
    return [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop]


def _split_segments(texts: pa.Array) -> Words:
    """Cut texts where the usual pattern always does: between a visible ASCII character and ASCII white space."""
    data = concat_bytes(texts)
    offsets = range_offsets(byte_lengths(texts))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = (
        (data[:-1] > 0x20)
        & (data[:-1] < 0x7F)
        & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    )
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return Words.of(
        to_binary_array(data, np.diff(cuts)).view(pa.string()),
        np.diff(np.searchsorted(cuts, offsets)),
    )
