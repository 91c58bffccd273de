"""URL allowlists and blocklists, stored as sorted arrays of 64-bit digests that executors memory-map.

A rule is a host and a path prefix. Spark sorts the rules by their xxHash digests and writes them as Arrow files.
All workers on a machine map the same copy, so millions of rules use no heap, and pages are matched map-side,
avoiding a shuffle that a popular host could skew. A URL's lookup keys combine each host suffix with each path
prefix that a rule could have. Digest matches are verified against the stored rule string to guard against hash
collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind, evaluate_once
from flawmill.llm.ascii import lower_ascii
from flawmill.llm.kernels import range_ids, range_positions, run_start_mask
from flawmill.llm.tasks import map_groups, with_struct_fields
from flawmill.llm.texts import list_lengths, numbers
from flawmill.sources.files import join_path, list_names
from flawmill.sources.scratch import app_scoped_folder

VERDICTS = ("allow", "block")
RULES_PER_FILE = 2_000_000

# Captures the host (group 1) and path (group 2) of a URL.
URL_PATTERN = r"://([^/?#]*)([^?#]*)"


class RuleIndex(NamedTuple):
    """Index metadata: digest file names, digest width, and the rules' distinct host label counts and path lengths."""

    files: list[str]
    digest_bits: int
    label_counts: list[int]
    path_lengths: list[int]


def build_rule_index(
    rules: DataFrame, digest_bits: int = 64, rules_per_file: int = RULES_PER_FILE
) -> RuleIndex:
    """Build an index of rules (``host``, ``path``, ``verdict``) that is valid for the rest of the session.

    Rules without a host are dropped, and a rule without a path covers its whole host. If duplicate rules conflict,
    block takes precedence. Raises ``ValueError`` for an unknown verdict, a host containing a slash, or a non-empty
    path without a leading slash.
    """
    spark = rules.sparkSession
    normalized = rules.where(F.col("host") != "").select(
        lower_ascii("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & F.col("path").rlike(r"^(/|\z)")
        & ~F.col("host").contains("/")
    )
    num_rules, num_invalid, label_counts, path_lengths = normalized.agg(
        F.count("*"),
        F.count_if(~F.coalesce(is_valid, F.lit(False))),
        F.collect_set(F.size(_host_labels(F.col("host")))),
        F.collect_set(F.length("path")),
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} rules have an unknown verdict, a slash in the host or none before the path"
        )

    num_shards = max(1, -(-num_rules // rules_per_file))
    folder = app_scoped_folder(spark, "url-rules")
    entries = normalized.groupBy(F.concat("host", "path").alias("rule")).agg(
        F.max("verdict").alias("verdict")
    )
    digest = _digest(F.col("rule"), digest_bits)
    sharded = entries.withColumns(
        {"digest": digest, "shard": F.pmod(digest, F.lit(num_shards))}
    )
    files = map_groups(
        sharded, "shard", num_shards, _build_digest_file, "content binary"
    )
    # The text writer passes bytes through unchanged, and Arrow ignores the trailing newline.
    files.select(F.col("content").cast("string")).write.option(
        "compression", "none"
    ).text(folder)
    file_names = [
        name for name in list_names(spark, folder) if name.startswith("part-")
    ]
    for name in file_names:
        spark.sparkContext.addFile(join_path(folder, name))
    return RuleIndex(
        file_names, digest_bits, sorted(label_counts), sorted(path_lengths)
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the longest matching ``rule``, and its ``verdict`` or the default.

    The host follows the first ``://``, with A-Z lowercased. A rule matches its host and all subdomains if its path
    is a prefix of the URL's path. Ties between rules of equal length go to the longer host.

    A URL that is null, empty or missing ``://`` has an empty host and path and matches no rule. Each row is evaluated
    independently, regardless of length or duplicates. Existing columns with an output column's name are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    files = index.files

    @F.arrow_udf("rule string, verdict string")
    def match_longest_rule(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapped_files = (pa.memory_map(SparkFiles.get(name)) for name in files)
        shards = [
            pa.ipc.open_stream(file).read_next_batch()
            for file in mapped_files
            if file.size()
        ]
        for keys in batches:
            yield _lookup_rules(keys, shards, default)

    host, path = (
        F.coalesce(F.regexp_extract("url", URL_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns({"host": lower_ascii(host), "path": path})
    keyed = parsed.withColumn("rule", evaluate_once(_lookup_keys(index)))
    return with_struct_fields(keyed, match_longest_rule("rule"), ["rule", "verdict"])


def _host_labels(host: Column) -> Column:
    return F.split(host, r"\.")


def _digest(rule: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(rule), 64 - bits)


def _lookup_keys(index: RuleIndex) -> Column:
    """Build the candidate rules and their digests for a row's ``host`` and ``path``, shortest host first."""

    def filter_sizes(sizes: list[int], limit: Column) -> Column:
        return bind(
            limit,
            lambda max_size: F.filter(
                F.lit(sizes).cast("array<int>"), lambda size: size <= max_size
            ),
        )

    def append_path_prefixes(suffix: Column) -> Column:
        lengths = filter_sizes(index.path_lengths, F.length("path"))
        return F.transform(
            lengths, lambda length: F.concat(suffix, F.left("path", length))
        )

    label_counts = filter_sizes(index.label_counts, F.size(_host_labels(F.col("host"))))
    suffixes = F.transform(
        label_counts,
        lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n),
    )
    return F.transform(
        F.flatten(F.transform(suffixes, append_path_prefixes)),
        lambda rule: F.struct(
            rule.alias("rule"), _digest(rule, index.digest_bits).alias("digest")
        ),
    )


def _build_digest_file(entries: pa.Table) -> Iterator[pa.Table]:
    ordered = entries.drop_columns("shard").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, ordered.schema) as writer:
        writer.write_table(ordered)
    yield pa.table({"content": [sink.getvalue().to_pybytes()]})


def _lookup_rules(
    keys: pa.ListArray, shards: list[pa.RecordBatch], default: str
) -> pa.StructArray:
    flat_keys = keys.flatten()
    rules = flat_keys.field("rule")
    digests = numbers(flat_keys.field("digest"))
    verdicts = np.full(len(flat_keys), None, object)
    for shard in shards:
        shard_digests = shard["digest"].to_numpy()
        starts = np.searchsorted(shard_digests, digests)
        match_counts = np.searchsorted(shard_digests, digests, "right") - starts
        key_indices = range_ids(match_counts)
        entry_indices = range_positions(starts, match_counts)
        is_exact_match = numbers(
            pc.equal(rules.take(key_indices), shard["rule"].take(entry_indices))
        )
        verdicts[key_indices[is_exact_match]] = numbers(
            shard["verdict"].take(entry_indices[is_exact_match])
        )

    hits = np.flatnonzero(verdicts)
    rows = range_ids(list_lengths(keys))[hits]
    priority_order = np.lexsort(
        (-hits, -numbers(pc.utf8_length(rules.take(hits))), rows)
    )
    best_matches = priority_order[run_start_mask(rows[priority_order])]
    best_indices = np.full(len(keys), -1)
    best_indices[rows[best_matches]] = hits[best_matches]
    take_indices = pa.array(best_indices, mask=best_indices < 0)
    row_verdicts = pa.array(verdicts, pa.string()).take(take_indices).fill_null(default)
    return pa.StructArray.from_arrays(
        [rules.take(take_indices), row_verdicts], ["rule", "verdict"]
    )
