"""Quality rules as a ledger: measure each text once, and decide as often as the policy changes.

The ledger holds a document's measurements and one failure bit per rule. A policy is a mask over those bits, so
applying another version of it, or asking what a rule contributes, never reads a text again.
"""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawmill.llm.kernels import Groups, range_ids, range_sums, run_start_mask
from flawmill.llm.tasks import ensure_parallelism, with_struct_fields
from flawmill.llm.texts import Words, list_lengths, numbers, split_words, text_slices

REPEAT_NGRAM_SIZE = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Common English insults. Pass another list for other languages or a stricter standard.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "degenerate",
    "dimwit",
    "disgusting",
    "dumb",
    "dumbass",
    "halfwit",
    "idiot",
    "idiotic",
    "idiots",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "losers",
    "lowlife",
    "moron",
    "moronic",
    "morons",
    "nitwit",
    "pathetic",
    "scum",
    "scumbag",
    "slut",
    "stupid",
    "trash",
    "vermin",
    "whore",
    "worthless",
)

METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letter_words",
    "n_capital_words",
    "n_echo_words",
    "n_insults",
)


class QualityRule(NamedTuple):
    """``fails`` tells from the struct of measurements whether a document breaks the rule."""

    name: str
    fails: Callable[[Column], Column]


def _exceeds_percent(
    measurement: str, percent: float, whole: str = "n_words"
) -> Callable[[Column], Column]:
    return lambda measured: 100 * measured[measurement] > percent * measured[whole]


# A rule's bit is its place here. Stored ledgers depend on it, so new rules go at the end.
RULES = (
    QualityRule("too_short", lambda measured: measured["n_words"] < 10),
    QualityRule("repeated_passages", _exceeds_percent("n_repeat_words", 20)),
    QualityRule("symbols", _exceeds_percent("n_symbols", 10)),
    QualityRule("repeated_lines", _exceeds_percent("n_dup_lines", 50, "n_lines")),
    QualityRule(
        "short_words", lambda measured: measured["word_chars"] < 2 * measured["n_words"]
    ),
    QualityRule(
        "long_words", lambda measured: measured["word_chars"] > 15 * measured["n_words"]
    ),
    QualityRule(
        "few_letters",
        lambda measured: 2 * measured["n_letter_words"] < measured["n_words"],
    ),
    QualityRule("shouting", _exceeds_percent("n_capital_words", 50)),
    QualityRule("echoes", _exceeds_percent("n_echo_words", 30)),
    QualityRule("insults", _exceeds_percent("n_insults", 0.2)),
)


class QualityPolicy(NamedTuple):
    """The rules that reject a document, under a version that results can cite."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bits = {rule.name: 1 << place for place, rule in enumerate(RULES)}
        if unknown := set(self.rules) - bits.keys():
            raise ValueError(
                f"policy {self.version} names unknown rules: {sorted(unknown)}"
            )
        return sum(bits[name] for name in set(self.rules))

    def rejects(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) != 0


MINIMAL_POLICY = QualityPolicy("1", ("too_short", "repeated_passages"))
WELL_FORMED_POLICY = QualityPolicy(
    "2",
    (
        *MINIMAL_POLICY.rules,
        "symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "few_letters",
        "shouting",
        "echoes",
    ),
)
CURRENT_POLICY = QualityPolicy("3", (*WELL_FORMED_POLICY.rules, "insults"))


def evaluate_quality_rules(
    docs: DataFrame, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Add the measurements of ``text`` and ``failures``, the bits of the rules that it breaks, to every row.

    Words lie between ASCII white space, and ``word_chars`` counts their code points. ``n_lines`` counts lines with
    a word, and ``n_dup_lines`` those that equal an earlier line. ``n_repeat_words`` counts the words in windows of
    five words that occur twice or more, and ``n_echo_words`` those that equal the word before.

    A null or empty text measures 0 throughout and is too short. Texts of any length are measured whole. Every row
    is judged on its own, whether it is repeated or lacks an id. Columns named like a result are replaced.
    """
    measured = with_struct_fields(
        ensure_parallelism(docs), _metrics_column(insults), METRIC_NAMES
    )
    return measured.withColumn("failures", _failure_bitmask(F.struct(*METRIC_NAMES)))


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add ``kept`` and the ``policy_version`` that decided it."""
    return ledger.withColumns(
        {
            "kept": ~policy.rejects(F.col("failures")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """What each ``rule`` contributes, from one count per distinct set of failures.

    ``n_failed`` documents break it, and ``n_decided`` of them break no other rule of the policy. ``kept_with`` and
    ``kept_without`` are the documents that the policy keeps with the rule and without it. An empty ledger gives 0.
    """

    def documents(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def figures(rule: QualityRule, bit: int) -> Column:
        breaks_it = F.col("failures").bitwiseAND(bit) != 0
        passes_others = F.col("failures").bitwiseAND(policy.mask & ~bit) == 0
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.name in policy.rules).alias("in_policy"),
            documents(breaks_it).alias("n_failed"),
            documents(breaks_it & passes_others).alias("n_decided"),
            documents(~breaks_it & passes_others).alias("kept_with"),
            documents(passes_others).alias("kept_without"),
        )

    per_rule = F.array(*(figures(rule, 1 << place) for place, rule in enumerate(RULES)))
    return (
        ledger.groupBy("failures")
        .count()
        .agg(per_rule.alias("rules"))
        .select(F.inline("rules"))
    )


def filter_by_quality(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """The rows that the policy keeps, with all their columns unchanged."""
    ledger = evaluate_quality_rules(
        docs.select("text", F.struct("*").alias("document")), insults
    )
    return apply_policy(ledger, policy).where("kept").select("document.*")


def _failure_bitmask(measured: Column) -> Column:
    bits = [
        F.shiftleft(rule.fails(measured).cast("long"), place)
        for place, rule in enumerate(RULES)
    ]
    return reduce(operator.add, bits)


def _metrics_column(insults: Sequence[str]) -> Column:
    lexicon = pa.array([word.lower() for word in insults], pa.string())

    @F.arrow_udf(", ".join(f"{name} long" for name in METRIC_NAMES))
    def measure(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_metrics(texts[part], lexicon) for part in text_slices(texts)]
        )

    # Otherwise a filter on the result would get a copy of the call, and measure every text twice.
    return measure.asNondeterministic()(F.col("text").cast("string"))


def _compute_metrics(texts: pa.Array, lexicon: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    distinct = words.vocabulary
    n_lines, n_dup_lines = _line_counts(texts)
    measured = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(distinct)),
        "n_symbols": words.total(pc.count_substring_regex(distinct, SYMBOL_PATTERN)),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words),
        "n_letter_words": words.total(pc.match_substring_regex(distinct, r"\pL")),
        "n_capital_words": words.total(pc.utf8_is_upper(distinct)),
        "n_echo_words": range_sums(
            ~run_start_mask(range_ids(words.counts), words.ids), words.counts
        ),
        "n_insults": words.total(
            pc.is_in(
                pc.utf8_lower(pc.ascii_trim(distinct, string.punctuation)), lexicon
            )
        ),
    }
    return pa.StructArray.from_arrays(
        [measured[name] for name in METRIC_NAMES], METRIC_NAMES
    )


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = pc.split_pattern(texts.fill_null(""), "\n")
    lines = Words.of(parts.flatten(), list_lengths(parts))
    has_word = numbers(pc.match_substring_regex(lines.vocabulary, r"[^\x20\x09-\x0D]"))[
        lines.ids
    ]
    is_copy = has_word.copy()
    is_copy[Groups(range_ids(lines.counts), lines.ids).firsts()] = False
    return range_sums(has_word, lines.counts), range_sums(is_copy, lines.counts)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Windows grow a word at a time, and only those that still occur twice in their text grow further."""
    owners = range_ids(words.counts)
    starts = np.flatnonzero(
        owners[REPEAT_NGRAM_SIZE - 1 :] == owners[: 1 - REPEAT_NGRAM_SIZE]
    )
    known = [owners[starts], words.ids[starts]]
    for step in range(1, REPEAT_NGRAM_SIZE):
        windows = Groups(*known, words.ids[starts + step])
        recurs = windows.sizes()[windows.ids] > 1
        starts = starts[recurs]
        known = [windows.ids[recurs]]
    covered = np.zeros(len(owners), bool)
    for step in range(REPEAT_NGRAM_SIZE):
        covered[starts + step] = True
    return range_sums(covered, words.counts)
