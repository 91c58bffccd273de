"""License detection as an exact set-similarity join of text blocks and templates, using only built-in functions.

A block matches a template if it contains at least a given fraction of the template's distinct words. Words are
ordered by ascending block frequency across the corpus. If a match requires ``o`` of a template's ``n`` words, three
filters prune candidate pairs with no false negatives (Xiao et al., 2008):

* prefix: the rarest shared word is among the template's first ``n - o + 1``, so only those are indexed;
* length: the block contains at least ``o`` words from the template vocabulary;
* position: at least ``o`` of the block's words come at or after that shared word.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawmill.functions.arrays import bind, evaluate_once
from flawmill.functions.text import null_to_empty
from flawmill.llm.ascii import lower_ascii
from flawmill.llm.license_templates import PHRASES, TEMPLATES
from flawmill.llm.tasks import stored, ensure_parallelism

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast to every executor, so cap their total word count.
MAX_TEMPLATE_WORDS = 1_000_000

LabeledTexts = Sequence[tuple[str, str]]


class LicenseScan:
    """Scan the ``text`` column once for ``templates`` and ``phrases``, both given as (label, text) pairs.

    Blocks overlap by 50% and are sized so that a template with 25% more words still fits entirely in one block.

    Null or empty text yields no words or labels, and long text is not truncated. Rows are scanned independently,
    including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: LabeledTexts = TEMPLATES,
        phrases: LabeledTexts = PHRASES,
        threshold: float = 0.9,
    ) -> None:
        self._templates = _tokenize_labeled_texts(templates)
        self._phrases = _tokenize_labeled_texts(phrases)
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (
            not 0
            < sum(len(words) for _, words in self._templates)
            <= MAX_TEMPLATE_WORDS
        ):
            raise ValueError(f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words")
        self._threshold = Fraction(str(threshold))
        self._vocabulary = sorted(
            {word for _, words in self._templates for word in words}
        )
        self.stride = math.ceil(1.25 * max(len(words) for _, words in self._templates))

        words = F.regexp_extract_all(
            lower_ascii(null_to_empty("text")), F.lit(WORD_PATTERN), 0
        )
        tokenized = ensure_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", evaluate_once(words).alias("words")
        )
        self._documents = stored(
            tokenized.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                F.size("words").cast("long").alias("n_words"),
                self._phrase_places(F.col("words")).alias("places"),
                self._blocks(F.col("words")).alias("blocks"),
            )
        )

    def matches(self) -> DataFrame:
        """Return each match's ``doc_id``, block offset (``first_word``), ``template``, ``label`` and ``containment``."""
        return self._matches().drop("row")

    def summary(self) -> DataFrame:
        """Return one summary row per document.

        ``n_base`` counts phrase matches, ``first_word`` and ``last_word`` are the word offsets of the first and last
        of them, and ``base_labels`` lists their labels. ``labels`` also includes the labels of matched templates.
        ``score`` is the highest containment: 1 if a phrase matches, and 0 if nothing matches.
        """
        template_matches = (
            self._matches()
            .groupBy("row")
            .agg(
                F.collect_set("label").alias("matched"),
                F.max("containment").alias("containment"),
            )
        )
        phrase_labels = F.col("places.label")
        template_labels = F.coalesce("matched", F.array())
        return self._documents.join(template_matches, "row", "left").select(
            "doc_id",
            "n_words",
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places.start").cast("long").alias("first_word"),
            F.array_max("places.start").cast("long").alias("last_word"),
            _join_labels(phrase_labels).alias("base_labels"),
            _join_labels(F.concat(phrase_labels, template_labels)).alias("labels"),
            F.coalesce(
                F.when(F.size("places") > 0, 1.0), "containment", F.lit(0.0)
            ).alias("score"),
        )

    def _phrase_places(self, words: Column) -> Column:
        def match_phrase(label: str, phrase: list[str], starts: Column) -> Column:
            match_starts = F.filter(
                starts,
                lambda start: F.slice(words, start + 1, len(phrase)) == F.lit(phrase),
            )
            return F.transform(
                match_starts,
                lambda start: F.struct(
                    start.alias("start"), F.lit(label).alias("label")
                ),
            )

        first_words = [phrase[0] for _, phrase in self._phrases]
        candidate_starts = F.array_compact(
            F.transform(
                words, lambda word, start: F.when(word.isin(first_words), start)
            )
        )
        empty = F.array().cast("array<struct<start: int, label: string>>")
        return bind(
            candidate_starts,
            lambda starts: F.concat(
                empty, *(match_phrase(*entry, starts) for entry in self._phrases)
            ),
        )

    def _blocks(self, words: Column) -> Column:
        """Return each block's distinct words. Words in no template are dropped, as they cannot add to an overlap."""

        def slice_half_block(start: Column) -> Column:
            return F.filter(
                F.slice(words, start, self.stride),
                lambda word: word.isin(self._vocabulary),
            )

        def merge_adjacent(halves: Column) -> Column:
            return F.transform(
                halves,
                lambda half, i: F.array_union(
                    half, F.coalesce(F.get(halves, i + 1), half)
                ),
            )

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(self.stride)
        )
        return bind(F.transform(starts, slice_half_block), merge_adjacent)

    def _rarest_first(self) -> list[str]:
        """Sort the vocabulary by ascending block frequency. Only one count per template word is collected."""
        block_words = self._documents.select(
            F.explode(F.flatten("blocks")).alias("word")
        )
        frequencies = dict(block_words.groupBy("word").count().collect())
        return sorted(self._vocabulary, key=lambda word: frequencies.get(word, 0))

    def _prefix_index(self, spark: SparkSession, word_order: list[str]) -> DataFrame:
        rank = {word: i for i, word in enumerate(word_order)}
        templates = [
            {
                "label": label,
                "wanted": distinct_words,
                "needed": math.ceil(self._threshold * len(distinct_words)),
            }
            for label, words in self._templates
            for distinct_words in [sorted(set(words), key=rank.get)]
        ]
        schema = "array<struct<label: string, wanted: array<string>, needed: int>>"
        template_array = F.from_json(F.lit(json.dumps(templates)), schema)
        rows = (
            spark.range(1)
            .select(F.posexplode(template_array).alias("template", "entry"))
            .select("template", "entry.*")
        )
        return rows.withColumn(
            "word",
            F.explode(F.slice("wanted", 1, F.size("wanted") - F.col("needed") + 1)),
        )

    def _matches(self) -> DataFrame:
        word_order = self._rarest_first()
        index = self._prefix_index(self._documents.sparkSession, word_order)
        blocks = self._documents.select(
            "row", "doc_id", F.posexplode("blocks").alias("block", "held")
        )
        prefix_filtered = blocks.withColumn("word", F.explode("held")).join(
            F.broadcast(index), "word"
        )
        length_filtered = prefix_filtered.where(F.size("held") >= F.col("needed"))
        # array_intersect preserves the order of its first argument.
        position = F.array_position(
            F.array_intersect(F.split(F.lit(" ".join(word_order)), " "), "held"),
            F.col("word"),
        )
        position_filtered = length_filtered.where(
            F.size("held") - position + 1 >= F.col("needed")
        )
        overlap = F.array_intersect("wanted", "held")
        verified = position_filtered.where(
            (F.size(overlap) >= F.col("needed")) & (F.get(overlap, 0) == F.col("word"))
        )
        return verified.select(
            "row",
            "doc_id",
            (F.col("block").cast("long") * self.stride).alias("first_word"),
            "template",
            "label",
            (F.size(overlap) / F.size("wanted")).alias("containment"),
        )


def _tokenize_labeled_texts(labeled_texts: LabeledTexts) -> list[tuple[str, list[str]]]:
    tokenized = [
        (label, re.findall(WORD_PATTERN, text.encode().lower().decode()))
        for label, text in labeled_texts
    ]
    if not all(words for _, words in tokenized):
        raise ValueError("every template and phrase needs a word")
    return tokenized


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
