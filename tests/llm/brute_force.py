"""Brute-force reference implementations of the operators. Documents are (doc_id, text) tuples."""

from __future__ import annotations

import base64
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from flawmill.llm.byte_bpe import SPLIT_PATTERN


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for j in range(5)
            }
        ),
    }


def repeats(docs: list[tuple], window_size: int) -> list[dict]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[start : start + window_size], doc_id)
    rows = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + window_size]] < doc_id
            ):
                removal_mask[start : start + window_size] = b"\1" * window_size
        rows.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": sum(removal_mask),
                "n_spans": sum(flag for flag, _ in groupby(removal_mask)),
                "kept": bytes(
                    byte for byte, flag in zip(data, removal_mask) if not flag
                ),
            }
        )
    return rows


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def components(docs: list[tuple], width: int, threshold: float) -> list[dict]:
    shingle_sets, (numer, denom) = [
        shingles(text, width) for _, text in docs
    ], Fraction(str(threshold)).as_integer_ratio()
    groups = [{idx} for idx in range(len(docs))]
    link_counts = Counter()
    for left, right in combinations(range(len(docs)), 2):
        smaller, larger = sorted((shingle_sets[left], shingle_sets[right]), key=len)
        if smaller and denom * len(smaller) >= numer * len(larger):
            overlap = len(smaller & larger)
            if denom * overlap >= numer * (len(smaller) + len(larger) - overlap):
                link_counts.update((left, right))
                if groups[left] is not groups[right]:
                    groups[left] |= groups[right]
                    for idx in groups[right]:
                        groups[idx] = groups[left]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[idx]),
            "component_id": min(
                (docs[i][0] for i in groups[idx] if docs[i][0] is not None),
                default=None,
            ),
            "n_links": link_counts[idx],
        }
        for idx, (doc_id, _) in enumerate(docs)
    ]


def unigram_scores(docs: list[tuple], is_held_out) -> list[dict]:
    tokenized = [
        (doc_id, [*split_words(ascii_lower(text)), None]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    return [
        {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in tokens
            ),
        }
        for doc_id, tokens in tokenized
    ]


def load_tiktoken_encoding(
    path: str, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(path.removeprefix("file://")).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
