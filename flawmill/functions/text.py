"""Text processing helpers that must behave consistently across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
UNICODE_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# String values that are parsed as boolean true.
TRUE_FLAGS = ("1", "true", "t", "yes", "y")

# Reserved HTML characters and their entities. The ampersand must come first to avoid double escaping.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def strip(text: Column | str, characters: str = UNICODE_WHITESPACE) -> Column:
    """Trim leading and trailing ``characters`` from the text."""
    return F.btrim(text, F.lit(characters))


def is_blank(text: Column | str, characters: str = UNICODE_WHITESPACE) -> Column:
    """Return true for null, empty or whitespace-only text."""
    return F.coalesce(strip(text, characters) == "", F.lit(True))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_truthy(flag: Column | str) -> Column:
    """Parse a free-text flag as a boolean, treating null as false."""
    return F.lower(strip(null_to_empty(flag))).isin(*TRUE_FLAGS)


def normalize_words(text: Column | str) -> Column:
    """Normalize text to lowercase ASCII alphanumeric words separated by single spaces."""
    # Lowercase last, because lowercasing maps a few non-ASCII characters, such as the Kelvin sign, to ASCII.
    return F.lower(F.trim(F.regexp_replace(text, r"\P{Alnum}+", " ")))


def words(text: Column | str) -> Column:
    """Split the output of :func:`normalize_words` into an array of words, keeping duplicates."""
    return F.array_remove(F.split(normalize_words(text), " "), "")


def extract_cwe_id(text: Column | str) -> Column:
    """Extract the digits of the first case-insensitive ``CWE-<n>`` match, or return null if there is none.

    The result is a string so that 007 and 7 remain distinct.
    """
    return F.regexp_substr(text, F.lit("(?i)(?<=CWE-)[0-9]+"))


def mask_url(url: Column | str) -> Column:
    """Strip the query string and fragment from an HTTP(S) URL, since signed URLs store their secrets there."""
    return F.regexp_replace(url, "(?s)^(https?://[^?#]*).*", "$1")


def escape_html(text: Column) -> Column:
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
