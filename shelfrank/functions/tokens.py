"""Expressions for comma-separated token strings: search strings and product names.

Features compare tokens exactly, with no trimming or case folding. Empty strings count as tokens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column | str) -> Column:
    """Split text into tokens, preserving order and duplicates."""
    return F.split(text, ",")


def token_set(text: Column | str) -> Column:
    """Return the distinct tokens, sorted so that equal sets give equal arrays."""
    return F.sort_array(F.array_distinct(tokens(text)))


def normalized_tokens(text: Column | str) -> Column:
    """Return distinct trimmed, lowercased tokens, for models that should ignore case and padding."""
    return F.array_distinct(F.split(F.lower(F.trim(text)), " *, *"))


def words(text: Column | str) -> Column:
    """Return non-empty tokens, trimmed and lowercased, preserving order and duplicates."""
    return F.array_remove(F.split(F.lower(F.trim(text)), " *, *"), "")


def token_count(text: Column | str) -> Column:
    """Count tokens, including duplicates; null if the text is null."""
    return F.array_size(tokens(text))


def set_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays: intersection size divided by union size."""
    return F.array_size(F.array_intersect(left, right)) / F.array_size(
        F.array_union(left, right)
    )


def token_jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two token strings; null if either is null."""
    return set_jaccard(tokens(left), tokens(right))
