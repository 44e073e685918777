"""Expressions for parsing and validating result lists and scoring items within them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.schema import MISSING

# Matches a whole comma-separated entry of 1 to 18 ASCII digits, which always fits in a bigint.
_ID_ENTRY_PATTERN = "(?<![^,])[0-9]{1,18}+(?![^,])"

# Patterns for invalid entries, keyed by reason. The first matching pattern determines the reason.
_INVALID_ENTRY_PATTERNS = {
    "empty": "",
    "missing": MISSING,
    "too_long": "[0-9]+",
    "padded": r"[ \t\r\n]*[0-9]{1,18}[ \t\r\n]*",
    "malformed": "(?s).*",
}


def parse_result_ids(result_items: Column | str = "result_items") -> Column:
    """Parse a result list into item ids in rank order. Keeps duplicates, drops invalid entries."""
    return F.regexp_extract_all(result_items, F.lit(_ID_ENTRY_PATTERN), 0).cast(
        "array<bigint>"
    )


def has_invalid_entry(result_items: Column | str = "result_items") -> Column:
    """Return whether a result list has any entry that `parse_result_ids` would drop."""
    return F.regexp_like(result_items, F.lit(f"(?<![^,])(?!{_ID_ENTRY_PATTERN})"))


def invalid_entry_reason(entry: Column | str) -> Column:
    """Return the reason a result list entry is invalid, or null if it is a valid item id."""
    reason_exprs = (
        F.when(F.regexp_like(entry, F.lit(rf"\A(?:{pattern})\z")), reason)
        for reason, pattern in _INVALID_ENTRY_PATTERNS.items()
    )
    return F.when(has_invalid_entry(entry), F.coalesce(*reason_exprs))


def position_discount(position: str = "position") -> Column:
    """Return the logarithmic NDCG discount for a list position, starting at 1 for the top."""
    return 1 / F.log2(F.col(position) + 2)


def rank_score(position: Column | str, last_position: Column | str) -> Column:
    """Normalize a position to a score from 1 (top) to 0 (bottom); null for single-item lists."""
    return 1 - F.try_divide(position, last_position)


def relative_price(price: Column | str, highest_price: Column | str) -> Column:
    """Return the fraction by which `price` is below `highest_price`; null if the latter is 0."""
    return 1 - F.try_divide(price, highest_price)
