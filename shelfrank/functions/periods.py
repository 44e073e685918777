"""Day and month labels for reports and directory names, with a placeholder for null dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDATED = "undated"


def format_day(date: Column | str = "event_date") -> Column:
    """Format a date as yyyy-MM-dd, or 'undated' if it is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(UNDATED))


def format_month(date: Column | str = "event_date") -> Column:
    """Format a date as yyyy-MM, or 'undated' if it is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit(UNDATED))
