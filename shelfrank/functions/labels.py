"""Relevance labels derived from an impression's `clicked`, `viewed` and `purchased` flags.

In both labels a click takes precedence over a purchase, so 2 means purchased without a click.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def relevance() -> Column:
    """Return the training label: 1 if clicked or viewed, else 2 if purchased, else 0."""
    return F.expr("CASE WHEN clicked OR viewed THEN 1 WHEN purchased THEN 2 ELSE 0 END")


def judgment() -> Column:
    """Return the evaluation label (ignores views): 1 if clicked, else 2 if purchased, else 0."""
    return F.expr("CASE WHEN clicked THEN 1 WHEN purchased THEN 2 ELSE 0 END")
