"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def pushdown_barrier(*columns: Column) -> Column:
    """Project named `columns` so that downstream filters reuse their computed values.

    Predicate pushdown inlines projected expressions into the filter, re-evaluating them for
    every reference. A single-row generator blocks pushdown only for filters on these columns.
    """
    return inline(array(struct(*columns)))
