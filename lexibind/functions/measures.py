"""Aggregates and arithmetic whose results do not depend on row order, floating point or the time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_struct(*columns: str) -> Column:
    """Aggregate each group to a struct of ``columns`` from its first row, ordered by those columns with nulls last.

    All values come from the same row. Unlike a window function, this allows partial aggregation before the shuffle.
    """
    min_expr = (
        f"min(struct({', '.join(f'{name} is null, {name}' for name in columns)}))"
    )
    return F.expr(
        f"struct({', '.join(f'{min_expr}.{name} as {name}' for name in columns)})"
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to the one with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded half up to one decimal using integer arithmetic, or null if ``denominator`` is 0."""
    return (
        F.expr(f"(2000 * {numerator} + {denominator}) div nullif(2 * {denominator}, 0)")
        / 10
    )


def timestamp_literal(timestamp: datetime) -> str:
    """Format ``timestamp`` as a SQL ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return f"timestamp_ntz '{timestamp.isoformat()}'"
