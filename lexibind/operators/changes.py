"""Change detection for rows updated by coding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_stored_snapshot(df: DataFrame) -> DataFrame:
    """Snapshot each row in a ``stored`` struct column, so changes can be detected without a join."""
    return df.withColumn("stored", F.struct("*"))


def differs_from_stored(*columns: str) -> Column:
    """Return whether any of ``columns`` has changed since ``with_stored_snapshot``, using null-safe equality."""
    return ~F.struct(*columns).eqNullSafe(
        F.struct(*(f"stored.{name}" for name in columns))
    )
