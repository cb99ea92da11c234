"""Provenance tracking that allows alias matches to be rolled back.

A match overwrites the imported name with the preferred one, so if an alias proves wrong, a recode cannot tell which
rows matched it or recover their original values. Matched rows therefore record both in a struct column that is null
in all other rows. A rollback then needs only a scan and a lookup, with no join to the imported data. Once a table
has that column, every job that matches aliases populates it in the same step as the match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.schemas import BIGINT, MUTABLE_COLUMNS, SCHEMAS, TEXT

# Holds the alias's ``match_name``, the ``org_id`` it resolved to, and the original ``imported`` values.
TRACE_COLUMN = "coded_through"


def with_empty_trace(df: DataFrame, table: str) -> DataFrame:
    """Set ``TRACE_COLUMN`` to a typed null on ``org_mentions`` or ``study_places`` rows."""
    imported_schema = StructType(
        [SCHEMAS[table][name] for name in _get_overwritten_columns(table)]
    )
    trace_schema = (
        StructType()
        .add("match_name", TEXT)
        .add("org_id", BIGINT)
        .add("imported", imported_schema)
    )
    return df.withColumn(TRACE_COLUMN, F.lit(None).cast(trace_schema))


def build_trace_updates(df: DataFrame, table: str, match_name: str) -> dict[str, str]:
    """Build the trace update for an alias match, even if the id is unchanged; empty without ``TRACE_COLUMN``.

    An existing trace is preserved, since only the first one holds the imported values.
    """
    imported_cols = ", ".join(_get_overwritten_columns(table))
    trace_expr = f"struct({match_name} as match_name, hit.org_id as org_id, struct({imported_cols}) as imported)"
    return (
        {TRACE_COLUMN: f"coalesce({TRACE_COLUMN}, {trace_expr})"}
        if TRACE_COLUMN in df.columns
        else {}
    )


def find_stale_alias_matches(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the traced rows whose alias no longer resolves to the recorded id.

    Adds a ``misled`` struct with the ``match_name``, ``old_org_id`` and ``reason``: 'withdrawn' if the name
    is no longer a usable alias, otherwise 'redirected'.
    """
    alias = F.col(f"{TRACE_COLUMN}.match_name")
    old_id = F.col(f"{TRACE_COLUMN}.org_id")
    reason = F.when(F.isnull("hit"), "withdrawn").otherwise("redirected")
    return (
        vocabulary.organisation_by_alias.attach(
            df.filter(F.isnotnull(TRACE_COLUMN)),
            f"{TRACE_COLUMN}.match_name",
            name="hit",
        )
        .filter(~old_id.eqNullSafe(F.col("hit.org_id")))
        .withColumn(
            "misled",
            F.struct(alias, reason.alias("reason"), old_id.alias("old_org_id")),
        )
        .drop("hit")
    )


def restore_imported_values(df: DataFrame, table: str) -> DataFrame:
    """Restore traced rows to their imported values and clear the trace. Role merges are not reverted."""
    imported_values = {
        name: F.col(f"{TRACE_COLUMN}.imported.{name}")
        for name in _get_overwritten_columns(table)
    }
    return with_empty_trace(df.withColumns(imported_values), table)


def _get_overwritten_columns(table: str) -> list[str]:
    return [name for name in MUTABLE_COLUMNS[table] if name != "contrib_type_id"]
