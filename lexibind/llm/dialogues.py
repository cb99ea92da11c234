"""Running totals over conversation turns, including conversations too long for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibind.llm.repeats import find_frequent_values, totals_in_ranges

# Conversations with up to this many turns are sorted in one task. This affects partitioning, not the results.
MAX_TURNS_PER_TASK = 1000


def split_by_length(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``turns`` into conversations with at most ``max_turns`` rows and longer ones (None if there are none)."""
    if long_conv_lookup := find_frequent_values(turns, "conv_id", more_than=max_turns):
        return long_conv_lookup.unmatched(turns, "conv_id"), long_conv_lookup.matched(
            turns, "conv_id"
        )
    return turns, None


def totals_in_one_task(
    turns: DataFrame,
    within: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running ``totals`` partitioned by ``within`` and sorted by ``order``. Each group must fit in one task."""
    running_window = (
        Window.partitionBy(*within)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return turns.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )


def with_position(turns: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add each turn's 1-based ``position`` within its conversation, sorted by ``order``."""
    short_df, long_df = split_by_length(turns, MAX_TURNS_PER_TASK)
    totals_args = (["conv_id"], order, {"position": F.lit(1)})
    numbered_df = totals_in_one_task(short_df, *totals_args)
    return (
        numbered_df
        if long_df is None
        else numbered_df.unionByName(totals_in_ranges(long_df, *totals_args))
    )
