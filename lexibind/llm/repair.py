"""Repair conversations so that each has an optional system turn followed by user/assistant pairs.

Conversations are split into segments of a few turns. For multi-segment conversations, the auction algorithm computes
each segment's state transition costs, and a tree aggregation finds the optimal states at the segment boundaries.
Each segment is then repaired independently. The result is identical to a single search over the whole conversation,
but no task holds more than one segment's text. Python UDFs receive only one character per turn.
"""

from collections.abc import Callable
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lexibind.llm import auction
from lexibind.llm.batches import apply_arrow_batches
from lexibind.llm.dialogues import split_by_length, totals_in_one_task, totals_in_ranges
from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import owns_scratch, stage

FAULTS = ("blank", "duplicate", "truncated")

# Fan-in of the tree aggregation: the number of segments, or runs of segments, combined into one row.
RUNS_PER_CHAIN = 256

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TRANSITIONS_SCHEMA = "array<array<array<bigint>>>"
_EDITS_SCHEMA = "array<struct<edit: string, cost: int, place: int, role: string>>"


@owns_scratch
def repair_conversations(turns: DataFrame, segment_turns: int = 32) -> DataFrame:
    """Compute the minimum-cost repair of each conversation, returning one row per ``segment``.

    Each turn is assigned the first fault that applies: ``blank`` (whitespace only), ``duplicate`` (same role and text
    as an earlier turn) or ``truncated`` (does not end in one of ``.!?``). Keeping a turn costs 0, switching its role
    1, deleting it 2 and inserting an empty turn 5. Blank and duplicate turns must be deleted, and retaining a
    truncated turn costs an extra 5. Roles are compared by first letter. Cost ties are broken by the alphabetical
    order of the edits' initials. ``segment_turns`` sets the segment size and does not affect the repair.

    Pass the result to ``get_repaired_turns`` or ``build_repair_report``. Turns are ordered by ``turn`` (nulls first),
    then by role and text; duplicate rows count as separate turns. A null role or text is treated as empty, and texts
    are never shortened. Only ``conv_id``, ``turn``, ``role`` and ``text`` are read. Rows with a null ``conv_id`` are
    dropped, and empty input returns no rows.
    """
    coalesced_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    short_df, long_df = split_by_length(
        turns.where("conv_id is not null").select("conv_id", "turn", *coalesced_cols),
        segment_turns,
    )
    segments = _segment_short_conversations(short_df)
    if long_df is not None:
        segments = segments.unionByName(
            _segment_long_conversations(long_df, segment_turns)
        )
    return stage(_repair_segments(segments))


def get_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return repaired turns with their ``edit`` and original ``turn``; ``segment`` and ``step`` define their order."""
    exploded = segments.select(
        "conv_id", "segment", F.posexplode("repaired").alias("step", "repaired")
    )
    return exploded.select("conv_id", "segment", "step", "repaired.*")


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Summarise each conversation's faults, repair ``cost`` and edit initials (``audit``).

    ``gaps`` counts missing turn numbers, ``illegal`` counts adjacent role pairs other than system/user, user/assistant
    and assistant/user, and each fault has its own count column. The aggregation collects only a few bytes per turn.
    """
    sum_cols = [*FAULTS, "illegal", "cost"]
    segment_summary = F.struct(
        "segment", "first_turn", "last_turn", "first_initial", "last_initial", "audit"
    )
    aggregated = segments.groupBy("conv_id").agg(
        (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_numbers")).alias(
            "gaps"
        ),
        *(F.sum(name).alias(name) for name in sum_cols),
        F.sort_array(F.collect_list(segment_summary)).alias("parts"),
    )

    def count_boundaries_sql(condition: str) -> str:
        return f"size(filter(parts, (next, i) -> {condition.replace('before.', 'get(parts, i - 1).')}))"

    is_illegal = "before.last_initial || next.first_initial not in ('su', 'ua', 'au')"
    return aggregated.selectExpr(
        "conv_id",
        f"coalesce(gaps + {count_boundaries_sql('before.last_turn = next.first_turn')}, 0) as gaps",
        *FAULTS,
        f"illegal + {count_boundaries_sql(is_illegal)} as illegal",
        "cost",
        "array_join(parts.audit, '') as audit",
    )


def _with_turn_positions(
    turns: DataFrame, add_running_totals: Callable[..., DataFrame]
) -> DataFrame:
    return add_running_totals(
        turns,
        ["conv_id"],
        [F.col("turn"), F.col("role"), F.col("text")],
        {"position": F.lit(1)},
    )


def _segment_short_conversations(turns: DataFrame) -> DataFrame:
    """Build one segment per short conversation, using a single shuffle."""
    first_position = F.min("position").over(
        Window.partitionBy("conv_id", "role", "text")
    )
    segment_cols = {
        "is_repeat": F.col("position") > first_position,
        "segment": F.lit(0).cast("bigint"),
        "is_last": F.lit(True),
    }
    segments = _build_segments(
        _with_turn_positions(turns, totals_in_one_task).withColumns(segment_cols)
    )
    return segments.withColumns(
        {"entry": F.lit(auction.START), "exit": F.lit(auction.FINISHED)}
    )


def _segment_long_conversations(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments and attach each segment's optimal entry and exit states."""
    numbered = stage(
        _with_turn_positions(turns, totals_in_ranges).withColumn(
            "digest", F.md5("text")
        )
    )
    dedup_keys = ["conv_id", "role", "digest"]
    occurrences = numbered.groupBy(*dedup_keys).agg(
        F.min("position").alias("first"), F.count("*").alias("n_uses")
    )
    flagged = (
        numbered.transform(
            Lookup(occurrences.where("n_uses > 1"), *dedup_keys).attach,
            *dedup_keys,
            name="uses",
        )
        .transform(
            Lookup(numbered.groupBy("conv_id").count(), "conv_id").attach,
            "conv_id",
            name="whole",
        )
        .withColumn("is_repeat", F.col("position") > F.col("uses.first"))
        .withColumn("is_last", F.col("position") == F.col("whole.count"))
        .withColumn("segment", F.expr(f"(position - 1) div {segment_turns}"))
    )
    segments = stage(_build_segments(flagged))
    transition_costs = _apply_row_udf(
        auction.crossings, _TRANSITIONS_SCHEMA, "pattern", remember=True
    ).alias("crossings")
    states = _resolve_boundary_states(
        segments.select("conv_id", "segment", transition_costs)
    )
    return (
        Lookup(states, "conv_id", "segment")
        .attach(segments, "conv_id", "segment", name="states")
        .select(*segments.columns, "states.*")
    )


def _build_segments(turns: DataFrame) -> DataFrame:
    """Collect each segment's ``turns`` with their faults, and encode them as a ``pattern`` for the auction solver."""
    trimmed = F.rtrim("text", F.lit(_WHITE_SPACE))
    is_complete = trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    fault = (
        F.when(trimmed == "", "blank")
        .when(F.col("is_repeat"), "duplicate")
        .when(~is_complete, "truncated")
    )
    role_initial = F.expr("if(left(role, 1) in ('s', 'u', 'a'), left(role, 1), 'o')")
    turn_struct = F.struct(
        "position",
        "turn",
        "role",
        "text",
        fault.alias("fault"),
        role_initial.alias("initial"),
    )

    def encode_turn(turn: Column) -> Column:
        role_code = F.when(turn.fault.isNull(), turn.initial).when(
            turn.fault == "truncated", F.upper(turn.initial)
        )
        return role_code.otherwise(auction.UNUSABLE)

    end_marker = F.when(F.col("is_last"), auction.END_MARK)
    return (
        turns.groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            F.max("is_last").alias("is_last"),
        )
        .withColumn(
            "pattern", F.concat_ws("", F.transform("turns", encode_turn), end_marker)
        )
    )


def _resolve_boundary_states(runs: DataFrame) -> DataFrame:
    """Find each run's ``entry`` and ``exit`` state by recursively merging runs into one, then resolving top-down."""
    sorted_transitions = F.sort_array(F.collect_list(F.struct("segment", "crossings")))[
        "crossings"
    ]
    grouped = runs.groupBy(
        "conv_id", F.expr(f"segment div {RUNS_PER_CHAIN}").alias("chain")
    )
    chains = stage(
        grouped.agg(sorted_transitions.alias("runs")).withColumnRenamed(
            "chain", "segment"
        )
    )
    if chains.where("segment > 0").isEmpty():
        resolved = chains.withColumns(
            {"entry": F.lit(auction.START), "exit": F.lit(auction.FINISHED)}
        )
    else:
        merged_runs = chains.select(
            "conv_id",
            "segment",
            _apply_row_udf(auction.chained, _TRANSITIONS_SCHEMA, "runs").alias(
                "crossings"
            ),
        )
        resolved = chains.join(
            _resolve_boundary_states(merged_runs).hint("merge"), ["conv_id", "segment"]
        )
    return (
        resolved.withColumn(
            "states",
            _apply_row_udf(
                auction.states_between, "array<int>", "runs", "entry", "exit"
            ),
        )
        .selectExpr(
            "conv_id",
            "segment",
            "states",
            "posexplode(slice(states, 2, size(states))) as (place, exit)",
        )
        .selectExpr(
            "conv_id",
            f"segment * {RUNS_PER_CHAIN} + place as segment",
            "states[place] as entry",
            "exit",
        )
    )


def _repair_segments(segments: DataFrame) -> DataFrame:
    repaired_turn_sql = """named_struct(
        'turn', turns[step.place].turn,
        'role', coalesce(step.role, turns[step.place].role),
        'text', coalesce(turns[step.place].text, ''),
        'edit', step.edit
    )"""
    return segments.withColumn(
        "edits",
        _apply_row_udf(
            _compute_edits, _EDITS_SCHEMA, "pattern", "entry", "exit", remember=True
        ),
    ).selectExpr(
        "conv_id",
        "segment",
        "segment = 0 and is_last as is_whole",
        "bigint(array_min(turns.turn)) as first_turn",
        "bigint(array_max(turns.turn)) as last_turn",
        "size(array_distinct(array_compact(turns.turn))) as n_numbers",
        "turns[0].initial as first_initial",
        "element_at(turns, -1).initial as last_initial",
        *(
            f"size(filter(turns, turn -> turn.fault = '{fault}')) as {fault}"
            for fault in FAULTS
        ),
        "regexp_count(array_join(turns.initial, ''), '(?!su|ua|au).(?=.)') as illegal",
        "aggregate(edits, 0, (total, step) -> total + step.cost) as cost",
        "array_join(edits.edit, '') as audit",
        f"transform(filter(edits, step -> step.edit <> '{auction.DELETE}'), step -> {repaired_turn_sql}) as repaired",
    )


def _compute_edits(pattern: str, entry: int, exit_state: int) -> list[tuple]:
    """Return each edit with its cost, turn index (None for inserts) and assigned role (None if unchanged)."""
    edits = []
    for arc in auction.find_shortest_path(pattern, entry, exit_state):
        turn_index = (
            None if arc.edit == auction.INSERT else arc.head // auction.N_STATES - 1
        )
        role = "user" if arc.state == auction.AFTER_USER else "assistant"
        if arc.edit:
            edits.append(
                (
                    arc.edit,
                    arc.cost,
                    turn_index,
                    role if arc.edit in (auction.INSERT, auction.REROLE) else None,
                )
            )
    return edits


def _apply_row_udf(
    func: Callable, return_type: str, *columns: str, remember: bool = False
) -> Column:
    """Apply ``func`` row-wise. ``remember`` memoises per batch, which helps as most conversations share few patterns."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        row_func = cache(func) if remember else func
        return pa.array(
            list(map(row_func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_arrow_batches(process_batch, return_type, *columns)
