"""Tests for conversation repair against brute-force and dynamic programming references. All turns are synthetic."""

from itertools import product

import pytest

from lexibind.llm.auction import FINISHED, START, find_shortest_path
from lexibind.llm.jobs import audit_conversations, mend_conversations
from lexibind.llm.repair import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from lexibind.llm.reports import audit_repairs
from tests.llm.plain_dialogues import (
    TURNS_SCHEMA,
    group_by_conversation,
    generate_messy_turns,
    repair_by_dynamic_programming,
    repair_by_brute_force,
)
from tests.support import to_multiset, create_df, read_table


def expected_reports(turns: list[tuple]):
    return to_multiset(
        (conv_id, *repair_by_dynamic_programming(rows))
        for conv_id, rows in group_by_conversation(turns).items()
    )


def test_auction_algorithm_finds_first_minimum_cost_repair():
    for pattern in (
        "".join(letters)
        for length in range(4)
        for letters in product("suaoxUA", repeat=length)
    ):
        texts = [
            "" if letter == "x" else f"{n}{'.' * letter.islower()}"
            for n, letter in enumerate(pattern)
        ]
        turns = [
            (0, letter.lower(), text)
            for letter, text in zip(pattern, texts, strict=True)
        ]
        path = find_shortest_path(f"{pattern}$", START, FINISHED)
        actual = sum(arc.cost for arc in path), "".join(arc.edit for arc in path)
        assert (
            actual
            == repair_by_brute_force(turns)
            == repair_by_dynamic_programming(turns)[5:7]
        ), pattern


def test_repair_handles_long_text_and_column_collisions(spark):
    long_text = "word " * 400_000 + "end."
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi!"),
        (1, "user", "Hi!"),
        (2, "user", long_text),
        (5, "user", None),
    ]
    rows = [
        *((1, *row) for row in rows),
        (2, None, "system", "Go."),
        (2, None, "user", "Now?"),
        (None, 0, "user", "x"),
    ]
    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "7 as position", "8 as segment", "9 as pattern"
    )
    segments = repair_conversations(turns)
    assert to_multiset(build_repair_report(segments)) == to_multiset(
        [(1, 2, 1, 1, 0, 3, 5, "KKDRD"), (2, 0, 0, 0, 0, 0, 2, "RR")]
    )
    assert to_multiset(
        get_repaired_turns(segments).filter("conv_id = 1"), "step turn role text edit"
    ) == to_multiset(
        [
            (0, 0, "system", "Be brief.", "K"),
            (1, 1, "user", "Hi!", "K"),
            (2, 2, "assistant", long_text, "R"),
        ]
    )


@pytest.mark.parametrize("segment_turns", [1, 5, 32])
def test_repairs_match_dynamic_programming_across_segment_sizes(spark, segment_turns):
    rows = generate_messy_turns(
        seed=segment_turns, n_conversations=200, max_turns=max(14, 2 * segment_turns)
    )
    turns = create_df(spark, TURNS_SCHEMA, rows)
    assert to_multiset(
        audit_repairs(repair_conversations(turns, segment_turns), turns)
    ) == expected_reports(rows)


def test_skewed_conversation_is_chained_hierarchically(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("lexibind.llm.repair.RUNS_PER_CHAIN", 8)
    rows = [
        (7, i // 2, *row[2:])
        for i, row in enumerate(
            generate_messy_turns(3, n_conversations=10, max_turns=300)
        )
    ]
    rows += [(7, None, "user", "Again.")] * 300 + [(8, 0, "user", "Alone.")]
    turns = create_df(spark, TURNS_SCHEMA, rows)
    segments = repair_conversations(turns, segment_turns=8)
    assert to_multiset(audit_repairs(segments, turns)) == expected_reports(rows)
    assert segments.count() > len(rows) / 8


def test_sample_conversations_alternate_roles_after_repair(spark, sample_dir):
    rows = [tuple(turn.values()) for turn in read_table(sample_dir, "conversations")]
    assert to_multiset(audit_conversations(spark, sample_dir)) == expected_reports(rows)
    repaired_df = mend_conversations(spark, sample_dir).selectExpr(
        "conv_id", "100 * segment + step as turn", "role", "text"
    )
    assert (
        build_repair_report(repair_conversations(repaired_df))
        .filter("illegal + duplicate > 0")
        .isEmpty()
    )


def test_no_turns(spark):
    segments = repair_conversations(create_df(spark, TURNS_SCHEMA, []))
    assert get_repaired_turns(segments).isEmpty()
    assert to_multiset(
        audit_repairs(segments, spark.range(1).toDF("conv_id"))
    ) == to_multiset([(0, *repair_by_dynamic_programming([]))])
