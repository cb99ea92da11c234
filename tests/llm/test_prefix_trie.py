"""Tests for the prefix trie, checked against a reference table of all prefixes. All turns are synthetic."""

import random

import numpy as np
import pytest

from lexibind.llm.double_array import NO_PARENT, DoubleArray
from lexibind.llm.jobs import index_conversation_prefixes
from lexibind.llm.jobs_sql import CONVERSATION_PREFIXES
from lexibind.llm.prefix_trie import build_prefix_trie
from lexibind.llm.reports import list_trie_nodes
from tests.llm.plain_dialogues import (
    TURNS_SCHEMA,
    group_by_conversation,
    sha256,
    build_reference_trie,
)
from tests.llm.support import run_duckdb_query
from tests.support import to_multiset, create_df, read_table


def make_branching_turns(seed: int) -> list[tuple]:
    """Generate conversations that extend prefixes of earlier ones. About a third duplicate the first; most share a first turn."""
    rng = random.Random(seed)
    turn_options = [
        ("user", "é🙂"),
        ("user", ""),
        ("use", "r"),
        (None, None),
        ("bot", "yes"),
    ]
    conversations = [[("system", "Be kind"), *rng.choices(turn_options, k=8)]]
    for _ in range(240):
        branch = rng.choice(conversations)[: rng.randrange(12)] + rng.choices(
            turn_options, k=rng.randrange(5)
        )
        conversations.append(conversations[0] if rng.random() < 1 / 3 else branch)
    conv_ids = rng.sample(range(-50, 2000), len(conversations))
    return [
        (conv_ids[n], 3 * position or None, *turn)
        for n, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]


def test_double_array_has_one_slot_per_prefix_and_few_empty_slots():
    rng = random.Random(0)
    sequences = sorted(
        [int(rng.paretovariate(0.6)) % 500 for _ in range(rng.randrange(7))]
        for _ in range(3000)
    )
    trie, slots = DoubleArray.pack(sequences), {}
    codes = np.array([code for row in sequences for code in row])
    lengths = np.array(list(map(len, sequences)))
    for depth, (active_indices, _, nodes) in enumerate(trie.walk(codes, lengths), 1):
        slots |= {
            tuple(sequences[i][:depth]): node
            for i, node in zip(active_indices, nodes, strict=True)
        }
    assert (
        len(set(slots.values()))
        == len(slots)
        == (trie.check != NO_PARENT).sum()
        > len(trie.check) / 2
    )
    assert all(
        trie.check[node] == slots.get(prefix[:-1], 0) for prefix, node in slots.items()
    )
    with pytest.raises(KeyError):
        list(trie.walk(np.array([1, 777]), np.array([2])))


def test_builds_expected_trie_with_long_texts_duplicates_and_column_collisions(spark):
    long_text = "é" * 500_000
    rows = [(conv_id, 0, "user", long_text) for conv_id in (10, 9, 3, 3)]
    rows += [(4, 0, "user", f"{long_text[1:]}è"), (None, 0, "user", "lost")]
    turns = create_df(spark, TURNS_SCHEMA, rows).selectExpr(
        "*", "1 as position", "2 as band", "3 as symbol"
    )
    trie = build_prefix_trie(
        turns,
        conversations=create_df(spark, "conv_id int", [(1,), (1,), (3,), (None,)]),
    )
    assert to_multiset(list_trie_nodes(trie)) == to_multiset(
        [
            (1, 0, None, 5, 2, 2, 2_000_000, sha256("1")),
            (3, 1, 1, 3, 1, 1, 2_000_000, sha256("9,10")),
            (3, 2, 3, 1, 0, 1, 0, sha256("3")),
            (4, 1, 1, 1, 0, 1, 0, sha256("4")),
        ]
    )
    assert to_multiset(trie.endings) == to_multiset(
        [(1, 1), (3, 3), (4, 4), (9, 9), (10, 9)]
    )


@pytest.mark.parametrize(("shard_turns", "band_turns"), [(60, 40), (2, 1), (25, 3)])
def test_nodes_match_reference_for_any_shard_and_band_size(
    spark, shard_turns, band_turns
):
    rows = make_branching_turns(seed=shard_turns)
    trie = build_prefix_trie(
        create_df(spark, TURNS_SCHEMA, rows),
        shard_turns=shard_turns,
        band_turns=band_turns,
    )
    assert to_multiset(list_trie_nodes(trie)) == to_multiset(
        build_reference_trie(group_by_conversation(rows))
    )


def test_handles_conversations_exceeding_task_limit_without_broadcasts(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("lexibind.llm.dialogues.MAX_TURNS_PER_TASK", 50)
    lengths = {1: 300, 2: 300, 3: 128, 4: 20}
    rows = [
        (n, turn, "user", f"{turn} {n * (turn > 200)}")
        for n, length in lengths.items()
        for turn in range(length)
    ]
    trie = build_prefix_trie(
        create_df(spark, TURNS_SCHEMA, rows), shard_turns=100, band_turns=32
    )
    assert to_multiset(list_trie_nodes(trie)) == to_multiset(
        build_reference_trie(group_by_conversation(rows))
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    assert to_multiset(
        build_prefix_trie(create_df(spark, TURNS_SCHEMA, rows)).nodes, "depth n_convs"
    ) == to_multiset([(0, 2), (1, 2), (2, 2)])


def test_sample_conversations_match_reference_and_sql(spark, sample_dir):
    rows = [tuple(turn.values()) for turn in read_table(sample_dir, "conversations")]
    sql_result = to_multiset(
        run_duckdb_query(CONVERSATION_PREFIXES, sample_dir, "conversations")[1]
    )
    assert (
        to_multiset(index_conversation_prefixes(spark, sample_dir))
        == to_multiset(build_reference_trie(group_by_conversation(rows)))
        == sql_result
    )


def test_empty_input_produces_no_nodes(spark):
    assert list_trie_nodes(
        build_prefix_trie(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
