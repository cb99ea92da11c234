"""Pure-Python reference implementations of conversation repair and indexing, plus a test data generator."""

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import add

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def generate_messy_turns(
    seed: int, n_conversations: int, max_turns: int = 12
) -> list[tuple]:
    """Generate synthetic turns with numbering gaps, ties, duplicates, nulls, invalid roles and truncated text."""
    rng, turns = random.Random(seed), []
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "tool", "", None]
    texts = [
        "Yes.",
        "Why? \n",
        "Ça va 🙂!",
        "cut o",
        "no\N{NO-BREAK SPACE}",
        "",
        " \t",
        None,
    ]
    for conv_id in rng.sample(
        range(-n_conversations // 4, n_conversations), n_conversations
    ):
        for turn in range(rng.randint(1, max_turns)):
            turn_number = rng.choice([turn] * 8 + [turn - 1, turn + 3, None])
            text = (
                rng.choice(texts)
                if rng.random() < 0.5
                else f"Line {rng.randrange(max_turns)}."
            )
            turns += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    return turns


def group_by_conversation(turns: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Map each conversation ID to its sorted (turn number, role, text) tuples."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(rows, key=lambda row: (row[0] is not None, row))
        for conv_id, rows in grouped.items()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, applies in checks.items() if applies), None)
        )
        seen.add((role, text))
    return faults


def _enumerate_edits(
    turn: tuple, fault: str | None
) -> Iterator[tuple[int, str, tuple]]:
    """Yield the cost, operation code and resulting turns for each possible edit of a turn."""
    _, role, text = turn
    yield 2, "D", ()
    if fault in (None, "truncated"):
        for cost, op, new_role in (
            (0, "K", role),
            (1, "R", "user"),
            (1, "R", "assistant"),
        ):
            yield cost + 5 * bool(fault), op, ((new_role, text),)


def repair_by_brute_force(turns: list[tuple]) -> tuple[int, str]:
    """Return the cost and audit string of the cheapest repair with at most one insertion per gap."""
    gap_edits = [(0, "", ()), (5, "I", (("user", ""),)), (5, "I", (("assistant", ""),))]
    repairs = gap_edits
    for turn, fault in zip(turns, detect_faults(turns), strict=True):
        for edits in (list(_enumerate_edits(turn, fault)), gap_edits):
            repairs = [
                tuple(map(add, repair, edit)) for repair in repairs for edit in edits
            ]
    candidates = (
        (cost, audit, "".join(role[:1] or "?" for role, _ in output))
        for cost, audit, output in repairs
    )
    return min(
        (cost, audit)
        for cost, audit, roles in candidates
        if re.fullmatch("(s?(ua)+)?", roles)
    )


def repair_by_dynamic_programming(turns: list[tuple]) -> tuple:
    """Compute a conversation's repair report by backward DP over its turns. The state is the last role's initial."""
    faults = detect_faults(turns)
    transitions = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}

    def relax_insertions(best: dict) -> dict:
        for state in ["u", "a", "u", "s", ""]:
            role = "assistant" if state == "u" else "user"
            cost, audit, output = best[role[0]]
            candidate = (cost + 5, f"I{audit}", ((role, ""), *output))
            best[state] = min(best.get(state, candidate), candidate)
        return best

    best = relax_insertions({"": (0, "", ()), "a": (0, "", ())})
    for turn, fault in reversed(list(zip(turns, faults, strict=True))):
        options = defaultdict(list)
        for state, allowed in transitions.items():
            for cost, op, output in _enumerate_edits(turn, fault):
                next_state = output[0][0][:1] if output else state
                if not output or next_state in allowed:
                    options[state].append(
                        (
                            cost + best[next_state][0],
                            op + best[next_state][1],
                            output + best[next_state][2],
                        )
                    )
        best = relax_insertions(
            {state: min(candidates) for state, candidates in options.items()}
        )
    cost, audit, output = best[""]
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(faults.count(fault) for fault in ("blank", "duplicate", "truncated")),
        sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        ),
        cost,
        audit,
        sha256("\n".join(f"{role}:{text}" for role, text in output)),
    )


def build_reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build the trie nodes by enumerating every prefix of every conversation."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn[1:] for turn in turns)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    leaf_counts = defaultdict(int)
    bytes_saved = defaultdict(int)
    for prefix, conv_ids in members.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            bytes_saved[prefix[:depth]] += (
                (len(conv_ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    return [
        (
            *(conv_ids[0], len(prefix), members[prefix[:-1]][0] if prefix else None),
            *(
                len(conv_ids),
                len(children[prefix]),
                leaf_counts[prefix],
                bytes_saved[prefix],
            ),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if len(conversations[conv_id]) == len(prefix)
                )
            ),
        )
        for prefix, conv_ids in members.items()
    ]
