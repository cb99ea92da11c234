"""Brute-force reference implementations of the text and graph algorithms."""

import unicodedata
from collections.abc import Hashable, Iterable
from itertools import groupby


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def trigram_similarity(left: str, right: str) -> float:
    left_grams, right_grams = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (left, right)
    )
    return (
        len(left_grams & right_grams) / len(left_grams | right_grams)
        if left_grams | right_grams
        else 0.0
    )


def words(text: str) -> list[str]:
    runs = groupby(text.lower(), key=lambda char: char.isalpha() or char.isdecimal())
    return ["".join(run) for is_word, run in runs if is_word]


def normalise_text(text: str) -> str:
    return "".join(words(unicodedata.normalize("NFD", text.lower())))


def connected_components[T: Hashable](
    nodes: Iterable[T], edges: Iterable[tuple[T, T]]
) -> dict[T, set[T]]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return components
