"""Pure-Python leak detection that compares a text with every benchmark item at every offset. Assumes ASCII text."""

import re
from functools import cache
from itertools import combinations

from lexibind.llm.templates import (
    NAME,
    NUMBER,
    NUMBER_WORDS,
    SENTENCE_STARTERS,
    SLOTS,
    UNIT,
    UNIT_ABBREVIATIONS,
    UNIT_WORDS,
)

UNITS = {*UNIT_ABBREVIATIONS, *UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)}


@cache
def read(text: str) -> tuple[list[str], list[str]]:
    """Tokenise ``text`` and return its template and lowercase tokens."""
    kinds, tokens = [], []
    for separator, word in re.findall(r"(\W*)([A-Za-z]+|[0-9]+(?:[.,][0-9]+)*)", text):
        token = word.lower()
        kind = (
            NUMBER
            if word[0].isdigit() or token in NUMBER_WORDS
            else UNIT if token in UNITS else token
        )
        kind = (
            NAME
            if kind == token
            and re.match("[A-Z][a-z]", word)
            and word not in SENTENCE_STARTERS
            else kind
        )
        if (
            [kind] == kinds[-1:] == [NAME]
            and not separator.strip(" ")
            and tokens[-1].count(" ") < 2
        ):
            tokens[-1] += f" {token}"
        else:
            kinds.append(kind)
            tokens.append(token)
    return kinds, tokens


def wording(tokens: list[str]) -> tuple:
    return tokens[0].split()[-1], *tokens[1:-1], tokens[-1].split()[0]


def compute_overlap(text: str, item: str) -> tuple[int, int, bool]:
    """Return (item tokens covered by consistent windows, total item tokens, whether any such window is reworded)."""
    (text_kinds, text_tokens), (item_kinds, item_tokens) = read(text), read(item)
    width = min(8, len(item_tokens))
    covered = set()
    ngrams = set()
    starts = range(len(item_tokens) - width + 1)

    def windows_match(start: int, text_start: int) -> bool:
        item_window = item_kinds[start : start + width]
        text_window = text_kinds[text_start : text_start + width]
        if all(
            3 * sum(kind in SLOTS for kind in window) > 2 * width
            for window in (item_window, text_window)
        ):
            return wording(item_tokens[start : start + width]) == wording(
                text_tokens[text_start : text_start + width]
            )
        return item_window == text_window

    def slots_conflict(i: int, j: int, offset: int) -> bool:
        same_in_item = item_tokens[i] == item_tokens[j]
        same_in_text = text_tokens[i + offset] == text_tokens[j + offset]
        return (
            item_kinds[i] == item_kinds[j]
            and same_in_item != same_in_text
            and (same_in_item or item_kinds[i] == NAME)
        )

    for offset in range(-len(item_tokens), len(text_tokens)):
        aligned = [
            i
            for i in starts
            if 0 <= i + offset <= len(text_tokens) - width
            and windows_match(i, i + offset)
        ]
        slots = {
            i
            for start in aligned
            for i in range(start, start + width)
            if item_kinds[i] in SLOTS
        }
        slots -= {
            i
            for i in slots & {0, len(item_tokens) - 1}
            if item_kinds[i] == NAME and " " in item_tokens[i] + text_tokens[i + offset]
        }
        conflicts = {
            i
            for pair in combinations(slots, 2)
            if slots_conflict(*pair, offset)
            for i in pair
        }
        for start in aligned:
            if conflicts.isdisjoint(positions := range(start, start + width)):
                covered.update(positions)
                ngrams.add(wording([text_tokens[i + offset] for i in positions]))
    return (
        len(covered),
        len(item_tokens),
        not ngrams <= {wording(item_tokens[start : start + width]) for start in starts},
    )


def search(text: str, items: list[str]) -> tuple:
    """Return the leak detection results for one text. Each item's ID is its index in ``items``."""

    def normalise(passage: str) -> str:
        return f" {' '.join(read(passage)[1])} "

    leaks, n_short_items = [], 0
    for item in set(items):
        if len(read(item)[0]) < 5:
            n_short_items += normalise(item) in normalise(text)
            continue
        for n_covered, n_tokens, is_reworded in (
            compute_overlap(text, variant)
            for variant in {item, item.lower(), item.upper()}
        ):
            if n_covered >= 13 or n_covered / n_tokens >= 0.7:
                rank = -n_covered, is_reworded or n_covered < n_tokens, n_tokens
                leaks.append(
                    (rank, items.index(item), is_reworded, n_covered / n_tokens)
                )
    _, item_id, is_reworded, coverage = min(leaks, default=(None, None, False, 0.0))
    return (
        bool(leaks),
        len({leak[1] for leak in leaks}),
        item_id,
        coverage,
        is_reworded,
        n_short_items,
    )
