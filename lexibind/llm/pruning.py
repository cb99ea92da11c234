"""Map a page onto its site's style tree and prune low-importance subtrees."""

from collections.abc import Sequence
from operator import mul
from typing import NamedTuple

from lexibind.llm.dom import ANCHOR_HINT, NAME_HINT, NO_HINT, TAG_HINT, VAGUE_HINT

# Decay factor, per additional style of an element, for the weight of its children's importance relative to its own.
ATTENUATION = 0.9

# Floor that keeps text length relevant when a site's pages are identical and every importance would be zero.
MIN_IMPORTANCE = 1e-3

# Importance multiplier per boilerplate hint for a subtree seen on only one page. A name alone never drops it below
# the typical threshold. A tag or role is an explicit signal from the author that the element is not content.
HINT_WEIGHTS = {
    NO_HINT: 1.0,
    ANCHOR_HINT: 0.8,
    VAGUE_HINT: 0.7,
    NAME_HINT: 0.5,
    TAG_HINT: 0.0,
}

# Multipliers used when the structure confirms the name hint. A widget is a form or other element with a boilerplate
# name that is not a section of body text. A note is a short element with a vague name and no heading.
WIDGET_WEIGHT = 0.1
NOTE_WEIGHT = 0.3
MAX_NOTE_CHARS = 160

# Multipliers for elements outside the main content, as declared by landmarks or inferred from the title's position.
OUTSIDE_LANDMARK_WEIGHT = 0.1
OUTSIDE_TITLED_BRANCH_WEIGHT = 0.2

# The exponent on an element's weight decays from 1 towards this value as the element appears on more pages.
# It stays above 0 because comments and rotating ads have as much entropy as articles.
LASTING_TRUST = 0.5

# Fractions of a page's non-link text at which an element with a boilerplate name is treated as a content wrapper,
# and the fraction of the page's weight that a landmark without the title needs to count as main content.
WRAPPER_SHARE_WITH_TITLE = 0.5
WRAPPER_SHARE = 0.9
LANDMARK_SHARE = 1 / 3

# Without landmarks, the main content is the smallest subtree with the title and this fraction of the page's weight.
TITLED_BRANCH_SHARE = 0.5


class Element(NamedTuple):
    """A DOM node with the style tree's statistics for its position. A position seen only once counts as important."""

    parent: int
    tag: str
    hint: int
    label: int
    chars: int
    link_chars: int
    title_chars: int
    subheading_chars: int
    n_pages: int = 1
    n_styles: int = 1
    presentation: float = 1.0
    content: float = 1.0

    @property
    def plain_chars(self) -> int:
        """The length of the element's own text, excluding links."""
        return self.chars - self.link_chars

    @property
    def trust_in_hints(self) -> float:
        """The exponent on hint weights: 1 for a position with no statistics, decreasing as more pages contain it."""
        return LASTING_TRUST + (1 - LASTING_TRUST) / self.n_pages**0.5


def classify_main_content(elements: Sequence[Element], threshold: float) -> list[bool]:
    """Return whether each element's own text is main content. Parents must precede their children.

    An element's importance is its content entropy, discounted by link density and markup hints. A subtree is pruned
    if its composite importance is below ``threshold`` times that of the page's core, the element with the most
    important text. The path to the core is never pruned, so duplicates of a page cannot cause it to be emptied.
    """
    name_weights = _compute_name_weights(elements)
    text_scores = [
        max(element.content, MIN_IMPORTANCE)
        * (element.plain_chars + element.link_chars / 100)
        for element in elements
    ]
    is_likely_content = [weight > HINT_WEIGHTS[NAME_HINT] for weight in name_weights]
    position_weights = _compute_position_weights(
        elements, list(map(mul, text_scores, is_likely_content))
    )
    weights = list(
        map(
            pow,
            map(mul, name_weights, position_weights),
            (element.trust_in_hints for element in elements),
        )
    )
    is_eligible = [weight >= threshold for weight in weights]

    in_article = _propagate_flags(
        elements, [element.tag == "article" for element in elements]
    )
    prose_shares = list(map(_prose_share, elements, in_article, name_weights))
    raw_importance = [
        share * max(element.content, MIN_IMPORTANCE)
        for share, element in zip(prose_shares, elements, strict=True)
    ]
    core_idx = max(
        range(len(elements)),
        key=lambda idx: is_eligible[idx]
        * weights[idx]
        * text_scores[idx]
        * prose_shares[idx],
    )
    own_importance = [
        weight * min(value, raw_importance[core_idx])
        for weight, value in zip(weights, raw_importance, strict=True)
    ]
    cutoff = threshold * raw_importance[core_idx]
    contains_core = _sum_subtrees(
        elements, [idx == core_idx for idx in range(len(elements))]
    )
    composite = _compute_composite_importance(
        elements, own_importance, list(map(mul, is_eligible, prose_shares))
    )
    is_pruned = _propagate_flags(
        elements,
        [
            value < cutoff and not has_core
            for value, has_core in zip(composite, contains_core)
        ],
    )
    return [
        value > 0 and value >= cutoff and not pruned
        for value, pruned in zip(own_importance, is_pruned, strict=True)
    ]


def _prose_share(element: Element, in_article: bool, name_weight: float) -> float:
    """Return the fraction of an element's text that counts as prose rather than links.

    Articles can be link-heavy, so links there only penalise elements that have a boilerplate name and are mostly links.
    """
    share = element.plain_chars / max(element.chars, 1)
    return share if not in_article else min(2 * share, 1) if name_weight < 1 else 1


def _compute_composite_importance(
    elements: Sequence[Element], own_importance: list[float], include_mask: list[float]
) -> list[float]:
    """Combine each element's style entropy with the length-weighted importance of its contents, bottom-up.

    Text where ``include_mask`` is 0 is dropped regardless, so it does not lower the importance of its ancestors.
    """
    chars = [
        element.chars if included else 0
        for element, included in zip(elements, include_mask, strict=True)
    ]
    weighted_sums = [
        value * length for value, length in zip(own_importance, chars, strict=True)
    ]
    composite = [0.0] * len(elements)
    for idx, element in reversed(list(enumerate(elements))):
        subtree_weight = ATTENUATION ** (element.n_styles - 1)
        composite[idx] = (
            1 - subtree_weight
        ) * element.presentation + subtree_weight * weighted_sums[idx] / max(
            chars[idx], 1
        )
        if idx:
            weighted_sums[element.parent] += composite[idx] * chars[idx]
            chars[element.parent] += chars[idx]
    return composite


def _compute_name_weights(elements: Sequence[Element]) -> list[float]:
    """Return the minimum hint weight on the path to each element, ignoring content wrappers like ``has-sidebar``."""
    in_boilerplate_tag = _propagate_flags(
        elements, [element.hint == TAG_HINT for element in elements]
    )

    def sum_content_subtrees(values: list[int]) -> list[float]:
        return _sum_subtrees(
            elements,
            [
                0 if excluded else value
                for excluded, value in zip(in_boilerplate_tag, values, strict=True)
            ],
        )

    chars = sum_content_subtrees([element.plain_chars for element in elements])
    title_chars = sum_content_subtrees([element.title_chars for element in elements])
    landmark_counts = sum_content_subtrees(
        [element.tag in ("article", "main") for element in elements]
    )

    def wraps_content(idx: int) -> bool:
        if not title_chars[0]:
            return (
                landmark_counts[idx] == landmark_counts[0] > 0
                and chars[idx] >= WRAPPER_SHARE * chars[0]
            )
        return title_chars[idx] == title_chars[0] and (
            landmark_counts[idx] > 0 or chars[idx] > WRAPPER_SHARE_WITH_TITLE * chars[0]
        )

    heading_chars = sum_content_subtrees(
        [element.subheading_chars for element in elements]
    )
    hints = [
        NO_HINT if element.hint < TAG_HINT and wraps_content(idx) else element.hint
        for idx, element in enumerate(elements)
    ]
    is_likely_boilerplate = _propagate_flags(
        elements, [hint >= NAME_HINT for hint in hints]
    )
    last_section_by_parent = {
        element.parent: idx
        for idx, element in enumerate(elements)
        if heading_chars[idx] and not is_likely_boilerplate[idx]
    }

    def get_hint_weight(idx: int, element: Element) -> float:
        # A section of body text has a heading and is followed by a sibling section.
        is_section = (
            element.tag != "form"
            and heading_chars[idx]
            and idx < last_section_by_parent.get(element.parent, 0)
        )
        is_note = (
            element.tag != "section"
            and not heading_chars[idx]
            and chars[idx] <= MAX_NOTE_CHARS
        )
        if hints[idx] == NAME_HINT and not is_section:
            return WIDGET_WEIGHT
        return (
            NOTE_WEIGHT
            if hints[idx] == VAGUE_HINT and is_note
            else HINT_WEIGHTS[hints[idx]]
        )

    weights = [1.0]
    for idx, element in enumerate(elements[1:], 1):
        weights.append(min(get_hint_weight(idx, element), weights[element.parent]))
    return weights


def _compute_position_weights(
    elements: Sequence[Element], text_scores: list[float]
) -> list[float]:
    """Return a weight of 1 for elements in the main content region and a lower weight for the rest.

    The region consists of the ``article`` or ``main`` landmarks that contain the title or enough of the text. It
    falls back to the subtree with the title plus its following siblings with the same label, then to the whole page.
    """

    def build_region_weights(is_root: list[bool], outside_weight: float) -> list[float]:
        return [
            1 if is_inside else outside_weight
            for is_inside in _propagate_flags(elements, is_root)
        ]

    title_scores = _sum_subtrees(
        elements,
        [
            min(element.title_chars, score)
            for element, score in zip(elements, text_scores)
        ],
    )
    text_scores = _sum_subtrees(elements, text_scores)
    for scores, threshold in (
        (title_scores, 0),
        (text_scores, LANDMARK_SHARE * text_scores[0]),
    ):
        for landmark in ("article", "main"):
            landmark_scores = [
                score * (element.tag == landmark)
                for element, score in zip(elements, scores, strict=True)
            ]
            if sum(landmark_scores) > threshold:
                return build_region_weights(
                    [score > 0 for score in landmark_scores], OUTSIDE_LANDMARK_WEIGHT
                )
    threshold = TITLED_BRANCH_SHARE * (text_scores[0] - title_scores[0])
    content_idx = max(
        (
            idx
            for idx, title_score in enumerate(title_scores)
            if title_score and text_scores[idx] - title_score > threshold
        ),
        default=0,
    )
    content_root = elements[content_idx]
    is_matching_sibling = [
        (other.parent, other.label) == (content_root.parent, content_root.label)
        and other.tag != "td"
        for other in elements
    ]
    return build_region_weights(
        [False] * content_idx + [True] + is_matching_sibling[content_idx + 1 :],
        OUTSIDE_TITLED_BRANCH_WEIGHT,
    )


def _sum_subtrees(elements: Sequence[Element], values: list[float]) -> list[float]:
    """Return the sum of ``values`` over each element's subtree."""
    totals = list(values)
    for idx in range(len(elements) - 1, 0, -1):
        totals[elements[idx].parent] += totals[idx]
    return totals


def _propagate_flags(elements: Sequence[Element], flags: list[bool]) -> list[bool]:
    """Return whether each element or any of its ancestors is flagged."""
    flags = list(flags)
    for idx in range(1, len(elements)):
        flags[idx] |= flags[elements[idx].parent]
    return flags
