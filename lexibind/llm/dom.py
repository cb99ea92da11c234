"""Parse a possibly malformed HTML page into layout nodes and text blocks in linear time."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Boilerplate hints, weakest to strongest: none; an id that may just be a section anchor; an ambiguous class name that
# articles also use; a typical boilerplate class or id; a boilerplate tag or role.
NO_HINT, ANCHOR_HINT, VAGUE_HINT, NAME_HINT, TAG_HINT = range(5)

# Tags that start a text block, tags that also define the layout, and void tags, which never have content.
TEXT_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary tbody td tfoot "
    "th thead tr".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section table ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open tags it implicitly closes, since HTML makes their end tags optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
    "footer header login masthead menu modal nav navbar navigation newsletter pager pagination popup promo replies "
    "share sidebar signup sponsored subscribe toolbar topbar widget".split()
)
WEAK_BOILERPLATE_WORDS = frozenset(
    "advertising aside consent copyright disclaimer discussion foot gdpr notice recommended related reply sharing "
    "skip social sponsor".split()
)

SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())

# Every alternative matches up to its terminator or the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]++|[A-Z]++")
_DIGITS = re.compile(r"[0-9]++")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,}+;?|&#0{100,}+[0-9]*+;?")


@dataclass
class Node:
    """A layout element. Elements with the same DOM path share a ``key`` across the pages of a host."""

    key: int
    parent: int
    tag: str
    hint: int = NO_HINT
    label: int = 0  # Hash of the tag and class.
    name: str = ""  # The class attribute, falling back to the id.
    chars: int = 0  # Character count of the node's own blocks, excluding descendants.
    link_chars: int = 0
    title_chars: int = 0
    subheading_chars: int = 0
    precedes_headings: bool = False
    children: Counter = field(default_factory=Counter)

    @property
    def style(self) -> int:
        """Hash of the node's distinct child labels, which identifies its layout."""
        return digest(*self.children)


class _OpenElement(NamedTuple):
    """An unclosed element on the parser stack, with the state inherited from its ancestors."""

    tag: str
    node: int
    block_tag: str
    is_link: bool
    is_mute: bool


def digest(*parts: object) -> int:
    """Return a hash that is stable across processes and fits a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(repr(parts).encode()) >> 1


class Page:
    """A parsed page with ``nodes`` in document order, root first, and ``blocks`` as (node index, text) pairs.

    Plain paragraphs, headings and list items are blocks of their enclosing node, because classifying them
    individually would drop sentences from articles. Those with a class, id or hint become nodes, except subheadings,
    which stay with their section. Cells of a table that opens before any heading also become nodes, because such a
    table is used for page layout.
    """

    def __init__(self, markup: str, site: object):
        self.nodes = [Node(digest(site), parent=-1, tag="body")]
        self.blocks: list[tuple[int, str]] = []
        self._stack = [_OpenElement("", 0, "", is_link=False, is_mute=False)]
        self._open_tags = Counter()
        self._pending: list[str] = []
        self._has_heading = False
        position = int(markup.startswith("\N{ZERO WIDTH NO-BREAK SPACE}"))
        for token in _MARKUP.finditer(markup):
            self._add_text(markup[position : token.start()])
            position = token.end()
            tag = (token["tag"] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if token["end"]:
                self._end(tag)
            else:
                self._start(tag, token["attributes"])
        self._add_text(markup[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block:
            self._end_block()
        if tag in VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        while is_block and (open_block := self._stack[-1].block_tag) in (
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._end(open_block)
        parent = self._stack[-1]
        in_content = bool(self._open_tags["article"] or self._open_tags["main"])
        effective_tag, name, hint = _classify_element(tag, attributes, in_content)
        node_index = parent.node
        is_layout_cell = (
            tag == "td" and self.nodes[node_index].precedes_headings and not in_content
        )
        needs_own_node = hint == TAG_HINT or (name and tag not in SUBHEADINGS)
        if tag in LAYOUT_TAGS or is_layout_cell or (is_block and needs_own_node):
            node_index = self._add_node(parent.node, effective_tag, name, hint)
        self._has_heading |= tag in ("h1", "h2")
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        skip_text = parent.is_mute or (not is_block and hint == TAG_HINT)
        self._stack.append(
            _OpenElement(
                tag,
                node_index,
                tag if is_block else parent.block_tag,
                is_link,
                skip_text,
            )
        )
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in TEXT_TAGS or tag in LAYOUT_TAGS:
            self._end_block()
        target_depth = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > target_depth:
            self._open_tags[self._stack.pop().tag] -= 1

    def _add_node(self, parent: int, tag: str, name: str, hint: int) -> int:
        parent_node = self.nodes[parent]
        label = (tag, _DIGITS.sub("", name))
        parent_node.children[label] += 1
        key = digest(parent_node.key, label, parent_node.children[label])
        node = Node(
            key,
            parent,
            tag,
            hint,
            digest(tag, name),
            name,
            precedes_headings=not self._has_heading,
        )
        self.nodes.append(node)
        return len(self.nodes) - 1

    def _add_text(self, raw_text: str) -> None:
        element = self._stack[-1]
        if raw_text and not element.is_mute:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._pending.append(text)
            node = self.nodes[element.node]
            n_chars = len(text.strip())
            node.chars += n_chars
            node.link_chars += n_chars * element.is_link
            node.title_chars += n_chars * (element.block_tag == "h1")
            node.subheading_chars += n_chars * (element.block_tag in SUBHEADINGS)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            element = self._stack[-1]
            self.blocks.append((element.node, text))
            # A name like ``market-share`` that matches its section heading describes the topic, not the layout.
            if (
                element.block_tag in SUBHEADINGS
                and (node := self.nodes[element.node]).hint == NAME_HINT
            ):
                node.hint = (
                    ANCHOR_HINT
                    if _words(node.name) == _words(text) and " " in text
                    else NAME_HINT
                )
        self._pending.clear()


def _classify_element(
    tag: str, attributes: str, in_content: bool
) -> tuple[str, str, int]:
    """Return an element's tag (or landmark role), its class or id, and its boilerplate hint."""
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    role = attrs.get("role", "").lower()
    effective_tag = role if role in ("article", "main") else tag
    # A header inside the main content holds the content's title, not the site's.
    exempt = {"header"} if in_content else set()
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
    class_words, id_words = (
        _words(attrs.get(attribute, "")) - exempt for attribute in ("class", "id")
    )
    if (
        is_hidden
        or role in BOILERPLATE_ROLES
        or (tag in BOILERPLATE_TAGS and tag not in exempt)
    ):
        hint = TAG_HINT
    elif tag == "form" or (class_words | id_words) & BOILERPLATE_WORDS:
        hint = NAME_HINT
    else:
        hint = (
            VAGUE_HINT
            if class_words & WEAK_BOILERPLATE_WORDS
            else ANCHOR_HINT if id_words & WEAK_BOILERPLATE_WORDS else NO_HINT
        )
    return effective_tag, attrs.get("class") or attrs.get("id", ""), hint


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}
