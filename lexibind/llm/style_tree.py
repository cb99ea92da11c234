"""Main-text extraction with a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). A host's pages are
merged into one tree, where an element has low importance if both its layout and its content vary little across
pages. The tree is built by aggregation as a table with one row per element, so a host never has to fit in a
single task.

Entropy gives no signal for single-page hosts and cannot distinguish comments or rotating adverts from articles.
Class names and landmarks therefore also contribute to importance, with less weight as the page count grows.
"""

import re
from functools import partial
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lexibind.llm.batches import apply_arrow_batches
from lexibind.llm.dom import NO_HINT, Page, digest
from lexibind.llm.pruning import Element, classify_main_content
from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import stage

_PARSED_SCHEMA = """
    keys array<bigint>,
    styles array<bigint>,
    elements array<
        struct<
            parent: int, tag: string, hint: int, label: bigint,
            chars: int, link_chars: int, title_chars: int, subheading_chars: int
        >
    >,
    block_nodes array<int>,
    block_texts array<string>
"""
_GET_LENGTHS = attrgetter("chars", "link_chars", "title_chars", "subheading_chars")
_HOST_PATTERN = re.compile(
    r"\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#@]*+@)?([^/?#:\s]*+)"
)


def extract_main_text(
    pages: DataFrame, threshold: float = 0.4, use_hints: bool = True
) -> DataFrame:
    """Extract the main text from each page's full ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines.
    A subtree is pruned if its importance is below ``threshold`` times that of the page's core content.
    If ``use_hints`` is false, semantic hints from tags, roles and class names are ignored.

    Null or empty HTML yields empty text. A page without a host is treated as its own site. Duplicate rows are
    preserved and each counts as a page of its host. Other columns are not read, and empty input returns no rows.
    """
    parse_batch = partial(
        _parse_pages, to_arrow_type(StructType.fromDDL(_PARSED_SCHEMA)), use_hints
    )
    parsed = pages.select(
        "page_id",
        "url",
        apply_arrow_batches(parse_batch, _PARSED_SCHEMA, "url", "html").alias("page"),
    )
    parsed = stage(
        parsed.selectExpr("page_id", "url", "page.*", "xxhash64(page.keys) as layout")
    )
    scored = _importance_by_layout(parsed, _build_style_tree(parsed)).attach(
        parsed, "layout", name="site"
    )
    keep_mask = apply_arrow_batches(
        partial(_prune_pages, threshold),
        "array<boolean>",
        "elements",
        "site.importance",
    )
    return (
        scored.withColumn("kept", keep_mask)
        .selectExpr(
            "page_id",
            "url",
            r"array_join(filter(block_texts, (text, i) -> kept[block_nodes[i]]), '\n') text",
        )
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def _build_style_tree(parsed: DataFrame) -> DataFrame:
    """Compute two importance scores in [0, 1] for each element that appears on multiple pages of a host.

    ``presentation`` is the entropy of the element's styles. ``content`` is one minus the mean entropy of its
    blocks' distribution across pages. Both use the page count as the logarithm base.
    """
    style_counts = (
        parsed.selectExpr("inline(arrays_zip(keys, styles)) as (key, style)")
        .groupBy("key", "style")
        .count()
    )
    style_stats = style_counts.groupBy("key").agg(
        F.sum("count").alias("n_pages"),
        F.count("*").alias("n_styles"),
        F.expr("sum(count * ln(count)) / sum(count)").alias("style_repetition"),
    )
    blocks_sql = "transform(block_texts, (text, i) -> (keys[block_nodes[i]], xxhash64(text), length(text)))"
    # Deduplicate blocks within each page. Sorting avoids an all-pairs comparison.
    features = parsed.selectExpr(f"sort_array({blocks_sql}) as blocks").selectExpr(
        "inline(filter(blocks, (block, i) -> not block <=> get(blocks, i - 1))) as (key, feature, chars)"
    )
    feature_counts = features.groupBy("key", "feature", "chars").count()
    content_stats = feature_counts.groupBy("key").agg(
        F.expr("sum(chars * count * ln(count)) / sum(chars * count) as repetition")
    )
    return (
        style_stats.where("n_pages > 1")
        .join(content_stats, "key", "left")
        .selectExpr(
            "key",
            "n_pages",
            "n_styles",
            "round(1 - style_repetition / ln(n_pages), 6) as presentation",
            "round(1 - coalesce(repetition, 0) / ln(n_pages), 6) as content",
        )
    )


def _importance_by_layout(parsed: DataFrame, tree: DataFrame) -> Lookup:
    """Collect importance scores once per layout, since pages with the same elements need the same tree nodes."""
    layout_elements = parsed.selectExpr(
        "layout", "posexplode(keys) as (number, key)"
    ).distinct()
    scored_elements = Lookup(tree, "key").attach(
        layout_elements, "key", name="node", how="inner"
    )
    scores = F.struct(
        "number", "node.n_pages", "node.n_styles", "node.presentation", "node.content"
    )
    return Lookup(
        scored_elements.groupBy("layout").agg(
            F.collect_list(scores).alias("importance")
        ),
        "layout",
    )


def _parse_pages(
    returns: pa.DataType, use_hints: bool, urls: pa.Array, markups: pa.Array
) -> pa.Array:
    def parse_page(url: str | None, markup: str | None) -> tuple:
        page = Page(
            markup or "",
            site=_HOST_PATTERN.match((url or "").lower())[1] or digest(markup),
        )
        tag_hints = [
            (node.tag, node.hint) if use_hints else ("div", NO_HINT)
            for node in page.nodes
        ]
        return (
            [node.key for node in page.nodes],
            [node.style for node in page.nodes],
            [
                (node.parent, *tag_hint, node.label, *_GET_LENGTHS(node))
                for node, tag_hint in zip(page.nodes, tag_hints, strict=True)
            ],
            [node for node, _ in page.blocks],
            [text for _, text in page.blocks],
        )

    return pa.array(
        list(map(parse_page, urls.to_pylist(), markups.to_pylist())), returns
    )


def _prune_pages(threshold: float, pages: pa.Array, sites: pa.Array) -> pa.Array:
    def prune_page(elements: list[dict], importance: list[dict] | None) -> list[bool]:
        for scores in importance or ():
            elements[scores.pop("number")].update(scores)
        return classify_main_content(
            [Element(**element) for element in elements], threshold
        )

    return pa.array(
        list(map(prune_page, pages.to_pylist(), sites.to_pylist())),
        pa.list_(pa.bool_()),
    )
