"""Build the benchmark search index: token windows and families of items that share boilerplate.

A shared instruction, or a template used to generate thousands of questions, would otherwise join every text that
contains it to every one of those items. Items that match a text only on such boilerplate are indistinguishable for
that text, so it is compared with a single representative row that carries the item count.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexibind.llm.templates import (
    NAME,
    SLOTS,
    extract_windows,
    tokens,
    with_match_key,
    words,
)
from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_running_totals
from lexibind.sources.scratch import stage

# Windows shared by more items than this are boilerplate ("stock"). This affects the join strategy, not the results.
MAX_ITEMS_PER_WINDOW = 16

# Hash that identifies one case variant (``reading``) of an item.
TARGET_HASH_SQL = "xxhash64(item, reading)"


class TemplateFamilies(NamedTuple):
    """The windows of a benchmark that contains boilerplate, split by join strategy.

    A *family* groups case variants with equivalent boilerplate windows. A *cohort* groups items whose variants have
    the same families and lengths, so on boilerplate alone a text matches either all of them or none.
    """

    own: DataFrame  # Windows that occur in only a few items.
    stock: DataFrame  # All remaining (boilerplate) windows.
    quotes: DataFrame  # Per variant with only boilerplate windows: its ``item`` and its rarest ``wording``.
    stand_ins: DataFrame  # Boilerplate windows of each family's shortest variant, with the family as ``target``.
    cohorts: DataFrame  # Per ``cohort`` and ``reading``: its ``family``, ``n_tokens`` and ``n_members``.
    members: DataFrame  # Per ``item``: its ``cohort`` and its ``rank`` within that cohort, ordered by id.


def build_item_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Return the token windows and their ``slots`` for each distinct benchmark text (``item``).

    Names are detected by capitalisation, so the lowercase and uppercase variants of each item are indexed too. An
    item with fewer than ``min_item_tokens`` tokens produces a single verbatim window.
    """
    is_short = F.size(tokens("original")) < min_item_tokens
    case_variants = F.array_distinct(
        F.array("original", F.lower("original"), F.upper("original"))
    )
    variants_df = (
        benchmark.groupBy(F.col("text").alias("original"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size(tokens("original")) > 0)
        .withColumns({"item": F.md5("original"), "is_short": is_short})
        .select(
            "*",
            F.posexplode(
                F.when(F.col("is_short"), F.array("original")).otherwise(case_variants)
            ),
        )
        .selectExpr("item", "item_id", "is_short", "pos as reading", "col as text")
    )
    width = F.when(F.col("is_short"), F.size(words("tokens"))).otherwise(
        F.least(F.size("tokens"), F.lit(window_size))
    )
    scan_spec = F.struct(F.col("is_short").alias("is_verbatim"), width.alias("width"))
    token_structs_sql = f"""transform(kinds, (kind, at) -> named_struct(
        'at', at, 'kind', kind, 'old', values[at], 'is_exposed', kind = '{NAME}' and start + at in (0, n_tokens - 1)
    ))"""
    slots = F.filter(F.expr(token_structs_sql), lambda token: token.kind.isin(SLOTS))
    windows_df = with_match_key(
        extract_windows(variants_df, F.array(scan_spec), window_size)
    )
    return windows_df.withColumns(
        {"slots": slots, "target": F.expr(TARGET_HASH_SQL)}
    ).drop("is_short", "kinds", "values")


def find_template_families(windows_df: DataFrame) -> TemplateFamilies | None:
    """Group the output of ``build_item_windows`` into families, or return None if there is no boilerplate."""
    item_counts_df = windows_df.groupBy("key").agg(
        F.count_distinct("item").alias("n_items")
    )
    frequent_keys_df = stage(
        item_counts_df.filter(F.col("n_items") > MAX_ITEMS_PER_WINDOW).select("key")
    )
    if frequent_keys_df.isEmpty():
        return None
    boilerplate_lookup = Lookup(frequent_keys_df, "key")
    boilerplate_df = stage(boilerplate_lookup.matched(windows_df, "key"))
    variants_df = stage(_with_template_family(boilerplate_df))
    shortest_df = variants_df.groupBy("family").agg(
        F.min(F.struct("n_tokens", "target"))["target"].alias("target")
    )
    representatives_df = Lookup(shortest_df, "target").attach(
        boilerplate_df, "target", name="chosen", how="inner"
    )

    signature = F.sort_array(
        F.collect_list(F.struct("reading", "family", "n_tokens"))
    ).alias("traits")
    items_df = stage(
        variants_df.groupBy("item", "item_id")
        .agg(signature)
        .withColumn("cohort", F.xxhash64("traits"))
    )
    cohorts_df = items_df.groupBy("cohort", "traits").agg(
        F.count("*").alias("n_members")
    )
    members_df = with_running_totals(
        items_df.drop("traits"),
        ["cohort"],
        [F.col("item_id"), F.col("item")],
        {"rank": F.lit(1)},
    )
    return TemplateFamilies(
        own=boilerplate_lookup.unmatched(windows_df, "key"),
        stock=boilerplate_df,
        quotes=_select_rarest_windows(boilerplate_df),
        stand_ins=representatives_df.withColumn("target", F.col("chosen.family")),
        cohorts=cohorts_df.select("cohort", "n_members", F.inline("traits")),
        members=stage(members_df.drop("item_id")),
    )


def _with_template_family(stock: DataFrame) -> DataFrame:
    """Assign each case variant a ``family`` by hashing the structure of its boilerplate windows.

    Variants share a family if their windows have the same keys and relative offsets, and repeat values in the same
    slots. A text then covers the same number of tokens in each variant, regardless of the slot values.
    """
    relative_start = F.col("start") - F.min("start").over(Window.partitionBy("target"))
    slots_df = stock.withColumn("start", relative_start).select(
        "*", F.inline_outer("slots")
    )
    first_use = F.min(F.col("start") + F.col("at")).over(
        Window.partitionBy("target", "kind", "old")
    )
    is_unchecked = F.col("is_exposed") & F.col("old").contains(" ")
    fingerprint = F.bit_xor(
        F.xxhash64(
            "start", "key", "at", "kind", "first_use", "is_exposed", is_unchecked
        )
    )
    by_variant = slots_df.withColumn("first_use", first_use).groupBy(
        "target", "item", "item_id", "reading", "n_tokens"
    )
    return by_variant.agg(fingerprint.alias("family"))


def _select_rarest_windows(stock: DataFrame) -> DataFrame:
    """Return the rarest window of each all-boilerplate variant. An exact quote has every window, so one is enough."""
    with_counts_df = Lookup(stock.groupBy("wording").count(), "wording").attach(
        stock, "wording", name="uses"
    )
    rarest_wording = F.min(F.struct("uses.count", "wording"))["wording"].alias(
        "wording"
    )
    variants_df = with_counts_df.groupBy("target", "item", "n_tokens", "width").agg(
        rarest_wording, F.count("*").alias("n_windows")
    )
    return variants_df.filter("n_windows = n_tokens - width + 1").select(
        "item", "wording"
    )
