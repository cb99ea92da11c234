"""Detect benchmark items in documents, even with changed numbers, names or units. Uses only DataFrame functions.

Documents and items are normalised to templates, whose token windows are joined by hash. The corpus is tokenised
once, and a Bloom filter of benchmark hashes keeps only probable hits before any join, regardless of benchmark size.

Windows with the same alignment offset form a match, within which slot substitutions must be consistent: a value
repeated in the item always has the same replacement, and two distinct names never map to the same name. Windows
with a conflicting slot are discarded. A multi-word name at either end of an item is not checked, as it may have
merged with a heading.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibind.llm.benchmark_index import (
    TARGET_HASH_SQL,
    TemplateFamilies,
    find_template_families,
    build_item_windows,
)
from lexibind.llm.bit_set import BloomFilter, bloom_anti_join
from lexibind.llm.templates import NAME, extract_windows, with_match_key
from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.tables import union_tables


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a text contains a benchmark item.

    An item matches if consistent windows of ``window`` tokens cover at least ``min_tokens`` of its tokens, or at
    least the fraction ``min_coverage``. An item shorter than a window must match in full. An item with fewer than
    ``min_item_tokens`` is *short*: it must match verbatim, and is counted separately as it may match by chance.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_item_tokens: int = 5

    @property
    def is_met(self) -> Column:
        """Whether ``n_covered`` out of ``n_tokens`` meets the token count or coverage threshold."""
        return (F.col("n_covered") >= self.min_tokens) | (
            F.col("n_covered") / F.col("n_tokens") >= self.min_coverage
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per row of ``docs``, indicating whether its ``text`` contains an item from ``benchmark``.

    The output has ``doc_id``, ``contaminated`` and ``n_items``, the exact number of distinct item texts found.
    ``item_id``, ``coverage`` and ``reparameterised`` (whether any slot value differs) describe the item with the
    most covered tokens. Ties prefer an item quoted in full, then the shorter item, then the smallest id.
    ``n_short_items`` counts the matching short items, which do not mark a text as contaminated.

    Null and empty texts are clean, and items with no tokens match nothing. Texts and items are never truncated.
    The result depends only on the text, so null and duplicate ids are safe, and other columns are not read.
    Empty ``docs`` produces no rows, and an empty benchmark marks every document as clean.
    """
    contamination_lookup = Lookup(
        _find_contaminated_texts(docs, benchmark, rule), "digest"
    )
    return contamination_lookup.attach(
        docs.selectExpr("doc_id", "md5(text) as digest"), "digest", name="leak"
    ).selectExpr(
        "doc_id",
        "leak.n_items is not null as contaminated",
        "coalesce(leak.n_items, 0) as n_items",
        "leak.item_id",
        "coalesce(leak.coverage, 0d) as coverage",
        "coalesce(leak.reparameterised, false) as reparameterised",
        "coalesce(leak.n_short_items, 0) as n_short_items",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    also_for_short_items: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` marks as clean, with all columns unchanged."""
    contaminated_df = _find_contaminated_texts(docs, benchmark, rule).filter(
        F.isnotnull("n_items") | F.lit(also_for_short_items)
    )
    return bloom_anti_join(
        docs, Lookup(contaminated_df.select("digest"), "digest"), "md5(text)"
    )


@owns_scratch
def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return a match summary, keyed by ``digest``, for each text containing any item, including short items."""
    all_windows = stage(
        build_item_windows(benchmark, rule.window, rule.min_item_tokens)
    )
    candidates = stage(_find_candidate_windows(docs, all_windows, rule.window))
    item_windows = all_windows.filter("not is_verbatim")
    families = find_template_families(item_windows)
    coverage_df = (
        _covered_tokens_by_family(candidates, families, rule)
        if families
        else _covered_tokens(_join_item_windows(candidates, item_windows, "key"))
    )

    targets = item_windows.groupBy("target", "item", "item_id", "n_tokens").agg(
        F.collect_set("wording").alias("own")
    )
    matched_targets = (
        Lookup(targets, "target")
        .attach(coverage_df.filter(rule.is_met), "target", name="reading", how="inner")
        .withColumn(
            "reparameterised", F.size(F.array_except("wordings", "reading.own")) > 0
        )
        .withColumn("coverage", F.col("n_covered") / F.col("n_tokens"))
    )
    sort_keys = [
        -F.col("n_covered"),
        F.expr("reparameterised or coverage < 1"),
        "n_tokens",
        "reading.item_id",
    ]
    best_match = F.min(
        F.struct(*sort_keys, "reading.item", "reparameterised", "coverage")
    ).alias("best")
    per_item = matched_targets.groupBy("digest", "reading.item").agg(
        best_match, F.max("n_items").alias("n_items")
    )

    short_item_lookup = Lookup(
        all_windows.filter("is_verbatim")
        .groupBy("key")
        .agg(F.count("*").alias("n_short_items")),
        "key",
    )
    per_phrase = short_item_lookup.attach(
        candidates.select("digest", "key"), "key", name="phrase", how="inner"
    ).distinct()
    totals = [F.sum(name).alias(name) for name in ("n_items", "n_short_items")]
    per_text = union_tables(
        [per_item, per_phrase.select("digest", "phrase.*")]
    ).groupBy("digest")
    best_match_cols = [
        F.min("best")[name].alias(name)
        for name in ("item_id", "coverage", "reparameterised")
    ]
    return stage(per_text.agg(*totals, *best_match_cols))


def _find_candidate_windows(
    docs: DataFrame, item_windows: DataFrame, window_size: int
) -> DataFrame:
    """Find candidate windows in a single corpus scan. Duplicates are removed within each task, before the shuffle."""
    scan_specs = sorted(
        item_windows.agg(F.collect_set(F.struct("is_verbatim", "width"))).first()[0]
    )
    scan_specs_col = F.array(*(F.struct(*map(F.lit, spec)) for spec in scan_specs))
    bloom_filter = BloomFilter(
        item_windows.select(F.explode(F.array("shape", "key")).alias("hash")), "hash"
    )
    texts = docs.selectExpr("md5(text) as digest", "text")
    text_windows = extract_windows(
        texts,
        scan_specs_col.cast("array<struct<is_verbatim: boolean, width: int>>"),
        window_size,
    )
    candidates = with_match_key(
        text_windows.filter(bloom_filter.may_hold("shape"))
    ).filter(bloom_filter.may_hold("key"))
    return candidates.select("digest", "start", "key", "wording", "values").distinct()


def _join_item_windows(
    candidates: DataFrame, item_windows: DataFrame, *keys: str
) -> DataFrame:
    """Inner join candidate windows to item windows on ``keys``, attaching the latter as the ``item`` struct."""
    lookup_df = item_windows.select(
        *keys, "target", "n_tokens", "width", "start", "slots"
    )
    return Lookup(lookup_df, *keys).attach(candidates, *keys, name="item", how="inner")


def _covered_tokens_by_family(
    candidates: DataFrame, families: TemplateFamilies, rule: ContaminationRule
) -> DataFrame:
    """Compute ``_covered_tokens`` for each item that a text matches beyond its family's shared wording, plus one row
    per cohort for the remaining members. That row is keyed by the first of them, with their count as ``n_items``.
    """

    def find_matched_items(lookup_df: DataFrame, key: str) -> DataFrame:
        joined_df = Lookup(lookup_df.select(key, "item"), key).attach(
            candidates, key, name="met", how="inner"
        )
        return joined_df.select("digest", "met.item")

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
    ) -> DataFrame:
        return (
            Lookup(lookup_df, *keys)
            .attach(df, *keys, name="found", how=how)
            .select("*", "found.*")
            .drop("found")
        )

    matched_items = stage(
        find_matched_items(families.own, "key")
        .union(find_matched_items(families.quotes, "wording"))
        .distinct()
    )
    shared_matches = _join_item_windows(
        candidates, join_lookup(matched_items, families.stock, "item"), "digest", "key"
    )
    item_coverage = _covered_tokens(
        _join_item_windows(candidates, families.own, "key").union(shared_matches)
    )

    # Rank equals row number up to the first gap, which identifies the first member not matched individually.
    row_number = F.row_number().over(
        Window.partitionBy("digest", "cohort").orderBy("rank")
    )
    cohort_match_stats = (
        join_lookup(matched_items, families.members, "item")
        .withColumn("turn", row_number)
        .groupBy("digest", "cohort")
        .agg(
            F.count("*").alias("n_met"),
            (F.count_if(F.expr("turn = rank")) + 1).alias("rank"),
        )
    )
    family_coverage = stage(
        _covered_tokens(
            _join_item_windows(candidates, families.stand_ins, "key")
        ).filter(rule.is_met)
    )
    cohort_coverage = (
        join_lookup(
            family_coverage.selectExpr(
                "digest", "target as family", "n_covered", "wordings"
            ),
            families.cohorts,
            "family",
        )
        .filter(rule.is_met)
        .transform(join_lookup, cohort_match_stats, "digest", "cohort", how="left")
        .fillna({"n_met": 0, "rank": 1})
        .transform(join_lookup, families.members, "cohort", "rank")
        .withColumns(
            {
                "target": F.expr(TARGET_HASH_SQL),
                "n_items": F.col("n_members") - F.col("n_met"),
            }
        )
    )
    return item_coverage.union(cohort_coverage.select(item_coverage.columns))


def _covered_tokens(matches: DataFrame) -> DataFrame:
    """For each text and ``target``, count the item tokens in consistent windows and collect their ``wordings``.

    The slot consistency check is partitioned by text, item and offset, so each group is bounded by the item's size.
    """
    pair_keys = ["digest", "target", "n_tokens", "width"]
    match_keys = [*pair_keys, "shift"]
    checked_slots_sql = "filter(item.slots, slot -> not (slot.is_exposed and contains(slot.old || values[slot.at], ' ')))"
    aligned_slots = matches.selectExpr(
        "digest",
        *(f"item.{name}" for name in pair_keys[1:]),
        "start - item.start as shift",
        "item.start",
        "wording",
        f"inline_outer(transform({checked_slots_sql}, slot -> (slot.kind, slot.old, values[slot.at]))) as (kind, old, new)",
    ).repartition(*match_keys)

    def has_multiple_values(column: str, group_by: str) -> Column:
        window_spec = Window.partitionBy(*match_keys, "kind", group_by)
        return F.min(column).over(window_spec) != F.max(column).over(window_spec)

    has_conflict = has_multiple_values("new", group_by="old") | (
        (F.col("kind") == NAME) & has_multiple_values("old", group_by="new")
    )
    token_positions = F.flatten(
        F.transform(
            "starts", lambda start: F.sequence(start, start + F.col("width") - 1)
        )
    )
    return (
        aligned_slots.withColumn("conflicts", has_conflict)
        .withColumn(
            "conflicts",
            F.max("conflicts").over(Window.partitionBy(*match_keys, "start")),
        )
        .filter("conflicts is not true")
        .groupBy(*pair_keys)
        .agg(
            F.collect_set("start").alias("starts"),
            F.collect_set("wording").alias("wordings"),
        )
        .select(
            *pair_keys[:-1],
            F.size(F.array_distinct(token_positions)).alias("n_covered"),
            "wordings",
            F.lit(1).alias("n_items"),
        )
    )
