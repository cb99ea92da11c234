"""Mix sources to target weights with Pareto order sampling, using only DataFrame functions.

A source upsampled to 2.3 times its word count contributes two full copies of every document, plus a sample for
the remaining 0.3. Sampling follows Rosén, "On sampling with probability proportional to size"
(1997): rank documents by the ratio of random odds to inclusion odds and take a fixed-size sample. Sampling is
stratified by size class, so fixing the document count also controls the word count. Within a class, inclusion
odds follow a caller-supplied preference score, such as lexical diversity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibind.llm.corpus import deterministic_uniform
from lexibind.llm.repeats import find_frequent_values, with_occurrence_number
from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_running_totals
from lexibind.sources.scratch import stage

SIZE_CLASSES_PER_DOUBLING = 4

# Preferences are quantised to this many steps and summed as integers, so reruns are bit-for-bit reproducible.
PREFERENCE_STEPS = 1000


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = stage(docs.select("source").distinct())
    ranked = with_running_totals(
        sources, [], [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source",
        F.get(weights, ((F.col("rank") - 1) % len(cycle)).cast("int")).alias("weight"),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    by_rank: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Return every row of ``docs`` with ``size``, its source's ``source_size`` and ``target``, and ``copies``.

    The budget is ``total_share`` times the total size, allocated by each ``source``'s ``weight`` in ``weights``.
    Targets are capped at ``max_copies`` times the source size, and the excess is redistributed by weight.
    ``preference`` (0 to 1) raises a document's probability of being sampled for an extra copy; null is treated
    as 0, and sampling is uniform if omitted. ``by_rank`` replaces it with its percentile within the size class,
    so that probabilities span their full range in every class regardless of the preference's scale.

    A null source is treated as a regular source. Sources without a positive weight get no copies, and duplicate
    weights are summed. Documents with a zero or null size get no copies. The random sampling key (``lot``) is
    derived from ``doc_id``, ``size`` and ``seed``; rows with duplicate values get independent keys. Long documents
    are never split. Existing columns with the four output names are overwritten, and empty input returns no rows.
    Only ids and sizes are shuffled: they yield one cutoff per class, which is applied without shuffling full rows.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0))
    preference = F.lit(0) if preference is None else preference
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("origin"),
        size.alias("size"),
        F.least(F.greatest(preference, F.lit(0)), F.lit(1)).alias("preference"),
    ).withColumns(
        {
            "preference": F.floor(F.col("preference") * PREFERENCE_STEPS),
            "size_class": F.floor(F.log2("size") * SIZE_CLASSES_PER_DOUBLING),
            "lot": deterministic_uniform("row.doc_id", "size", F.lit(seed)),
        }
    )
    population = stage(rows.drop("row")).filter("size > 0")
    if duplicate_keys := find_frequent_values(population, "lot"):
        population, rows = stage(
            _redraw_duplicate_sampling_keys(population, duplicate_keys)
        ), _redraw_duplicate_sampling_keys(
            rows, duplicate_keys, F.md5(F.to_json("row"))
        )
    if by_rank:
        percentiles = _compute_percentiles(population)
        population, rows = (
            _with_percentile(df, percentiles) for df in (population, rows)
        )
    sources = stage(
        _build_sampling_plan(
            _allocate_source_targets(
                _aggregate_source_stats(population, weights), total_share, max_copies
            )
        )
    )
    designs = Lookup(sources.drop("samples"), "origin")
    cutoffs = _compute_sample_cutoffs(
        _with_rank_key(population, designs),
        sources.select("origin", F.inline("samples")),
    )
    with_cutoffs = cutoffs.attach(
        _with_rank_key(rows, designs), "origin", "size_class", name="cutoff"
    )
    output_exprs = {
        "size": "size",
        "source_size": "coalesce(design.source_size, 0)",
        "target": "coalesce(design.target, 0d)",
        "copies": "if(size > 0, design.whole_copies + if(rank_key <= cutoff.rank_key, 1, 0), 0)",
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in output_exprs
    ]
    return with_cutoffs.select(
        *passthrough_cols,
        *(F.expr(expr).alias(name) for name, expr in output_exprs.items()),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a one-based index in the ``copy`` column.

    An existing ``copy`` column is overwritten.
    """
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return mixed.withColumn("copy", F.explode(copy_numbers))


def _redraw_duplicate_sampling_keys(
    rows: DataFrame, duplicate_keys: Lookup, *tie_breakers: Column
) -> DataFrame:
    """Redraw all but the first occurrence of each sampling key, so that those rows are sampled independently."""
    order = [*map(F.col, ("origin", "size", "preference")), *tie_breakers]
    key = F.when(
        F.col("occurrence") > 1, deterministic_uniform("lot", "occurrence")
    ).otherwise(F.col("lot"))
    return (
        with_occurrence_number(rows, "lot", duplicate_keys, order)
        .withColumn("lot", key)
        .drop("occurrence")
    )


def _compute_percentiles(population: DataFrame) -> Lookup:
    """Compute percentiles from a histogram keyed by size class and quantised preference. Ties get their midrank."""
    class_window = Window.partitionBy("size_class")
    midrank = (
        F.sum("count").over(class_window.orderBy("preference")) - F.col("count") / 2
    )
    steps = F.floor(PREFERENCE_STEPS * midrank / F.sum("count").over(class_window))
    histogram = population.groupBy("size_class", "preference").count()
    return Lookup(
        stage(histogram.select("size_class", "preference", steps.alias("steps"))),
        "size_class",
        "preference",
    )


def _with_percentile(rows: DataFrame, percentiles: Lookup) -> DataFrame:
    ranked = percentiles.attach(rows, "size_class", "preference", name="percentile")
    return ranked.withColumn("preference", F.col("percentile.steps")).drop("percentile")


def _aggregate_source_stats(population: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per source with its weight and per-class totals, ordered by descending size class."""
    class_stats = population.groupBy("origin", "size_class").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("size"),
        F.sum(F.col("size") * F.col("preference")).alias("preferred_size"),
    )
    totals = F.struct("size_class", "n_docs", "size", "preferred_size")
    sources = class_stats.groupBy("origin").agg(
        F.sum("size").alias("source_size"),
        (F.sum("preferred_size") / F.sum("size")).alias("mean_preference"),
        F.sort_array(F.collect_list(totals), asc=False).alias("classes"),
    )
    weight_sums = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return stage(
        sources.join(weight_sums, "origin", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )


def _allocate_source_targets(
    sources: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: every source gets the same amount per unit of weight, up to its cap.

    Sort sources by the level at which they saturate, and compute a candidate level for each assuming all earlier
    ones are capped. Every candidate is a lower bound on the true level and at least one is exact, so take the max.
    """
    sources = sources.withColumn("limit", F.col("source_size") * max_copies)
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_totals(
        sources.filter("weight > 0").select("origin", "limit", "weight"),
        [],
        [F.col("limit") / F.col("weight"), F.col("origin")],
        {"limits_so_far": F.col("limit"), "weights_so_far": F.col("weight")},
    )
    remaining_budget = (total_size or 0) * total_share - (
        F.col("limits_so_far") - F.col("limit")
    )
    remaining_weight = F.lit(total_weight) - (F.col("weights_so_far") - F.col("weight"))
    level = (
        running_totals.agg(
            F.max(remaining_budget / F.greatest(remaining_weight, "weight"))
        ).first()[0]
        or 0.0
    )
    return sources.withColumn(
        "target", F.least(F.col("limit").cast("double"), F.col("weight") * level)
    )


def _build_sampling_plan(sources: DataFrame) -> DataFrame:
    """Compute each source's number of full copies and the sample size for each of its size classes.

    Sample sizes are rounded to whole documents, and the rounding error carries over to the next smaller class.
    """

    def allocate_sample(acc: Column, totals: Column) -> Column:
        preference = totals["preferred_size"] / totals["size"]
        budget = acc["owed"] + totals["size"] * _inclusion_probability(
            F.col("fraction"), preference, F.col("mean_preference")
        )
        mean_size = totals["size"] / totals["n_docs"]
        count = F.least(
            F.greatest(F.round(budget / mean_size).cast("bigint"), F.lit(0)),
            totals["n_docs"],
        )
        sample = F.struct(
            totals["size_class"].alias("size_class"), count.alias("sample_size")
        )
        return F.struct(
            (budget - count * mean_size).alias("owed"),
            F.array_append(acc["all"], sample).alias("all"),
        )

    rate = F.col("target") / F.col("source_size")
    acc_schema = "struct<owed: double, all: array<struct<size_class: bigint, sample_size: bigint>>>"
    samples = F.aggregate(
        "classes", F.struct(F.lit(0.0), F.array()).cast(acc_schema), allocate_sample
    )["all"]
    return sources.withColumns(
        {"whole_copies": F.floor(rate), "fraction": rate % 1}
    ).select(
        "origin",
        "source_size",
        "target",
        "whole_copies",
        "fraction",
        "mean_preference",
        samples.alias("samples"),
    )


def _inclusion_probability(
    fraction: Column, preference: Column, mean_preference: Column
) -> Column:
    """Return a probability that increases with preference and has a size-weighted mean of ``fraction`` per source."""
    return (
        fraction
        + F.least(fraction, 1 - fraction)
        * (preference - mean_preference)
        / PREFERENCE_STEPS
    )


def _with_rank_key(rows: DataFrame, designs: Lookup) -> DataFrame:
    """Add the Pareto ranking variable: the odds of the document's sampling key divided by its inclusion odds."""
    inclusion = _inclusion_probability(
        F.col("design.fraction"), F.col("preference"), F.col("design.mean_preference")
    )
    rank_key = F.try_divide(
        F.col("lot") * (1 - inclusion), (1 - F.col("lot")) * inclusion
    )
    return designs.attach(rows, "origin", name="design").withColumn(
        "rank_key", rank_key
    )


def _compute_sample_cutoffs(keyed: DataFrame, samples: DataFrame) -> Lookup:
    """Find the rank key of the last sampled document per stratum. Ranking uses balanced ranges to avoid skew."""
    stratum = ["origin", "size_class"]
    eligible = Lookup(samples.filter("sample_size > 0"), *stratum).attach(
        keyed, *stratum, name="wanted", how="inner"
    )
    candidates = eligible.select(*stratum, "rank_key", "wanted.sample_size")
    ranked = with_running_totals(
        candidates, stratum, [F.col("rank_key")], {"rank": F.lit(1)}
    )
    return Lookup(
        ranked.filter("rank = sample_size").select(*stratum, "rank_key"), *stratum
    )
