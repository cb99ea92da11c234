"""Filter captures against blocklists and allowlists as of fetch time, using only DataFrame functions.

A pattern is a domain with an optional path prefix, and also matches subdomains and subpaths. Scheme, user, port,
query and fragment are ignored. Hosts are case-insensitive and paths are case-sensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_running_totals
from lexibind.sources.scratch import stage

# In order of precedence for entries with the same pattern and timestamp.
ACTIONS = ["block", "allow", "remove"]
UNLISTED = "unlisted"

_HOST_AND_PATH_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_IP_ADDRESS_PATTERN = r"^([0-9.]+|\[.*)$"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert effective-dated list entries into validity intervals.

    ``entries`` has ``pattern``, ``action`` (one of ``ACTIONS``), ``effective_at`` and ``expires_at``. An entry is
    valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is the earlier of its expiry and the
    pattern's next entry, or null if open-ended. ``remove`` only closes the previous interval. Entries without a host,
    effective date or known action are dropped. Timestamp ties go to the strictest action, then the latest expiry.
    """
    valid_entries = entries.select(
        _normalise_url(F.col("pattern")).alias("pattern"),
        F.col("effective_at").alias("valid_from"),
        (-F.array_position(F.lit(ACTIONS), F.col("action"))).alias("strictness"),
        F.isnull("expires_at").alias("is_lasting"),
        "expires_at",
        "action",
    ).filter("pattern is not null and valid_from is not null and strictness < 0")
    top_entry = F.max(F.struct(*valid_entries.columns[2:])).alias("winner")
    changes = stage(valid_entries.groupBy("pattern", "valid_from").agg(top_entry))
    versions = stage(
        with_running_totals(
            changes, ["pattern"], [F.col("valid_from")], {"version": F.lit(1)}
        )
    )
    next_versions = versions.selectExpr(
        "pattern", "version - 1 as version", "valid_from as replaced_at"
    )
    return (
        versions.join(next_versions, ["pattern", "version"], "left")
        .selectExpr(
            "pattern",
            "winner.action",
            "valid_from",
            "least(winner.expires_at, replaced_at) as valid_to",
        )
        .filter("action <> 'remove' and (valid_to is null or valid_to > valid_from)")
    )


def classify_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Classify each capture's ``url`` as of ``fetched_at``, using the output of ``build_validity_intervals``.

    Among the active matching patterns, the longest host takes precedence, then the longest path. ``verdict`` is that
    rule's action, or ``unlisted``; ``pattern`` and ``listed_since`` identify the rule, and ``kept`` is false only
    for ``block``. Captures without a host or fetch time are unlisted. Duplicate rows are preserved, and the four
    output columns replace input columns of the same name. URLs may be any length. Empty ``captures`` returns no
    rows, and with empty ``intervals`` every capture is unlisted.
    """
    intervals = stage(intervals)
    max_host_depth, max_path_depth = intervals.select(
        *(
            F.coalesce(F.max(depth), F.lit(1))
            for depth in _get_address_depths(F.col("pattern"))
        )
    ).first()
    # Components beyond the deepest pattern cannot affect a match, so truncate to bound the candidates per URL.
    address = F.substring_index(_normalise_url(F.col("url")), "/", max_path_depth)
    keyed_captures = captures.select(
        F.struct("*").alias("row"), address.alias("address"), "fetched_at"
    )
    candidates = keyed_captures.select(
        "address",
        "fetched_at",
        F.explode(_generate_candidate_patterns("address", max_host_depth)).alias(
            "pattern"
        ),
    )
    probes = stage(
        Lookup.of_keys(intervals, "pattern")
        .matched(candidates.dropna(), "pattern")
        .distinct()
    )
    longest_match = F.max(
        F.struct(
            *_get_address_depths(F.col("pattern")), "pattern", "action", "valid_from"
        )
    ).alias("entry")
    matched_rules = (
        _join_as_of_fetch_time(probes, intervals)
        .groupBy("address", "fetched_at")
        .agg(longest_match)
    )
    joined = Lookup(matched_rules, "address", "fetched_at").attach(
        keyed_captures, "address", "fetched_at", name="ruling"
    )
    result_cols = {
        "verdict": F.coalesce("ruling.entry.action", F.lit(UNLISTED)),
        "pattern": F.col("ruling.entry.pattern"),
        "listed_since": F.col("ruling.entry.valid_from"),
        "kept": ~F.col("ruling.entry.action").eqNullSafe("block"),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in result_cols
    ]
    return joined.select(
        *passthrough_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def _join_as_of_fetch_time(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join probes to intervals, using a running count of interval starts per pattern as the version key.

    Each probe joins to one interval instead of its pattern's full history, and a skewed pattern spans many tasks.
    """
    starts = intervals.selectExpr("*", "valid_from as moment")
    timeline = starts.unionByName(
        probes.selectExpr("*", "fetched_at as moment"), allowMissingColumns=True
    )
    is_start = F.isnull("address")
    order = [F.col("moment"), F.asc_nulls_first("address")]
    versioned = stage(
        with_running_totals(
            timeline, ["pattern"], order, {"version": is_start.cast("int")}
        )
    )
    interval_lookup = Lookup(
        versioned.filter(is_start).select(*intervals.columns, "version"),
        "pattern",
        "version",
    )
    versioned_probes = versioned.filter(~is_start).select(*probes.columns, "version")
    joined = interval_lookup.attach(
        versioned_probes, "pattern", "version", name="latest", how="inner"
    ).select("*", "latest.*")
    return joined.filter("valid_to is null or fetched_at < valid_to")


def _normalise_url(url: Column) -> Column:
    """Return the URL's host and path without repeated or trailing slashes, or null if it has no host."""
    host = F.btrim(
        F.lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), F.lit("*.")
    )
    segments = F.array_remove(
        F.split(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), "/"), ""
    )
    return F.when(host != "", F.concat_ws("/", host, segments))


def _get_address_depths(address: Column) -> tuple[Column, Column]:
    """Return the number of host labels, and the number of path segments plus one."""
    return F.size(F.split(F.substring_index(address, "/", 1), r"\.")), F.size(
        F.split(address, "/")
    )


def _generate_candidate_patterns(address_col: str, max_host_depth: int) -> Column:
    """Generate the patterns that could match an address by combining each host suffix with each path prefix."""
    segments = F.split(address_col, "/")
    host = segments[0]
    labels = F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )

    def build_domain_patterns(n_labels: Column) -> Column:
        domain = F.array_join(F.slice(labels, -n_labels, n_labels), ".")
        prefix_lengths = F.sequence(F.lit(0), F.size(segments) - 1)
        return F.transform(
            prefix_lengths,
            lambda length: F.concat_ws("/", domain, F.slice(segments, 2, length)),
        )

    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_host_depth))),
            build_domain_patterns,
        )
    )
