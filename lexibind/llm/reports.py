"""Flat reports with checksums, for comparing the output of two runs or tools without diffing the full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.llm.digests import aggregate_sha256
from lexibind.llm.identifiers import BASE_KINDS
from lexibind.llm.prefix_trie import PrefixTrie
from lexibind.llm.repair import build_repair_report

ID_RANGE_BITS = 10


def audit_repairs(segments: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the ``build_repair_report`` row for each ``conv_id`` in ``conversations``, plus ``repaired_sha256``.

    The checksum covers the repaired turns formatted as ``role:text`` lines. A conversation with no turns gets zero
    counts, an empty audit and the checksum of the empty string.
    """
    lines = F.transform("repaired", lambda turn: F.concat_ws(":", turn.role, turn.text))
    serialised = segments.filter("size(repaired) > 0").withColumn(
        "lines", F.array_join(lines, "\n")
    )
    single_segment_checksums = serialised.filter("is_whole").select(
        "conv_id", F.sha2("lines", 256).alias("sha256")
    )
    checksums = single_segment_checksums.unionByName(
        aggregate_sha256(
            serialised.filter("not is_whole"), "conv_id", "segment", "lines", "\n"
        )
    )
    return (
        conversations.select("conv_id")
        .dropna()
        .distinct()
        .join(build_repair_report(segments).hint("merge"), "conv_id", "left")
        .join(checksums.hint("merge"), "conv_id", "left")
        .withColumn("repaired_sha256", _coalesce_checksum("sha256"))
        .drop("sha256")
        .fillna(0)
        .fillna("")
    )


def list_trie_nodes(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a checksum of the sorted, comma-separated IDs that end at each node."""
    # Sort and concatenate ID ranges in parallel first, so that only the hashing runs in one task for a skewed node.
    by_range = trie.endings.groupBy(
        "first_end_id", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")
    )
    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    checksums = aggregate_sha256(
        by_range.agg(ids.alias("ids")), "first_end_id", "range", "ids", ","
    )
    terminal_nodes = trie.nodes.filter("first_end_id is not null").join(
        checksums.hint("merge"), "first_end_id"
    )
    nodes = trie.nodes.filter("first_end_id is null").unionByName(
        terminal_nodes, allowMissingColumns=True
    )
    return nodes.withColumn("ends_sha256", _coalesce_checksum("sha256")).drop(
        "first_end_id", "sha256"
    )


def summarise_spans(detections: DataFrame) -> DataFrame:
    """Return base span counts by kind, a base span checksum and all ``spans`` as ``kind:start:end``, per ``doc_id``."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) as base_sha256",
        f"{format_spans_sql('spans')} as spans",
        "size(spans) > 0 as has_pii",
    )


def _coalesce_checksum(checksum_col: str) -> Column:
    return F.coalesce(checksum_col, F.sha2(F.lit(""), 256))
