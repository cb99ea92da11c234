"""Merge an organisation's sponsor and funder rows within a study into one row with a combined role.

Sources often list an organisation twice, under two roles and sometimes under two names, so the duplicates
can only be detected after coding.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_running_totals
from lexibind.operators.records import STUDY_KEY
from lexibind.sources.schemas import FUNDER_ROLE, SPONSOR_ROLE, SPONSOR_AND_FUNDER_ROLE

# An organisation is identified by its id, falling back to its exact name.
STUDY_ORGANISATION_KEY = (*STUDY_KEY, "org_id", "uncoded_name")

CONTRIBUTOR_FILTER = "source_table = 'study_organisations'"
SPONSOR_OR_FUNDER_FILTER = (
    f"{CONTRIBUTOR_FILTER} and contrib_type_id in ({SPONSOR_ROLE}, {FUNDER_ROLE})"
)


def get_first_pairs(mentions: DataFrame) -> DataFrame:
    """Return the minimum ``sponsor_row_id`` and ``funder_row_id`` per organisation and study with both roles."""
    return _aggregate_pairs(_filter_mergeable(mentions))


def get_first_pairs_with_counts(mentions: DataFrame, studies: DataFrame) -> DataFrame:
    """Return ``get_first_pairs`` with each group's ``n_pairs`` and an ``is_in_stored_study`` flag."""
    n_pairs = F.least(
        *(
            F.count_if(F.col("contrib_type_id") == role)
            for role in (SPONSOR_ROLE, FUNDER_ROLE)
        )
    )
    pairs = _aggregate_pairs(_filter_mergeable(mentions), n_pairs=n_pairs)
    joined = Lookup.of_keys(studies, *STUDY_KEY).attach(
        pairs, *STUDY_KEY, name="is_in_stored_study"
    )
    return joined.withColumn("is_in_stored_study", F.isnotnull("is_in_stored_study"))


def get_ranked_pairs(mentions: DataFrame) -> DataFrame:
    """Pair the k-th sponsor with the k-th funder as ``pass_no`` k, as repeated merge passes would.

    Ranking needs a single pass, whereas iterating would need one pass per pair in the largest group.
    """
    ranked = with_running_totals(
        _filter_mergeable(mentions),
        within=[*STUDY_ORGANISATION_KEY, "contrib_type_id"],
        order=[F.asc("id")],
        totals={"pass_no": F.lit(1)},
    )
    return _aggregate_pairs(ranked, "pass_no")


def filter_to_stored_studies(df: DataFrame, studies: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` whose study exists in the same source."""
    return Lookup.of_keys(studies, *STUDY_KEY).matched(df, *STUDY_KEY)


def mark_pairs(contributors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign the combined role to each pair's sponsor row and add a ``deleted`` flag.

    The flag is false for the sponsor row, true for the funder row and null for unpaired rows.
    Joining on row id avoids skew from large studies.
    """
    flags = pairs.unpivot(
        "data_source_id", ["sponsor_row_id", "funder_row_id"], "paired_as", "id"
    )
    flags = flags.selectExpr(
        "data_source_id", "id", "paired_as = 'funder_row_id' as deleted"
    )
    role = F.when(~F.col("deleted"), SPONSOR_AND_FUNDER_ROLE).otherwise(
        F.col("contrib_type_id")
    )
    return contributors.join(flags, ["data_source_id", "id"], "left").withColumn(
        "contrib_type_id", role
    )


def merge_role_pairs(mentions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assign the combined role to each pair's sponsor row and drop its funder row. Other roles bypass the join."""
    merged = (
        mark_pairs(mentions.filter(SPONSOR_OR_FUNDER_FILTER), pairs)
        .filter("deleted is not true")
        .drop("deleted")
    )
    return mentions.filter(f"({SPONSOR_OR_FUNDER_FILTER}) is not true").unionByName(
        merged
    )


def merge_roles(mentions: DataFrame, studies: DataFrame) -> DataFrame:
    """Merge one pair per organisation and stored study, regardless of ``coded_on``. Later runs merge the rest."""
    return merge_role_pairs(
        mentions, filter_to_stored_studies(get_first_pairs(mentions), studies)
    )


def _filter_mergeable(mentions: DataFrame) -> DataFrame:
    return (
        mentions.filter(SPONSOR_OR_FUNDER_FILTER)
        .filter("sd_sid is not null and (org_id is not null or org_name is not null)")
        .withColumn("uncoded_name", F.when(F.isnull("org_id"), F.col("org_name")))
        .select(*STUDY_ORGANISATION_KEY, "contrib_type_id", "id")
    )


def _aggregate_pairs(
    df: DataFrame, *extra_keys: str, **aggregations: Column
) -> DataFrame:
    def min_id_for_role(role: int) -> Column:
        return F.min(F.when(F.col("contrib_type_id") == role, F.col("id")))

    aggregations = {
        "sponsor_row_id": min_id_for_role(SPONSOR_ROLE),
        "funder_row_id": min_id_for_role(FUNDER_ROLE),
        **aggregations,
    }
    return (
        df.groupBy(*STUDY_ORGANISATION_KEY, *extra_keys)
        .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
        .filter("sponsor_row_id is not null and funder_row_id is not null")
    )
