"""Code study conditions and normalise them to one disease per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.functions.text import is_list, list_items
from lexibind.operators.coding import Coding
from lexibind.sources.schemas import SCHEMAS, WORKING_COLUMNS

# Deduplication key: rows that match on all of these describe the same condition of the same study.
CONTENT_COLUMNS = (
    "data_source_id",
    "sd_sid",
    "original_value",
    "original_ct_type_id",
    "original_ct_code",
    "icd_code",
    "icd_name",
)

# Selects one row per pre-split row. The first piece has a code, like the compound row it came from.
FIRST_PIECE_FILTER = "piece <= 1"


def with_origin(df: DataFrame, table: str) -> DataFrame:
    """Add the lineage columns ``origin_table`` and ``origin_id``, before rows are moved or split."""
    return df.withColumns({"origin_table": F.lit(table), "origin_id": F.col("id")})


def match_diseases(conditions: DataFrame, coding: Coding) -> DataFrame:
    """Match conditions by their source-provided code, then by their text.

    For pending rows the code match takes precedence, since it sets ``coded_on`` and the second step skips the
    row. In a recode both steps process every row, so the text match takes precedence.
    """
    updates = {"icd_code": "hit.code", "icd_name": "hit.term", "coded_on": coding.stamp}
    code_keys = ["original_ct_code", "original_ct_type_id"]
    by_code = coding.update(
        conditions, coding.vocabulary.disease_by_code, code_keys, updates
    )
    return coding.update(
        by_code, coding.vocabulary.disease_by_text, ["lower(original_value)"], updates
    )


def split_compound_codes(conditions: DataFrame) -> DataFrame:
    """Explode each row whose code is a list into one row per code and name, with a null ``id``.

    Codes and names are zipped by position, and the shorter list is padded with nulls. ``piece`` is 1-based in
    split rows and 0 otherwise. Split rows are new records, so any extra columns unknown to coding are set to null.
    """
    extra_cols = (
        set(conditions.columns)
        - set(SCHEMAS["study_conditions"].names)
        - WORKING_COLUMNS
    )
    is_compound = F.col("_compound")
    empty_array = F.array().cast("array<string>")
    names = F.when(F.col("icd_name") != "", list_items("icd_name")).otherwise(
        empty_array
    )

    def get_split_or_original(column: str) -> Column:
        return F.when(is_compound, F.trim(F.col(f"_pair.{column}"))).otherwise(
            F.col(column)
        )

    pairs = F.arrays_zip(
        list_items("icd_code").alias("icd_code"), names.alias("icd_name")
    )
    return (
        conditions.withColumn("_compound", is_list("icd_code"))
        .select(
            "*",
            F.posexplode_outer(F.when(is_compound, pairs)).alias("_position", "_pair"),
        )
        .withColumns(
            {
                **{
                    name: F.when(is_compound, None).otherwise(F.col(f"`{name}`"))
                    for name in ("id", *extra_cols)
                },
                "piece": F.coalesce(F.col("_position") + 1, F.lit(0)),
                "icd_code": get_split_or_original("icd_code"),
                "icd_name": get_split_or_original("icd_name"),
            }
        )
        .drop("_compound", "_position", "_pair")
    )


def deduplicate_conditions(conditions: DataFrame) -> DataFrame:
    """Keep the lowest-id row in each group of duplicates, and add the group size as ``n_copies``.

    Rows with a null study key are never treated as duplicates.
    """
    non_key_cols = [name for name in conditions.columns if name not in CONTENT_COLUMNS]
    return (
        conditions.groupBy(*CONTENT_COLUMNS, F.when(F.isnull("sd_sid"), F.col("id")))
        .agg(
            *(F.min_by(name, "id").alias(name) for name in non_key_cols),
            F.count("*").alias("n_copies"),
        )
        .select(*conditions.columns, "n_copies")
    )
