"""Detect rows whose code has been retired or renamed since they were coded."""

from pyspark.sql import DataFrame

from lexibind.functions.text import is_list
from lexibind.operators.lookup import Lookup
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.tables import union_tables

# For each coded table, maps its code columns to the corresponding name columns.
CHECKED_FIELDS = {
    "org_mentions": {"org_id": "org_name"},
    "study_places": {"country_id": "country_name", "city_id": "city_name"},
    "topics": {"mesh_code": "mesh_value"},
    "study_conditions": {"icd_code": "icd_name"},
}


def stale_codes(df: DataFrame, table: str, vocabulary: Vocabulary) -> DataFrame:
    """Return each coded row once per ``field_name`` whose (code, ``held_name``) is not in the current vocabulary.

    ``problem`` is 'retired' if the code no longer exists, otherwise 'renamed'. Unsplit compound codes are skipped.
    """

    def find_stale_rows(code_col: str, name_col: str) -> DataFrame:
        coded_df = df.filter(f"coded_on is not null and {code_col} is not null")
        if table == "study_conditions":
            coded_df = coded_df.filter(~is_list(code_col))
        # Wrap the name in an array to make the comparison null-safe.
        valid_df = (
            _get_valid_code_names(vocabulary, code_col)
            .toDF("code", "name")
            .selectExpr("code", "array(name) as name")
        )
        return (
            coded_df.transform(
                Lookup.of_keys(valid_df, "code", "name").unmatched,
                code_col,
                f"array({name_col})",
            )
            .transform(Lookup.of_keys(valid_df, "code").attach, code_col, name="known")
            .selectExpr(
                "*",
                f"'{code_col}' as field_name",
                f"{name_col} as held_name",
                "if(known is null, 'retired', 'renamed') as problem",
            )
            .drop("known")
        )

    return union_tables(
        find_stale_rows(code_col, name_col)
        for code_col, name_col in CHECKED_FIELDS[table].items()
    )


def _get_valid_code_names(vocabulary: Vocabulary, code_col: str) -> DataFrame:
    match code_col:
        case "org_id":
            return vocabulary.organisation_by_id.rows.select("id", "default_name")
        case "country_id":
            return vocabulary.places("country_names").select(
                "country_id", "country_name"
            )
        case "city_id":
            return vocabulary.places("city_names").select("city_id", "city_name")
        case "mesh_code":
            return vocabulary.terms("mesh").select("code", "term")
    return vocabulary.terms("icd_terms", "icd_codes").select("code", "term")
