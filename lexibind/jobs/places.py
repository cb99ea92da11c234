"""Jobs for study countries and sites. They process all stored rows, regardless of source registry settings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lexibind.operators.changes import with_stored_snapshot
from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding, Scope
from lexibind.operators.coverage import coverage
from lexibind.operators.places import (
    LISTED_COUNTRY_FILTER,
    SITE_FILTER,
    code_countries,
    code_places,
    code_sites,
)
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store


@owns_scratch
def code_study_countries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Assign ids and preferred names to pending study countries. Returns all study countries."""
    store = Store(spark, data_dir, store_dir)
    countries = store.read("study_places").filter(LISTED_COUNTRY_FILTER)
    coded = code_countries(countries, Coding(Vocabulary(store.read), run_time))
    with store.release() as release:
        written = release.replace("study_places", coded, LISTED_COUNTRY_FILTER)
    return written.select(
        "id", "data_source_id", "sd_sid", "country_name", "country_id", "coded_on"
    )


@owns_scratch
def code_study_locations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Code the facility, country and city of pending sites. Returns all sites.

    A site resolved from its facility's location has ``coded_on`` set immediately, so it keeps that location's
    spelling of the city and country names.
    """
    return _write_coded_sites(
        Store(spark, data_dir, store_dir), run_time, Scope.PENDING
    )


@owns_scratch
def recode_study_locations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode and return all sites, so those resolved from a facility's location also get gazetteer names."""
    return _write_coded_sites(Store(spark, data_dir, store_dir), run_time, Scope.ALL)


@owns_scratch
def report_place_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report facility, city and country id coverage per source and table, before and after coding."""
    store = Store(spark, data_dir, store_dir)
    coded = code_places(
        with_stored_snapshot(store.read("study_places")), Coding(Vocabulary(store.read))
    )
    return coverage(coded, "study_places")


def _write_coded_sites(store: Store, run_time: datetime, scope: Scope) -> DataFrame:
    coded = code_sites(
        store.read("study_places").filter(SITE_FILTER),
        Coding(Vocabulary(store.read), run_time, scope),
    )
    with store.release() as release:
        written = release.replace("study_places", coded, SITE_FILTER)
    return written.drop("source_table", "sd_sid", "added_on")
