"""Resolve publication years for catalog books and find keys that refer to the same book."""

from pyspark.sql import DataFrame, SparkSession

from mentionrank.defaults import CatalogSettings
from mentionrank.operators import editions
from mentionrank.operators.catalog import select_catalog
from mentionrank.operators.similarity import similar_keys
from mentionrank.plans import views
from mentionrank.session import materialize
from mentionrank.sources.inputs import Inputs


def correct_publication_years(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Return each catalog book's display author and first-edition year."""
    inputs = Inputs(spark, input_dir, settings)
    corrected = editions.correct_years(
        views.catalog(inputs), inputs.read("first_editions")
    )
    return corrected.select("query", "author", "edition_year", "listed_year", "year")


def earliest_edition_years(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Find each book's earliest year across all known editions, not just the one in the catalog."""
    records = views.load_keyed_records(Inputs(spark, input_dir, settings))
    return editions.compute_edition_spans(records, select_catalog(records))


def overlapping_keys(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Find keys whose words are a subset of another key's, and so also count its mentions."""
    return editions.find_subset_key_pairs(
        views.build_catalog_index(Inputs(spark, input_dir, settings))
    )


def near_duplicate_keys(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 0.7,
    settings: CatalogSettings = CatalogSettings(),
) -> DataFrame:
    """Find near-duplicate keys, such as those differing in accents, initials or spelling."""
    return similar_keys(views.catalog(Inputs(spark, input_dir, settings)), threshold)


def edition_clusters(
    spark: SparkSession, input_dir: str, settings: CatalogSettings = CatalogSettings()
) -> DataFrame:
    """Cluster catalog keys into works by transitive matches on titles, name parts and ISBNs."""
    records = views.load_keyed_records(Inputs(spark, input_dir, settings))
    catalog = materialize(
        select_catalog(records).select("query", "title_short", "author_text")
    )
    return editions.cluster_works(catalog, records.select("isbn", "query"))
