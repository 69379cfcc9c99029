"""Resolve relationships among catalog keys and their editions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    size,
    struct,
    when,
)

from mentionrank.functions.books import (
    YEAR_OVERRIDES,
    author_name_keys,
    display_author,
    display_title,
    extract_year,
    override_year,
    title_join_key,
)
from mentionrank.functions.keys import query_words
from mentionrank.operators.components import connected_components, build_star_edges
from mentionrank.operators.containment import WordIndex
from mentionrank.operators.joins import skew_aware_join
from mentionrank.operators.mentions import (
    count_posts_per_key,
    mention_sets,
    explode_mention_sets,
)
from mentionrank.session import materialize


def correct_years(
    books: DataFrame,
    first_editions: DataFrame,
    overrides: Mapping[str, int] = YEAR_OVERRIDES,
) -> DataFrame:
    """Add each book's display ``author`` and original publication ``year``.

    A catalog record is usually a reprint, so ``listed_year`` from the external list of first
    editions takes precedence over the record's ``edition_year``.
    """
    first_edition_years = first_editions.groupBy(
        title_join_key("title").alias("title_key"), "author"
    ).agg(F.min("year").alias("listed_year"))
    enriched = books.withColumns(
        {
            "title_key": title_join_key("title_short"),
            "author": display_author("author_text"),
            "edition_year": extract_year("date_published"),
        }
    )
    year = override_year(
        col("title_short"), coalesce("listed_year", "edition_year"), overrides
    )
    joined = skew_aware_join(
        enriched, first_edition_years, ["title_key", "author"], "left"
    )
    return joined.withColumn("year", year).drop("title_key")


def compute_edition_spans(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each catalog key's distinct edition count and year range across all its records."""
    year = col("year")
    spans = (
        records.withColumn("year", extract_year("date_published"))
        .groupBy("query")
        .agg(
            count_distinct("isbn").alias("editions"),
            F.min(when(year.isNotNull(), struct(year, "src_ord"))).alias("earliest"),
            F.max(year).alias("latest_year"),
        )
    )
    return spans.join(catalog, "query", "left_semi").select(
        "query",
        "editions",
        col("earliest.year").alias("earliest_year"),
        "latest_year",
        col("earliest.src_ord").alias("earliest_src_ord"),
    )


def find_subset_key_pairs(index: WordIndex) -> DataFrame:
    """Find pairs of indexed keys where the broad key's words are a subset of the narrow key's."""
    broad = col("query")
    narrow = col("narrow_query")
    texts = index.keys.select(broad.alias("narrow_query"))
    extra_word_count = size(query_words(narrow)) - size(query_words(broad))
    return (
        index.match(texts, "narrow_query", query_words(narrow))
        .filter(broad != narrow)
        .select(
            broad.alias("broad_query"), narrow, extra_word_count.alias("extra_words")
        )
    )


def own_mentions(posts: DataFrame, index: WordIndex) -> DataFrame:
    """Count each mentioned key's ``mentions``, and ``own_mentions`` that match no narrower key."""
    key_sets = materialize(mention_sets(posts, index))
    subset_pairs = (
        find_subset_key_pairs(index)
        .filter("extra_words > 0")
        .withColumnRenamed("narrow_query", "query")
    )
    overlap_counts = (
        skew_aware_join(explode_mention_sets(key_sets), subset_pairs, ["query"])
        .select(col("broad_query").alias("query"), "set_id", "posts")
        .distinct()
        .groupBy("query")
        .agg(F.sum("posts").alias("borrowed"))
    )
    own_count = col("mentions") - coalesce("borrowed", lit(0))
    totals = count_posts_per_key(key_sets).join(overlap_counts, "query", "left")
    return totals.select("query", "mentions", own_count.alias("own_mentions"))


def cluster_works(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Cluster catalog keys into works, each identified by its minimum key.

    Keys are linked if they share a title and first name, a title and surname, or an ISBN in the
    ``(isbn, query)`` rows of ``records``. Links are transitive.
    """
    name_keys = author_name_keys("author")
    name_links = (
        catalog.withColumns({"author": display_author("author_text")})
        .withColumns({"title": display_title("title_short"), **name_keys})
        .unpivot(["query", "title"], list(name_keys), "kind", "value")
    )
    isbn_links = skew_aware_join(records, catalog, ["query"], "left_semi").selectExpr(
        "query", "'' AS title", "'isbn' AS kind", "isbn AS value"
    )
    links = materialize(name_links.unionByName(isbn_links)).dropna()

    components = connected_components(
        build_star_edges(links, ["kind", "title", "value"], "query")
    )
    works = components.groupBy("component").agg(
        F.min("node").alias("work_query"), count("*").alias("work_size")
    )
    work_mapping = skew_aware_join(components, works, ["component"]).withColumnRenamed(
        "node", "query"
    )
    return catalog.join(work_mapping, "query", "left").select(
        "query",
        coalesce("work_query", "query").alias("work_query"),
        coalesce("work_size", lit(1)).alias("work_size"),
    )
