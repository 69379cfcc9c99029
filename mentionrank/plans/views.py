"""Derived tables shared across jobs. Nothing here writes to the lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mentionrank.defaults import SHOP_URL
from mentionrank.operators import counts, discovery, leaderboard
from mentionrank.operators.catalog import select_catalog, with_search_keys
from mentionrank.operators.containment import WordIndex
from mentionrank.operators.editions import correct_years
from mentionrank.operators.mentions import index_keys
from mentionrank.operators.ordering import filter_latest_run
from mentionrank.operators.request_queue import get_pack_messages
from mentionrank.session import materialize
from mentionrank.sources.inputs import Inputs
from mentionrank.sources.schemas import BOARD, CATALOG


def product_pages(inputs: Inputs, shop_url: str = SHOP_URL) -> DataFrame:
    """Return the product pages from the latest published crawl."""
    crawl = discovery.get_latest_crawl(inputs.read("crawl_manifests"))
    return discovery.product_pages(inputs.read("crawl_index"), crawl, shop_url)


def load_discovered_isbns(inputs: Inputs, shop_url: str = SHOP_URL) -> DataFrame:
    """Return the distinct ISBNs from the latest published crawl."""
    return discovery.extract_distinct_isbns(product_pages(inputs, shop_url), shop_url)


def catalog(inputs: Inputs) -> DataFrame:
    """Build the catalog from all metadata records."""
    keyed_records = with_search_keys(inputs.spread("raw_books"), inputs.settings)
    return select_catalog(keyed_records).select(*CATALOG)


def build_catalog_index(inputs: Inputs) -> WordIndex:
    """Index the catalog's search keys for matching."""
    return index_keys(catalog(inputs).select("query"))


def load_keyed_records(inputs: Inputs) -> DataFrame:
    """Materialize all records with search keys, so jobs that also need the catalog normalize once."""
    keyed_records = with_search_keys(inputs.spread("raw_books"), inputs.settings)
    unused_cols = (
        "publisher",
        "authors",
        "image",
        "binding",
        "lang",
        "synopsis",
        "search_text",
    )
    return materialize(keyed_records.drop(*unused_cols))


def latest_counts(inputs: Inputs) -> DataFrame:
    """Return the effective count for each request in the latest counting run."""
    return counts.latest_counts(inputs.read("book_counts"), inputs.settings.endpoint)


def build_counted_key_index(inputs: Inputs) -> WordIndex:
    """Build a matching index of every search key the service has ever counted."""
    return index_keys(counts.counted_keys(inputs.read("book_counts")))


def load_queued_packs(inputs: Inputs) -> DataFrame:
    """Return the pack messages from the latest counting run."""
    return get_pack_messages(filter_latest_run(inputs.read("count_requests")))


def load_counted_books(inputs: Inputs) -> DataFrame:
    """Join the latest counts to the catalog."""
    return leaderboard.join_book_details(latest_counts(inputs), catalog(inputs))


def build_candidates(inputs: Inputs, books: DataFrame) -> DataFrame:
    """Return the counted ``books`` eligible for ranking, with display names and years."""
    books_with_years = correct_years(books, inputs.read("first_editions"))
    return leaderboard.filter_candidates(
        books_with_years, inputs.read("blocked_authors")
    )


def build_leaderboard(
    inputs: Inputs, books: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Rank the counted ``books``, applying the top-N limit after all exclusions."""
    editions = leaderboard.dedup_editions(build_candidates(inputs, books), per)
    return leaderboard.select_top_books(editions, per=per)


def build_latest_leaderboard(inputs: Inputs) -> DataFrame:
    """Build the leaderboard for the latest counting run."""
    return build_leaderboard(inputs, load_counted_books(inputs)).select(*BOARD)


def build_leaderboards_by_run(inputs: Inputs, book_counts: DataFrame) -> DataFrame:
    """Build one leaderboard per run in ``book_counts``, using the current catalog and exclusions."""
    run_counts = counts.readings(book_counts, inputs.settings.endpoint)
    books = leaderboard.join_book_details(run_counts, catalog(inputs))
    return build_leaderboard(inputs, books, per=["run_id"]).select("run_id", *BOARD)
