"""Column expressions for building and parsing search keys and request URLs.

A key (column ``query``) identifies a book by the words a post must contain, for example
``(virginia%20waves%20woolf)``. A pack is a batch of keys joined by ``%20OR%20``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    concat_ws,
    get,
    instr,
    left,
    lit,
    replace,
    sort_array,
    split,
    startswith,
    substr,
    translate,
    when,
)

from mentionrank.defaults import COUNTS_URL
from mentionrank.functions.text import word_set
from mentionrank.functions.times import format_utc

# URL-encoded API query syntax. The filter decodes to " -is:retweet -is:reply lang:en".
WORD_SEPARATOR = "%20"
KEY_SEPARATOR = "%20OR%20"
ORIGINAL_ENGLISH_POSTS_FILTER = "%20%2Dis%3Aretweet%20%2Dis%3Areply%20lang%3Aen"


def sorted_words(search_text: Column | str) -> Column:
    """Split normalised text into words sorted by code point, keeping duplicates."""
    return sort_array(array_remove(split(search_text, " "), ""))


def encode_query(words: Column | str) -> Column:
    """Encode words as a search key. Use ``sorted_words`` to make it independent of word order."""
    return concat(lit("("), concat_ws(WORD_SEPARATOR, words), lit(")"))


def query_words(query: Column | str) -> Column:
    """Return the distinct words a post must contain to match the key."""
    return word_set(replace(query, lit(WORD_SEPARATOR), lit(" ")))


def request_url(query: Column | str, endpoint: str = COUNTS_URL) -> Column:
    """Build the counts API request URL for a key or a pack."""
    return concat(lit(endpoint), query)


def query_from_url(url: Column | str, endpoint: str = COUNTS_URL) -> Column:
    """Extract the still-encoded query from a ``request_url``, or null if the endpoint differs."""
    return when(startswith(url, lit(endpoint)), substr(url, lit(len(endpoint) + 1)))


def url_argument(url: Column | str) -> Column:
    """Return everything after the first ``=`` in any URL, or an empty string if there is none."""
    return coalesce(get(split(url, "=", 2), 1), lit(""))


def url_endpoint(url: Column | str) -> Column:
    """Return the URL up to and including its first ``=``."""
    return left(url, instr(url, "="))


def pack_keys(url: Column | str) -> Column:
    """Extract the non-empty keys from a pack request URL, preserving order."""
    return array_remove(split(url_argument(url), KEY_SEPARATOR), "")


def search_query(query: Column | str) -> Column:
    """Build a query for English posts matching a key, excluding retweets and replies."""
    return concat(translate(query, "()", ""), lit(ORIGINAL_ENGLISH_POSTS_FILTER))


def resume_url(url: Column | str, watermark: Column | str) -> Column:
    """Build a URL that resumes counting from ``watermark``. The API accepts only whole seconds."""
    start_time = format_utc(watermark, "yyyy-MM-dd'T'HH'%3A'mm'%3A'ss'Z'")
    return concat(url, lit("&start_time="), start_time)
