"""Column expressions for book titles, author names and publication years."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

from mentionrank.defaults import CatalogSettings
from mentionrank.functions.text import (
    NON_SPACE,
    NON_WORD_CHARACTER,
    PARENTHESISED,
    normalize_text,
    strip,
)

# Original publication years for books that appear under another title in first-edition lists.
YEAR_OVERRIDES = {"1984": 1949}


def short_title(title: Column | str) -> Column:
    """Remove the subtitle, keeping everything before the first colon."""
    return substring_index(title, ":", 1)


def display_title(title_short: Column | str) -> Column:
    """Format a title for display by removing parenthesised text."""
    return strip(regexp_replace(title_short, PARENTHESISED, ""))


def title_join_key(title: Column | str) -> Column:
    """Build a join key for external book lists by replacing each non-word character with a space."""
    return regexp_replace(title, NON_WORD_CHARACTER, " ")


def join_authors(authors: Column | str) -> Column:
    """Concatenate an array of authors into a space-separated string, skipping nulls."""
    return strip(array_join(authors, " "))


def search_text(
    title_short: Column | str,
    author_text: Column | str,
    settings: CatalogSettings = CatalogSettings(),
) -> Column:
    """Return normalised search text from the title and author, or null if either is null."""
    title_and_author = concat(title_short, lit(" "), author_text)
    return normalize_text(
        title_and_author, settings.stop_words, settings.bracket_patterns
    )


def author_tokens(author_text: Column | str) -> Column:
    """Return sorted, distinct, lowercase name tokens with commas and full stops removed."""
    tokens = split(translate(lower(author_text), ",.", ""), " ")
    return sort_array(array_distinct(tokens))


def display_author(author_text: Column | str) -> Column:
    """Convert ``Last, First`` to ``First Last``, dropping anything after a second comma."""
    parts = split(author_text, ", ")
    return strip(concat_ws(" ", get(parts, 1), get(parts, 0)))


def author_name_keys(author: Column | str) -> dict[str, Column]:
    """Return ``first_name`` and ``surname_key`` for matching variants of an author's name.

    The surname is the third token if present (skipping a middle name), otherwise the second.
    """
    tokens = regexp_extract_all(author, lit(f"{NON_SPACE}+"), 0)
    return {
        "first_name": get(tokens, 0),
        "surname_key": coalesce(get(tokens, 2), get(tokens, 1)),
    }


def extract_year(date_published: Column | str) -> Column:
    """Extract the leading four-digit year, or null for values such as ``c1987`` and ``n.d.``."""
    return regexp_extract(date_published, r"\A[0-9]{4}", 0).try_cast("int")


def override_year(
    title_short: Column, year: Column, overrides: Mapping[str, int] = YEAR_OVERRIDES
) -> Column:
    """Replace the year for titles in ``overrides``. Null years remain null."""
    corrections = [
        when(title_short == title, new_year) for title, new_year in overrides.items()
    ]
    return when(year.isNotNull(), coalesce(*corrections, year))
