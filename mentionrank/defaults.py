"""Default settings. Each can be overridden with an argument to the functions that use it."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from mentionrank.functions.text import BRACKET_PATTERNS, STOP_WORDS

SHOP_URL = "https://www.shop.example/"
COUNTS_URL = "https://api.social.example/2/posts/counts/recent?query="

# External API limits.
MAX_QUERY_LENGTH = 512
REQUESTS_PER_BATCH = 10
ISBNS_PER_LOOKUP = 1000
RATE_LIMIT_PAUSE = timedelta(seconds=60)

BOARD_SIZE = 100
MAX_RETAINED_PACKS = 100

# Reporting calendar: the end of the reporting week, its leaderboard's publication time, and the
# as-of timestamp for live metrics.
WEEK = timedelta(days=7)
WEEK_END = datetime(2024, 1, 29, tzinfo=UTC)
PUBLISHED_AT = datetime(2024, 1, 30, tzinfo=UTC)
AS_OF = datetime(2024, 1, 31, tzinfo=UTC)


@dataclass(frozen=True)
class CatalogSettings:
    """Shop URL, counts API endpoint and normalisation rules for search keys."""

    shop: str = SHOP_URL
    endpoint: str = COUNTS_URL
    stop_words: Sequence[str] = STOP_WORDS
    bracket_patterns: Sequence[str] = BRACKET_PATTERNS
