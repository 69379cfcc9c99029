"""Route and flatten raw API responses. A malformed response never fails a job."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    desc,
    explode,
    flatten,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from mentionrank.defaults import RATE_LIMIT_PAUSE
from mentionrank.functions.payloads import is_complete_json, parse_json_records
from mentionrank.functions.text import strip
from mentionrank.functions.times import parse_time, shift_timestamp
from mentionrank.operators.ordering import first_per_key
from mentionrank.sources.schemas import BOOK, to_ddl

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# DDL schemas of the records in the API responses.
_BUCKET_FIELDS = "start string, end string, tweet_count bigint"
_POST_FIELDS = "id string, text string, created_at string, author_id string"
_USER_FIELDS = "id string, username string"


def latest_first() -> list[Column]:
    """Return the sort order that puts the latest response to a request first."""
    return [desc("received_at"), desc("response_id")]


def with_routes(
    responses: DataFrame, retry_delay: timedelta = RATE_LIMIT_PAUSE
) -> DataFrame:
    """Add ``route`` (``ok``, ``retry`` or ``error``) and, if rate-limited, ``retry_at``."""
    status = col("status")
    is_rate_limited = status == HTTP_TOO_MANY_REQUESTS
    return responses.withColumns(
        {
            "route": when(status == HTTP_OK, "ok")
            .when(is_rate_limited, "retry")
            .otherwise("error"),
            "retry_at": when(
                is_rate_limited, shift_timestamp("received_at", retry_delay)
            ),
        }
    )


def _filter_successful(responses: DataFrame, kind: str) -> DataFrame:
    return responses.filter((col("kind") == kind) & (col("status") == HTTP_OK))


def _parse_data_array(body: Column, schema: str) -> Column:
    """Parse the ``data`` array, returning null if ``body`` is not a complete JSON object."""
    return when(is_complete_json(body), parse_json_records(body, "data", schema))


def parse_metadata_records(responses: DataFrame) -> DataFrame:
    """Parse bulk lookup responses into one typed book record per array element."""
    records = posexplode(_parse_data_array(col("body"), to_ddl(BOOK))).alias(
        "pos", "book"
    )
    exploded = _filter_successful(responses, "metadata").select(
        "response_id", "received_at", records
    )
    return exploded.select("response_id", "pos", "received_at", "book.*")


def _parse_buckets() -> Column:
    """Parse all time buckets from the JSON Lines body of a count response."""
    lines = transform(split("body", "\n"), lambda line: strip(line))
    buckets_per_line = transform(
        lines, lambda line: _parse_data_array(line, _BUCKET_FIELDS)
    )
    return transform(
        flatten(array_compact(buckets_per_line)),
        lambda bucket: struct(
            parse_time(bucket["start"]).alias("start_date"),
            parse_time(bucket["end"]).alias("end_date"),
            bucket["tweet_count"].alias("post_count"),
        ),
    )


def explode_count_buckets(responses: DataFrame) -> DataFrame:
    """Explode count responses into one row per time bucket, indexed by ``pos`` across all lines."""
    response_cols = ("run_id", "request_url", "received_at")
    buckets = posexplode(_parse_buckets()).alias("pos", "bucket")
    exploded = _filter_successful(responses, "counts").select(
        "response_id", *response_cols, buckets
    )
    return exploded.select("response_id", "pos", *response_cols, "bucket.*")


def request_totals(responses: DataFrame) -> DataFrame:
    """Sum the deduplicated buckets of each request's latest non-empty response.

    Responses are aggregated as they are parsed, so only one small row per response is shuffled.
    """

    def summarize_buckets(buckets: Column) -> Column:
        total = aggregate(
            array_compact(buckets["post_count"]),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return struct(
            size(buckets).cast("long").alias("buckets"),
            array_min(buckets["start_date"]).alias("start_date"),
            array_max(buckets["end_date"]).alias("end_date"),
            total.alias("total_count"),
        )

    summary = inline(
        transform(array(array_distinct(_parse_buckets())), summarize_buckets)
    )
    totals = (
        _filter_successful(responses, "counts")
        .select("run_id", "request_url", "response_id", "received_at", summary)
        .filter("buckets > 0")
    )
    return first_per_key(totals, ["run_id", "request_url"], latest_first()).drop(
        "received_at"
    )


def parse_first_search_hits(responses: DataFrame) -> DataFrame:
    """Extract the first post and its author's username from each search response."""
    body, post = col("body"), col("post")
    first_post = explode(F.slice(_parse_data_array(body, _POST_FIELDS), 1, 1)).alias(
        "post"
    )
    users = parse_json_records(body, "includes.users", _USER_FIELDS)
    author = try_element_at(
        F.filter(users, lambda user: user.id == post.author_id), lit(-1)
    )
    return (
        _filter_successful(responses, "search")
        .select("response_id", body, first_post)
        .select(
            "response_id",
            post.id.alias("post_id"),
            post.text.alias("text"),
            parse_time(post.created_at).alias("created_at"),
            post.author_id.alias("author_id"),
            author.username.alias("username"),
        )
    )
