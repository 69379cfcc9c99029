"""Track queued count requests: their contents, response status and retries.

A *message* is one queue entry and may be delivered twice. A *request* is identified by its run,
stage and URL, and may appear in multiple messages.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    max_by,
    posexplode,
    struct,
    when,
)

from mentionrank.functions.keys import pack_keys, resume_url, url_endpoint
from mentionrank.functions.numbers import integer_divide
from mentionrank.functions.times import shift_timestamp
from mentionrank.operators.joins import skew_aware_join
from mentionrank.operators.ordering import number_rows, running_aggregate
from mentionrank.operators.packing import batch_columns
from mentionrank.operators.replies import (
    HTTP_OK,
    HTTP_TOO_MANY_REQUESTS,
    request_totals,
)

STAGES = ("pack", "book")

_REPLY_KEY = ["run_id", "request_url"]


def get_pack_messages(messages: DataFrame) -> DataFrame:
    """Return the deduplicated messages of the pack stage."""
    return (
        messages.filter("stage = 'pack'")
        .select("message_id", "run_id", "request_url")
        .distinct()
    )


def explode_packs(packs: DataFrame) -> DataFrame:
    """Explode each pack into one single-book request per key, using the pack's endpoint."""
    return (
        packs.withColumn("endpoint", url_endpoint("request_url"))
        .select("*", posexplode(pack_keys("request_url")).alias("pos", "query"))
        .withColumn("request_url", concat("endpoint", "query"))
        .drop("endpoint")
    )


def get_stage_request_totals(
    messages: DataFrame, replies: DataFrame, stage: str
) -> DataFrame:
    """Return ``request_totals`` for the requests queued in ``stage``."""
    stage_requests = (
        messages.filter(col("stage") == stage).select(*_REPLY_KEY).distinct()
    )
    return request_totals(replies).join(stage_requests, _REPLY_KEY)


def get_request_states(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each request with ``sent_at``, ``attempts``, ``last_status`` and ``answered``."""
    requests = messages.groupBy("run_id", "stage", "request_url").agg(
        F.min("sent_at").alias("sent_at")
    )
    reply_stats = replies.groupBy(*_REPLY_KEY).agg(
        count("*").alias("attempts"),
        max_by("status", struct("received_at", "response_id")).alias("last_status"),
        bool_or(col("status") == HTTP_OK).alias("answered"),
    )
    return requests.join(reply_stats, _REPLY_KEY, "left").fillna(
        {"attempts": 0, "answered": False}
    )


def summarize_backlog(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Count requests lacking a successful reply per run and stage, with their oldest send time."""
    is_pending = ~col("answered")
    return (
        get_request_states(messages, replies.filter(col("status") == HTTP_OK))
        .groupBy("run_id", "stage")
        .agg(
            count("*").alias("requests"),
            count_if(is_pending).alias("pending"),
            F.min(when(is_pending, col("sent_at"))).alias("oldest_pending_at"),
        )
        .withColumn("alert", col("pending") > 0)
    )


def _outcome(max_attempts: int = 1) -> Column:
    """Classify a request's state as ``answered``, ``retry`` or ``dead_letter``.

    An unanswered request is retried if it was never attempted or its last attempt was rate-limited.
    Timeouts and server errors are retried up to ``max_attempts``. Other failures are permanent.
    """
    status = col("last_status")
    is_retryable_error = (status.isNull() | (status >= 500)) & (
        col("attempts") < max_attempts
    )
    should_retry = (
        (col("attempts") == 0) | (status == HTTP_TOO_MANY_REQUESTS) | is_retryable_error
    )
    return (
        when(col("answered"), "answered")
        .when(should_retry, "retry")
        .otherwise("dead_letter")
    )


def due_requests(
    messages: DataFrame, replies: DataFrame, wave_size: int, max_attempts: int = 1
) -> DataFrame:
    """Assign each retryable ``(run_id, request_url)`` to a ``wave``, oldest first."""
    retryable = get_request_states(messages, replies).filter(
        _outcome(max_attempts) == "retry"
    )
    requests = retryable.groupBy(*_REPLY_KEY).agg(F.min("sent_at").alias("sent_at"))
    numbered = number_rows(requests, ["sent_at", *_REPLY_KEY], "place")
    return numbered.select(
        *_REPLY_KEY, integer_divide(col("place"), wave_size).alias("wave")
    )


def acknowledge(
    messages: DataFrame, replies: DataFrame, max_attempts: int = 1
) -> DataFrame:
    """Deduplicate messages, add the request ``outcome``, and mark final ones ``acknowledged``."""
    states = get_request_states(messages, replies).drop("sent_at")
    states = states.withColumn("outcome", _outcome(max_attempts))
    message_states = skew_aware_join(
        messages.distinct(), states, ["stage", *_REPLY_KEY]
    )
    return message_states.withColumn("acknowledged", col("outcome") != "retry")


def plan_retries(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Return unanswered requests with their ``action``. Retries are queued oldest first."""
    should_retry = _outcome() == "retry"
    unanswered = get_request_states(messages, replies).filter(~col("answered"))
    numbered = running_aggregate(
        unanswered.withColumn("place", should_retry.cast("long")),
        ["run_id", "stage"],
        ["sent_at", "request_url"],
        "place",
        F.sum,
    )
    queue_position = when(should_retry, col("place") - 1)
    return numbered.withColumns({"action": _outcome(), **batch_columns(queue_position)})


def resume_from_watermarks(requests: DataFrame, latest_counts: DataFrame) -> DataFrame:
    """Build a URL that resumes counting from the watermark of each request with a latest count."""
    return latest_counts.join(
        requests.select("request_url").distinct(), "request_url"
    ).select(
        "request_url",
        col("end_date").alias("watermark"),
        resume_url("request_url", "end_date").alias("resume_url"),
    )


def traffic(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """Union messages and successful replies (batch or streaming), with event time in ``at``."""
    sent = messages.select(
        *_REPLY_KEY, col("sent_at").alias("at"), "message_id", "stage"
    )
    received = replies.filter(col("status") == HTTP_OK).select(
        *_REPLY_KEY, col("received_at").alias("at"), "response_id"
    )
    return sent.unionByName(received, allowMissingColumns=True)


def match_first_replies(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match each ``traffic`` message to its request's first reply within ``tolerance`` of sending.

    This is a forward as-of join: with a request's events in descending time order, the running
    minimum over its replies is the next reply. This avoids a many-to-many join.
    """
    reply = when(isnotnull("response_id"), struct("at", "response_id"))
    # Replies have a null message_id and sort first, so they match messages with the same timestamp.
    newest_first = [desc("at"), "message_id", "response_id"]
    with_next_reply = running_aggregate(
        events.distinct().withColumn("answer", reply),
        _REPLY_KEY,
        newest_first,
        "answer",
        F.min,
    )
    matched_reply = when(
        col("answer.at") <= shift_timestamp("at", tolerance), col("answer")
    )
    return with_next_reply.dropna(subset="message_id").select(
        "message_id",
        "run_id",
        "stage",
        matched_reply["response_id"].alias("response_id"),
        matched_reply["at"].alias("answered_at"),
    )
