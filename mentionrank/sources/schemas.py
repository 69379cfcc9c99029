"""Declared schemas, as ordered mappings from column name to Spark type.

Input schemas are never inferred: inference would parse ISBNs as numbers and drop leading zeros.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


# Input schemas.
BOOK = {
    "publisher": "string",
    "title": "string",
    "pages": "int",
    "date_published": "string",
    "authors": "array<string>",
    "isbn": "string",
    "image": "string",
    "binding": "string",
}
BOOK_RECORD = {"src_ord": "bigint", "run_id": "string", **BOOK}
RAW_BOOK = {**BOOK_RECORD, "lang": "string", "synopsis": "string"}

PAGE_CAPTURE = {
    "url": "string",
    "warc_filename": "string",
    "warc_record_offset": "bigint",
    "warc_record_length": "bigint",
}
POST = {
    "post_id": "bigint",
    "text": "string",
    "created_at": "timestamp",
    "author_id": "bigint",
    "lang": "string",
    "is_retweet": "boolean",
    "is_reply": "boolean",
    "received_at": "timestamp",
}
REPLY = {
    "response_id": "bigint",
    "run_id": "string",
    "kind": "string",
    "request_url": "string",
    "status": "int",
    "received_at": "timestamp",
    "body": "string",
}
MESSAGE = {
    "message_id": "bigint",
    "run_id": "string",
    "stage": "string",
    "request_url": "string",
    "sent_at": "timestamp",
}
REPORTED_COUNT = {
    "request_url": "string",
    "start_date": "timestamp",
    "end_date": "timestamp",
    "total_count": "bigint",
    "run_id": "string",
}

INPUTS: Mapping[str, Schema] = {
    "posts": POST,
    "post_labels": {"post_id": "bigint", "is_book": "boolean"},
    "accounts": {"author_id": "bigint", "username": "string"},
    "crawl_index": {**PAGE_CAPTURE, "crawl": "string", "fetch_status": "int"},
    "crawl_manifests": {"fetched_at": "timestamp", "body": "string"},
    "raw_books": RAW_BOOK,
    "snapshot_files": {"path": "string", "modified_at": "timestamp", "body": "string"},
    "first_editions": {"title": "string", "author": "string", "year": "int"},
    "blocked_authors": {"pattern": "string"},
    "count_requests": MESSAGE,
    "api_responses": REPLY,
    "book_counts": REPORTED_COUNT,
    "resume_responses": {
        name: REPLY[name] for name in REPLY if name not in ("run_id", "kind")
    },
}

INPUT_FILE = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}

# Batch output schemas.
ROUTED_REPLY = {**REPLY, "retry_at": "timestamp", "route": "string"}
REJECTED_BOOK = {**RAW_BOOK, "query": "string", "verdict": "string"}
ISBN_SKETCH = {"crawl": "string", "sketch": "binary"}
CATALOG = {
    "query": "string",
    "src_ord": "bigint",
    "run_id": "string",
    "isbn": "string",
    "title": "string",
    "title_short": "string",
    "author_text": "string",
    "publisher": "string",
    "pages": "int",
    "date_published": "string",
    "image": "string",
    "binding": "string",
}
# Lineage columns identifying the run that added a record. Null unless the catalog is cumulative.
_ADDITION = {"added_at": "timestamp", "crawl": "string"}

TRACKED_BOOK = {**CATALOG, "origin": "string", **_ADDITION}

ADDED_RECORD = {**BOOK_RECORD, **_ADDITION}

FIRST_RECORD = {**CATALOG, **_ADDITION, "words": "array<string>"}
CUMULATIVE_CATALOG = {
    "query": "string",
    "src_ord": "bigint",
    "isbn": "string",
    "title_short": "string",
    "author_text": "string",
    "first_run": "string",
    "last_run": "string",
    "runs": "int",
}
PACK_REQUEST = {
    "pack_no": "bigint",
    "request_url": "string",
    "books": "int",
    "batch_no": "bigint",
    "batch_pos": "int",
}
BOOK_REQUEST = {"run_id": "string", "query": "string", "request_url": "string"}
UNANSWERED_REQUEST = {
    "run_id": "string",
    "stage": "string",
    "request_url": "string",
    "attempts": "bigint",
    "last_status": "int",
    "action": "string",
    "batch_no": "bigint",
    "batch_pos": "int",
}
DUE_REQUEST = {"run_id": "string", "request_url": "string", "wave": "bigint"}
ACKNOWLEDGEMENT = {
    "message_id": "bigint",
    "run_id": "string",
    "stage": "string",
    "request_url": "string",
    "attempts": "bigint",
    "last_status": "int",
    "outcome": "string",
    "acknowledged": "boolean",
    "wave": "bigint",
}
MENTION_SET = {"set_id": "bigint", "queries": "array<string>", "posts": "bigint"}
PACK_COUNT = {"message_id": "bigint", "pack_count": "bigint"}
BOOK_COUNT = {
    "query": "string",
    "request_url": "string",
    "start_date": "timestamp",
    "end_date": "timestamp",
    "total_count": "bigint",
}
WATERMARK = {
    "start_date": "timestamp",
    "end_date": "timestamp",
    "request_url": "string",
    "total_count": "bigint",
    "query": "string",
}
BOOK_FACT = {
    "query": "string",
    "position": "bigint",
    "request_url": "string",
    "total_count": "bigint",
    "isbn": "string",
    "title": "string",
    "title_short": "string",
    "author_text": "string",
    "date_published": "string",
}
BOARD = {
    "rank": "int",
    "shortened_title": "string",
    "author": "string",
    "year": "int",
    "mentions": "bigint",
    "query": "string",
}
STORED_BOARD = {
    **BOARD,
    "isbn": "string",
    "request_url": "string",
    "end_date": "timestamp",
}
BOARD_STATE = {"query": "string", **BOARD, "run_id": "string"}
PANEL = {"panel": "string", "label": "string", "position": "int", "value": "bigint"}
PAGE_ITEM = {
    "panel": "string",
    "position": "int",
    "text": "string",
    "published_at": "timestamp",
    "query": "string",
    "rank": "int",
    "shortened_title": "string",
    "author": "string",
    "post_id": "bigint",
    "created_at": "timestamp",
    "username": "string",
}

MODEL_QUALITY = {"posts": "bigint", "accuracy": "double", "auc": "double"}

# Streaming output schemas.
LANDED_POST = {**POST, "verdict": "string", "delay_ms": "bigint", "post_day": "date"}
DELTA = {
    "query": "string",
    "watermark": "timestamp",
    "delta": "bigint",
    "last_mention_at": "timestamp",
}

ROLLING_RANK = {
    "window_end": "timestamp",
    "query": "string",
    "rank": "int",
    "mentions": "bigint",
}
CLASSIFIED_COUNT = {"query": "string", "mentions": "bigint", "book_mentions": "bigint"}
LIVE_BOARD = {
    "rank": "int",
    "query": "string",
    "shortened_title": "string",
    "author": "string",
    "year": "int",
    "batch_mentions": "bigint",
    "delta": "bigint",
    "mentions": "bigint",
}
_BUCKET = {"start_date": "timestamp", "end_date": "timestamp", "post_count": "bigint"}
HOURLY_BUCKET = {"query": "string", **_BUCKET}
REPORTED_BUCKET = {
    "request_url": "string",
    **_BUCKET,
    "response_id": "bigint",
    "received_at": "timestamp",
    "pos": "int",
}
TRAFFIC = {
    "run_id": "string",
    "request_url": "string",
    "at": "timestamp",
    "message_id": "bigint",
    "stage": "string",
    "response_id": "bigint",
    "day": "date",
}
MESSAGE_STATE = {
    "message_id": "bigint",
    "run_id": "string",
    "stage": "string",
    "response_id": "bigint",
    "answered_at": "timestamp",
}
