"""Derive a metadata record and a plain-text record from each response in a web archive.

Both reference the response via ``WARC-Refers-To``, and the metadata record links to the text record
via ``WARC-Concurrent-To``. The metadata is JSON containing all the response's WARC and HTTP headers
in their original order, plus the page's title, meta tags and links. Record ids are derived from the
response, so reruns and task retries produce byte-identical output. No shuffle is required.
"""

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from mentionrank.llm.texts import chunk_by_size
from mentionrank.llm.warc_files import (
    digest,
    verify_digest,
    format_record,
    parse_record,
)
from mentionrank.llm.web_pages import (
    Headers,
    Page,
    headers_to_dict,
    decode_body,
    parse_html,
    split_message,
)

SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "concurrent_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "block_digest": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)

_MARKUP_TYPES = ("text/html", "application/xhtml+xml")
_BATCH_BYTES = 8 << 20


def build_derivatives(
    records: DataFrame,
    record_column: str = "record",
    max_decompressed_bytes: int = 64 << 20,
) -> DataFrame:
    """Return one ``SCHEMA`` row per derived record, with its serialized bytes in ``record``.

    Every response produces a ``metadata`` record. HTML and text responses also produce a
    ``conversion`` record, which is empty if the body is empty. Source digests are preserved, or
    computed if missing, and ``source_intact`` reports whether the declared block digest matches.

    Other record types are skipped. A null, malformed or truncated record produces one row with only
    ``problem`` set. If the body cannot be decompressed or would exceed ``max_decompressed_bytes``,
    only the metadata record is produced, with ``problem`` set. Input rows are not deduplicated, and
    other columns are ignored.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (value.as_py() or b"" for batch in batches for value in batch[0])
        for chunk in chunk_by_size(sources, _BATCH_BYTES):
            rows = [
                row
                for source in chunk
                for row in _derive_records(source, max_decompressed_bytes)
            ]
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    sources = records.select(col(record_column).cast("binary"))
    return sources.mapInArrow(derive_batches, from_arrow_schema(SCHEMA))


def _derive_records(source: bytes, max_decompressed_bytes: int) -> list[dict]:
    try:
        warc_headers, block = parse_record(source)
    except ValueError as error:
        return [{"problem": str(error)}]
    warc_fields = headers_to_dict(warc_headers)
    if warc_fields.get("warc-type", "").lower() != "response":
        return []

    is_http = block.startswith(b"HTTP/")
    status_line, http_headers, payload = (
        split_message(block) if is_http else (None, [], block)
    )
    try:
        page, error_message = (
            _parse_response_page(http_headers, payload, max_decompressed_bytes),
            None,
        )
    except ValueError as error:
        page, error_message = None, str(error)
    provenance = {
        "refers_to": warc_fields.get("warc-record-id"),
        "target_uri": warc_fields.get("warc-target-uri"),
        "date": warc_fields.get("warc-date"),
        "source_block_digest": warc_fields.get("warc-block-digest") or digest(block),
        "source_payload_digest": warc_fields.get("warc-payload-digest")
        or digest(payload),
        "source_intact": verify_digest(warc_fields.get("warc-block-digest"), block),
        "problem": error_message,
    }
    metadata = {
        "warc_headers": warc_headers,
        "status_line": status_line,
        "http_headers": http_headers,
        "payload_bytes": len(payload),
    }
    if page is None:
        return [
            _build_derived_record(
                "metadata", "application/json", json.dumps(metadata), provenance
            )
        ]
    text_record = _build_derived_record(
        "conversion", "text/plain; charset=utf-8", page.text, provenance
    )
    metadata |= {"title": page.title, "metas": page.metas, "links": page.links}
    linked_provenance = provenance | {"concurrent_to": text_record["record_id"]}
    return [
        _build_derived_record(
            "metadata", "application/json", json.dumps(metadata), linked_provenance
        ),
        text_record,
    ]


def _parse_response_page(
    headers: Headers, payload: bytes, max_decompressed_bytes: int
) -> Page | None:
    """Parse a response body into a ``Page``, or return ``None`` if it is neither HTML nor text."""
    fields = headers_to_dict(headers)
    media_type = fields.get("content-type", "").partition(";")[0].strip().lower()
    if (
        media_type in _MARKUP_TYPES
        or not media_type
        and payload.lstrip().startswith(b"<")
    ):
        return parse_html(decode_body(payload, fields, max_decompressed_bytes))
    if media_type.startswith("text/"):
        return Page(decode_body(payload, fields, max_decompressed_bytes), None, [], [])
    return None


def _build_derived_record(
    record_type: str, content_type: str, content: str, provenance: dict
) -> dict:
    block = content.encode(errors="replace")
    uuid_name = (
        f"{record_type} {provenance['refers_to']} {provenance['source_block_digest']}"
    )
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>"
    block_digest = digest(block)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": provenance.get("concurrent_to"),
        "WARC-Source-Block-Digest": provenance["source_block_digest"],
        "WARC-Source-Payload-Digest": provenance["source_payload_digest"],
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
    }
    return provenance | {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": block_digest,
        "record": format_record(fields, block),
    }
