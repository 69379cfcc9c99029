"""Read and write WARC archives (ISO 28500), one record per row, on any storage Spark supports."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    octet_length,
    substring,
    substring_index,
)

from mentionrank.llm.texts import chunk_by_size
from mentionrank.llm.web_pages import Headers, headers_to_dict, split_message

RECORD_END = b"\r\n\r\n"

_CONTENT_LENGTH_RE = re.compile(rb"content-length:\s*(\d{1,10})\s*$", re.IGNORECASE)
_BATCH_BYTES = 8 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path`` into ``(file, offset, record)`` rows.

    ``offset`` is in uncompressed bytes. Each task loads one file at a time, which Spark limits to
    2 GB, and decompresses it record by record. Bytes between records are skipped. In a truncated or
    corrupt file, the affected record is the last one returned, and ``parse_record`` will reject it.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"file": pa.string(), "offset": pa.int64(), "record": pa.binary()}
        )
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                records = _iter_records(content.as_buffer())
                for chunk in chunk_by_size(
                    records, _BATCH_BYTES, lambda record: len(record[1])
                ):
                    yield pa.record_batch(
                        [[file_path] * len(chunk), *zip(*chunk)], schema
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, offset long, record binary")


def write_warc(
    records: DataFrame,
    path: str,
    record_column: str = "record",
    records_per_file: int = 20_000,
) -> None:
    """Write the non-null records to a new directory, each as a separate gzip member.

    The files are standard ``.warc.gz`` archives. They are written through Spark's text writer to
    use its output commit protocol, and are therefore named ``part-*.txt``.
    """

    def compress_records(column: pa.Array) -> pa.Array:
        members = (gzip.compress(record.as_py(), 1, mtime=0) for record in column)
        # The writer appends a zero byte to each row, replacing the one stripped here. A gzip member
        # ends in a zero byte unless its record is 16 MiB or larger; if so, append an empty member.
        padded = (x + gzip.compress(b"", mtime=0) if x[-1] else x for x in members)
        return pa.array([x[:-1] for x in padded], pa.binary())

    rows = records.filter(col(record_column).isNotNull())
    lines = rows.select(
        arrow_udf(compress_records, "binary")(record_column).cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, "none", lineSep="\0"
    )


def record_content(record: Column) -> Column:
    """Extract the content block of a well-formed record as a string."""
    record_str = record.cast("string")
    start = octet_length(substring_index(record_str, RECORD_END.decode(), 1)) + len(
        RECORD_END
    )
    return substring(
        record, start + 1, F.length(record) - start - len(RECORD_END)
    ).cast("string")


def parse_record(record: bytes) -> tuple[Headers, bytes]:
    """Parse a record into headers and block. Raises ``ValueError`` if malformed or truncated."""
    version, headers, body = split_message(record)
    length = headers_to_dict(headers).get("content-length", "")
    if not (version.startswith("WARC/") and length.isdecimal()):
        raise ValueError("not a WARC record")
    if len(body) < int(length):
        raise ValueError("the record is cut off")
    return headers, body[: int(length)]


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC 1.1 record, omitting fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), RECORD_END, block, RECORD_END])


def digest(data: bytes) -> str:
    """Compute the conventional WARC digest of a block or payload: Base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check a hex or Base32 digest. Returns ``None`` if it is missing or its algorithm unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    actual_base32 = base64.b32encode(actual).decode().lower()
    return value.rstrip("=") in (actual.hex(), actual_base32.rstrip("="))


def _iter_records(content: pa.Buffer) -> Iterator[tuple[int, bytes]]:
    source = io.BufferedReader(pa.BufferReader(content))
    stream = (
        gzip.GzipFile(fileobj=source) if source.peek(2)[:2] == b"\x1f\x8b" else source
    )
    offset, lines, length = 0, [], 0
    try:
        while line := stream.readline():
            if not lines and not line.startswith(b"WARC/"):
                offset += len(line)
                continue
            lines.append(line)
            if length_match := _CONTENT_LENGTH_RE.match(line):
                length = int(length_match[1])
            elif line in (b"\r\n", b"\n"):
                header, block = b"".join(lines), stream.read(length)
                yield offset, header + block + (
                    RECORD_END if len(block) == length else b""
                )
                offset, lines, length = offset + len(header) + len(block), [], 0
    except (EOFError, gzip.BadGzipFile, zlib.error):
        lines.append(b"")
    if lines:
        yield offset, b"".join(lines)
