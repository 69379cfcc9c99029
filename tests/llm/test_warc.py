"""Tests for WARC processing. All captures are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import json
import time

import pytest
from pyspark.sql.functions import col

from mentionrank.llm.warc_derivatives import build_derivatives
from mentionrank.llm.warc_files import (
    digest,
    format_record,
    parse_record,
    read_warc,
    record_content,
    write_warc,
)
from mentionrank.llm.web_pages import decode_body, parse_html
from tests.llm.samples import LONG_TEXT, make_df, with_clashing_columns

PAGE = (
    '<!DOCTYPE html><title>Owls &amp; foxes</title><meta name="robots" content=none>'
    '<script>var s = "</p>hidden";</script><!-- <p>old</p> --><h1>Café</h1>'
    "<p>One <b>bo</b>ld\n word, 1 < 2.<br>"
    "<a title='a > b' HREF=\"/x?a=1&amp;b=2\">more <i>owls</i></a>"
)


def response(name, body, content_type="text/html", extra="", **header_overrides):
    block = (
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\n{extra}\r\n".encode()
        + body
    )
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": f"https://site.example/é/{name}",
        "WARC-Block-Digest": digest(block),
    }
    return format_record(default_headers | header_overrides, block)


def make_records_df(spark, records):
    return make_df(spark, [(record,) for record in records], "record binary")


def test_response_yields_linked_conversion_and_metadata_records(spark):
    cookies = "Set-Cookie: a=1\r\nSet-Cookie: b=2;\r\n Secure\r\n"
    source = response("a", PAGE.encode(), extra=cookies)
    derived_df = build_derivatives(make_records_df(spark, [source]))
    derived_df = derived_df.withColumn("content", record_content(col("record")))
    conversion, metadata = derived_df.orderBy("record_type").collect()
    assert conversion.content == "Owls & foxes\nCafé\nOne bold word, 1 < 2.\nmore owls"

    payload = json.loads(metadata.content)
    source_headers, source_block = parse_record(source)
    assert list(map(tuple, payload["warc_headers"])) == source_headers
    assert payload["http_headers"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; Secure"],
    ]
    assert payload["title"] == "Owls & foxes"
    assert payload["metas"] == [{"name": "robots", "content": "none"}]
    assert payload["links"] == [{"tag": "a", "url": "/x?a=1&b=2", "text": "more owls"}]

    for row in (conversion, metadata):
        headers, block = parse_record(row.record)
        fields = dict(headers)
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:a>"
        assert fields["WARC-Type"] == row.record_type
        assert fields["WARC-Date"] == "2024-01-02T03:04:05Z"
        assert (
            base64.b32decode(fields["WARC-Block-Digest"][5:])
            == hashlib.sha1(block).digest()
        )
        assert (
            fields["WARC-Source-Block-Digest"] == digest(source_block)
            and row.source_intact
        )
        assert fields["WARC-Source-Payload-Digest"] == digest(PAGE.encode())
    assert fields["WARC-Concurrent-To"] == conversion.record_id != metadata.record_id


def test_decode_body_handles_chunking_gzip_and_charsets():
    gzipped = gzip.compress("<meta charset=latin-1>Café".encode("latin-1"))
    body = b"5\r\n%s\r\n%x;x=1\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    headers = {"transfer-encoding": "chunked", "content-encoding": "gzip"}
    assert decode_body(body, headers, 100).endswith("Café")
    assert (
        decode_body(b"\xff", {"content-type": "text/html; charset=nonsense"}, 9)
        == "\ufffd"
    )
    with pytest.raises(ValueError, match="more than 10 bytes"):
        decode_body(body, headers, 10)


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<script>", '<a b="', "<a href=x>y", "</script "]
)
def test_unclosed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    parse_html(piece * 100_000)
    assert time.process_time() - start_time < 5


def test_build_derivatives_handles_malformed_and_edge_case_records(spark):
    records = [
        None,
        b"",
        b"not a record",
        response("cut", b"<p>text</p>")[:-9],
        response("request", b"", **{"WARC-Type": "request"}),
        *[response("empty", b"")] * 2,
        response("long", LONG_TEXT.encode(), "text/plain"),
        response("image", b"\x89PNG", "image/png"),
        response("packed", b"\xff\xff", extra="Content-Encoding: gzip\r\n"),
        response("altered", b"x", **{"WARC-Block-Digest": digest(b"y")}),
    ]
    derived_df = build_derivatives(
        with_clashing_columns(make_records_df(spark, records))
    )
    rows = derived_df.withColumn("content", record_content(col("record"))).collect()

    def get_named_rows(warc_type):
        return sorted(
            (row.refers_to[10:-1], row) for row in rows if row.record_type == warc_type
        )

    assert sum(row.record is None and row.problem is not None for row in rows) == 4
    texts = [(name, row.content) for name, row in get_named_rows("conversion")]
    assert texts == [
        ("altered", "x"),
        ("empty", ""),
        ("empty", ""),
        ("long", LONG_TEXT),
    ]
    assert (
        len(get_named_rows("metadata")) == len(set(get_named_rows("metadata"))) + 1 == 6
    )
    assert [name for name, row in get_named_rows("metadata") if row.problem] == [
        "packed"
    ]
    assert [
        name for name, row in get_named_rows("metadata") if not row.source_intact
    ] == ["altered"]
    assert build_derivatives(make_records_df(spark, [])).collect() == []


def test_archives_round_trip_as_standard_gzip(spark, tmp_path):
    nested = response("inner", b"\r\n\r\nWARC/1.0\r\n")
    outer = response("outer", nested + bytes(range(256)))
    huge = response("huge", bytes(1 << 24))
    records = [nested, outer, huge]
    write_warc(make_records_df(spark, [*records, None]).coalesce(1), f"{tmp_path}/out")
    rows = read_warc(spark, f"{tmp_path}/out").collect()
    assert sorted(row.record for row in rows) == sorted(records)
    [decompressed] = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/part-*")
    ]
    assert all(decompressed.startswith(row.record, row.offset) for row in rows)


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_truncated_archive_yields_complete_records_and_one_error(spark, tmp_path, pack):
    archive = pack(response("a", b"one")) + pack(response("b", LONG_TEXT.encode()))
    (tmp_path / "crawl").write_bytes(archive[:-999])
    rows = build_derivatives(read_warc(spark, str(tmp_path))).collect()
    assert [row.problem for row in rows] == [None, None, "the record is cut off"]
