"""Parse a captured HTTP response into headers, body, page text and links.

Every regex consumes the input it scans, even when a construct is unterminated, so malformed or
malicious markup is parsed in linear time.
"""

import html
import re
import zlib
from typing import NamedTuple

Headers = list[tuple[str, str]]

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE_RE = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET_RE = re.compile(rb"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)

_TAG_BODY_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+"""
_HIDDEN_CONTENT_RE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)(?![\w-]).*?(?:</\1\s*+>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_TAG_RE = re.compile(rf"<([/!?]?[a-zA-Z][\w:-]*+)({_TAG_BODY_PATTERN})>?")
_ATTRIBUTE_RE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S++)))?"""
)

# HTML elements that start a new line of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main nav ol p pre section table td th title tr ul".split()
)
# Maps each linking HTML element to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "iframe": "src",
}


class Page(NamedTuple):
    """A parsed page: visible text (one line per block), title, meta tags and links."""

    text: str
    title: str | None
    metas: list[dict[str, str]]
    links: list[dict[str, str]]


def split_message(message: bytes) -> tuple[str, Headers, bytes]:
    """Split an HTTP or WARC message into its start line, ordered headers and body."""
    head, *body_parts = _BLANK_LINE_RE.split(message, maxsplit=1)
    start_line, *lines = _HEADER_FOLD_RE.sub(" ", head.decode(errors="replace")).split(
        "\n"
    )
    fields = (line.partition(":") for line in lines)
    headers = [(name.strip(), value.strip()) for name, colon, value in fields if colon]
    return start_line.strip(), headers, b"".join(body_parts)


def headers_to_dict(headers: Headers) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def decode_body(body: bytes, headers: dict[str, str], max_bytes: int) -> str:
    """Dechunk, decompress and decode a body using its declared charset, falling back to UTF-8.

    Raises ``ValueError`` if the content encoding is unknown, the compressed data is corrupt, or the
    decompressed size exceeds ``max_bytes``.
    """
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("gzip", "x-gzip", "deflate"):
        body = _decompress_body(body, max_bytes)
    elif encoding not in ("", "identity"):
        raise ValueError(f"unknown content encoding {encoding}")
    charset_match = _CHARSET_RE.search(
        headers.get("content-type", "").encode() + b" " + body[:1024]
    )
    try:
        text = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\N{BYTE ORDER MARK}")


def parse_html(markup: str) -> Page:
    """Parse HTML leniently, skipping comments, scripts and styles."""
    leading_text, *parts = _TAG_RE.split(_HIDDEN_CONTENT_RE.sub("", markup))
    fragments = [leading_text]
    block_starts = [0]
    title = None
    metas = []
    links = []
    open_anchor = None
    for tag, attributes, text in zip(parts[::3], parts[1::3], parts[2::3]):
        tag = tag.lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            block_starts.append(len(fragments))
            if tag == "title" and title is None:
                title = _normalise_text(text)
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "/a" and open_anchor:
            link, start = open_anchor
            link["text"], open_anchor = (
                _normalise_text("".join(fragments[start:])),
                None,
            )
        elif tag in _LINK_ATTRIBUTES and (
            url := _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
        ):
            links.append({"tag": tag, "url": url})
            open_anchor = (links[-1], len(fragments)) if tag == "a" else open_anchor
        fragments.append(text)
    blocks = (
        "".join(fragments[a:b])
        for a, b in zip(block_starts, [*block_starts[1:], len(fragments)])
    )
    return Page(
        "\n".join(filter(None, map(_normalise_text, filter(None, blocks)))),
        title,
        metas,
        links,
    )


def _normalise_text(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _parse_attributes(source: str) -> dict[str, str]:
    matches = _ATTRIBUTE_RE.findall(source)
    return {name.lower(): html.unescape("".join(value)) for name, *value in matches}


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it has no chunks.

    Some crawlers dechunk the body but keep the Transfer-Encoding header.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        chunks.append(body[size_match.end() : offset])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes, max_bytes: int) -> bytes:
    gzip_or_zlib = zlib.MAX_WBITS | 32
    raw_deflate = -zlib.MAX_WBITS
    for wbits in (gzip_or_zlib, raw_deflate):
        try:
            decompressed = zlib.decompressobj(wbits).decompress(body, max_bytes + 1)
        except zlib.error:
            continue
        if len(decompressed) > max_bytes:
            raise ValueError(f"the body unpacks to more than {max_bytes} bytes")
        return decompressed
    raise ValueError("the compressed body is damaged")
