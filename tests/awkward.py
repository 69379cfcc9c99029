"""Small edge-case input tables with ties, boundary values, unusual characters and malformed JSON.

All data, including the malformed text, is synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from mentionrank.defaults import COUNTS_URL, SHOP_URL
from mentionrank.sources.schemas import BOOK
from tests.brute_force import search_key
from tests.helpers import utc

# The last two sort differently by code point and by UTF-16 code unit.
WORDS = "sea salt Rain owl or OR night Brontë bronte bronte\u0308 日本 _x x² 1984 of ｚ 𝒳y".split()
FILLERS = [
    "the",
    "The",
    "a",
    "a a a a",
    "Dr",
    "Dr.",
    "jr",
    "(note)",
    "<b>",
    "(two\nlines)",
    "(",
]
SEPARATORS = [" "] * 12 + ["  ", ": ", ", ", "-", "\n", "\r", "\u00a0", "\t", "\u2028"]
NAMES = [
    *(
        "Ann Lee",
        "Lee, Ann",
        "A. Lee",
        "Ann B. Lee",
        "Ann\u00a0Lee",
        "Bo Li",
        "Li, Bo, Jr",
    ),
    *(
        "Mono",
        "J.K. Row",
        "Cy Ax",
        "Ax, Cy",
        "Cy Lee",
        "Acme (Press)",
        "X QV",
        " Di  Fo ",
        "Ed Fo",
    ),
]
DATES = [
    "1999",
    "2001-05",
    "1925-01-01",
    "1900",
    "2024",
    "2025",
    "0950",
    "c1987",
    "",
    "١٩٩٩",
    None,
]
RUNS = [
    "20240101000000",
    "20240108000000",
    "20240115000000",
    "20240122000000",
    "20240129000000",
]
TIMESTAMPS = [
    *(utc(f"2024-01-{day}") for day in ("08", "15", "22", "25", "29", "30", "31")),
    utc("2024-01-29T10:15:30.999999"),
    utc("2024-01-24T05:00"),
]
ISBNS = [f"{group}{number:09d}" for group in (0, 1) for number in range(300)]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    books = _make_books(rng)
    valid_books = [
        book
        for book in books
        if book["title"] is not None and book["authors"] is not None
    ]
    keys = sorted({search_key(book["title"], book["authors"]) for book in valid_books})
    keys = rng.sample(keys, 260) + [
        "()",
        "(SEA%20Salt)",
        "(owl)",
        "a=b",
        '(sea,"salt"\r\n\\ )',
    ]
    messages = _make_messages(rng, keys)
    posts = _make_posts(rng, keys)
    tables = {
        "raw_books": books,
        "posts": posts,
        "post_labels": [
            {"post_id": i, "is_book": rng.random() < 0.5} for i in range(-5, 2000, 7)
        ],
        "accounts": [
            {"author_id": i, "username": f"user{i % 5}"} for i in range(1, 30)
        ],
        "crawl_index": _make_crawl_index(rng),
        "crawl_manifests": _make_manifests(),
        "snapshot_files": _make_files(rng),
        "first_editions": _make_first_editions(rng, valid_books),
        "blocked_authors": [
            {"pattern": pattern} for pattern in ("Acme (", ". QV", "R.w", "mono")
        ],
        "count_requests": messages,
        "api_responses": _make_replies(rng, messages),
        "book_counts": _make_counts(rng, keys),
    }
    return tables | {"resume_responses": _make_resume_responses(rng, tables)}


def _maybe_null(rng, value, probability=0.05):
    return None if rng.random() < probability else value


def _with_duplicates(rng, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng) -> datetime:
    offsets = [0, 0, -1, 1, 1000, 3_600_000_000, 3_600_000_001, -1_800_000_000]
    return rng.choice(TIMESTAMPS) + timedelta(microseconds=rng.choice(offsets))


def _random_phrase(rng, max_parts: int) -> str:
    parts = rng.choices(WORDS * 2 + FILLERS, k=rng.randint(1, max_parts))
    return "".join(part + rng.choice(SEPARATORS) for part in parts[:-1]) + parts[-1]


def _make_book(rng) -> dict:
    authors = rng.choices(NAMES, k=rng.choice([1, 1, 1, 1, 2]))
    edge_case_titles = [
        "It",
        " It (Reissue)",
        "1984",
        "",
        "the",
        authors[0],
        "Lee",
        "long sea " * 50,
    ]
    if rng.random() < 0.08:
        authors = rng.choice([None, [], [None], ["\u00a0\u0085 "], [None, "Ann Lee"]])
    return {
        "publisher": rng.choice(["P", "", None]),
        "title": _maybe_null(
            rng,
            (
                rng.choice(edge_case_titles)
                if rng.random() < 0.2
                else _random_phrase(rng, 3)
            ),
            0.02,
        ),
        "pages": _maybe_null(rng, rng.choice([0, 100])),
        "date_published": rng.choice(DATES[:4] + DATES),
        "authors": authors,
        "isbn": _maybe_null(rng, rng.choice([*ISBNS, "000000001"])),
        "image": rng.choice(["https://covers.example/a.jpg", None]),
        "binding": "Paperback",
    }


def _make_books(rng) -> list[dict]:
    ordinals = rng.sample(range(-50, 5000), 500)
    return [
        {"src_ord": ordinal, "run_id": rng.choice(RUNS[:3]), **_make_book(rng)}
        for ordinal in ordinals
    ]


def _make_first_editions(rng, books: list[dict]) -> list[dict]:
    rows = [
        {
            "title": _maybe_null(
                rng, book["title"].partition(":")[0].replace("-", rng.choice("-! "))
            ),
            "author": _maybe_null(rng, rng.choice([*book["authors"], "Ann Lee"])),
            "year": _maybe_null(rng, rng.choice([-10000, -425, 1847, 1950, 2030]), 0.2),
        }
        for book in rng.choices(books, k=200)
    ]
    return _with_duplicates(rng, rows)


def _make_posts(rng, keys: list[str]) -> list[dict]:
    def make_text() -> str:
        mentions = [
            key.replace("%20", rng.choice(SEPARATORS))
            for key in rng.choices(keys[:150], k=2)
        ]
        author_text = f"{rng.choice(NAMES)} on stage"
        review_text = f"{mentions[0].upper()} {rng.choice(['so good', 'too long'])}"
        return rng.choice(
            [
                mentions[0],
                review_text,
                "".join(mentions),
                author_text,
                author_text,
                "\u00a0\n",
                "",
            ]
        )

    rows = [
        {
            "post_id": post_id,
            "text": _maybe_null(rng, make_text()),
            "created_at": _maybe_null(rng, _random_timestamp(rng)),
            "author_id": _maybe_null(rng, rng.choice([1, rng.randrange(40)])),
            "lang": rng.choice(["en"] * 6 + ["EN", "fr", None]),
            "is_retweet": rng.choice([False] * 5 + [True, None]),
            "is_reply": rng.choice([False] * 5 + [True, None]),
            "received_at": _random_timestamp(rng),
        }
        for post_id in range(-10, 900)
    ]
    return _with_duplicates(rng, rows)


def _make_crawl_index(rng) -> list[dict]:
    edge_case_paths = ("/dp/{}/x\ny", "s/dp/{}", "dp/{}/", "a/b/dp/{}/", "s/dp/{}0/")
    url_templates = [SHOP_URL + "slug/dp/{}/"] * 6 + [
        *(SHOP_URL + path for path in edge_case_paths),
        *("http://www.shop.example/s/dp/{}/", "https://wwwxshop.example/s/dp/{}/"),
        " " + SHOP_URL + "s/dp/{}/",
        SHOP_URL + "s/dp/01569496{:.1}X/",
    ]
    rows = [
        {
            "url": rng.choice(url_templates).format(rng.choice(ISBNS)),
            "crawl": rng.choice("ACCCDE"),
        }
        for _ in range(2500)
    ]
    return _with_duplicates(rng, rows) + [
        {"url": "https://elsewhere.example/", "crawl": "B"}
    ]


def _make_manifests() -> list[dict]:
    bodies = [
        *('[{"id":"A"}]', '[{"id":"C"}, 5, {"id":"A"}]', None, "[]", '{"id":"A"}'),
        *(
            '[{"id":null},{"id":"A"}]',
            '[{"id":"A"},',
            '[{"id":"A"}] tail',
            "[{'id':'A'}]",
            '["A"]',
        ),
    ]
    start = utc("2024-01-01")
    return [
        {"fetched_at": start + timedelta(i), "body": body}
        for i, body in enumerate(bodies)
    ]


def _maybe_malformed_json(rng, value) -> str:
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5)
    truncated = text[: rng.randrange(len(text))]
    malformed = [
        truncated,
        text[:-1],
        text + " tail",
        text * 2,
        "",
        f"[{text}]",
        json.dumps(text),
        "null",
    ]
    return (
        rng.choice(malformed) if rng.random() < 0.25 else rng.choice(["", " "]) + text
    )


def _make_mistyped_book(rng) -> dict:
    mistyped_values = [
        "12",
        '["Ann Lee"]',
        12,
        12.0,
        3_000_000_000,
        True,
        None,
        ["x", 7, None],
        {"k": [1]},
    ]
    book = {
        name: value for name, value in _make_book(rng).items() if rng.random() < 0.95
    }
    return {
        name: rng.choice(mistyped_values) if rng.random() < 0.08 else book[name]
        for name in book
    }


def _make_files(rng) -> list[dict]:
    def make_content() -> dict:
        labels = ["0", "1", "2", "10", "7", "x", "-1", "1.5", "9" * 20]
        rows = {
            label: _make_mistyped_book(rng)
            for label in rng.sample(labels, rng.randrange(8))
        }
        columns = {
            name: {label: row[name] for label, row in rows.items() if name in row}
            for name in rng.sample(list(BOOK), rng.choice([8, 8, 8, 6]))
        }
        return columns | rng.choice(
            [{}, {}, {"price": {"55": 1.5}}, {"note": 5}, {"image": [1]}]
        )

    return [
        {
            "path": f"f{i}.json",
            "modified_at": _random_timestamp(rng),
            "body": _maybe_malformed_json(rng, make_content()),
        }
        for i in range(60)
    ]


def _make_messages(rng, keys: list[str]) -> list[dict]:
    def make_url(stage: str) -> str:
        terms = (
            rng.choices([*keys, ""], k=rng.randint(1, 9))
            if stage == "pack"
            else keys[:40]
        )
        query = "%20OR%20".join(terms) if stage == "pack" else rng.choice(terms)
        edge_case_urls = [
            "no-argument",
            COUNTS_URL,
            f"https://other.example/?q={query}",
            COUNTS_URL + keys[0],
        ]
        return rng.choice(edge_case_urls) if rng.random() < 0.1 else COUNTS_URL + query

    rows = [
        {
            "message_id": message_id,
            "run_id": rng.choice([RUNS[3], RUNS[4], RUNS[4]]),
            "stage": (stage := rng.choice(["pack", "book"])),
            "request_url": make_url(stage),
            "sent_at": _random_timestamp(rng),
        }
        for message_id in range(400)
    ]
    return _with_duplicates(rng, rows)


def _make_replies(rng, messages: list[dict]) -> list[dict]:
    def make_timestamp() -> str | None:
        valid = [
            "2024-01-22T10:15:30.250Z",
            "2024-01-23T00:00:00Z",
            "2024-01-23T02:00:00+02:00",
        ]
        edge_cases = ["2024-01-24T08:00:00", "2024-02-30T00:00:00Z", "soon", "", None]
        return rng.choice(valid * 3 + edge_cases)

    def make_payload(make_element) -> dict:
        invalid_elements = [None, 5, "x", [1], '{"title":"x","id":"1","tweet_count":1}']
        count = rng.randrange(5)
        elements = [
            rng.choice(invalid_elements) if rng.random() < 0.08 else make_element()
            for _ in range(count)
        ]
        return rng.choice(
            [{"data": elements}] * 12 + [{}, {"data": make_element()}, {"data": "[]"}]
        )

    def make_bucket() -> dict:
        count = rng.choice([0, 1, 2, 2, 7, -1, 3_000_000_000, "3", 2.0, None])
        return {
            "start": make_timestamp(),
            "end": make_timestamp(),
            "tweet_count": count,
        }

    def make_search_hit() -> dict:
        ids = {
            "author_id": rng.choice(["1", "2", 2, None]),
            "id": rng.choice(["007", 7]),
        }
        return {**ids, "text": _random_phrase(rng, 4), "created_at": make_timestamp()}

    def make_body(kind: str) -> str:
        if kind == "counts":
            lines = [
                _maybe_malformed_json(rng, make_payload(make_bucket))
                for _ in range(rng.randint(1, 3))
            ]
            return rng.choice(["\n", "\r\n", "\n\n", "\u00a0\n"]).join(lines)
        if kind == "metadata":
            return _maybe_malformed_json(
                rng, make_payload(lambda: _make_mistyped_book(rng))
            )
        users = [
            {
                "id": rng.choice(["1", "2", None]),
                "username": _maybe_null(rng, name, 0.2),
            }
            for name in "abc"
        ]
        includes = rng.choice(
            [{"users": users}, {"users": [3, *users]}, {"users": "none"}, None]
        )
        return _maybe_malformed_json(
            rng, {"includes": includes, **make_payload(make_search_hit)}
        )

    return [
        {
            "response_id": response_id,
            "run_id": _maybe_null(rng, message["run_id"]) or RUNS[0],
            "kind": (kind := rng.choice(["counts"] * 4 + ["metadata", "search"])),
            "request_url": message["request_url"],
            "status": rng.choice([200] * 5 + [429, 429, 500, None]),
            "received_at": message["sent_at"]
            + (_random_timestamp(rng) - TIMESTAMPS[0]) % timedelta(hours=2),
            "body": _maybe_null(rng, make_body(kind)),
        }
        for response_id, message in enumerate(rng.choices(messages, k=700))
    ]


def _make_counts(rng, keys: list[str]) -> list[dict]:
    urls = [COUNTS_URL + key for key in keys]
    urls += [
        "",
        "no-argument",
        COUNTS_URL,
        f"https://other.example/?q={keys[0]}",
        f" {urls[1]} ",
    ]
    rows = [
        {
            "request_url": url,
            "start_date": rng.choice(TIMESTAMPS[:3]),
            "end_date": _random_timestamp(rng),
            "total_count": _maybe_null(
                rng, rng.choice([0, 0, 1, 3, 4, 10, 12, 30, -2])
            ),
            "run_id": run_id,
        }
        for run_id in RUNS
        for url in urls
        for _ in range(rng.choice([0, 1, 1, 1, 1, 3]) + (url in urls[-10:]))
    ]
    return _with_duplicates(rng, rows)


def _make_resume_responses(rng, tables: dict[str, list[dict]]) -> list[dict]:
    """Reuse the edge-case API responses with request URLs that resume the last two runs' counts."""
    recent_counts = [
        count for count in tables["book_counts"] if count["run_id"] in RUNS[-2:]
    ]
    urls = [
        f"{count['request_url']}&start_time={count['end_date']:%Y-%m-%dT%H%%3A%M%%3A%SZ}"
        for count in recent_counts
    ]
    return [
        {**response, "response_id": response_id, "request_url": rng.choice(urls)}
        for response_id, response in enumerate(tables["api_responses"] * 3)
    ]
