import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from mentionrank.functions import books, keys, payloads, text, times
from mentionrank.operators.discovery import extract_isbn
from tests import brute_force
from tests.helpers import utc


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def assert_maps_to_expected(spark, column_fn, cases, data_type="string"):
    assert (
        dict(zip(cases, apply(spark, column_fn, cases, data_type), strict=True))
        == cases
    )


def test_normalize_text(spark):
    assert_maps_to_expected(
        spark,
        text.normalize_text,
        {
            "The Waves Virginia Woolf": "waves virginia woolf",
            "Jane Eyre (Classics) <i>Brontë</i>, Charlotte": "jane eyre brontë charlotte",
            "The Lorax Dr. Seuss": "lorax dr seuss",
            "The Lorax Dr Seuss": "lorax seuss",
            "x a a a a y": "x a y",
            "(note)the end": "end",
            "open (two\nlines) close": "open two lines close",
            "the": "the",
            "": "",
            None: None,
        },
    )


def test_normalize_text_matches_reference_implementation(spark):
    rng = random.Random(0)
    tokens = [
        *"a A an the dr jr esq x é İ ΟΔΟΣ ( ) < > . Z".split(),
        "   ",
        *(" " * 14 + "\n\r"),
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(24))) for _ in range(20_000)]
    assert apply(spark, text.normalize_text, texts) == [
        brute_force.normalize_text(t) for t in texts
    ]


def test_stop_words_are_configurable(spark):
    assert apply(
        spark, lambda col: text.normalize_text(col, ["Le"]), ["Le le The Roi"]
    ) == ["the roi"]
    assert apply(spark, lambda col: text.normalize_text(col, []), ["The (x) End"]) == [
        "the end"
    ]


def test_strip_handles_unicode_whitespace(spark):
    cases = {"\u00a0\t a  b\u2003\u0085\n": "a  b", " \n": "", "\u200ba": "\u200ba"}
    assert_maps_to_expected(spark, text.strip, cases)


def test_word_set_lowercases_and_preserves_accents(spark):
    cases = {
        "BRONTË, brontë's x²_1!": ["brontë", "s", "x²_1"],
        "bronte\u0308s": ["bronte", "s"],
    }
    assert_maps_to_expected(spark, text.word_set, cases)


def test_character_ngrams_count_code_points(spark):
    cases = {"a𝒳𝒳𝒳𝒳\n": ["a𝒳𝒳", "𝒳𝒳𝒳", "𝒳𝒳\n"], "ab": []}
    assert_maps_to_expected(spark, lambda col: text.character_ngrams(col, 3), cases)


def test_display_author(spark):
    cases = {
        "Woolf, Virginia": "Virginia Woolf",
        "Virginia Woolf ": "Virginia Woolf",
        "Gaiman, Neil Pratchett, Terry": "Neil Pratchett Gaiman",
        "Woolf,Virginia": "Woolf,Virginia",
    }
    assert_maps_to_expected(spark, books.display_author, cases)


def test_surname_key_uses_third_word_with_fallback_to_second(spark):
    cases = {
        "Homer": None,
        "Ann Lee": "Lee",
        "Ann B. Lee": "Lee",
        "J. R. R. Tolkien": "R.",
    }
    assert_maps_to_expected(
        spark, lambda name: books.author_name_keys(name)["surname_key"], cases
    )


def test_extract_year(spark):
    cases = {"1978-06-01": 1978, "0950": 950, "c1987": None, "199": None, " 1999": None}
    assert_maps_to_expected(spark, books.extract_year, cases)


def test_extract_isbn(spark):
    assert_maps_to_expected(
        spark,
        extract_isbn,
        {
            "https://www.shop.example/Waves/dp/0156949601/ref=x": "0156949601",
            "https://www.shop.example//dp/1234567890/": "1234567890",
            "https://www.shop.example/Waves/dp/0156949601": None,
            "https://www.shop.example/dp/0156949601/": None,
            "https://www.shop.example/Waves/dp/015694960X/": None,
            "https://www.shop.example/Waves/dp/2156949601/": None,
            "http://www.shop.example/Waves/dp/0156949601/": None,
        },
    )


def test_pack_keys(spark):
    cases = {
        "u?q=(a%20or%20b)%20OR%20%20OR%20(c=d)": ["(a%20or%20b)", "(c=d)"],
        "u": [],
        "u=": [],
    }
    assert_maps_to_expected(spark, keys.pack_keys, cases)


def test_resume_url_truncates_watermark_to_seconds(spark):
    cases = {utc("2022-02-07T10:15:30.999"): "u&start_time=2022-02-07T10%3A15%3A30Z"}
    assert_maps_to_expected(
        spark, lambda ts: keys.resume_url(lit("u"), ts), cases, "timestamp"
    )


def test_parse_time(spark):
    cases = {
        "2024-01-22T10:15:30.250Z": utc("2024-01-22T10:15:30.250"),
        "2024-01-22T10:15:30+02:00": utc("2024-01-22T08:15:30"),
        "2024-01-22T10:15:30": utc("2024-01-22T10:15:30"),
        "2024-01-22T10:15-0100": utc("2024-01-22T11:15"),
        "2024-01-22": utc("2024-01-22"),
        **dict.fromkeys(["2024-02-30T00:00:00Z", "2024", "T10:15", "now", ""]),
    }
    assert_maps_to_expected(spark, times.parse_time, cases)


def test_time_functions_ignore_session_timezone_dst(spark):
    before_dst = utc("2024-03-10T02:30")
    shift_cases = {before_dst: utc("2024-03-17T02:30")}
    assert_maps_to_expected(
        spark,
        lambda ts: times.shift_timestamp(ts, 168 * times.HOUR),
        shift_cases,
        "timestamp",
    )
    format_cases = {before_dst: "20240310023000"}
    assert_maps_to_expected(
        spark,
        lambda ts: times.format_utc(ts, times.TIMESTAMP_FORMAT),
        format_cases,
        "timestamp",
    )


def test_is_complete_json_matches_strict_parser(spark):
    def is_valid_json(body):
        try:
            json.loads(body)
        except ValueError:
            return False
        return True

    # Synthetic responses, each truncated or corrupted at a single position.
    valid_body = (
        '{"data": [{"a": "x\\"y", "b": [1, 2.5, null]}, {}], "meta": {"n": true}}'
    )
    bodies = [valid_body[:pos] for pos in range(len(valid_body) + 1)] + [
        valid_body[:pos] + replacement + valid_body[pos + skip :]
        for pos in range(len(valid_body) + 1)
        for replacement in ["", *"{}[]\",:'x0\n"]
        for skip in (0, 1)
    ]
    assert apply(spark, payloads.is_complete_json, bodies) == [
        is_valid_json(body) for body in bodies
    ]


@pytest.mark.parametrize("neighbour", ["null", '"{\\"n\\": 1}"'])
def test_type_mismatch_nulls_only_the_affected_value(spark, neighbour):
    elements = [
        '{"n": "1", "s": 1984.0}',
        neighbour,
        '{"n": 2.0, "s": [1]}',
        '{"n": 3}',
    ]
    body = '{"data": [' + ", ".join(elements) + "]}"
    (records,) = apply(
        spark,
        lambda col: payloads.parse_json_records(col, "data", "n int, s string"),
        [body],
    )
    values = [record and (record["n"], record["s"]) for record in records]
    assert values == [(None, "1984.0"), None, (None, "[1]"), (3, None)]
