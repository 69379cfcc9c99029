"""Test malformed JSON in API responses and stored files, using synthetic payloads."""

import json

from pyspark.sql.functions import col

from mentionrank.functions.payloads import is_complete_json
from mentionrank.operators.metadata import parse_frame_files, unreadable_files
from mentionrank.plans.service.replies import sum_count_buckets
from tests.helpers import assert_same_rows, rows_of, write_tables

PREMATURELY_CLOSED_JSON = '{"data":[{"tweet_count":5}]},"meta":{"n":1}'


def test_is_complete_json_requires_exactly_one_value(spark):
    valid = ["{}", ' [1, {"a": "]"}]\n', '"text"', "null", "1e999", '{"a":1,"a":2}']
    malformed = [
        PREMATURELY_CLOSED_JSON,
        '{},"closed":true}',
        "{},{}",
        '{},"0"]',
        "[]],[[]",
        "{} x",
        '{"a":1',
    ]
    malformed += ["NaN", '{"a":Infinity}', "{'a':1}", "[1,]", "01", "", " ", None]
    bodies_df = spark.createDataFrame(
        [(body,) for body in valid + malformed], "body string"
    )
    result_df = bodies_df.withColumn("complete", is_complete_json(col("body")))
    assert_same_rows(result_df, [(body, body in valid) for body in valid + malformed])


def test_malformed_response_does_not_replace_valid_response(spark, tmp_path):
    bodies = [
        '{"data":[{"tweet_count":7}]}',
        PREMATURELY_CLOSED_JSON,
        '{"data":[{"tweet_count":NaN}]}',
    ]
    base_response = {"run_id": "1", "kind": "counts", "request_url": "u", "status": 200}
    responses = [
        {**base_response, "response_id": i, "body": body}
        for i, body in enumerate(bodies)
    ]
    totals_df = sum_count_buckets(
        spark, write_tables(tmp_path, api_responses=responses)
    )
    assert rows_of(totals_df, "total_count") == [(7,)]


def test_row_labels_are_parsed_only_from_json_object_columns(spark):
    bodies = {
        "texts": json.dumps({"note": '{"5":1}', "isbn": "{'7':1}"}),
        "escaped": json.dumps({"note": '{"6":1}'}).replace('\\"', "\\u0022"),
        "further": json.dumps(
            {"note": {"0": "\\", "01": 1, "2": '"'}, "title": {"0": "it's"}}
        ),
        "closes itself": '{"title":{"0":"T"}},"isbn":{"1":"2"}',
        "array": '[{"0":"T"}]',
    }
    files_df = spark.createDataFrame(list(bodies.items()), "path string, body string")
    books_df = parse_frame_files(files_df).select("path", "row_no", "title")
    assert_same_rows(books_df, [("further", 0, "it's"), ("further", 2, None)])
    assert_same_rows(unreadable_files(files_df), [("closes itself",), ("array",)])
