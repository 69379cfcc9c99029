import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from mentionrank.operators.joins import skew_aware_join
from mentionrank.operators.ordering import (
    number_rows,
    running_aggregate,
    split_hot_keys,
    top_per_key,
)
from tests.helpers import assert_same_rows, final_plan, rows_of, new_isolated_session


def test_rows_are_numbered_across_partitions(large):
    values = random.Random(0).sample(range(10_000), 1000)
    df = large.createDataFrame([(value,) for value in values], "value long")
    numbered_df = number_rows(df, [desc("value")], "place", start=1)
    assert_same_rows(
        numbered_df, [(v, i) for i, v in enumerate(sorted(values, reverse=True), 1)]
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() == 3


@pytest.mark.parametrize(
    ("aggregate", "step"), [(F.sum, lambda acc, x: acc + x), (F.min, min)]
)
def test_running_aggregate_accumulates_across_hot_key_partitions(
    large, aggregate, step
):
    rng = random.Random(0)
    row_counts = {"a": 5, "hot": 900, "z": 1, None: 3}
    series = {
        key: [rng.randrange(-500, 500) for _ in range(n)]
        for key, n in row_counts.items()
    }
    rows = [(key, i, value) for key in series for i, value in enumerate(series[key])]
    df = large.createDataFrame(
        rng.sample(rows, len(rows)), "key string, at int, value long"
    )
    assert_same_rows(
        running_aggregate(df, ["key"], ["at"], "value", aggregate),
        [
            (key, i, v)
            for key in series
            for i, v in enumerate(accumulate(series[key], step))
        ],
    )


def test_running_aggregate_without_hot_keys_uses_one_shuffle(large):
    df = large.range(30).selectExpr(
        "nullif(id % 3, 0) AS key", "id AS at", "1L AS value"
    )
    totals_df = running_aggregate(df, ["key"], ["at"], "value", F.sum, hot_keys=False)
    assert_same_rows(totals_df, [(i % 3 or None, i, i // 3 + 1) for i in range(30)])
    plan = final_plan(totals_df)
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_split_hot_keys_keeps_rows_with_same_key_together(large, hot_key):
    rows = [(hot_key if i % 5 < 3 else f"key{i % 200}", i) for i in range(1000)]
    df = large.createDataFrame(rows, "key string, at int")
    hot_rows, other_rows = map(rows_of, split_hot_keys(df, ["key"]))
    assert sorted(hot_rows + other_rows, key=lambda row: row[1]) == rows
    hot_keys = {key for key, _ in hot_rows}
    assert (
        hot_key in hot_keys
        and len(hot_keys) <= 3
        and hot_keys.isdisjoint(key for key, _ in other_rows)
    )


def test_top_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "id % 2 AS key")
    top_df = top_per_key(df, ["key"], [desc("id")], 2)
    assert sorted(rows_of(top_df)) == [
        (996, 0, 2),
        (997, 1, 2),
        (998, 0, 1),
        (999, 1, 1),
    ]
    assert "2, Partial" in final_plan(top_df)


def test_skew_aware_join_splits_skewed_partition_unlike_plain_join(spark):
    session = new_isolated_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        },
    )
    skewed_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 50 = 0, id, -1) AS key"
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "skew=true" not in final_plan(
        skewed_df.join(counts_df, "key").agg(F.max("id"), F.max("count"))
    )
    assert "skew=true" in final_plan(
        skew_aware_join(skewed_df, counts_df, ["key"]).agg(F.max("id"), F.max("count"))
    )
