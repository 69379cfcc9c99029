"""Helpers for skewed joins and unions by column name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)


def skew_aware_join(
    skewed_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has none.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A table that was just grouped by the join key does not: Spark reuses its partitioning,
    so a single task processes the hot key. Adding the key's hash to the join keys forces a shuffle
    on both sides. A side that turns out to be small is still broadcast.
    """
    key_hash = xxhash64(*on)
    left = skewed_df.withColumn("_key_hash", key_hash)
    right = lookup_df.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    sample_df: DataFrame | None = None,
) -> DataFrame:
    """Inner-join ``skewed_df`` to ``lookup_df``, salting hot keys regardless of session settings.

    A key with more than one partition's share of the rows gets as many salt buckets as it needs,
    and its ``lookup_df`` rows are replicated to each. There cannot be more hot keys than
    partitions. ``skewed_df`` is read three times, so it should be materialized. It is read only
    once if hot keys can be detected from a materialized ``sample_df``, which must contain the join
    key and the columns to hash for the salt.
    """
    sample_df = skewed_df if sample_df is None else sample_df
    num_partitions = int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    partitions_per_key = ceil(count("*") * num_partitions / max(sample_df.count(), 1))
    hot_keys = broadcast(
        sample_df.groupBy(join_key)
        .agg(partitions_per_key.alias("_ways"))
        .filter("_ways > 1")
    )
    num_salts = coalesce("_ways", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_key, "left").withColumn("_salt", salt).drop("_ways")
        )

    salted_df = add_salt(skewed_df, pmod(xxhash64(*sample_df.columns), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    # Force a sort-merge join so that a poor size estimate cannot broadcast the lookup table.
    return salted_df.join(replicated_df.hint("merge"), [join_key, "_salt"]).drop(
        "_salt"
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), batches
    )
