"""Ranks, row numbers and running totals, without sending a whole table or group to one task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    xxhash64,
)

from mentionrank.session import materialize

Order = Sequence[Column | str]

# The minimum support that Spark's freqItems accepts.
_MIN_HOT_KEY_SHARE = 1e-4


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    k: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key (overall if no keys), ranked from 1 in ``output_col``.

    Spark limits every input partition to ``k`` rows per key before the shuffle, so a hot key
    costs no more than any other. With keys, this optimization applies for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default.
    """
    if not keys:
        rank = row_number().over(Window.orderBy(*order_by))
        return df.orderBy(*order_by).limit(k).withColumn(output_col, rank)
    # Composite keys, such as run and URL, share a prefix and sort much faster with a leading hash.
    # A single key is not hashed, so that a later join on it can reuse the partitioning.
    partition_cols = [xxhash64(*keys), *keys] if len(keys) > 1 else keys
    rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= k)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys are treated as equal."""
    return top_per_key(df, keys, order_by, 1, "_first").drop("_first")


def filter_latest_run(df: DataFrame) -> DataFrame:
    """Keep rows with the maximum ``run_id``. The filter is pushed down to the scan at runtime."""
    return df.filter(col("run_id") == df.agg(F.max("run_id")).scalar())


def number_rows(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Assign consecutive global row numbers, sorted by ``order_by``.

    After a range sort, each partition numbers its own rows and is offset by the sizes of preceding
    partitions. The sort is checkpointed because recomputing it could change the range boundaries.
    """
    # The ID stores the partition ID in its upper bits and the local row index in the lower 33.
    local_index = monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), output_col: local_index}
        )
    )
    partition_sizes = dict(indexed_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_slice")]
    return indexed_df.withColumn(output_col, col(output_col) + offset).drop("_slice")


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys and all remaining rows.

    A key is hot if it has more than one partition's share of the rows. Detection takes one pass
    and shuffles no rows. It may yield false positives, but never more keys than partitions.
    """
    materialized_df = materialize(df)
    key_hash = xxhash64(*keys)
    num_partitions = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    support = max(1 / num_partitions, _MIN_HOT_KEY_SHARE)
    (hot_hashes,) = (
        materialized_df.select(key_hash.alias("key"))
        .freqItems(["key"], support)
        .first()
    )
    return materialized_df.filter(key_hash.isin(hot_hashes)), materialized_df.filter(
        ~key_hash.isin(hot_hashes)
    )


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    column: str,
    agg_func: Callable[[str], Column],
    hot_keys: bool = True,
) -> DataFrame:
    """Replace ``column`` with its running ``sum``, ``min`` or ``max`` within each key.

    A plain window would process each key in a single task. Instead, range partitioning splits hot
    keys into slices, and each slice is seeded with a carry-in row that aggregates the key's
    preceding slices. Pass ``hot_keys=False`` to skip this for data known to have no skew.
    """
    if not hot_keys:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(column, agg_func(column).over(running_window))

    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_df = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(agg_func(column).alias(column))
        .withColumns(
            {column: agg_func(column).over(preceding_window), "_carried": lit(True)}
        )
        .filter(col(column).isNotNull())
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(asc_nulls_last("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumn(column, agg_func(column).over(running_window))
        .filter(col("_carried").isNull())
        .drop("_slice", "_carried")
    )
