"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mentionrank.operators.joins import skew_aware_join
from mentionrank.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_HOT_KEYS = 50_000


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def bytes_or_empty(column: str) -> Column:
    """Cast the column to UTF-8 bytes, replacing null with empty bytes."""
    return text_or_empty(column).cast("binary")


def select_with_id(
    documents: DataFrame, id_column: str, **columns: Column
) -> DataFrame:
    """Select ``id`` and the given columns from rows with a non-null id.

    All other columns are dropped, so their names cannot collide.
    """
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    valid_df = documents.filter(col(id_column).isNotNull())
    return valid_df.select(col(id_column).cast("long").alias("id"), *aliased_columns)


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not exist in ``df``."""
    name = "_extra"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: dict[str, Column],
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
    count: str | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` without column name collisions.

    ``on`` maps each join key in ``lookup_df`` to an expression over ``df``. ``build_columns``
    receives the matching lookup row as a struct and returns the columns to add or replace. If keys
    may be skewed, ``count`` names the per-key row count column in ``lookup_df``, as in ``skew_join``.
    """
    struct_name = unused_column_name(df)
    lookup_row = col(struct_name)
    join_condition = [value == lookup_row[key] for key, value in on.items()]
    lookup_struct = struct(*lookup_df.columns).alias(struct_name)
    if count:
        hot_keys = broadcast(
            lookup_df.filter(_is_hot_key(lookup_df, count)).select(lookup_struct)
        )
        cold_df = df.join(hot_keys, join_condition, "left_anti").join(
            lookup_df.select(lookup_struct), join_condition, how
        )
        joined_df = df.join(hot_keys, join_condition).union(cold_df)
    else:
        joined_df = df.join(lookup_df.select(lookup_struct), join_condition, how)
    return joined_df.withColumns(build_columns(lookup_row)).drop(struct_name)


def skew_join(df: DataFrame, lookup_df: DataFrame, key: str, count: str) -> DataFrame:
    """Inner-join ``df`` to a narrow ``lookup_df`` whose ``count`` column has per-key row counts.

    Hot keys use a broadcast join, so only rows with other keys are shuffled.
    """
    is_hot = _is_hot_key(lookup_df, count)
    hot_keys = broadcast(lookup_df.filter(is_hot))
    cold_df = skew_aware_join(
        df.join(hot_keys, key, "left_anti"), lookup_df.filter(~is_hot), [key]
    )
    return df.join(hot_keys, key).unionByName(cold_df)


def _is_hot_key(key_counts: DataFrame, count: str) -> Column:
    """Flag keys with over 1/50,000 of all rows. Fewer than 50,000 keys can qualify."""
    return col(count) > (key_counts.agg(F.sum(count)).first()[0] or 0) / _MAX_HOT_KEYS


def stratified_sample(
    df: DataFrame, strata_columns: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``id``, with equal allocation across strata.

    Strata are the value combinations of the boolean ``strata_columns``. The added ``weight`` column
    is the number of rows in the stratum that each sampled row represents.
    """
    quota = max_rows / 2 ** len(strata_columns)
    weights = df.groupBy(*strata_columns).agg(
        greatest(F.count("*") / quota, lit(1.0)).alias("weight")
    )
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "id"), 11) / float(1 << 53)
    sampled_df = df.join(broadcast(weights), list(strata_columns)).filter(
        uniform_hash * col("weight") < 1
    )
    return sampled_df.orderBy(uniform_hash, "id", *strata_columns).limit(max_rows)


def resolve_labels(
    labels: DataFrame, ids: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return ``(id, label)`` for the ``ids`` that have a label. Conflicts resolve to true."""
    valid_labels = select_with_id(
        labels, id_column, label=col(label_column).cast("boolean")
    ).dropna()
    return (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(ids, "id", "left_semi")
    )


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately delete its upstream shuffle files.

    Spark would otherwise retain them until its next full garbage collection.
    """
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed_df
