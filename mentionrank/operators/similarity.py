"""Find near-duplicate keys by Jaccard similarity of character trigrams.

MinHash LSH banding (Broder 1997; Indyk and Motwani 1998) hashes similar keys to the same buckets. A
bitmap filter (Sandes, Teodoro and Melo 2017) prunes most candidate pairs inside the join, and exact
similarity is computed for the remaining pairs.
"""

from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    replace,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from mentionrank.functions.arrays import evaluate_once
from mentionrank.functions.keys import WORD_SEPARATOR
from mentionrank.functions.text import character_ngrams
from mentionrank.operators.joins import skew_aware_join
from mentionrank.session import materialize

TILE_SIZE = 2048

_BITMAP = [f"bits_{word}" for word in range(8)]
# Approximate probability that two unrelated keys collide on a single MinHash.
_BACKGROUND_SIMILARITY = 1 / 8


def key_trigrams(query: Column | str) -> Column:
    """Return the distinct trigrams of the decoded search key."""
    decoded = replace(translate(query, "()", ""), lit(WORD_SEPARATOR), lit(" "))
    return character_ngrams(decoded, 3)


def similar_keys(
    keys: DataFrame,
    threshold: float = 0.7,
    miss_rate: float = 0.005,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs ``query_a < query_b`` whose exact ``similarity`` is at least ``threshold``.

    ``miss_rate`` is the false negative rate at the threshold; more similar pairs are missed far
    less often. Rows per band grow with the key count to keep random collisions roughly linear.
    """
    keys = materialize(keys.select("query"))
    rows_per_band = max(4, ceil(log(keys.count() + 1) / -log(_BACKGROUND_SIMILARITY)))
    num_bands = ceil(log(miss_rate) / log(1 - min(threshold, 0.99) ** rows_per_band))

    hashes = transform(key_trigrams("query"), lambda trigram: xxhash64(trigram))
    sketches = materialize(
        keys.withColumn(
            "sketch", _make_sketch_fn(num_bands, rows_per_band)(hashes)
        ).select(monotonically_increasing_id().alias("id"), "query", "sketch.*")
    )
    intersection_size = size(
        array_intersect(key_trigrams("query_a"), key_trigrams("query_b"))
    )
    jaccard = expr("shared / (size_a + size_b - shared)").alias("similarity")
    pairs = _candidates(sketches, threshold, tile_size)
    for suffix in "ab":
        key_lookup = sketches.select(
            *_alias_with_suffix(("id", "query", "size"), suffix)
        )
        pairs = skew_aware_join(pairs, key_lookup, [f"id_{suffix}"])
    queries = col("query_a"), col("query_b")
    return (
        pairs.withColumn("shared", evaluate_once(intersection_size))
        .select(
            least(*queries).alias("query_a"),
            greatest(*queries).alias("query_b"),
            jaccard,
        )
        .filter(col("similarity") >= threshold)
    )


def _candidates(sketches: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Return distinct id pairs that share a bucket and pass the size and bitmap filters.

    Large buckets are joined in tiles. Size classes are wide enough that a pair can only reach the
    threshold in the same or adjacent classes, so the left side is replicated to the next class up.
    """
    members = sketches.select("id", explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket", F.ceil(col("count") / tile_size).alias("tiles"))
    )
    # Spark's size estimates ignore the explode, so without the hint it might broadcast members.
    candidates = skew_aware_join(members, shared_buckets.hint("merge"), ["bucket"])
    tiled = materialize(
        candidates.join(sketches.drop("buckets", "query").hint("merge"), "id")
    )
    size_class = floor(F.log("size") / log(1.001 / threshold))

    def build_join_side(
        suffix: str, other_suffix: str, extra_classes: int
    ) -> DataFrame:
        size_classes = posexplode(sequence(size_class, size_class + extra_classes))
        return tiled.select("*", size_classes.alias("visiting", "size_class")).select(
            "bucket",
            "size_class",
            pmod(xxhash64("id"), "tiles").alias(f"tile_{suffix}"),
            explode(sequence(lit(0), col("tiles") - 1)).alias(f"tile_{other_suffix}"),
            *_alias_with_suffix(("id", "size", "visiting", *_BITMAP), suffix),
        )

    # The bitmaps' Hamming distance is a lower bound on the number of trigrams in only one key.
    hamming_distance = " + ".join(
        f"bit_count({column}_a ^ {column}_b)" for column in _BITMAP
    )
    max_distance = f"ceil({(1 - threshold) / (1 + threshold)}D * (size_a + size_b))"
    return (
        build_join_side("a", "b", 1)
        .join(
            build_join_side("b", "a", 0).hint("merge"),
            ["bucket", "size_class", "tile_a", "tile_b"],
        )
        .filter(
            f"(visiting_a = 1 OR id_a < id_b) AND {hamming_distance} <= {max_distance}"
        )
        .select("id_a", "id_b")
        .distinct()
    )


def _alias_with_suffix(columns: tuple[str, ...], suffix: str) -> list[Column]:
    return [col(column).alias(f"{column}_{suffix}") for column in columns]


def _make_sketch_fn(num_bands: int, rows_per_band: int):
    """Build an Arrow UDF mapping a set of hashes to its ``size``, bucket per band and bitmap."""
    bitmap_columns = list(_BITMAP)
    fields = ", ".join(
        ["size int", "buckets array<bigint>", *[f"{c} bigint" for c in _BITMAP]]
    )

    @arrow_udf(f"struct<{fields}>")
    def compute_sketch(hash_sets: pa.Array) -> pa.Array:
        sizes = hash_sets.value_lengths().to_numpy()
        hashes = hash_sets.flatten().to_numpy().view(np.uint64)
        is_nonempty = sizes > 0
        starts = (np.cumsum(sizes) - sizes)[is_nonempty]

        # Multiplying by an odd number permutes the 64-bit hashes.
        multipliers = (
            np.random.default_rng(0).integers(
                0, 1 << 64, (num_bands, rows_per_band), np.uint64
            )
            | 1
        )
        buckets = np.zeros((len(starts), num_bands), np.uint64)
        for band in range(num_bands):
            for multiplier in multipliers[band]:
                buckets[:, band] += np.minimum.reduceat(hashes * multiplier, starts)

        bitmap = np.zeros((len(bitmap_columns), len(hash_sets)), np.uint64)
        indices = (hashes >> 6) % len(bitmap_columns), np.repeat(
            np.arange(len(hash_sets)), sizes
        )
        np.bitwise_or.at(bitmap, indices, np.uint64(1) << (hashes & 63))

        offsets = pa.array(np.append(0, np.cumsum(is_nonempty) * num_bands), pa.int32())
        columns = [
            pa.array(sizes, pa.int32()),
            pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64)),
            *[pa.array(bits.view(np.int64)) for bits in bitmap],
        ]
        return pa.StructArray.from_arrays(columns, ["size", "buckets", *bitmap_columns])

    return compute_sketch
