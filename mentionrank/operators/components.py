"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the neighbour with the lowest hash. This is expected to
remove a constant fraction of the nodes, so even a long chain converges in a logarithmic number
of iterations, each processing less data than the previous one.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from mentionrank.operators.joins import skew_aware_join
from mentionrank.session import coalesce_by_size, materialize


def build_star_edges(
    members: DataFrame, key_cols: list[str], node_col: str
) -> DataFrame:
    """Build edges ``(a, b)`` connecting nodes that share a key: one per node, not one per pair."""
    hubs = (
        members.groupBy(xxhash64(*key_cols), *key_cols)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("last"))
        .filter(col("a") != col("last"))
    )
    edges = skew_aware_join(members, hubs, key_cols).select(
        "a", col(node_col).alias("b")
    )
    return edges.filter(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edge list ``(a, b)``.

    Each component is identified by an arbitrary one of its nodes.
    """
    mappings = []
    for seed in count():
        stars = coalesce_by_size(materialize(_build_local_stars(edges, seed)))
        node_hubs = stars.select(explode(array("a", "b")).alias("node"), "a")
        min_hub = F.min(struct(xxhash64(lit(seed), "a"), "a"))["a"]
        mapping = coalesce_by_size(
            materialize(node_hubs.groupBy("node").agg(min_hub.alias("component")))
        )
        mappings.append(mapping)
        edges = _relabel(_relabel(stars, "a", mapping), "b", mapping)
        edges = coalesce_by_size(
            materialize(edges.filter(col("a") != col("b")).distinct())
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return components


def _relabel(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component in ``mapping``, if it has one."""
    lookup = mapping.select(
        col("node").alias(node_col), col("component").alias("_into")
    )
    relabelled = skew_aware_join(df, lookup, [node_col], "left").withColumn(
        node_col, coalesce("_into", node_col)
    )
    return relabelled.select(*df.columns)


def _build_local_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Convert each component within an Arrow batch to a star centred on its lowest-hash node.

    This preserves connectivity and lets chains within a batch contract in a single iteration.
    """

    def convert_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate([batch["a_hash"], batch["b_hash"]])
            hash_order = np.argsort(hashes)
            a, b = np.split(np.argsort(hash_order)[codes], 2)
            parent = np.arange(len(hash_order))
            while (parent[a] != parent[b]).any():
                np.minimum.at(
                    parent,
                    np.maximum(parent[a], parent[b]),
                    np.minimum(parent[a], parent[b]),
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            nodes = endpoints.dictionary.take(hash_order)
            yield pa.record_batch({"a": nodes.take(parent), "b": nodes})

    hashes = [
        xxhash64(lit(seed), node_col).alias(f"{node_col}_hash") for node_col in "ab"
    ]
    node_type = edges.schema["a"].dataType.simpleString()
    return edges.select("a", "b", *hashes).mapInArrow(
        convert_to_stars, f"a {node_type}, b {node_type}"
    )
