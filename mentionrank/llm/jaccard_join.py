"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). Texts that share a MinHash band
are candidates. Additional MinHash values are compared in small batches, and a pair is pruned as
soon as its posterior probability of reaching the threshold falls below a tolerance. The remaining
pairs are verified on their full shingle sets.

Candidate pairs are never materialized as rows. Exact duplicates are collapsed, similar texts are
grouped into blocks of bounded size, and two blocks form a *tile* only if they share a band. Each
task prunes and verifies a whole tile, so a large near-duplicate cluster is spread over many tasks,
and each of its texts is shuffled once per block instead of once per candidate pair.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from mentionrank.functions.arrays import evaluate_once
from mentionrank.llm.frames import (
    WORD_PATTERN,
    bytes_or_empty,
    select_with_id,
    skew_join,
    checkpoint_and_clean_shuffle,
    text_or_empty,
)
from mentionrank.llm.texts import (
    SpanHasher,
    Texts,
    distinct,
    map_texts,
    concat_ranges,
    matrix_to_lists,
    run_start_mask,
    mix64,
)
from mentionrank.operators.components import connected_components
from mentionrank.operators.ordering import first_per_key
from mentionrank.session import coalesce_by_size

_SKETCH_SCHEMA = (
    "struct<bands: array<long>, minhashes: array<short>, shingles: array<long>>"
)
# Bytes per block slot. Longer texts occupy multiple slots.
_PLACE_BYTES = 16_384
_MATRIX_COLUMNS = 8_192


@dataclass(frozen=True)
class JaccardSettings:
    """Similarity criteria and tuning parameters for the join.

    ``tolerance`` bounds the probability that a pair at the threshold shares no band, and is also
    the posterior probability cutoff for pruning. Pruning compares up to ``minhashes`` values in
    batches of ``step``. ``block_size`` is the number of texts per block and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    band_rows: int = 4
    minhashes: int = 256
    step: int = 32
    block_size: int = 128
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1):
            raise ValueError(
                "threshold and tolerance must lie strictly between 0 and 1"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-(self.threshold**self.band_rows))
        )

    def least_matches(self, num_compared: int) -> int:
        """Return the minimum matches out of ``num_compared`` for a pair to remain a candidate.

        Under a uniform prior, ``m`` matches out of ``n`` give a Beta(m + 1, n - m + 1) posterior
        for the similarity, whose mass above ``t`` equals the Binomial(n + 1, t) CDF at ``m``.
        """
        n, t = num_compared + 1, self.threshold
        pmf = (
            math.exp(
                math.log(math.comb(n, m)) + m * math.log(t) + (n - m) * math.log1p(-t)
            )
            for m in range(n + 1)
        )
        return next(m for m, cdf in enumerate(accumulate(pmf)) if cdf >= self.tolerance)


class SimilarTexts(NamedTuple):
    """``pairs (first_id, second_id, jaccard)`` of distinct texts, each identified by its smallest
    document id, and ``members (id, text_id, copies)``, which maps documents to that canonical id.
    """

    pairs: DataFrame
    members: DataFrame


class _TilePairs(NamedTuple):
    """The verified pairs of a tile, as indices into its ``ids`` and ``copies``."""

    ids: np.ndarray
    copies: np.ndarray
    first: np.ndarray
    second: np.ndarray
    jaccard: np.ndarray


def find_similar_pairs(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarTexts:
    """Find pairs of distinct texts whose Jaccard similarity is at or above the threshold.

    Words are split on ASCII whitespace, and shingles are compared by 64-bit hash. A text shorter
    than one shingle is treated as a single shingle. Rows with no words or a null id are excluded.
    Rows with the same id are deduplicated to the text with the lowest digest. Other columns are
    ignored.
    """

    def to_pairs_table(links: _TilePairs) -> pa.Table:
        pair_ids = np.sort([links.ids[links.first], links.ids[links.second]], axis=0)
        return pa.table(
            {
                "first_id": pair_ids[0],
                "second_id": pair_ids[1],
                "jaccard": links.jaccard,
            }
        )

    schema = "first_id long, second_id long, jaccard double"
    pairs, texts, doc_digests = _run_similarity_join(
        documents, settings, id_column, text_column, to_pairs_table, schema
    )
    return SimilarTexts(
        pairs, skew_join(doc_digests, texts, "digest", "copies").drop("digest")
    )


def cluster_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents connected by exact duplicates and ``find_similar_pairs`` matches.

    Returns one row per id with ``class_id``, the smallest id in its connected component, and
    ``n_links``, the number of other documents it is similar to. A document with no words forms a
    singleton cluster, and rows with a null id are excluded.
    """
    schema = "text_id long, hub long, links long"
    summaries, texts, doc_digests = _run_similarity_join(
        documents, settings, id_column, text_column, _summarise_pairs, schema
    )
    edges = summaries.select(col("hub").alias("a"), col("text_id").alias("b"))
    components = _materialize(connected_components(edges.filter(col("a") != col("b"))))
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("class_id"), count("*").alias("texts")
    )
    clusters = skew_join(
        components, _materialize(component_stats), "component", "texts"
    )
    link_counts = summaries.groupBy("text_id").agg(F.sum("links").alias("links"))
    cluster_lookup = clusters.withColumnRenamed("node", "text_id").join(
        link_counts, "text_id"
    )
    texts = _materialize(texts.join(cluster_lookup, "text_id", "left"))
    doc_clusters = skew_join(doc_digests, texts, "digest", "copies")
    all_docs = (
        select_with_id(documents, id_column).distinct().join(doc_clusters, "id", "left")
    )
    return all_docs.fillna({"copies": 1, "links": 0}).select(
        col("id").alias(id_column),
        coalesce("class_id", "text_id", "id").alias("class_id"),
        (col("copies") - 1 + col("links")).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``.

    Ties on id are broken by lowest text digest. All columns and rows with a null id are preserved.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    clusters = cluster_near_duplicates(texts, settings, "id")
    canonical_ids = clusters.filter(col("id") == col("class_id")).select("id")
    digest = when(
        text_or_empty(text_column).rlike(WORD_PATTERN), md5(text_or_empty(text_column))
    )
    df = select_with_id(documents, id_column, digest=digest, row=struct("*"))
    df = df.join(canonical_ids, "id", "left_semi")
    deduplicated_df = first_per_key(df, ["id"], [asc_nulls_last("digest")])
    return deduplicated_df.select("row.*").union(
        documents.filter(col(id_column).isNull())
    )


def _run_similarity_join(
    documents: DataFrame,
    settings: JaccardSettings,
    id_column: str,
    text_column: str,
    build_output: Callable[[_TilePairs], pa.Table],
    schema: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the result of applying ``build_output`` to each tile's pairs, the distinct texts
    ``(digest, text_id, copies)``, and the document digests ``(id, digest)``."""
    nonblank_docs = documents.filter(text_or_empty(text_column).rlike(WORD_PATTERN))
    text = bytes_or_empty(text_column)
    df = select_with_id(nonblank_docs, id_column, text=text, digest=unhex(md5(text)))

    def hash_bands(texts: list[str]) -> pa.Array:
        return matrix_to_lists(
            _compute_band_keys(*_hash_shingles(texts, settings), settings)
        )

    doc_bands = df.select(
        "id",
        "digest",
        ceil(F.length("text") / _PLACE_BYTES).alias("places"),
        map_texts(hash_bands, "array<long>", col("text")).alias("bands"),
    )
    doc_bands = _materialize(first_per_key(doc_bands, ["id"], ["digest"]))
    texts = _materialize(
        doc_bands.groupBy("digest").agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            F.first("places").alias("places"),
            F.first("bands").alias("bands"),
        )
    )
    tile_assignments = _materialize(_assign_tiles(texts, settings.block_size))

    candidates = texts.select("id", "digest", "copies").join(
        tile_assignments, "id", "left_semi"
    )
    sketch = map_texts(
        lambda batch: _build_sketches(batch, settings), _SKETCH_SCHEMA, col("text")
    )
    sketches = df.join(candidates, ["id", "digest"]).select(
        "id", "copies", evaluate_once(sketch).alias("of")
    )
    prefix_lengths = range(settings.step, settings.minhashes + 1, settings.step)
    min_matches = {length: settings.least_matches(length) for length in prefix_lengths}

    def join_tile(tile: pa.Table) -> pa.Table:
        return build_output(_find_tile_pairs(tile, min_matches, settings.threshold))

    tiles = tile_assignments.join(
        sketches.select("id", "copies", "of.*"), "id"
    ).groupBy("low", "high")
    text_ids = texts.select("digest", col("id").alias("text_id"), "copies")
    return (
        _materialize(tiles.applyInArrow(join_tile, schema)),
        text_ids,
        doc_bands.select("id", "digest"),
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Checkpoint and coalesce ``df``.

    The join's intermediate tables have narrow rows, and most are far smaller than the corpus.
    """
    return coalesce_by_size(checkpoint_and_clean_shuffle(df))


def _assign_tiles(texts: DataFrame, block_size: int) -> DataFrame:
    """Return ``(low, high, block, id)`` for texts that share a band with a tile's other block.

    Block assignment does not affect which pairs are found. To reduce the number of tiles, texts
    are grouped by ``leader``, the smallest id they share a band with.
    """
    postings = texts.select("id", "places", explode("bands").alias("band"))
    shared_bands = _materialize(
        postings.groupBy("band")
        .agg(count("*").alias("holders"), F.min("id").alias("leader"))
        .filter(col("holders") > 1)
    )
    shared_postings = _materialize(skew_join(postings, shared_bands, "band", "holders"))
    text_leaders = _materialize(
        shared_postings.groupBy("id", "places").agg(F.min("leader").alias("leader"))
    )
    group_sizes = _materialize(
        text_leaders.groupBy("leader").agg(F.sum("places").alias("family"))
    )
    salt = pmod(xxhash64("id"), ceil(col("family") / block_size))
    blocks = skew_join(text_leaders, group_sizes, "leader", "family")
    blocks = blocks.select("id", xxhash64("leader", salt).alias("block"))

    band_blocks = shared_postings.join(blocks, "id").groupBy("band", "holders", "block")
    band_blocks = _materialize(band_blocks.agg(collect_list("id").alias("ids")))
    # Salt the self-join to spread a hot band over several tasks, with about 16 blocks each.
    num_salts = ceil(col("holders") / (16 * block_size))
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("way")
    replicated_blocks = band_blocks.select(
        "band", all_salts, col("block").alias("other")
    )
    block_pairs = band_blocks.withColumn("way", pmod("block", num_salts)).join(
        replicated_blocks, ["band", "way"]
    )
    return (
        block_pairs.filter((col("block") != col("other")) | (size("ids") > 1))
        .groupBy("block", "other")
        .agg(array_distinct(flatten(collect_list("ids"))).alias("ids"))
        .select(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            "block",
            explode("ids").alias("id"),
        )
    )


def _hash_shingles(
    strings: list[str], settings: JaccardSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and each text's start offset."""
    texts = Texts.of(strings)
    starts, ends = texts.words()
    word_hashes = SpanHasher(texts.points).between(starts, ends)
    word_offsets = np.searchsorted(starts, texts.offsets)
    counts = np.maximum(np.diff(word_offsets) - settings.shingle_words + 1, 1)
    shingle_starts = concat_ranges(word_offsets[:-1], counts)
    shingle_ends = np.minimum(
        shingle_starts + settings.shingle_words, np.repeat(word_offsets[1:], counts)
    )
    return (
        SpanHasher(word_hashes).between(shingle_starts, shingle_ends),
        np.cumsum(counts) - counts,
    )


def _compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int, seed: list[int]
) -> np.ndarray:
    """Compute ``num_hashes`` 32-bit MinHash values for each text."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=num_hashes, dtype=np.uint32)
        | 1
    )
    hashes32 = (shingles >> 32).astype(np.uint32) | 1
    return np.stack(
        [np.minimum.reduceat(hashes32 * x, offsets) for x in multipliers], axis=1
    )


def _compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, settings: JaccardSettings
) -> np.ndarray:
    minhashes = _compute_minhashes(
        shingles, offsets, settings.bands * settings.band_rows, [settings.seed, 0]
    )
    keys = mix64(np.arange(1, settings.bands + 1, dtype=np.uint64))
    for row in np.split(minhashes, settings.band_rows, axis=1):
        keys = mix64(keys + row)
    return keys.view(np.int64)


def _build_sketches(texts: list[str], settings: JaccardSettings) -> pa.Array:
    """Build the band keys, MinHash signature and shingle set for each text.

    Pruning uses independently seeded MinHash values so that band matches do not bias it.
    """
    shingles, offsets = _hash_shingles(texts, settings)
    minhashes = _compute_minhashes(
        shingles, offsets, settings.minhashes, [settings.seed, 1]
    )
    shingle_sets = [
        distinct(hashes).view(np.int64) for hashes in np.split(shingles, offsets[1:])
    ]
    columns = {
        "bands": matrix_to_lists(_compute_band_keys(shingles, offsets, settings)),
        # Truncated values collide with probability 1/32,768, which can only reduce pruning.
        "minhashes": matrix_to_lists(minhashes.astype(np.int16)),
        "shingles": pa.array(shingle_sets, pa.list_(pa.int64())),
    }
    return pa.StructArray.from_arrays(columns.values(), columns.keys())


def _find_tile_pairs(
    tile: pa.Table, min_matches: dict[int, int], threshold: float
) -> _TilePairs:
    ids, unique_indices = np.unique(tile["id"].to_numpy(), return_index=True)
    tile = tile.take(unique_indices).combine_chunks().to_batches()[0]
    bands, minhashes = (
        tile[name].flatten().to_numpy().reshape(len(ids), -1)
        for name in ("bands", "minhashes")
    )
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    shares_band = (bands[left, None] == bands[None, right]).any(axis=2)
    rows, columns = np.nonzero(
        np.triu(shares_band, 1) if low[0] == high[0] else shares_band
    )
    first, second = prune_candidates(minhashes, left[rows], right[columns], min_matches)

    sizes = tile["shingles"].value_lengths().to_numpy()
    shared_counts = _count_shared_shingles(
        tile["shingles"].flatten().to_numpy(), sizes, first, second
    )
    jaccard = shared_counts / (sizes[first] + sizes[second] - shared_counts)
    is_similar = jaccard >= threshold
    return _TilePairs(
        ids,
        tile["copies"].to_numpy(),
        first[is_similar],
        second[is_similar],
        jaccard[is_similar],
    )


def prune_candidates(
    minhashes: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the row pairs with at least ``min_matches[n]`` matches in their first ``n`` values.

    A pair that fails one check is not compared any further.
    """
    matches = np.zeros(len(first), int)
    for start, end in pairwise([0, *min_matches]):
        matches += (minhashes[first, start:end] == minhashes[second, start:end]).sum(
            axis=1
        )
        is_candidate = matches >= min_matches[end]
        first = first[is_candidate]
        second = second[is_candidate]
        matches = matches[is_candidate]
    return first, second


def _count_shared_shingles(
    shingles: np.ndarray, sizes: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair, using products of the tile's incidence matrix."""
    shared_counts = np.zeros(len(first), int)
    if not len(first):
        return shared_counts
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    width = columns.max(initial=-1) + 1
    for offset in range(0, width, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(columns, [offset, offset + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_MATRIX_COLUMNS, width - offset)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - offset] = 1
        shared_counts += (incidence @ incidence.T)[first, second].astype(int)
    return shared_counts


def _summarise_pairs(links: _TilePairs) -> pa.Table:
    """Return each matched text's similar-document count and tile-local component root (``hub``)."""
    src = np.concatenate([links.first, links.second])
    dst = np.concatenate([links.second, links.first])
    counts = np.zeros(len(links.ids), np.int64)
    roots = np.arange(len(links.ids))
    np.add.at(counts, src, links.copies[dst])
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    summary = pa.table({"text_id": links.ids, "hub": links.ids[roots], "links": counts})
    return summary.filter(counts > 0)
