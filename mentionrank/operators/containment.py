"""Set-containment join: match each text to the keys whose words all occur in it.

Every key is indexed by one of its words, its *anchor*. A text can only contain keys anchored on
its own words, so an equi-join on words finds all candidates, which are then fully verified.
This is prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Anchors, filters and size
limits affect only performance, never the result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    expr,
    get,
    length,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from mentionrank.functions.arrays import evaluate_once
from mentionrank.operators.bloom import BloomFilter
from mentionrank.operators.joins import skew_aware_join, salted_join
from mentionrank.session import materialize

# Session config keys: the maximum index size to broadcast, and the number of keys per anchor
# above which anchors are chosen by lowest frequency and combined with a second word.
BROADCAST_BYTES = "spark.mentionrank.index.broadcastBytes"
HOT_ANCHOR_THRESHOLD = "spark.mentionrank.index.crowdedAnchor"
_DEFAULTS = {BROADCAST_BYTES: 256 << 20, HOT_ANCHOR_THRESHOLD: 128}

# Row limit for the hot-anchor table, which is always broadcast. Anchors beyond the limit still
# match, but without the word-pair optimisation.
_MAX_HOT_ANCHORS = 200_000

_ROW_OVERHEAD_BYTES = 128

# Sample one in N texts before a shuffle join to detect which words need salting.
_SAMPLE_MODULUS = 64


@dataclass(frozen=True)
class WordIndex:
    """Index of keys for matching. ``entries`` has their columns and ``key_words``, anchor first."""

    entries: DataFrame
    key_count: int
    crowded: DataFrame | None
    fits_broadcast: bool

    @classmethod
    def build(cls, keys: DataFrame, words: Column) -> "WordIndex":
        """Index the distinct rows of ``keys`` by ``words``, an array without duplicates or spaces.

        The longest word is the default anchor because it is selective and cheap to find. Only if
        an anchor gets too many keys are word frequencies computed and the rarest used instead.
        """
        broadcast_limit, hot_threshold = (
            int(keys.sparkSession.conf.get(conf_key, str(_DEFAULTS[conf_key])))
            for conf_key in (BROADCAST_BYTES, HOT_ANCHOR_THRESHOLD)
        )
        entries = materialize(keys.withColumn("key_words", _sort_longest_first(words)))
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        max_keys_per_anchor, key_count, size_bytes = (
            entries.groupBy(_anchor())
            .agg(count("*").alias("keys"), F.sum(row_bytes).alias("bytes"))
            .agg(F.max("keys"), F.sum("keys"), F.sum("bytes"))
            .first()
        )
        if (max_keys_per_anchor or 0) <= hot_threshold:
            return cls(
                entries, key_count or 0, None, (size_bytes or 0) <= broadcast_limit
            )

        entries = materialize(_move_rarest_words_first(entries))
        hot_anchors = (
            entries.filter(size("key_words") > 1)
            .groupBy(_anchor().alias("_word"))
            .agg(count("*").alias("_crowd"))
            .filter(col("_crowd") > hot_threshold // 8)
            .orderBy(desc("_crowd"), "_word")
            .limit(_MAX_HOT_ANCHORS)
        )
        # Keys with a hot anchor are indexed twice, so double the size estimate.
        return cls(
            entries,
            key_count,
            materialize(hot_anchors),
            2 * size_bytes <= broadcast_limit,
        )

    @property
    def keys(self) -> DataFrame:
        """The original key rows, without recomputing them."""
        return self.entries.drop("key_words")

    def match(self, texts: DataFrame, id_col: str, words: Column) -> DataFrame:
        """Join ``texts`` to the keys contained in their ``words``, keeping the columns of both.

        Rows sharing an ``id_col`` value must be exact duplicates, and each is matched. Keys without
        words match nothing. An index small enough to broadcast is probed during the scan, so
        ``texts`` is never shuffled and may be a streaming DataFrame. For a larger index, only the
        words that a Bloom filter reports as possibly belonging to a candidate are shuffled.
        """
        if conflicting_cols := set(texts.columns) & set(self.entries.columns):
            raise ValueError(
                f"texts and keys must not share column names: {sorted(conflicting_cols)}"
            )
        if self.fits_broadcast:
            probes = self._probes(texts.withColumn("text_words", words))
            candidates = probes.join(broadcast(self._filed()), "_probe")
        else:
            candidates = self._shuffled_candidates(texts, id_col, words)
        return candidates.filter(_contains_all_words()).select(
            *texts.columns, *self.keys.columns
        )

    def _filed(self) -> DataFrame:
        """Index each key by its anchor and, for hot anchors, also by its first two words."""
        entries = self.entries.filter(size("key_words") > 0).withColumn(
            "_word", _anchor()
        )
        if self.crowded is None:
            return entries.withColumn("_probe", xxhash64("_word")).drop("_word")
        second_words = when(
            col("_crowd").isNotNull(),
            array(lit(None), coalesce(get("key_words", 1), "_word")),
        )
        return self._with_partners(entries, second_words)

    def _probes(self, tokenized: DataFrame) -> DataFrame:
        """Explode each text into one probe per word, or per word pair for a hot anchor.

        Pairs are used only when the text has fewer words than the anchor has keys.
        """
        # A plain explode would add a filter that tokenizes the text a second time.
        exploded = tokenized.withColumn("_word", explode_outer("text_words"))
        if self.crowded is None:
            return exploded.withColumn("_probe", xxhash64("_word")).drop("_word")
        second_words = when(col("_crowd") > size("text_words"), col("text_words"))
        return self._with_partners(exploded, second_words)

    def _with_partners(self, df: DataFrame, second_words: Column) -> DataFrame:
        return (
            df.join(broadcast(self.crowded), "_word", "left")
            .withColumn("_partner", explode_outer(second_words))
            .withColumn("_probe", xxhash64("_word", "_partner"))
            .drop("_word", "_partner", "_crowd")
        )

    def _shuffled_candidates(
        self, texts: DataFrame, id_col: str, words: Column
    ) -> DataFrame:
        """Generate candidate text-key pairs for verification with a single shuffle join.

        A Bloom filter drops unmatched probes during the scan. The remaining probes keep only the
        words their keys may need, which is enough for verification. Hot probes are salted.
        """
        indexed_keys = self._filed()
        bloom_filter = BloomFilter.build(
            indexed_keys, "_probe", "key_words", self.key_count
        )

        def build_probes(df: DataFrame) -> DataFrame:
            return bloom_filter.sift(
                self._probes(df.withColumn("text_words", words)), "text_words"
            )

        sampled_texts = texts.filter(pmod(xxhash64(id_col), lit(_SAMPLE_MODULUS)) == 0)
        sampled_probes = materialize(
            build_probes(sampled_texts).select(id_col, "_probe")
        )
        # Concatenating the words halves their size, and most keys are rejected before the split.
        probes = build_probes(texts).withColumn(
            "text_words", array_join("text_words", " ")
        )
        predicates = [
            f"contains(text_words, get(key_words, {i})) IS NOT FALSE"
            for i in range(1, 4)
        ]
        return (
            salted_join(probes, indexed_keys, "_probe", sampled_probes)
            .filter(" AND ".join(predicates))
            .withColumn("text_words", evaluate_once(split("text_words", " ")))
        )


def _anchor() -> Column:
    return get("key_words", 0)


def _contains_all_words() -> Column:
    """Check that ``text_words`` contains every word in ``key_words``.

    Per-word predicates short-circuit and avoid a set comparison for short keys. The CASE stops
    the optimiser from inferring a null check that would tokenize the text a second time.
    """
    predicates = [
        f"array_contains(text_words, get(key_words, {i})) IS NOT FALSE"
        for i in range(1, 8)
    ]
    return expr(
        f"CASE WHEN {' AND '.join(predicates)} AND array_contains(text_words, get(key_words, 0)) "
        "THEN size(key_words) <= 8 OR size(array_except(key_words, text_words)) = 0 END"
    )


def _sort_longest_first(words: Column) -> Column:
    sort_keys = transform(words, lambda word: struct(-length(word), word.alias("word")))
    return sort_array(sort_keys)["word"]


def _move_rarest_words_first(entries: DataFrame) -> DataFrame:
    """Move each key's two least frequent words, counted across all keys, to the front.

    Words are shuffled with a hash of their key to avoid copying a long key for every word.
    """
    entries = entries.withColumn("_key", xxhash64(*entries.columns))
    exploded = entries.select("_key", posexplode("key_words").alias("_place", "_word"))
    word_counts = exploded.groupBy("_word").agg(count("*").alias("_keys"))
    words_by_frequency = sort_array(collect_list(struct("_keys", "_place", "_word")))[
        "_word"
    ]
    rarest_words = (
        skew_aware_join(exploded, word_counts, ["_word"], "left")
        .groupBy("_key")
        .agg(F.slice(words_by_frequency, 1, 2).alias("_rarest"))
    )
    reordered = array_union(array_intersect("_rarest", "key_words"), "key_words")
    return (
        entries.join(rarest_words, "_key", "left")
        .withColumn("key_words", coalesce(reordered, "key_words"))
        .drop("_key", "_rarest")
    )
