"""Find related books by how often they co-occur in posts.

A regular post generates a bounded number of pairs per book. Long reading lists are not exploded
into pairs. Instead, books that appear in exactly the same long lists form a *cohort*, and the
long-list co-occurrence count of two books depends only on their cohorts. Long lists are therefore
counted per cohort pair, and each cohort's neighbours are ranked once for all of its books.

Books are assigned integer IDs in key order, and pairs are generated on those IDs only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from mentionrank.functions.arrays import evaluate_once
from mentionrank.functions.keys import query_words
from mentionrank.operators.joins import skew_aware_join, union_batches
from mentionrank.operators.mentions import count_posts_per_key, explode_mention_sets
from mentionrank.operators.ordering import number_rows, top_per_key
from mentionrank.session import materialize

# A post that mentions more books than this is treated as a long list.
LONG_LIST_THRESHOLD = 256

_PAIR_COLUMNS = ["book", "other_book"]


def find_related_books(
    sets: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Return each key's top ``k`` related books from ``mention_sets``, with ``shared_posts`` and ``rank``.

    Pairs where one key contains all the words of the other co-occur by construction and are excluded.
    """
    sets = materialize(sets.filter(size("queries") > 1))
    frequent_keys = (
        count_posts_per_key(sets).filter(col("mentions") >= min_shared).select("query")
    )
    book_ids = number_rows(frequent_keys, ["query"], "book")
    grouped = skew_aware_join(explode_mention_sets(sets), book_ids, ["query"]).groupBy(
        "set_id", "posts"
    )
    sets = materialize(grouped.agg(collect_list("book").alias("books")))

    members = sets.withColumn("size", size("books")).withColumn(
        "book", explode("books")
    )
    pairs = (
        members.filter(col("size") <= long_list)
        .withColumn("other_book", explode("books"))
        .select(*_PAIR_COLUMNS, col("posts").alias("shared_posts"))
    )
    list_members = members.filter(col("size") > long_list).drop("books")
    if list_members.isEmpty():
        pairs = _sum_shared_posts(pairs)
    else:
        pairs = _add_long_list_pairs(pairs, list_members, book_ids, k, long_list)
    related = _drop_subset_pairs(
        pairs.filter(col("shared_posts") >= min_shared), book_ids
    )
    top_related = top_per_key(
        related, ["book"], [desc("shared_posts"), "other_book"], k
    )
    return top_related.select("query", "other_query", "shared_posts", "rank")


def _add_long_list_pairs(
    pairs: DataFrame,
    list_members: DataFrame,
    book_ids: DataFrame,
    k: int,
    bucket_size: int,
) -> DataFrame:
    """Add long-list post counts to ``pairs``, along with new pairs that could rank in the top ``k``."""
    fingerprint = struct(*[bit_xor(xxhash64(lit(seed), "set_id")) for seed in (0, 1)])
    cohorts = materialize(list_members.groupBy("book").agg(fingerprint.alias("cohort")))
    neighbours = cohorts.toDF("other_book", "other_cohort")
    overlaps = materialize(
        _count_cohort_overlaps(
            skew_aware_join(list_members, cohorts, ["book"]), bucket_size
        )
    )

    # A book that co-occurs only in long lists cannot make the top k if k valid neighbours
    # outrank it in the cohort's ranking.
    limit = 3 * k
    lowest_ids = top_per_key(neighbours, ["other_cohort"], ["other_book"], limit).drop(
        "rank"
    )
    order = [desc("on_lists"), "other_book"]
    top_neighbours = top_per_key(
        skew_aware_join(overlaps, lowest_ids, ["other_cohort"]),
        ["cohort"],
        order,
        limit,
    )
    top_pairs = skew_aware_join(cohorts, top_neighbours, ["cohort"]).select(
        *_PAIR_COLUMNS
    )
    top_pairs = materialize(
        _drop_subset_pairs(top_pairs, book_ids).select(*_PAIR_COLUMNS)
    )

    # Fall back to all neighbours for books with fewer than k candidates after dropping subset pairs.
    covered = top_pairs.groupBy("book").count().filter(col("count") >= k)
    fallback_overlaps = skew_aware_join(
        cohorts.join(covered, "book", "left_anti"), overlaps, ["cohort"]
    )
    fallback_pairs = _with_partners(fallback_overlaps, neighbours, bucket_size)
    candidates = _sum_shared_posts(union_batches(pairs, top_pairs, fallback_pairs))

    candidates = skew_aware_join(candidates, cohorts, ["book"], "left")
    candidates = skew_aware_join(candidates, neighbours, ["other_book"], "left")
    candidates = skew_aware_join(
        candidates, overlaps, ["cohort", "other_cohort"], "left"
    )
    total = zeroifnull("shared_posts") + zeroifnull("on_lists")
    return candidates.select(*_PAIR_COLUMNS, total.alias("shared_posts"))


def _with_partners(df: DataFrame, neighbours: DataFrame, bucket_size: int) -> DataFrame:
    """Pair each row with every book in its ``other_cohort``, salting large cohorts to avoid skew."""
    bucket_counts = neighbours.groupBy("other_cohort").agg(
        ceil(count("*") / bucket_size).alias("parts")
    )
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    salt = pmod(xxhash64("other_book"), "parts")
    replicated = skew_aware_join(df, bucket_counts, ["other_cohort"]).withColumn(
        "part", all_salts
    )
    salted = skew_aware_join(neighbours, bucket_counts, ["other_cohort"]).withColumn(
        "part", salt
    )
    return replicated.join(salted, ["other_cohort", "part"]).select(*_PAIR_COLUMNS)


def _count_cohort_overlaps(list_members: DataFrame, bucket_size: int) -> DataFrame:
    """Count the long-list posts shared by each pair of cohorts, as ``on_lists``.

    The self-join is salted to spread each list across tasks.
    """
    num_buckets = col("parts")
    list_cohorts = list_members.select(
        "set_id", "posts", "cohort", ceil(col("size") / bucket_size).alias("parts")
    ).distinct()
    replicated = list_cohorts.withColumn(
        "part", explode(sequence(lit(0), num_buckets - 1))
    )
    salted = list_cohorts.select(
        "set_id",
        pmod(xxhash64("cohort"), num_buckets).alias("part"),
        col("cohort").alias("other_cohort"),
    )
    return (
        replicated.join(salted.hint("merge"), ["set_id", "part"])
        .groupBy("cohort", "other_cohort")
        .agg(F.sum("posts").alias("on_lists"))
    )


def _sum_shared_posts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(
        F.sum("shared_posts").alias("shared_posts")
    )


def _drop_subset_pairs(pairs: DataFrame, book_ids: DataFrame) -> DataFrame:
    """Add both books' keys and drop pairs where one key's words are a subset of the other's."""

    def has_extra_word(words_col: str, other_col: str) -> Column:
        return size(array_except(words_col, other_col)) > 0

    other_book_ids = book_ids.withColumnsRenamed(
        {"query": "other_query", "book": "other_book"}
    )
    pairs = skew_aware_join(
        skew_aware_join(pairs, book_ids, ["book"]), other_book_ids, ["other_book"]
    )
    return (
        pairs.withColumn("_words", evaluate_once(query_words("query")))
        .withColumn("_others", evaluate_once(query_words("other_query")))
        .filter(
            has_extra_word("_words", "_others") & has_extra_word("_others", "_words")
        )
        .select(*pairs.columns)
    )
