"""Aggregate book mentions by source account, author, work and publication decade."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    when,
)

from mentionrank.functions.books import display_author
from mentionrank.functions.keys import query_words
from mentionrank.functions.text import word_set
from mentionrank.operators.containment import WordIndex
from mentionrank.operators.mentions import find_mentions, index_keys, match_posts


def _top_by_count(value_col: str, count_col: str) -> Column:
    """Aggregate to a struct of the non-null ``value_col`` with the highest count and that count.

    Ties are broken by the lowest value.
    """
    return F.min(
        when(isnotnull(value_col), struct(-col(count_col), value_col, count_col))
    )


def decade_totals(books: DataFrame) -> DataFrame:
    """Aggregate mentions by publication decade. The global window has only one row per decade."""
    decade = (col("year") - pmod("year", lit(10))).alias("decade")
    share = try_divide("mentions", F.sum("mentions").over(Window.partitionBy()))
    return (
        books.groupBy(decade)
        .agg(
            count("*").alias("books"),
            count_if(col("mentions") > 0).alias("mentioned_books"),
            F.sum("mentions").alias("mentions"),
            _top_by_count("query", "mentions")["query"].alias("top_query"),
        )
        .select(
            "decade",
            "books",
            "mentioned_books",
            "mentions",
            share.alias("share"),
            "top_query",
        )
    )


def summarize_mention_sources(posts: DataFrame, index: WordIndex) -> DataFrame:
    """Summarize how much of each key's count comes from retweets, replies and its top account."""
    account_counts = (
        find_mentions(posts, index, "author_id", "is_retweet", "is_reply")
        .groupBy("query", "author_id")
        .agg(
            count("*").alias("mentions"),
            count_if("is_retweet").alias("retweets"),
            count_if("is_reply").alias("replies"),
        )
    )
    return (
        account_counts.groupBy("query")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("mentions", "retweets", "replies")
            ],
            count("author_id").alias("accounts"),
            _top_by_count("author_id", "mentions").alias("top"),
        )
        .withColumns(
            {
                "top_author_id": col("top.author_id"),
                "top_author_share": col("top.mentions") / col("mentions"),
            }
        )
        .drop("top")
    )


def count_author_mentions(catalog: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the posts that mention each author, and how many also mention one of their books.

    Author names and books share one index, so the posts are read once. Single-word names are
    excluded because they produce false positives.
    """
    author = display_author("author_text").alias("author")
    query_or_null = explode(array("query", lit(None))).alias("query")
    keys = (
        catalog.select(author, query_or_null)
        .filter(size(word_set("author")) >= 2)
        .distinct()
    )
    index = WordIndex.build(keys, coalesce(query_words("query"), word_set("author")))
    return (
        match_posts(posts, index)
        .groupBy("author", "post_id")
        .agg(
            bool_or(isnull("query")).alias("names_author"),
            bool_or(isnotnull("query")).alias("names_book"),
        )
        .filter("names_author")
        .groupBy("author")
        .agg(count("*").alias("name_posts"), count_if("names_book").alias("book_posts"))
        .withColumn("book_share", col("book_posts") / col("name_posts"))
    )


def work_totals(works: DataFrame, posts: DataFrame) -> DataFrame:
    """Count distinct posts per work from ``cluster_works`` and find its most-mentioned key."""
    work_cols = ["work_query", "work_size"]
    counts = (
        match_posts(posts, index_keys(works))
        .groupingSets([work_cols, [*work_cols, "query"]], *work_cols, "query")
        .agg(count_distinct("post_id").alias("mentions"))
    )
    top_key = _top_by_count("query", "mentions")
    return counts.groupBy(*work_cols).agg(
        F.max("mentions").alias("mentions"),
        top_key["query"].alias("best_query"),
        top_key["mentions"].alias("best_mentions"),
    )
