"""Recommend books to accounts based on what similar accounts mention.

Scoring every book for every account would require a cross join. Instead, implicit matrix
factorization of all mentions (Hu, Koren and Volinsky, ICDM 2008) learns latent factors for each
account, and k-means clusters the accounts into a few segments (the ``shelf`` column). Each segment
ranks books by how many of its accounts mention them, and recommendations follow that ranking.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

from mentionrank.operators.joins import skew_aware_join
from mentionrank.operators.ordering import number_rows, running_aggregate, top_per_key
from mentionrank.session import materialize

NUM_SEGMENTS = 24

# Fallback segment that every account also belongs to.
_GLOBAL_SEGMENT = -1
# An account's k-means weight is the number of books it mentions, capped at this value.
_INFORMATIVE_BOOKS = 10


def recommend(
    interactions: DataFrame, per_account: int = 10, best_known: int = 100
) -> DataFrame:
    """Return each account's top unseen books by ``rank``, given distinct ``(author_id, query)`` pairs.

    The ``best_known`` most popular books need no recommendation and are excluded.
    """
    interactions = materialize(interactions)
    account_segments = materialize(_segment_accounts(interactions))
    popular_books = (
        interactions.groupBy("query")
        .count()
        .orderBy(desc("count"), "query")
        .limit(best_known)
    )
    eligible = interactions.join(broadcast(popular_books), "query", "left_anti")
    segment_counts = (
        skew_aware_join(eligible, account_segments, ["author_id"])
        .groupBy("shelf", "query")
        .count()
    )
    rankings = running_aggregate(
        segment_counts.withColumn("place", lit(1)),
        ["shelf"],
        [desc("count"), "query"],
        "place",
        F.sum,
    )

    # Over-fetch so that enough candidates remain after dropping books the account has mentioned.
    positions = _explode_positions(account_segments, col("books") + per_account)
    preference = col("place") + when(
        col("shelf") == _GLOBAL_SEGMENT, 1 << 62
    ).otherwise(0)
    candidates = (
        skew_aware_join(positions, rankings, ["shelf", "place"])
        .groupBy("author_id", "query")
        .agg(F.min(preference).alias("preference"))
        .join(interactions, ["author_id", "query"], "left_anti")
    )
    recommendations = top_per_key(
        candidates, ["author_id"], ["preference"], per_account
    )
    return recommendations.select("author_id", "rank", "query")


def _explode_positions(df: DataFrame, end: Column, chunk_size: int = 4096) -> DataFrame:
    """Repeat each row for every ``place`` from 1 to ``end``, splitting long ranges across tasks."""
    start = col("first")
    return (
        df.withColumn("first", explode(sequence(lit(1), end, lit(chunk_size))))
        .repartition("author_id", "first")
        .withColumn(
            "place", explode(sequence(start, least(end, start + chunk_size - 1)))
        )
    )


def _segment_accounts(interactions: DataFrame) -> DataFrame:
    """Assign each account, with its ``books`` count, to a k-means segment and the global segment."""
    accounts = interactions.groupBy("author_id").agg(count("*").alias("books"))
    if interactions.isEmpty():
        return accounts.withColumn("shelf", lit(_GLOBAL_SEGMENT))
    accounts = number_rows(accounts, ["author_id"], "id")
    books = number_rows(interactions.select("query").distinct(), ["query"], "item")
    # Downweight accounts that mention many books, since each mention is less informative.
    ratings = skew_aware_join(
        skew_aware_join(interactions, accounts, ["author_id"]), books, ["query"]
    ).select(col("id").alias("user"), "item", (1 / sqrt("books")).alias("rating"))
    als = ALS(
        rank=NUM_SEGMENTS,
        maxIter=6,
        regParam=3.0,
        alpha=100.0,
        implicitPrefs=True,
        seed=0,
    )
    num_blocks = interactions.sparkSession.sparkContext.defaultParallelism
    factors = als.setNumBlocks(num_blocks).fit(ratings).userFactors

    embeddings = accounts.join(factors, "id").select(
        "author_id",
        "books",
        array_to_vector(col("features")).alias("taste"),
        least("books", lit(_INFORMATIVE_BOOKS)).alias("weight"),
    )
    unit_vectors = materialize(
        Normalizer(inputCol="taste", outputCol="features").transform(embeddings)
    )
    kmeans_model = KMeans(k=NUM_SEGMENTS, maxIter=10, weightCol="weight", seed=0).fit(
        unit_vectors
    )
    segment = explode(array("prediction", lit(_GLOBAL_SEGMENT))).alias("shelf")
    return kmeans_model.transform(unit_vectors).select("author_id", "books", segment)
