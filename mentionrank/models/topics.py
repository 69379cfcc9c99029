"""Model the topics of posts about books with latent Dirichlet allocation (LDA).

Posts that mention the same set of books form one document, called a *conversation*, which excludes
the words that name those books. Spark ML fits the topics on the hashed words of all conversations.
A book's topic distribution is the weighted average over its conversations. Each post's weight is
split among its books, so the cost of a long reading list is linear in its length.
"""

from functools import partial

from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from mentionrank.functions.keys import query_words
from mentionrank.functions.text import word_set
from mentionrank.models.likelihood import log_likelihood
from mentionrank.operators.containment import WordIndex
from mentionrank.operators.joins import skew_aware_join
from mentionrank.operators.mentions import match_posts
from mentionrank.operators.ordering import top_per_key
from mentionrank.session import materialize, run_concurrently

_WORD_BUCKETS = 1 << 15
_NUM_TOP_WORDS = 6
_LINK_OR_HANDLE_PATTERN = r"https?://\S+|@\w+"
# Cap conversation length and weight so that a bestseller does not get topics of its own.
_FULL_LENGTH, _FULL_WEIGHT = 1000.0, 100.0
# The burstiness at which a word gets full weight, and the pseudocount used to smooth burstiness.
_FULL_CLING, _CHANCE_REPEATS = 8, 10
_MEAN_WEIGHT = 0.3
# Each iteration samples a new mini-batch: a quarter of the conversations, or this many if larger.
_MIN_BATCH_SIZE = 2000


def aggregate_conversations(
    posts: DataFrame, index: WordIndex, records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Group posts into conversations and return their book and word counts.

    Returns ``(conversation, query, posts)`` with each book's share of the posts, and
    ``(conversation, word, uses)`` with the number of posts containing each word.

    Excludes links, handles, and the title and author words in the mentioned books' ``records``.
    """
    mentions = match_posts(posts, index).groupBy("post_id")
    mentions = mentions.agg(sort_array(collect_set("query")).alias("queries"))
    text = regexp_replace("text", _LINK_OR_HANDLE_PATTERN, " ")
    context_words = array_except(word_set(text), query_words(concat_ws(" ", "queries")))
    matched_posts = materialize(
        mentions.join(
            posts.select("post_id", "text").dropDuplicates(["post_id"]), "post_id"
        ).select(
            xxhash64("queries").alias("conversation"),
            "queries",
            context_words.alias("words"),
        )
    )
    share = (col("count") / F.size("queries")).alias("posts")
    books = matched_posts.groupBy("conversation", "queries").count()
    books = materialize(
        books.select("conversation", explode("queries").alias("query"), share)
    )

    metadata_word = explode(word_set(concat_ws(" ", "title", "author_text"))).alias(
        "word"
    )
    excluded_words = skew_aware_join(
        books, records.select("query", metadata_word).distinct(), ["query"]
    )
    words = (
        matched_posts.select(
            "conversation", explode("words").alias("word"), lit(False).alias("naming")
        )
        .union(excluded_words.select("conversation", "word", lit(True)))
        .groupBy("conversation", "word")
        .agg(count("*").alias("uses"), bool_or("naming").alias("naming"))
    )
    return books, words.filter("NOT naming").drop("naming")


def compute_topic_distributions(
    books: DataFrame,
    words: DataFrame,
    topics: int = 16,
    max_iter: int = 10,
    starts: int = 3,
) -> DataFrame:
    """Compute the ``share`` of every ``topic`` for each book, with the topic's ``top_words``.

    Takes the output of ``aggregate_conversations``. A book's shares sum to 1, and ``posts`` splits
    its post count in the same proportions. Shares are uniform if its posts contain only its name.
    """
    words = materialize(_with_term_weights(materialize(words)))
    corpus = materialize(_build_bag_of_words(words))
    doc_topics = corpus.select(
        "conversation", lit(None).cast("array<double>").alias("mix")
    )
    if not corpus.isEmpty():
        model = _fit_best_lda(corpus, topics, max_iter, starts)
        distribution = vector_to_array(col("topicDistribution")).alias("mix")
        doc_topics = materialize(
            model.transform(corpus).select("conversation", distribution)
        )

    def sum_by_topic(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        topic_probs = [
            coalesce(col("mix")[topic], lit(1 / topics)) for topic in range(topics)
        ]
        sums = array(*[F.sum(prob * col(value_col)) for prob in topic_probs]).alias(
            "sums"
        )
        totals = (
            skew_aware_join(df, doc_topics, ["conversation"], "left")
            .groupBy(key_col)
            .agg(sums)
        )
        return totals.select(key_col, posexplode("sums").alias("topic", value_col))

    weight_order = [desc("weight"), "word"]
    top_words = top_per_key(
        sum_by_topic(words, "word", "weight"), ["topic"], weight_order, _NUM_TOP_WORDS
    )
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    descriptions = top_words.groupBy("topic").agg(
        array_join(ranked_words, " ").alias("top_words")
    )
    share = col("posts") / F.sum("posts").over(Window.partitionBy("query"))
    return (
        sum_by_topic(books, "query", "posts")
        .join(broadcast(descriptions), "topic", "left")
        .select("query", "topic", "posts", share.alias("share"), "top_words")
    )


def _fit_best_lda(
    corpus: DataFrame, topics: int, max_iter: int, starts: int
) -> LDAModel:
    """Fit LDA with several seeds and return the model with the highest log-likelihood.

    A poor initialisation can merge two topics, and further iterations will not separate them.
    """
    subsampling_rate = min(1.0, max(0.25, _MIN_BATCH_SIZE / corpus.count()))

    def fit_with_seed(seed: int) -> tuple[float, LDAModel]:
        model = LDA(
            k=topics,
            maxIter=max_iter,
            subsamplingRate=subsampling_rate,
            learningOffset=0.1,
            # Summed over all word buckets, the default prior would outweigh a small corpus.
            topicConcentration=0.02,
            optimizeDocConcentration=False,
            seed=seed,
        ).fit(corpus)
        return log_likelihood(model, corpus), model

    fits = run_concurrently(
        corpus.sparkSession, *[partial(fit_with_seed, seed) for seed in range(starts)]
    )
    return max(fits, key=lambda fit: fit[0])[1]


def _with_term_weights(words: DataFrame) -> DataFrame:
    """Convert ``uses`` to a ``weight`` that downweights stop words in any language.

    A word's *burstiness* is the ratio of its observed to expected repeats within conversations.
    It is close to 1 for stop words, and close to k for a word specific to one of k topics.
    """
    term_freq, length = col("uses"), col("length")
    words = words.withColumn(
        "length", F.sum(term_freq).over(Window.partitionBy("conversation"))
    )
    scale = least(lit(1.0), _FULL_LENGTH / length)
    vocabulary = materialize(
        words.groupBy("word").agg(
            F.sum(term_freq * scale).alias("count"),
            F.sum(term_freq * (term_freq - 1) * scale**2).alias("repeats"),
            F.sum(term_freq * (length - 1) * scale**2).alias("chances"),
        )
    )
    total = vocabulary.agg(F.sum("count")).first()[0] or 1
    expected_repeats = col("chances") * col("count") / total
    burstiness = (col("repeats") + _CHANCE_REPEATS) / (
        expected_repeats + _CHANCE_REPEATS
    )
    raw_weight = (
        least(greatest((burstiness - 1) / (_FULL_CLING - 1), lit(0.05)), lit(1.0)) ** 2
    )
    mean = vocabulary.agg(F.sum(raw_weight * col("count")) / total).first()[0] or 1
    term_weights = vocabulary.select(
        "word", (raw_weight * _MEAN_WEIGHT / mean).alias("per_use")
    )
    weight = (term_freq * scale * col("per_use")).alias("weight")
    return skew_aware_join(words, term_weights, ["word"]).select(
        "conversation", "word", weight
    )


def _build_bag_of_words(words: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of hashed words for each conversation.

    Only non-empty buckets get an index, since the cost of each LDA iteration grows with vector size.
    """
    hashed = words.withColumn("bucket", pmod(F.hash("word"), lit(_WORD_BUCKETS)))
    feature_idx = row_number().over(Window.orderBy("bucket")) - 1
    bucket_indices = materialize(
        hashed.select("bucket").distinct().withColumn("place", feature_idx)
    )
    entries = sort_array(collect_list(struct("place", "weight"))).alias("cells")
    scale = least(lit(1.0), _FULL_WEIGHT / F.sum("weight")).alias("scale")
    values = transform("cells.weight", lambda weight: weight * col("scale"))
    features = _to_sparse_vector(
        bucket_indices.count(), col("cells.place"), values
    ).alias("features")
    return (
        hashed.join(broadcast(bucket_indices), "bucket")
        .repartition(words.sparkSession.sparkContext.defaultParallelism, "conversation")
        .groupBy("conversation", "place")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("conversation")
        .agg(entries, scale)
        .select("conversation", features)
    )


def _to_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since Spark has no built-in function for it."""
    header = lit(0).alias("type"), lit(size).alias("size")
    vector = struct(*header, indices.alias("indices"), values.alias("values")).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector
