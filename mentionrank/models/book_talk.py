"""Classify whether a post is about books or only happens to contain a book's keywords.

The model is a logistic regression on hashed word features. Spark ML trains it on the full set of
labelled training posts, and its size is independent of the vocabulary size.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    try_divide,
    when,
)

from mentionrank.functions.text import WORD_CHARACTER
from mentionrank.operators.joins import skew_aware_join

HOLDOUT_MODULUS = 5

_NUM_FEATURES = 1 << 16
_SCORE_BINS = 10_000


def role() -> Column:
    """Assign a post to the ``train``, ``held_out`` or ``unlabelled`` split by id and ``label``."""
    is_holdout = col("post_id") % HOLDOUT_MODULUS == 0
    return (
        when(isnull("label"), "unlabelled")
        .when(is_holdout, "held_out")
        .otherwise("train")
    )


def with_labels(posts: DataFrame, labels: DataFrame, how: str = "inner") -> DataFrame:
    """Add each post's ``label`` (1.0 or 0.0) and dataset split (``role``)."""
    numeric_labels = labels.select(
        "post_id", col("is_book").cast("double").alias("label")
    )
    return skew_aware_join(posts, numeric_labels, ["post_id"], how).withColumn(
        "role", role()
    )


def _with_features(posts: DataFrame) -> DataFrame:
    text = lower(coalesce("text", lit("")))
    tokenised = posts.withColumn(
        "_words", regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)
    )
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="_words", outputCol="features"
    )
    return hashing_tf.transform(tokenised).drop("_words")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the ``train`` rows from ``with_labels``.

    One empty example per class acts as a prior, so the fit is well defined even if a class is missing.
    """
    prior = labelled.sparkSession.range(0, 2, 1, 1).selectExpr(
        "'' AS text", "double(id) AS label"
    )
    examples = labelled.filter("role = 'train'").select("text", "label").union(prior)
    return LogisticRegression(maxIter=15, regParam=0.5).fit(_with_features(examples))


def score(model: LogisticRegressionModel, posts: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a post is about books, and the ``is_book`` prediction."""
    probability = vector_to_array("probability")[1].alias("score")
    scored = model.transform(_with_features(posts)).select(*posts.columns, probability)
    return scored.withColumn("is_book", col("score") >= 0.5)


def evaluate_holdout(model: LogisticRegressionModel, labelled: DataFrame) -> DataFrame:
    """Return one row with the holdout set's size (``posts``), ``accuracy`` and ``auc``.

    ROC AUC is approximated from a fixed-size histogram of the scores.
    """
    is_positive = col("label") == 1
    positives = col("books")
    negatives = col("others")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    post_count = F.sum(positives + negatives)
    return (
        score(model, labelled.filter("role = 'held_out'"))
        .groupBy(floor(col("score") * _SCORE_BINS).alias("bin"))
        .agg(
            count_if(is_positive).alias("books"),
            count_if(~is_positive).cast("double").alias("others"),
            count_if(is_positive == col("is_book")).alias("right"),
        )
        .withColumn("wins", positives * negatives_below)
        .agg(
            coalesce(post_count.cast("long"), lit(0)).alias("posts"),
            try_divide(F.sum("right"), post_count).alias("accuracy"),
            try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)).alias("auc"),
        )
    )
