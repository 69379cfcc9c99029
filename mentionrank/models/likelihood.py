"""Compute an LDA model's log-likelihood bound in time linear in the corpus size.

``LDAModel.logLikelihood`` exponentiates the full term-topic matrix for every document, so a
five-word document costs as much as one containing the entire vocabulary. This module exponentiates
the matrix once and joins each document to the rows for its own terms.
"""

from collections.abc import Callable
from math import lgamma, log, pi, prod

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    broadcast,
    col,
    exp,
    expr,
    inline,
    lit,
    transform,
    unwrap_udt,
    zip_with,
)

from mentionrank.functions.arrays import evaluate_once

# Arguments are shifted by this amount so the asymptotic series are accurate to eight decimals.
_SHIFT = 6

Numbers = Column | np.ndarray


def log_likelihood(model: LDAModel, corpus: DataFrame) -> float:
    """Compute the variational lower bound (Hoffman, Blei and Bach, NIPS 2010) over ``corpus``.

    The ``features`` column must contain sparse vectors, and the prior over topics must be symmetric.
    """
    counts = model.topicsMatrix().toArray()
    vocab_size, num_topics = counts.shape
    totals = counts.sum(axis=0)
    prior = model.getTopicConcentration()
    expected_log_probs = _digamma(counts, np.log) - _digamma(totals, np.log)
    topic_bound = (
        (
            (prior - counts) * expected_log_probs
            + _log_gamma(counts, np.log)
            - lgamma(prior)
        ).sum()
        + num_topics * lgamma(prior * vocab_size)
        - _log_gamma(totals, np.log).sum()
    )
    term_probs = {
        f"chance{topic}": np.exp(expected_log_probs[:, topic])
        for topic in range(num_topics)
    }
    terms = pa.table({"place": np.arange(vocab_size, dtype=np.int32), **term_probs})
    return float(topic_bound) + _document_log_likelihood(
        model, corpus, corpus.sparkSession.createDataFrame(terms)
    )


def _document_log_likelihood(
    model: LDAModel, corpus: DataFrame, term_probs: DataFrame
) -> float:
    """Sum the contributions of each document's topic distribution and words to the bound."""
    num_topics = model.getK()
    prior = float(model.estimatedDocConcentration()[0])
    vector = unwrap_udt("features")
    length = col("length")
    max_digamma = col("peak")
    total = length + num_topics * prior
    counts = transform(
        vector_to_array(col("topicDistribution")), lambda share: share * total
    )
    summands = zip_with(
        "counts", "digammas", lambda n, psi: (prior - n) * psi + _log_gamma(n)
    )
    # The digamma of the total cancels between the topic distribution (theta) and word contributions.
    theta_bound = (
        _array_sum(summands)
        - _log_gamma(total)
        + lgamma(num_topics * prior)
        - num_topics * lgamma(prior)
    )
    doc_terms = (
        model.transform(corpus)
        .withColumns({"place": vector["indices"], "weight": vector["values"]})
        .withColumn("length", evaluate_once(_array_sum("weight")))
        .filter(length > 0)
        .withColumn("counts", evaluate_once(counts))
        .withColumn(
            "digammas", evaluate_once(transform("counts", lambda n: _digamma(n)))
        )
        .withColumn("peak", evaluate_once(array_max("digammas")))
        .withColumn("per_weight", evaluate_once(theta_bound / length + max_digamma))
        .withColumn(
            "odds",
            evaluate_once(transform("digammas", lambda psi: exp(psi - max_digamma))),
        )
        .select("per_weight", "odds", inline(arrays_zip("place", "weight")))
        .join(broadcast(term_probs), "place")
    )
    likelihood = expr(
        " + ".join(f"odds[{topic}] * chance{topic}" for topic in range(num_topics))
    )
    bound = F.sum(col("weight") * (F.log(likelihood) + col("per_weight")))
    return doc_terms.agg(bound).first()[0] or 0.0


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _digamma(x: Numbers, log_fn: Callable = F.log) -> Numbers:
    shifted = x + _SHIFT
    square = shifted * shifted
    series = (
        log_fn(shifted)
        - 0.5 / shifted
        - (1 / 12 - (1 / 120 - 1 / 252 / square) / square) / square
    )
    return series - sum(1 / (x + step) for step in range(_SHIFT))


def _log_gamma(x: Numbers, log_fn: Callable = F.log) -> Numbers:
    shifted = x + _SHIFT
    square = shifted * shifted
    series = (
        (shifted - 0.5) * log_fn(shifted)
        - shifted
        + (1 / 12 - (1 / 360 - 1 / 1260 / square) / square) / shifted
    )
    return series + log(2 * pi) / 2 - log_fn(prod(x + step for step in range(_SHIFT)))
