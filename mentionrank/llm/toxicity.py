"""Toxicity scoring with a factorization machine over hashed terms (Rendle, ICDM 2010).

Each term has a linear weight and a short latent vector, and every pair of terms in a text adds the
dot product of their vectors to the log-odds. Unlike a linear model, this can learn that a word is
harmless on its own but abusive when it occurs with the name of a group.

Spark hashes the terms, counts them by class and scores the corpus during the scan. The parameters
are fitted on a size-limited sample of the labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    when,
)

from mentionrank.functions.arrays import evaluate_once
from mentionrank.llm.frames import (
    bytes_or_empty,
    stratified_sample,
    select_with_id,
    resolve_labels,
    unused_column_name,
)
from mentionrank.llm.logistic import sigmoid
from mentionrank.llm.texts import (
    SpanHasher,
    Texts,
    distinct,
    group_into_lists,
    map_texts,
    concat_ranges,
)
from mentionrank.operators.ordering import first_per_key
from mentionrank.session import materialize

_HASH_BITS = 40
_STEM_CHARS = 5
# A term gets a linear weight if its G-test against the label is significant at p < 0.001.
_CHI_SQUARE_THRESHOLD = 10.83
_BATCH_SIZE = 256


@dataclass(frozen=True)
class FitSettings:
    """Training hyperparameters. ``max_examples`` caps the sample size, with half for each class.

    Terms that occur in at least ``common_share`` of the examples get ``rank`` latent factors even
    if they are not significant on their own. ``lasso`` is the L1 penalty on the weights and
    ``ridge`` the L2 penalty on the factors, both in units of one example's loss.
    """

    max_examples: int = 40_000
    common_share: float = 0.01
    rank: int = 8
    steps: int = 400
    learning_rate: float = 0.1
    lasso: float = 0.3
    ridge: float = 10.0
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one weight and one row of factors per hash in the sorted ``terms`` array."""

    terms: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the full text is toxic (bias only for null or empty text)."""

        def predict(texts: list[str]) -> pa.Array:
            rows, columns = _look_up_terms(self.terms, *hash_terms(texts))
            return pa.array(sigmoid(self.forward(rows, columns, len(texts))[0]))

        return map_texts(predict, "double", bytes_or_empty(text_column))

    def forward(
        self, rows: np.ndarray, columns: np.ndarray, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-odds and their gradients per factor and ``(row, column)`` entry.

        Pairwise interactions are computed in linear time, as half the difference between the
        squared sum and the sum of squares. They are divided by the square root of the text's
        in-vocabulary term count, since long texts have many pairs.
        """
        factors = self.factors.T[:, columns]
        scale = 1 / np.sqrt(np.bincount(rows, minlength=num_texts)[rows])
        factor_sums = np.stack(
            [np.bincount(rows, factor, num_texts) for factor in factors]
        )
        logit_grads = (factor_sums[:, rows] - factors) * scale
        contributions = self.weights[columns] + 0.5 * (logit_grads * factors).sum(
            axis=0
        )
        return self.bias + np.bincount(rows, contributions, num_texts), logit_grads


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: FitSettings = FitSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> FactorizationMachine:
    """Fit a toxicity model on the labelled documents, using only their text as features.

    Null labels and ids are ignored, conflicting labels resolve to toxic, and duplicate rows count
    once. If either class has no examples, training is skipped and every text scores just below 0.5.
    """
    texts = select_with_id(documents, id_column, text=bytes_or_empty(text_column))
    doc_labels = materialize(resolve_labels(labels, texts, id_column, label_column))
    sample = broadcast(
        stratified_sample(doc_labels, ["label"], settings.max_examples, settings.seed)
    )

    def extract_terms(chunk: list[str]) -> pa.Array:
        return group_into_lists(*hash_terms(chunk), len(chunk))

    hashed = texts.join(sample, "id").withColumn(
        "terms", map_texts(extract_terms, "array<long>", col("text"))
    )
    examples = materialize(first_per_key(hashed.drop("text"), ["id"], ["terms"]))
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        empty_vocab = np.zeros(0, np.int64)
        return FactorizationMachine(
            empty_vocab, np.array([-0.01]), np.zeros(0), np.zeros((0, 1))
        )
    vocab, is_significant = _build_vocabulary(
        examples, class_counts, settings.common_share
    )

    def encode_terms(term_lists: pa.Array) -> pa.Array:
        flattened = term_lists.value_parent_indices(), term_lists.flatten()
        rows, columns = _look_up_terms(
            vocab, *(column.to_numpy() for column in flattened)
        )
        return group_into_lists(rows, columns.astype(np.int32), len(term_lists))

    encoded = examples.withColumn(
        "terms", arrow_udf(encode_terms, "array<int>")("terms")
    )
    return _train(encoded.toArrow().sort_by("id"), vocab, is_significant, settings)


def drop_toxic(
    documents: DataFrame,
    model: FactorizationMachine,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, leaving all columns unchanged."""
    score_column = unused_column_name(documents)
    scored = documents.withColumn(score_column, evaluate_once(model.score(text_column)))
    return scored.filter(col(score_column) < threshold).drop(score_column)


def hash_terms(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, term hash) pairs as two parallel arrays.

    Terms are the lowercased words plus their prefixes, which act as stems for inflected forms.
    """
    texts = Texts.folded(strings)
    starts, ends = texts.words()
    hasher = SpanHasher(texts.points)
    text_keys = texts.owners(starts) << _HASH_BITS
    has_stem = ends - starts > _STEM_CHARS
    word_hashes = hasher.between(starts, ends)
    stem_hashes = hasher.between(starts[has_stem], starts[has_stem] + _STEM_CHARS)
    terms = (np.concatenate([word_hashes, ~stem_hashes]) >> (64 - _HASH_BITS)).view(
        np.int64
    )
    pairs = distinct(np.concatenate([text_keys, text_keys[has_stem]]) | terms)
    return pairs >> _HASH_BITS, pairs & ((1 << _HASH_BITS) - 1)


def _look_up_terms(
    vocab: np.ndarray, rows: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row and vocabulary index of each term, dropping out-of-vocabulary terms."""
    indices = np.searchsorted(vocab, terms)
    in_vocab = np.append(vocab, -1)[indices] == terms
    return rows[in_vocab], indices[in_vocab]


def _build_vocabulary(
    examples: DataFrame, class_counts: dict[bool, int], common_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms that are frequent or pass the G-test, and a mask of those that pass it."""
    total = sum(class_counts.values())
    term_counts = (
        examples.select("label", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("holders"), count_if("label").alias("toxic"))
    )

    def log_likelihood(toxic: Column, num_docs: Column) -> Column:
        parts = (
            when(n > 0, n * log(n / num_docs)).otherwise(0.0)
            for n in (toxic, num_docs - toxic)
        )
        return sum(parts, lit(0.0))

    doc_freq, toxic = col("holders"), col("toxic")
    split_ll = log_likelihood(toxic, doc_freq) + log_likelihood(
        class_counts[True] - toxic, total - doc_freq
    )
    is_significant = (
        2 * (split_ll - log_likelihood(lit(class_counts[True]), lit(total)))
        >= _CHI_SQUARE_THRESHOLD
    )
    selected = term_counts.filter(
        is_significant | (doc_freq >= max(5, common_share * total))
    )
    table = (
        selected.select("term", is_significant.alias("telling"))
        .toArrow()
        .sort_by("term")
    )
    return table["term"].to_numpy(), table["telling"].to_numpy()


def _train(
    examples: pa.Table,
    vocab: np.ndarray,
    is_significant: np.ndarray,
    settings: FitSettings,
) -> FactorizationMachine:
    """Minimize the log loss with mini-batch Adam, decaying the learning rate to zero."""
    encoded = examples["terms"].combine_chunks()
    offsets = encoded.offsets.to_numpy()
    term_indices = encoded.values.to_numpy()
    labels = examples["label"].to_numpy()
    raw_sample_weights = examples["weight"].to_numpy()
    sample_weights = raw_sample_weights / raw_sample_weights.mean()

    rng = np.random.default_rng(settings.seed)
    base_rate = np.average(labels, weights=sample_weights)
    bias = np.array([np.log(base_rate / (1 - base_rate))])
    weights = np.zeros(len(vocab))
    factors = rng.normal(0, 0.01, (len(vocab), settings.rank))
    model = FactorizationMachine(vocab, bias, weights, factors)
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (bias, weights, factors)]

    for step in range(1, settings.steps + 1):
        batch = rng.choice(len(labels), min(_BATCH_SIZE, len(labels)), replace=False)
        sizes = offsets[batch + 1] - offsets[batch]
        rows = np.repeat(np.arange(len(batch)), sizes)
        columns = term_indices[concat_ranges(offsets[batch], sizes)]
        logits, logit_grads = model.forward(rows, columns, len(batch))
        errors = (sigmoid(logits) - labels[batch]) * sample_weights[batch] / len(batch)
        factor_grads = [
            np.bincount(columns, errors[rows] * grad, len(vocab))
            for grad in logit_grads
        ]
        gradients = (
            errors.sum(keepdims=True),
            np.bincount(columns, errors[rows], len(vocab)) * is_significant
            + settings.lasso / len(labels) * np.sign(weights),
            np.stack(factor_grads, axis=1) + settings.ridge / len(labels) * factors,
        )
        lr = settings.learning_rate * min(1, 2 * (1 - step / settings.steps))
        for param, gradient, (m, v) in zip(
            (bias, weights, factors), gradients, moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.02 * (gradient**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.98**step)) + 1e-8)
    return model
