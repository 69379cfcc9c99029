"""Semi-supervised quality classifier using co-training (Blum and Mitchell, COLT 1998).

One logistic regression model uses the content view: hashed word and character features. The other
uses only the metadata view: source, language, size and layout. In each round, both score all
unlabelled documents, and a sample of each model's high-confidence predictions becomes pseudo-labels
for the other. Both are calibrated on held-out labels, which are also used to fit a final model that
combines their scores.

Texts are scanned once to extract compact features. Only bounded samples are collected to the
driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    floor,
    inline,
    lit,
    log2,
    octet_length,
    pmod,
    replace,
    signum,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from mentionrank.llm.frames import (
    bytes_or_empty,
    stratified_sample,
    resolve_labels,
    text_or_empty,
)
from mentionrank.llm.logistic import LinearModel, calibrate, fit_logistic, probability
from mentionrank.llm.texts import SpanHasher, Texts, map_texts
from mentionrank.operators.ordering import first_per_key
from mentionrank.session import materialize

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 192
_CHARACTER_BUCKETS = 128
_METADATA_BUCKETS = 384
_CALIBRATION_FOLDS = 4
_L2_PENALTIES = {"content": 0.02, "metadata": 1.0}


@dataclass(frozen=True)
class CoTrainingSettings:
    """Sampling limits and confidence threshold for co-training.

    Training uses at most ``max_examples`` labelled documents, half per class, and adds at most
    ``per_round`` pseudo-labels in each of ``rounds`` rounds. ``confidence`` is the minimum
    predicted probability for a pseudo-label.
    """

    max_examples: int = 16_000
    rounds: int = 3
    per_round: int = 4_000
    confidence: float = 0.95
    seed: int = 0


class CoTrainingResult(NamedTuple):
    """Document ``scores`` and the number of pseudo-labels each view received per round."""

    scores: DataFrame
    exchanged: list[dict[str, int]]


def co_train_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang", "n_chars"),
    settings: CoTrainingSettings = CoTrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> CoTrainingResult:
    """Score every row, returning its id, ``content_score``, ``metadata_score`` and ``score``.

    Each score is the probability that the label is 1, and ``score`` combines both views. Null text
    is treated as empty, and null metadata as a separate category. Rows with a null id are scored
    but excluded from training, and training rows are deduplicated by id. Null labels are ignored,
    and conflicting labels resolve to positive. With no labels, all scores are 0.5. Columns not
    named in the arguments are ignored.
    """
    features_df = materialize(
        documents.select(
            col(id_column).cast("long").alias("id"),
            map_texts(_content_features, "binary", bytes_or_empty(text_column)).alias(
                "content"
            ),
            _metadata_features(
                documents, metadata_columns, text_or_empty(text_column)
            ).alias("metadata"),
        )
    )
    labelled_df = materialize(
        resolve_labels(labels, features_df, id_column, label_column)
    )
    held_out = pmod(xxhash64("id"), lit(_CALIBRATION_FOLDS)) == 0
    sample_df = stratified_sample(
        labelled_df, ["label"], settings.max_examples, settings.seed
    )
    examples = _collect_sample_features(
        sample_df.withColumn("held_out", held_out), features_df, []
    )
    calibration = examples.filter(pc.field("held_out"))
    train_batches = {view: [examples.filter(~pc.field("held_out"))] for view in VIEWS}
    models = {view: _fit_view(view, train_batches[view], calibration) for view in VIEWS}

    seen_df = labelled_df.select("id")
    pseudo_label_counts = []
    for _ in range(settings.rounds):
        logits_df = (
            _predict_log_odds(features_df, models)
            .dropna()
            .join(seen_df, "id", "left_anti")
        )
        candidates_df = materialize(
            _select_pseudo_labels(logits_df, settings.confidence)
        )
        strata = ["for_content", "label"]
        batch_df = materialize(
            stratified_sample(candidates_df, strata, settings.per_round, settings.seed)
        )
        new_examples = _collect_sample_features(batch_df, features_df, ["for_content"])
        if not len(new_examples):
            break
        train_batches["content"].append(new_examples.filter(pc.field("for_content")))
        train_batches["metadata"].append(new_examples.filter(~pc.field("for_content")))
        pseudo_label_counts.append(
            {view: len(train_batches[view][-1]) for view in VIEWS}
        )
        models = {
            view: _fit_view(view, train_batches[view], calibration) for view in VIEWS
        }
        seen_df = seen_df.union(batch_df.select("id"))

    logits = np.stack(
        [models[view](_to_feature_matrix(view, calibration[view])) for view in VIEWS],
        axis=1,
    )
    ensemble = _fit_weighted_calibration(calibration, logits)
    combined = sum(
        (float(w) * col(view) for w, view in zip(ensemble.weights, VIEWS)), lit(0.0)
    )
    scores_df = _predict_log_odds(features_df, models).select(
        col("id").alias(id_column),
        *[probability(col(view)).alias(f"{view}_score") for view in VIEWS],
        probability(combined + ensemble.intercept).alias("score"),
    )
    return CoTrainingResult(scores_df, pseudo_label_counts)


def _content_features(strings: list[str]) -> pa.Array:
    """Compute hashed word and character features.

    Each bucket stores the square root of its relative frequency, quantised to one byte.
    """
    texts = Texts.of(strings)
    starts, ends = texts.words()
    word_buckets = (
        SpanHasher(texts.points).between(starts, ends) % _WORD_BUCKETS
    ).astype(int)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))

    def compute_sqrt_frequencies(
        rows: np.ndarray, buckets: np.ndarray, width: int
    ) -> np.ndarray:
        flat_indices = rows * width + buckets
        counts = np.bincount(flat_indices, minlength=len(texts) * width).reshape(
            -1, width
        )
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    matrix = np.hstack(
        [
            compute_sqrt_frequencies(text_indices[starts], word_buckets, _WORD_BUCKETS),
            compute_sqrt_frequencies(
                text_indices, texts.points % _CHARACTER_BUCKETS, _CHARACTER_BUCKETS
            ),
        ]
    )
    return pa.array(
        [row.tobytes() for row in np.rint(255 * matrix).astype(np.uint8)], pa.binary()
    )


def _metadata_features(
    documents: DataFrame, columns: Sequence[str], text: Column
) -> Column:
    """Hash each metadata feature into a bucket. Numeric values are first binned on a log scale."""

    def to_log_bin(value: Column, bins_per_doubling: int) -> Column:
        return floor(log2(value) * bins_per_doubling)

    size = octet_length(text)
    lines, words = (
        size - octet_length(replace(text, lit(x), lit(""))) + 1 for x in "\n "
    )
    features = [
        to_log_bin(lines, 2),
        to_log_bin(size / lines, 2),
        to_log_bin(size / words, 12),
    ]
    for name in columns:
        is_numeric = isinstance(documents.schema[name].dataType, NumericType)
        features.append(to_log_bin(col(name), 2) if is_numeric else col(name))
    hashes = (xxhash64(lit(index), feature) for index, feature in enumerate(features))
    return array(*[pmod(x, lit(_METADATA_BUCKETS)).cast("short") for x in hashes])


def _to_feature_matrix(view: str, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if view == "content":
        quantized = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
        return quantized.reshape(-1, _WORD_BUCKETS + _CHARACTER_BUCKETS) / np.float32(
            255
        )
    matrix = np.zeros((len(column), _METADATA_BUCKETS), np.float32)
    matrix[
        pc.list_parent_indices(column).to_numpy(), pc.list_flatten(column).to_numpy()
    ] = 1
    return matrix


def _collect_sample_features(
    sample_df: DataFrame, features_df: DataFrame, flags: list[str]
) -> pa.Table:
    """Collect a bounded sample with its features. It must be unique on ``id`` and ``flags``."""
    keys = ["id", *flags]
    joined_df = first_per_key(
        features_df.join(broadcast(sample_df), "id"), keys, [*VIEWS, "label"]
    )
    return joined_df.toArrow().sort_by([(key, "ascending") for key in keys])


def _fit_view(
    view: str, train_batches: list[pa.Table], calibration: pa.Table
) -> LinearModel:
    """Fit the model for one view and rescale it to produce calibrated log-odds."""
    examples = pa.concat_tables(
        batch.select([view, "label"]) for batch in train_batches
    )
    matrix = _to_feature_matrix(view, examples[view])
    labels = examples["label"].to_numpy()
    zero_model = LinearModel(np.zeros(matrix.shape[1]))
    model = fit_logistic(
        matrix, labels, np.ones(len(labels)), zero_model, _L2_PENALTIES[view]
    )
    scale = _fit_weighted_calibration(
        calibration, model(_to_feature_matrix(view, calibration[view]))[:, None]
    )
    return LinearModel(
        model.weights * scale.weights,
        model.intercept * scale.weights[0] + scale.intercept,
    )


def _fit_weighted_calibration(calibration: pa.Table, scores: np.ndarray) -> LinearModel:
    """Fit a calibration model, using sample weights to correct for class-balanced sampling."""
    weights = calibration["weight"].to_numpy()
    normalized_weights = weights * len(weights) / max(weights.sum(), 1)
    return calibrate(scores, calibration["label"].to_numpy(), normalized_weights)


def _predict_log_odds(
    features_df: DataFrame, models: dict[str, LinearModel]
) -> DataFrame:
    def score_view(view: str) -> Column:
        def predict(column: pa.Array) -> pa.Array:
            return pa.array(models[view](_to_feature_matrix(view, column)))

        return arrow_udf(predict, "double")(view).alias(view)

    return features_df.select("id", *map(score_view, VIEWS))


def _select_pseudo_labels(logits_df: DataFrame, confidence: float) -> DataFrame:
    """Return candidate pseudo-labels as ``(id, for_content, label)``.

    A prediction qualifies if it reaches ``confidence`` and the other view does not confidently
    predict the opposite class.
    """
    cutoff = float(np.log(confidence / (1 - confidence)))

    def propose_label(teacher: Column, student: Column, for_content: bool) -> Column:
        label = struct(
            lit(for_content).alias("for_content"), (teacher > 0).alias("label")
        )
        return when(
            (F.abs(teacher) >= cutoff) & (student * signum(teacher) > -cutoff), label
        )

    content, metadata = map(col, VIEWS)
    candidates = array(
        propose_label(metadata, content, True), propose_label(content, metadata, False)
    )
    return logits_df.select("id", inline(candidates)).dropna()
