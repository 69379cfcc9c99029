import random
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from mentionrank.llm.co_training import CoTrainingSettings, co_train_quality
from mentionrank.llm.frames import stratified_sample
from mentionrank.llm.queries import (
    is_held_out,
    quality_scores,
    read_table,
    toxicity_scores,
)
from mentionrank.llm.toxicity import FitSettings, drop_toxic, fit_toxicity
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_df,
    keeps_clashing_columns,
    make_edge_case_documents,
    random_text,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (1, 0, 0),
    (2, None, None),
    (None, 1, 1),
    (4, 1, 0),
    (5, 0, 1),
    (5, 1, 0),
    (99, 0, 1),
]


def held_out_recall_by_class(spark, scores, data_dir, label_col):
    """Return the recall of classes 0 and 1 on the held-out documents."""
    rows = (
        scores.filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    return [
        mean(row.predicted == value for row in rows if row[label_col] == value)
        for value in (0, 1)
    ]


def test_toxicity_model_learns_nonlinear_word_interactions(spark):
    # Synthetic slurs and groups form an XOR pattern: each slur is toxic only next to one group.
    rng, texts, labels = random.Random(7), [], []
    for doc_id in range(2_500):
        slur, group = rng.randrange(2), rng.randrange(2)
        pair = ["grub", "snog"][slur], ["elves", "orcs"][group]
        texts.append(
            (doc_id, " ".join([random_text(rng, 9), *pair, random_text(rng, 9)]))
        )
        labels.append((doc_id, 1, int(slur == group)))
    documents = make_df(spark, texts)
    model = fit_toxicity(documents, make_df(spark, labels[:2_000], LABEL_SCHEMA))
    scores = (
        documents.filter("doc_id >= 2000").select("doc_id", model.score()).collect()
    )
    assert mean((score >= 0.5) == labels[doc_id][2] for doc_id, score in scores) >= 0.97


def test_toxicity_recall_on_held_out_documents(spark, medium_dir):
    clean_recall, toxic_recall = held_out_recall_by_class(
        spark, toxicity_scores(spark, medium_dir), medium_dir, "toxic"
    )
    assert clean_recall >= 0.99 and toxic_recall >= 0.8


def test_toxicity_scores_ignore_held_out_labels_and_metadata_columns(
    spark, tiny_dir, tmp_path
):
    flipped = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, tiny_dir, "labels").withColumn("toxic", flipped)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    texts = read_table(spark, tiny_dir, "documents").select("doc_id", "text")
    texts.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    expected, actual = (
        sorted(toxicity_scores(spark, str(path)).collect())
        for path in (tiny_dir, tmp_path)
    )
    assert expected == actual


@pytest.mark.parametrize("labels", [EDGE_CASE_LABELS, EDGE_CASE_LABELS[4:5], []])
def test_toxicity_handles_edge_case_rows(spark, labels):
    documents = make_edge_case_documents(spark)
    model = fit_toxicity(
        documents, make_df(spark, labels, LABEL_SCHEMA), FitSettings(steps=20)
    )
    scores = documents.select("text", model.score()).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and len(set(scores)) == len(dict(scores))
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[None] == dict(scores)[""]
    )
    clean_rows = drop_toxic(documents, model).collect()
    assert len(clean_rows) == sum(
        score < 0.5 for _, score in scores
    ) and keeps_clashing_columns(clean_rows)
    assert drop_toxic(make_df(spark, []), model).collect() == []


def test_stratified_sample_is_bounded_and_weights_sum_to_row_count(spark):
    df = spark.range(20_000).withColumn("label", col("id") < 100)
    sample = stratified_sample(df, ["label"], 1_000, seed=0).collect()
    assert len(sample) <= 1_000 and sum(row.label for row in sample) == 100
    assert sum(row.weight for row in sample) == pytest.approx(20_000, rel=0.15)


def test_co_training_generalizes_to_unlabelled_topics_and_sites(spark):
    # Only topics 0 and 1 and sites 0 and 1 are labelled; a topic and its site have the same parity.
    rng = random.Random(2)
    topics = [[f"{letter * 3}{n}" for n in range(5)] for letter in "abcd"]
    rows = []
    for doc_id in range(1_600):
        topic, site = (
            doc_id % 2 + 2 * (doc_id >= 400 and rng.random() < 0.5) for _ in range(2)
        )
        rows.append((doc_id, " ".join(rng.choices(topics[topic], k=30)), f"site{site}"))
    documents = make_df(spark, rows, "doc_id long, text string, source string")
    labels = make_df(spark, [(n, n % 2, 0) for n in range(400)], LABEL_SCHEMA)

    def train_and_evaluate(rounds):
        settings = CoTrainingSettings(rounds=rounds, confidence=0.9)
        scores, exchanged = co_train_quality(documents, labels, ["source"], settings)
        return (
            mean(abs(row.score - row.doc_id % 2) < 0.2 for row in scores.collect()),
            exchanged,
        )

    (baseline_accuracy, _), (co_trained_accuracy, exchanged) = train_and_evaluate(
        0
    ), train_and_evaluate(2)
    assert baseline_accuracy < 0.9 and co_trained_accuracy >= 0.99
    assert exchanged[0]["content"] and exchanged[0]["metadata"]


def test_quality_recall_on_held_out_documents(spark, medium_dir):
    bad_recall, good_recall = held_out_recall_by_class(
        spark, quality_scores(spark, medium_dir), medium_dir, "quality"
    )
    assert good_recall >= 0.98 and bad_recall >= 0.9


def test_quality_handles_edge_case_rows(spark):
    null_columns = ["CAST(NULL AS string) AS source", "CAST(NULL AS string) AS lang"]
    documents = make_edge_case_documents(spark).selectExpr(
        "*", *null_columns, "length(text) - 1 AS n_chars"
    )
    rows = co_train_quality(
        documents, make_df(spark, EDGE_CASE_LABELS, LABEL_SCHEMA)
    ).scores.collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({row.score for row in rows if row.doc_id in (None, 5, 6)}) == 1
    unlabelled = co_train_quality(
        documents, make_df(spark, [], LABEL_SCHEMA)
    ).scores.collect()
    assert {row.score for row in unlabelled} == {0.5}
    empty_result = co_train_quality(
        documents.limit(0), make_df(spark, EDGE_CASE_LABELS, LABEL_SCHEMA)
    )
    assert empty_result.scores.collect() == []
