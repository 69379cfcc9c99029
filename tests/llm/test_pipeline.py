import random

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, PIPELINE_STAGES
from tests.llm.samples import make_df, make_edge_case_documents, random_text

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, TOXIC = range(200), range(200, 240)
COPY = 300
QUOTING = 301
NEAR_COPY = 302
LEAKING = 303


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(9_000)
    data_dir = tmp_path_factory.mktemp("planted")
    question = random_text(rng, 30)
    texts = {n: f"{random_text(rng, 40)}\n{random_text(rng, 40)}" for n in CLEAN}
    # "grubsnog" is a made-up insult.
    texts |= {
        n: f"{random_text(rng, 40)} grubsnog {random_text(rng, 40)}" for n in TOXIC
    }
    texts[COPY] = texts[0]
    texts[QUOTING] = texts[1].split("\n")[0] + "\nits own words"
    texts[NEAR_COPY] = texts[2].replace("\n", " ") + " again"
    texts[LEAKING] = f"{random_text(rng, 60)} {question} {random_text(rng, 60)}"
    documents = [(n, text, "en", f"s{n % 3}", len(text)) for n, text in texts.items()]
    tables = {
        "documents": (documents, CORPUS_SCHEMA),
        "labels": (
            [(n, int(n in TOXIC)) for n in range(230)],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(0, question)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        make_df(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    remaining_ids = {row.doc_id for row in docs.collect()}
    for (_, stage), removed_ids in zip(
        PIPELINE_STAGES, [TOXIC, [COPY], [NEAR_COPY], [LEAKING]]
    ):
        result = stage(spark, docs, planted_dir)
        rows, remaining_ids = result.collect(), remaining_ids - set(removed_ids)
        assert result.dtypes == docs.dtypes and sorted(
            row.doc_id for row in rows
        ) == sorted(remaining_ids)
        docs = make_df(spark, rows, CORPUS_SCHEMA)
    [quoting_row] = [row for row in rows if row.doc_id == QUOTING]
    assert (quoting_row.text, quoting_row.n_chars) == ("its own words", 13)


def test_end_to_end_run_mixes_clean_documents(spark, planted_dir):
    rows = corpus_pipeline.run(spark, planted_dir).collect()
    assert {row.doc_id for row in rows} <= {*CLEAN, QUOTING}
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    n_words = sum(len(row.text.split()) for row in rows)
    assert n_words == pytest.approx(1.5 * 80 * len(CLEAN), rel=0.01)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", [-7, 1, 2, 3, 4, 5, 5, 6, None]),
        ("line_dedup", [-7, 1, 2, 3, 4, 5, 5, None]),
        ("jaccard_join", [-7, 1, 2, 3, 4, 5, None]),
        ("decontamination", [-7, 1, 2, 3, 4, 5, 5, 6, None]),
        ("mixing", [-7, 4, 5, 5, 6]),
    ],
)
def test_handles_edge_case_rows(spark, planted_dir, name, ids):
    null_columns = [
        "string(NULL) AS lang",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
    ]
    stage = dict(PIPELINE_STAGES)[name]
    result = stage(
        spark,
        make_edge_case_documents(spark).selectExpr("*", *null_columns),
        planted_dir,
    )
    assert tuple(result.columns[:5]) == COLUMNS
    first_copy_ids = [
        row.doc_id for row in result.collect() if not row.asDict().get("copy")
    ]
    assert sorted(first_copy_ids, key=str) == ids
    assert stage(spark, make_df(spark, [], CORPUS_SCHEMA), planted_dir).collect() == []
