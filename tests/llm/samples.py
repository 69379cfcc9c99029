"""Small test corpora. All texts, addresses and insults are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "id",
    "ID_",
    "_extra",
    "_key_hash",
    "size",
    "label",
    "lines",
    "digest",
    "row",
    "weight",
)


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = "ka lo mi ne su ta vi ro pe da zu fé wö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_df(spark, rows, schema: str = DOCUMENT_SCHEMA, partitions: int = 3):
    return spark.createDataFrame(list(rows), schema).repartition(partitions)


def with_clashing_columns(documents):
    return documents.selectExpr(
        "*", *[f"'mine' AS {name}" for name in CLASHING_COLUMNS]
    )


def keeps_clashing_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


LONG_TEXT = "\n".join(random_text(random.Random(line), 40) for line in range(1_000))
SHORT_TEXT = random_text(random.Random(-5_000), 60)

# Covers null text, a null ID, blank text, very long text, a duplicate row and duplicate text.
EDGE_CASE_ROWS = [
    (1, None),
    (None, SHORT_TEXT),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, SHORT_TEXT),
    (5, SHORT_TEXT),
    (6, SHORT_TEXT),
    (-7, "\x00 é 😀 語"),
]


def make_edge_case_documents(spark):
    return with_clashing_columns(make_df(spark, EDGE_CASE_ROWS))


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
