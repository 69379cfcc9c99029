"""Build a training mix from raw documents in five sequential stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last return the ``documents`` schema
and drop any extra columns. Empty input produces empty output, and texts are always read in full.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from mentionrank.llm.decontamination import decontaminate
from mentionrank.llm.frames import WORD_PATTERN
from mentionrank.llm.jaccard_join import drop_near_duplicates
from mentionrank.llm.line_alignment import remove_shared_blocks
from mentionrank.llm.queries import CHANGED_WORDS, read_table, plan_source_mix
from mentionrank.llm.toxicity import drop_toxic, fit_toxicity
from mentionrank.session import new_scratch_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Scoring uses only the text, so duplicate rows get the same result. Null text is scored as empty.
    Nothing is dropped unless the labels include both classes.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs.select(*COLUMNS), model)


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in an earlier document, dropping documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Rows with null or empty text or a null id pass
    through unchanged, and duplicate rows have the same lines removed.
    """
    cleaned_df = remove_shared_blocks(docs.select(*COLUMNS))
    has_removed_lines = size("removed_lines") > 0
    n_chars = when(has_removed_lines, length("text")).otherwise(col("n_chars"))
    filtered_df = cleaned_df.filter(
        ~has_removed_lines | col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Identical rows are deduplicated. Documents with no words or a null id are not clustered and are
    always kept.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing for a few word edits.

    Matching uses only the text, so duplicate rows get the same result. Null or empty text is kept.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontaminate(docs.select(*COLUMNS), benchmark, word_edits=CHANGED_WORDS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to match their target weights.

    Each document is dropped, kept once, or repeated with ``copy`` set to 1. Null is treated as a
    separate source. Documents with no words or a null id are never sampled. Duplicate rows count as
    one document in the sampling plan and are selected together.
    """
    return plan_source_mix(docs).apply(docs.select(*COLUMNS)).select(*COLUMNS, "copy")


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_copied_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
