"""Jobs that run each corpus operator over the full tables in an input directory.

The directory contains these tables, each stored as ``<name>.parquet``:

- ``documents (doc_id, text, lang, source, n_chars)`` and ``labels (doc_id, quality, toxic)``
- ``pages (page_id, url, html)``
- ``benchmark (item_id, text)``
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from mentionrank.llm.co_training import co_train_quality
from mentionrank.llm.decontamination import find_contamination
from mentionrank.llm.frames import bytes_or_empty
from mentionrank.llm.jaccard_join import cluster_near_duplicates
from mentionrank.llm.line_alignment import remove_shared_blocks
from mentionrank.llm.mixing import MixPlan, plan_mix
from mentionrank.llm.quality_rules import evaluate_quality
from mentionrank.llm.suffix_dedup import remove_repeated_spans
from mentionrank.llm.toxicity import fit_toxicity
from mentionrank.llm.url_filter import UrlRule, filter_urls
from mentionrank.sources.inputs import Inputs

URL_RULES = (
    UrlRule("net", "/", allow=False),
    UrlRule("example.net", "/en/", allow=True),
    UrlRule("example.com", "/de/", allow=False),
    UrlRule("org", "/fr/", allow=True),
)

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Maximum word-level edit distance at which a benchmark item still counts as leaked.
CHANGED_WORDS = 3

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a corpus table and configure the session for large rows.

    Limits Arrow batches sent to Python to 8 MB unless the session already sets a limit. Spark's
    default uses several hundred MB of off-heap executor memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, str(8 << 20))
    return spark.read.parquet(Inputs(spark, input_dir).path(table))


def is_held_out() -> Column:
    """Return a predicate for the 20% test split, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def plan_source_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size by ``SOURCE_WEIGHTS``, using documents at most twice."""
    return plan_mix(
        documents,
        array("source"),
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        budget=1.5,
        max_repeats=2,
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page URL by ``URL_RULES``, falling back to similarity to matched URLs."""
    verdicts_df = filter_urls(read_table(spark, input_dir, "pages"), URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "accept_probability"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's quality with co-trained content and metadata classifiers."""
    train_labels_df = read_table(spark, input_dir, "labels").filter(~is_held_out())
    scores_df = co_train_quality(
        read_table(spark, input_dir, "documents"), train_labels_df
    ).scores
    is_good = col("score") >= 0.5
    return scores_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        is_good.cast("int").alias("predicted"),
        is_good.alias("kept"),
        "content_score",
        "metadata_score",
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's text for toxicity with a factorization machine."""
    documents = read_table(spark, input_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, input_dir, "labels").filter(~is_held_out())
    )
    held_out = is_held_out().alias("held_out")
    score = model.score().alias("score")
    scores_df = documents.select("doc_id", held_out, score)
    return scores_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_table(spark, input_dir, "documents"))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their edit distances."""
    documents, items = (
        read_table(spark, input_dir, x) for x in ("documents", "benchmark")
    )
    matches_df = find_contamination(documents, items, word_edits=CHANGED_WORDS)
    return matches_df.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that also appear in an earlier document."""
    cleaned_df = remove_shared_blocks(read_table(spark, input_dir, "documents"))
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    return cleaned_df.select("doc_id", "text", n_removed_lines, "removed_lines")


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep or reject each document based on the combined votes of the quality rules."""
    return evaluate_quality(read_table(spark, input_dir, "documents"))


def deduplicated_bytes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove every 100-byte substring that also occurs earlier and return per-document stats."""
    n_bytes = length(bytes_or_empty("text")).cast("long")
    return remove_repeated_spans(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the word count ``plan_source_mix`` selects per document, with its source's target."""
    mix = plan_source_mix(read_table(spark, input_dir, "documents"))
    join_condition = col("pattern")[0].eqNullSafe(col("source"))
    return mix.documents.join(broadcast(mix.sources), join_condition).select(
        col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        (col("size") * size("uses")).alias("taken"),
        "source",
    )
