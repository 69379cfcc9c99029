"""Rule-based URL filtering that falls back to character language models when no rule matches.

Two Markov models are trained, one on accepted and one on rejected URLs, as labelled by the rules or
by examples. Each interpolates all context lengths with Witten-Bell smoothing and skips rare
contexts, so its effective order varies per character. A URL's score is its per-character
log-likelihood ratio, converted to a probability by Platt scaling on held-out URLs.

Counting, smoothing and scoring are DataFrame operations over all URLs; the models stay distributed.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    left,
    lit,
    log,
    lower,
    md5,
    pmod,
    regexp_extract,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from mentionrank.functions.arrays import let
from mentionrank.llm.frames import skew_join, text_or_empty, join_lookup
from mentionrank.llm.logistic import calibrate, probability
from mentionrank.session import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_CLASSES = ("accepted", "rejected")
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5
# Log ratios are summed as integer multiples of this unit, so the sum is independent of row order.
_FIXED_POINT_UNIT = 1e-9


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    host = regexp_extract(url, _URL_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``."""
    return regexp_extract(url, _URL_PATTERN, 2)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url_column: str = "url",
    order: int = 5,
    min_context_count: int = 2,
    min_probability: float = 0.5,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Classify each row's URL by the longest matching rule, falling back to the language models.

    Adds ``host``, ``path``, ``rule`` (or null), ``verdict`` (``allow`` or ``block``), ``log_ratio``
    and ``accept_probability``, overwriting existing columns with those names. No rows are dropped.
    Duplicate URLs get the same verdict and count once in training. A null URL is treated as empty,
    and a URL without ``://`` has an empty host and path. Ties in rule length go to the first rule.

    ``examples (url, label)`` supplies any number of extra training URLs, where true means accepted.
    Examples never override a rule's verdict. Null labels are ignored, and conflicting labels
    resolve to rejected. If either class has no URLs, every probability is 0.5.
    """
    url = text_or_empty(url_column)
    host, path = url_host(url), url_path(url)
    rule = _match_longest_rule(host, path, rules)
    urls = pages.select(url.alias("url"), rule["allow"].alias("label"))
    if examples is not None:
        urls = urls.union(
            examples.select(text_or_empty("url"), col("label").cast("boolean"))
        )
    scores = score_urls(urls, order, min_context_count)

    def build_columns(score: Column) -> dict[str, Column]:
        is_allowed = coalesce(
            rule["allow"], score["accept_probability"] >= min_probability
        )
        return {
            "host": host,
            "path": path,
            "rule": rule["name"],
            "verdict": when(is_allowed, "allow").otherwise("block"),
            "log_ratio": score["log_ratio"],
            "accept_probability": score["accept_probability"],
        }

    return join_lookup(
        pages, scores, {"url_md5": unhex(md5(url))}, build_columns, count="copies"
    )


def score_urls(
    urls: DataFrame, order: int = 5, min_context_count: int = 2
) -> DataFrame:
    """Return ``(url_md5, copies, log_ratio, accept_probability)`` for each distinct ``url``.

    ``label`` is true for accepted URLs, false for rejected ones and null otherwise. A fifth of the
    labelled URLs is held out for calibration. Contexts have up to ``order`` characters.
    """
    url_md5 = unhex(md5("url"))
    is_held_out = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    labelled = urls.groupBy("url").agg(
        F.min("label").alias("label"), count("*").alias("copies")
    )
    distinct_urls = materialize(
        labelled.withColumns({"url_md5": url_md5, "held_out": is_held_out})
    )
    if distinct_urls.agg(count_distinct("label")).first()[0] < 2:
        default_scores = {"log_ratio": lit(0.0), "accept_probability": lit(0.5)}
        return distinct_urls.select("url_md5", "copies").withColumns(default_scores)

    ngrams = distinct_urls.withColumn(
        "gram", explode(_url_ngrams(col("url"), order))
    ).drop("url")
    ngram_counts = materialize(
        ngrams.groupBy("gram").agg(
            count("*").alias("uses"),
            count_if(~col("held_out") & col("label")).alias("accepted"),
            count_if(~col("held_out") & ~col("label")).alias("rejected"),
        )
    )
    log_ratios = materialize(
        _compute_log_ratios(ngram_counts, order, min_context_count)
    )
    scores = materialize(
        skew_join(ngrams, log_ratios, "gram", "uses")
        .groupBy("url_md5", "copies", "label", "held_out")
        .agg((F.sum("units") * _FIXED_POINT_UNIT / count("*")).alias("log_ratio"))
    )
    logit = _calibrate_log_odds(
        scores.filter(col("held_out") & col("label").isNotNull())
    )
    return scores.drop("label", "held_out").withColumn(
        "accept_probability", probability(logit)
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a ``(name, allow)`` struct, or null if none matches."""

    def find_first_match(url: Column) -> Column:
        matches = [
            when(
                url["host"].endswith(f".{rule.host}")
                & url["path"].startswith(rule.path),
                struct(lit(rule.name).alias("name"), lit(rule.allow).alias("allow")),
            )
            for rule in sorted(rules, key=lambda rule: -len(rule.name))
        ]
        return coalesce(
            *matches, lit(None).cast("struct<name: string, allow: boolean>")
        )

    return let(
        struct(concat(lit("."), host).alias("host"), path.alias("path")),
        find_first_match,
    )


def _url_ngrams(url: Column, order: int) -> Column:
    """Return the ``order + 1`` character n-grams of the lowercased URL, padded at both ends."""
    padded = concat(lit(_START * order), lower(url), lit(_END))
    return let(
        split(padded, ""),
        lambda characters: transform(
            sequence(lit(1), size(characters) - order),
            lambda start: array_join(F.slice(characters, start, order + 1), ""),
        ),
    )


def _compute_log_ratios(
    ngram_counts: DataFrame, order: int, min_context_count: int
) -> DataFrame:
    """Compute the accepted/rejected log-likelihood ratio of each n-gram's last character.

    Returns ``(gram, uses, units)``, where ``units`` is the log ratio in fixed point.
    """
    suffixes = ngram_counts.withColumn(
        "length", explode(sequence(lit(1), lit(order + 1)))
    )
    suffixes = suffixes.withColumn("ending", right("gram", "length"))
    context = left("ending", col("length") - 1).alias("context")
    suffix_counts = suffixes.groupBy("ending", context).agg(
        count("*").alias("grams"), *[F.sum(label).alias(label) for label in _CLASSES]
    )
    # Window partitions stay small: a context has at most one row per character of the alphabet.
    context_window = Window.partitionBy("context")
    totals = {f"{label}_total": F.sum(label).over(context_window) for label in _CLASSES}
    distinct_counts = {
        f"{label}_kinds": count_if(col(label) > 0).over(context_window)
        for label in _CLASSES
    }
    suffix_counts = materialize(suffix_counts.withColumns(totals | distinct_counts))

    levels = skew_join(suffixes.drop(*_CLASSES), suffix_counts, "ending", "grams")
    level_stats = struct("length", *_CLASSES, *totals, *distinct_counts)
    by_ngram = levels.groupBy("gram", "uses")
    by_ngram = by_ngram.agg(sort_array(collect_list(level_stats)).alias("levels"))

    def likelihood(label: str) -> Column:
        def interpolate(lower_order_prob: Column, level: Column) -> Column:
            total = level[f"{label}_total"]
            distinct_count = level[f"{label}_kinds"]
            smoothed = (level[label] + distinct_count * lower_order_prob) / (
                total + distinct_count
            )
            return when(total >= max(1, min_context_count), smoothed).otherwise(
                lower_order_prob
            )

        return aggregate("levels", lit(_UNSEEN_CHAR_PROBABILITY), interpolate)

    log_ratio = log(likelihood("accepted") / likelihood("rejected"))
    return by_ngram.select(
        "gram",
        "uses",
        F.round(log_ratio / _FIXED_POINT_UNIT).cast("long").alias("units"),
    )


def _calibrate_log_odds(held_out: DataFrame) -> Column:
    """Return the log-odds of acceptance, calibrated on a histogram of at most 8,002 rows."""
    score_bin = F.round(least(greatest("log_ratio", lit(-20.0)), lit(20.0)), 2)
    rows = sorted(held_out.groupBy(score_bin, "label").count().collect())
    histogram = np.array(rows, float).reshape(-1, 3)
    model = calibrate(histogram[:, :1], histogram[:, 1] > 0, histogram[:, 2])
    return float(model.weights[0]) * col("log_ratio") + model.intercept
