"""Quality filtering by weak supervision, using only DataFrame expressions.

Each rule votes good or bad on a document, or abstains. Expectation-maximization estimates each
rule's accuracy on good and bad documents without any labels (Dawid and Skene, 1979). Documents are
then classified by their posterior probability of being good, so a single unreliable rule cannot
reject a document as it would if all rules had to pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    col,
    concat,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mentionrank.functions.arrays import let, evaluate_once
from mentionrank.llm.frames import WORD_PATTERN, text_or_empty
from mentionrank.llm.logistic import probability, sigmoid
from mentionrank.session import materialize

REPEAT_WINDOW = 8
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in is "
    "der die das und ist von mit den zu nicht "
    "le la les de des et un une du est "
    "el los las que y en por con del se"
).split()

# Twelve rules with three possible votes each produce at most 531,441 vote patterns.
_MAX_RULES = 12


class Rule(NamedTuple):
    """A labeling rule defined by two SQL predicates on the ``compute_text_signals`` columns.

    The rule abstains if neither predicate is true.
    """

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        raw_vote = when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)
        return when(col("n_words") > 0, raw_vote).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols <= 0.03 * n_words", "n_symbols > 0.2 * n_words"),
    Rule("letters", "n_letters >= 0.92 * word_chars", "n_letters < 0.8 * word_chars"),
    Rule("capitals", "n_capitals <= 0.1 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule(
        "exclamations",
        "n_exclamations <= 0.02 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule(
        "real_words", "n_letterless <= 0.05 * n_words", "n_letterless > 0.2 * n_words"
    ),
    Rule("stop_words", "n_stop_words >= 4", "n_stop_words < 2 AND n_words >= 50"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 2.5 * n_words AND 10 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct >= pow(n_words, 0.88)",
        "n_distinct < pow(n_words, 0.7)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.1 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_dup_lines = 0 AND n_lines >= 3",
        "n_dup_lines > 0.4 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy on good and bad documents."""

    rules: Sequence[Rule]
    good_share: float
    right_on_good: Sequence[float]
    right_on_bad: Sequence[float]

    def posterior(self) -> Column:
        """Return the probability that a ``compute_text_signals`` row is good.

        Abstentions contribute no evidence.
        """
        logit = lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, tpr, tnr in zip(self.rules, self.right_on_good, self.right_on_bad):
            log_likelihood_ratios = [
                math.log((1 - tpr) / tnr),
                0.0,
                math.log(tpr / (1 - tnr)),
            ]
            logit += lit(log_likelihood_ratios)[rule.vote() + 1]
        return probability(logit)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return one verdict per input row: its id, the ``BASE_COUNTS``, ``base_failed``, ``kept``,
    ``quality_probability`` and ``votes`` (per rule: 1 good, -1 bad, 0 abstained).

    A text fails the base checks, and is always rejected, if it has fewer than ``min_words`` words
    or more than ``max_repeat_percent`` percent of its words are in repeated phrases. Null and empty
    texts have no words, and all rules abstain on them. Each row is evaluated separately, even if
    its id is null or duplicated; other columns are ignored. ``min_probability`` is inclusive.
    """
    signals = materialize(compute_text_signals(documents, id_column, text_column))
    model = fit_label_model(signals, rules)
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return signals.withColumn("quality_probability", model.posterior()).select(
        col("id").alias(id_column),
        *BASE_COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & (col("quality_probability") >= min_probability)).alias("kept"),
        "quality_probability",
        struct(*[rule.vote().alias(rule.name) for rule in rules]).alias("votes"),
    )


def compute_text_signals(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``id`` and the counts used by the rules, computed in one pass with no shuffle."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = (
        documents.select(
            col(id_column).alias("id"), text_or_empty(text_column).alias("text")
        )
        .withColumn(
            "words", evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0))
        )
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("vocabulary", array_distinct(words))
        # Strip lowercase letters and whitespace, which leaves little to scan in typical prose.
        .withColumn("marks", regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", ""))
        .withColumn("word_chars", length(concat_ws("", words)))
    )

    def count_marks(char_class: str) -> Column:
        return length(regexp_replace("marks", f"[^{char_class}]+", ""))

    counts = {
        "n_words": size(words),
        "word_chars": col("word_chars"),
        "n_symbols": count_marks("#*$%&|<>"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct": size("vocabulary"),
        "n_stop_words": size(array_intersect("vocabulary", lit(STOP_WORDS))),
        "n_letters": col("word_chars") - length("marks") + count_marks(r"\p{L}\p{M}"),
        "n_capitals": count_marks(r"\p{Lu}"),
        "n_exclamations": count_marks("!"),
        "n_letterless": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\p{L}\s]++(?!\S)")
        ),
    }
    return tokenized_df.select(
        "id", *[count.cast("long").alias(name) for name, count in counts.items()]
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[Rule] = RULES, pseudo_count: float = 10.0
) -> LabelModel:
    """Estimate rule accuracies from the agreement between rules across all of ``signals``.

    Spark aggregates the corpus into counts per vote pattern, which are sufficient statistics for
    the estimate. Accuracies are initialized and smoothed with a prior worth ``pseudo_count``
    documents, under which a rule rarely rejects a good document and detects half of the bad ones.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"give between 1 and {_MAX_RULES} rules")
    patterns = signals.groupBy(*[rule.vote() for rule in rules]).count().collect()
    table = np.array(sorted(patterns), float).reshape(-1, len(rules) + 1)
    good_votes = table[:, :-1] > 0
    bad_votes = table[:, :-1] < 0
    counts = table[:, -1]
    has_vote = good_votes | bad_votes

    def smooth_rate(successes, trials, prior: float):
        return (successes + prior * pseudo_count) / (trials + pseudo_count)

    good_counts = bad_counts = np.zeros(len(counts))
    for _ in range(500):
        good_share = smooth_rate(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), 0.7
        )
        tpr = smooth_rate(good_counts @ good_votes, good_counts @ has_vote, 0.98)
        # Clamp at chance level: a rule may be uninformative, but its vote is never inverted.
        tnr = np.maximum(
            smooth_rate(bad_counts @ bad_votes, bad_counts @ has_vote, 0.5), 1 - tpr
        )
        good_llr = np.log(tpr / (1 - tnr))
        bad_llr = np.log((1 - tpr) / tnr)
        posterior = sigmoid(
            math.log(good_share / (1 - good_share))
            + good_votes @ good_llr
            + bad_votes @ bad_llr
        )
        delta = np.abs(counts * posterior - good_counts).sum()
        good_counts = counts * posterior
        bad_counts = counts * (1 - posterior)
        if delta <= 1e-9 * counts.sum():
            break
    return LabelModel(rules, float(good_share), tpr.tolist(), tnr.tolist())


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that repeat in the text."""
    all_ngrams = transform(
        sequence(lit(1), size(words) - (REPEAT_WINDOW - 1)),
        lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            before = get(sorted_ngrams, i - 1)
            after = get(sorted_ngrams, i + 1)
            return (entry["window"] == before["window"]) | (
                entry["window"] == after["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(REPEAT_WINDOW))
        )

    def count_repeats(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda x, i: struct(x.alias("window"), i.alias("start"))
        )
        n_repeated = let(
            let(sort_array(indexed), find_duplicate_starts), count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    return when(size(words) > REPEAT_WINDOW, let(all_ngrams, count_repeats)).otherwise(
        0
    )
