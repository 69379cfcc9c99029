import math
import random
from collections import Counter, defaultdict

import pytest

from mentionrank.llm.queries import URL_RULES, url_verdicts
from mentionrank.llm.url_filter import UrlRule, filter_urls
from tests.llm.samples import (
    make_df,
    keeps_clashing_columns,
    uses_python_udf,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id long, url string"
RULES = [
    UrlRule("good.example", "/", allow=True),
    UrlRule("bad.example", "/", allow=False),
]


def make_synthetic_urls(rng, domain, words, count):
    def make_url(subdomain, *slug):
        return f"https://{subdomain}.{domain}/{'-'.join(slug)}/{rng.randrange(99)}"

    return [make_url(rng.choice(words), *rng.sample(words, 2)) for _ in range(count)]


def likelihoods(training_urls, url, order=5):
    """Yield each character's Witten-Bell probability from a counter-based reference model."""
    next_char_counts = defaultdict(Counter)

    def iter_ngrams(text):
        padded = "\x02" * order + text.lower() + "\x03"
        for pos in range(order, len(padded)):
            yield [padded[pos - n : pos] for n in range(order + 1)], padded[pos]

    for contexts, character in (
        ngram for text in training_urls for ngram in iter_ngrams(text)
    ):
        for context in contexts:
            next_char_counts[context][character] += 1
    for contexts, character in iter_ngrams(url):
        probability = 1 / 256
        for counts in (next_char_counts[context] for context in contexts):
            if counts.total() >= 2:
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        yield probability


def test_scores_match_reference_model_and_generalize_to_unlisted_hosts(large):
    rng = random.Random(1)
    benign_words = "library essay history garden".split()
    spam_words = "casino jackpot pills bonus".split()
    accepted = make_synthetic_urls(rng, "good.example", benign_words, 150)
    rejected = make_synthetic_urls(rng, "bad.example", spam_words, 150)
    unlisted_benign, unlisted_spam = (
        make_synthetic_urls(rng, "new.example", words, 20)
        for words in (benign_words, spam_words)
    )
    pages = make_df(
        large,
        enumerate([*accepted, *rejected, *unlisted_benign, *unlisted_spam, "é😀"]),
        PAGE_SCHEMA,
    )
    rows = {row.url: row for row in filter_urls(pages, RULES).collect()}
    assert {rows[url].verdict for url in unlisted_benign} == {"allow"}
    assert {rows[url].verdict for url in unlisted_spam} == {"block"}

    training_urls = {
        row.url for row in pages.filter("pmod(xxhash64(url), 5) != 0").collect()
    }
    for url in (unlisted_benign[0], unlisted_spam[0], accepted[0], "é😀"):
        probabilities = zip(
            *(
                likelihoods(training_urls & set(class_urls), url)
                for class_urls in (accepted, rejected)
            )
        )
        log_ratios = [math.log(a / b) for a, b in probabilities]
        assert rows[url].log_ratio == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=1e-6
        )


def test_labelled_examples_train_models_without_overriding_rules(spark):
    rng = random.Random(2)
    benign_words = "library essay history garden".split()
    spam_words = "casino jackpot pills bonus".split()
    labelled_urls = [
        (url, True)
        for url in make_synthetic_urls(rng, "old.example", benign_words, 150)
    ]
    labelled_urls += [
        (url, False) for url in make_synthetic_urls(rng, "old.example", spam_words, 150)
    ]
    allowlisted_url = "https://good.example/casino-bonus"
    edge_cases = [
        (allowlisted_url, False),
        (None, True),
        ("https://old.example/", None),
    ]
    examples = make_df(spark, labelled_urls + edge_cases, "url string, label boolean")
    urls = [
        *(
            make_synthetic_urls(rng, "new.example", words, 1)[0]
            for words in (benign_words, spam_words)
        ),
        allowlisted_url,
    ]
    result = filter_urls(
        make_df(spark, enumerate(urls), PAGE_SCHEMA), RULES, examples=examples
    )
    verdicts = sorted(result.select("page_id", "verdict").collect())
    assert verdicts == [(0, "allow"), (1, "block"), (2, "allow")]


def test_rule_matching_handles_edge_case_rows(spark):
    long_path = "/" + "x" * 100_000
    expected = {
        "http://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/"),
        "http://example.net?to=/en/": ("example.net", "", None),
        "http://example.net:80/en/": ("example.net:80", "/en/", None),
        "x://É.org/fr/://y\n": ("É.org", "/fr/://y\n", "org/fr/"),
        "example.com/de/": ("", "", None),
        f"http://net{long_path}": ("net", long_path, "net/"),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages = make_df(
        spark, [(None, url) for url in expected] * 2, PAGE_SCHEMA
    ).selectExpr("*", "1 AS host")
    rows = filter_urls(with_clashing_columns(pages), URL_RULES).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == expected
    assert all(
        (row.verdict == "block") == (row.rule == "net/") for row in rows if row.rule
    )
    assert all(0 <= row.accept_probability <= 1 for row in rows)
    assert len(rows) == 2 * len(set(rows)) == 2 * len(
        expected
    ) and keeps_clashing_columns(rows)
    assert filter_urls(make_df(spark, [], PAGE_SCHEMA), URL_RULES).collect() == []


def test_allows_unlisted_urls_when_a_class_has_no_examples(spark):
    pages = make_df(
        spark, [(1, "http://bad.example/"), (2, "http://new.example/")], PAGE_SCHEMA
    )
    verdicts = filter_urls(pages, RULES).select("page_id", "verdict")
    assert dict(verdicts.collect()) == {1: "block", 2: "allow"}


def test_job_matches_sql(spark, small_dir, by_sql):
    result = url_verdicts(spark, small_dir)
    assert sorted(row[:4] for row in result.collect()) == by_sql("url_rules")
    assert not uses_python_udf(result)
