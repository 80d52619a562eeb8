import math
import random
from collections import Counter, defaultdict
from statistics import mean, pvariance

import duckdb
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tenantlens.llm import jobs, url_filter
from tenantlens.llm.statements import URL_RULE_MATCHES_SQL
from tenantlens.llm.url_filter import UrlRule, filter_urls, score_urls
from tests.comparison import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string"
# Vocabularies for synthetic URL paths.
SHADY = "casino bets pills jackpot bonus".split()
DECENT = "science history garden recipes".split()


def make_url_path(vocabulary, seed):
    rng = random.Random(seed)
    return f"/{'-'.join(rng.choices(vocabulary, k=3))}/{rng.randrange(1000)}"


def log_likelihood(url, examples, order, min_count):
    """Return the Witten-Bell log-likelihood per character, skipping contexts below `min_count`."""
    char_counts = defaultdict(Counter)
    for text in ("^" * order + example + "$" for example in examples):
        for pos in range(order, len(text)):
            for length in range(order + 1):
                char_counts[text[pos - length : pos]][text[pos]] += 1
    text, total = "^" * order + url + "$", 0.0
    for pos in range(order, len(text)):
        prob = 1 / 256
        for counts in (
            char_counts[text[pos - length : pos]] for length in range(order + 1)
        ):
            if counts.total() >= min_count:
                prob = (counts[text[pos]] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total += math.log(prob)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(docs):
    cases = {
        "HTTP://WWW.Example.NET/en/a?b#c": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "x://a.example.com/de/\n?u=x://org/fr/": (
            "a.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "https://É.ORG/fr/😀": ("É.org", "/fr/😀", "org/fr/", "allow"),
        "https://a.net?x=/": ("a.net", "", None),
        "https://a.net:80/": ("a.net:80", "/", None),
        "https://planet/": ("planet", "/", None),
        "https://a.org/fr": ("a.org", "/fr", None),
        "https://a.org/" + "x" * 100_000: ("a.org", "/" + "x" * 100_000, None),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = sorted(
        filter_urls(
            docs(list(enumerate(cases)), PAGES_SCHEMA), jobs.URL_RULES
        ).collect()
    )
    assert [
        row[1 : 1 + len(expected)] for row, expected in zip(actual, cases.values())
    ] == list(cases.values())
    assert {row.verdict for row in actual} == {"allow", "block"}


@pytest.mark.parametrize("max_broadcast_rows", [100, url_filter.MAX_BROADCAST_ROWS])
def test_log_ratios_and_calibration_match_reference_models(
    frame, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(url_filter, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    labels = {
        make_url_path(SHADY if n % 2 else DECENT, n): bool(n % 2) for n in range(40)
    }
    urls_df = frame(
        "url string, rejected boolean", [*labels.items(), ("/é😀bets", None)] * 2
    )
    train_rows = urls_df.filter(pmod(xxhash64("url"), lit(5)) != 0).distinct().collect()
    rejected, accepted = (
        [url for url, is_rejected in train_rows if is_rejected is label]
        for label in (True, False)
    )
    scores = score_urls(urls_df, max_order=3, min_context_count=2).collect()
    assert len(scores) == 41
    for url, ratio, _ in scores:
        expected = log_likelihood(url, rejected, 3, 2) - log_likelihood(
            url, accepted, 3, 2
        )
        assert ratio == pytest.approx(expected, abs=1e-8)

    held_out = [
        row for row in scores if row.url in labels.keys() - {*rejected, *accepted}
    ]
    negatives, positives = (
        [row[1] for row in held_out if labels[row.url] is label]
        for label in (False, True)
    )
    pooled_std = math.sqrt((pvariance(negatives) + pvariance(positives)) / 2)
    for _, ratio, probability in scores:
        log_odds = ((ratio - mean(negatives)) ** 2 - (ratio - mean(positives)) ** 2) / (
            2 * pooled_std**2
        )
        assert probability == pytest.approx(0.5 + math.tanh(log_odds / 2) / 2, abs=1e-6)


def test_unmatched_urls_are_classified_by_likelihood_ratio(docs):
    urls = [f"http://s{n}.bad.test{make_url_path(SHADY, n)}" for n in range(150)]
    urls += [f"http://s{n}.good.test{make_url_path(DECENT, n)}" for n in range(150)]
    urls += [
        f"http://new.test{make_url_path(SHADY if n % 2 else DECENT, n)}"
        for n in range(300, 340)
    ]
    rules = [
        UrlRule("bad.test", "/", block=True),
        UrlRule("good.test", "/", block=False),
    ]
    unmatched_df = filter_urls(docs(list(enumerate(urls)), PAGES_SCHEMA), rules).filter(
        "rule IS NULL"
    )
    expected = [(n, "block" if n % 2 else "allow") for n in range(300, 340)]
    assert collect_sorted_rows(unmatched_df.select("page_id", "verdict")) == expected


def test_models_train_on_paths_without_label_leakage_from_rules(docs):
    urls = [f"http://s{n}.example.com/de{make_url_path(SHADY, n)}" for n in range(150)]
    urls += [
        f"http://s{n}.example.org/fr{make_url_path(DECENT, n)}" for n in range(150)
    ]
    cases = [(tld, words) for tld in ("com", "org") for words in (DECENT, SHADY)] * 5
    for n, (tld, words) in enumerate(cases):
        urls.append(f"http://new.example.{tld}/en{make_url_path(words, n // 4)}")
    unmatched = filter_urls(
        docs(list(enumerate(urls)), PAGES_SCHEMA), jobs.URL_RULES
    ).filter("rule IS NULL")
    unmatched = sorted(unmatched.collect())
    assert [row.verdict for row in unmatched] == ["allow", "block"] * 10
    assert unmatched[0].log_ratio == unmatched[2].log_ratio


def test_block_rule_takes_precedence_on_length_tie(docs):
    rules = [UrlRule("a.test", "/", block=False), UrlRule("test", "/x/", block=True)]
    result_df = filter_urls(docs([(1, "http://a.test/x/")], PAGES_SCHEMA), rules)
    assert collect_sorted_rows(result_df.select("rule", "verdict")) == [
        ("test/x/", "block")
    ]


def test_allows_all_rows_without_rules_and_handles_empty_input(docs):
    result_df = filter_urls(docs([(None, "http://a.test/")] * 2, PAGES_SCHEMA), [])
    verdicts_df = result_df.select("page_id", "verdict", "block_probability")
    assert collect_sorted_rows(verdicts_df) == [(None, "allow", 0.5)] * 2
    assert filter_urls(docs([], PAGES_SCHEMA), jobs.URL_RULES).isEmpty()


def test_job_rule_matches_agree_with_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = connection.execute(URL_RULE_MATCHES_SQL).fetchall()
    assert sorted(
        row[:4] for row in jobs.url_verdicts(spark, sample_dir).collect()
    ) == sorted(expected)
