"""Tests for URL parsing, rule matching and host reputation. All URLs here are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows, tuples_to_df
from tillmark.llm.beta import beta_lower_bound
from tillmark.llm.queries import url_verdicts
from tillmark.llm.queries.inputs import URL_RULES
from tillmark.llm.reputation import host_reputation, classify_urls
from tillmark.llm.urls import extract_domain_parts

PAGES_SCHEMA = "page_id long, url string"
OUTCOMES_SCHEMA = "url string, bad boolean"


def record(host, bad_count, good_count):
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


def match_url_rule(url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def test_sample_page_verdicts_match_url_rules(spark, sample_folder):
    pages = read_sample_rows(sample_folder, "pages", "page_id", "url")
    columns = ["page_id", "host", "path", "rule", "verdict"]
    actual = collect_sorted_rows(url_verdicts(spark, sample_folder), *columns)
    assert actual == [(page_id, *match_url_rule(url)) for page_id, url in sorted(pages)]


def test_classifies_edge_case_urls_without_outcomes(spark):
    urls = [
        *[
            None,
            "",
            "example.net/en/",
            "://",
            "http://example.net",
            "http://net/",
            "x://ÉX.NET/é",
        ],
        *[
            "HTTP://A.Example.NET/en/1?q=/de/#x",
            "http://example.net/EN/",
            "http://internet/",
        ],
        *[
            "http://badexample.com/de/",
            "http://example.com/de/\n",
            "a://b.org/fr/?u=http://c.net/",
        ],
        *["http://example.net:80/x", "http://example.net?x=/en/"],
    ]
    rows = [*enumerate(urls), (99, urls[5]), (99, urls[5]), (None, urls[7])]
    pages = with_conflicting_columns(
        tuples_to_df(spark, rows, PAGES_SCHEMA), "host", "rule", "verdict", "fit"
    )
    result_df = classify_urls(
        pages, tuples_to_df(spark, [(None, None)], OUTCOMES_SCHEMA), URL_RULES
    )
    assert collect_sorted_rows(result_df, *result_df.columns[:5]) == [
        (page_id, *match_url_rule(url)) for page_id, url in rows
    ]


def test_extracts_suffix_and_registered_domain(spark):
    expected = {
        "a.b.shop.com": ("com", "shop.com"),
        "me@www.shop.co.uk.:8080": ("co.uk", "shop.co.uk"),
        "10.0.0.1:80": ("", "10.0.0.1"),
        "localhost": ("localhost", "localhost"),
    }
    hosts = tuples_to_df(spark, zip(expected), "host string").withColumns(
        extract_domain_parts(col("host"))
    )
    assert {
        host: (suffix, domain) for host, suffix, domain in hosts.collect()
    } == expected


def test_domain_prior_dominates_only_for_hosts_with_few_outcomes(spark, either_size):
    outcomes = [
        row for n in range(30) for row in record(f"h{n % 3}.fine{n // 3}.com", 1, 19)
    ]
    outcomes += [row for n in range(12) for row in record(f"h{n}.spam.com", 19, 1)]
    outcomes += record("unlucky.fine0.com", 1, 0) + record("hacked.fine1.com", 900, 100)
    outcomes += record("honest.spam.com", 0, 80)
    expected = {
        "h0.spam.com": "block",
        "unseen.spam.com": "block",
        "hacked.fine1.com": "block",
        "honest.spam.com": "allow",
        "unlucky.fine0.com": "allow",
        "unseen.fine1.com": "allow",
        "unseen.org": "allow",
    }
    pages = tuples_to_df(
        spark, enumerate(f"https://{host}/x" for host in expected), PAGES_SCHEMA
    )
    result_df = classify_urls(
        pages, tuples_to_df(spark, outcomes, OUTCOMES_SCHEMA), confidence=0.8
    )
    assert dict(collect_sorted_rows(result_df, "host", "verdict")) == expected


def test_shrinkage_estimates_have_lower_mse_than_raw_rates(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(2, 5, 40), 8)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    hosts = [f"h{n % 8}.d{n // 8}.com" for n in range(320)]
    bad_counts = rng.binomial(5, true_rates)
    outcomes = [
        row
        for host, count in zip(hosts, bad_counts)
        for row in record(host, count, 5 - count)
    ]
    reputation_df = host_reputation(
        tuples_to_df(spark, [], "host string"),
        tuples_to_df(spark, outcomes, OUTCOMES_SCHEMA),
    )
    by_host = {
        row.host: (row.bad_rate, row.bad_rate_bound) for row in reputation_df.collect()
    }
    rates, lower_bounds = np.array([by_host[host] for host in hosts]).T
    assert np.mean((rates - true_rates) ** 2) < 0.4 * np.mean(
        (bad_counts / 5 - true_rates) ** 2
    )
    assert np.mean(lower_bounds <= true_rates) > 0.88


def test_beta_lower_bound_matches_empirical_quantile(spark):
    shapes = [
        (0.5, 0.5),
        (1.5, 9.0),
        (4.0, 1.0),
        (20.0, 30.0),
        (900.0, 100.0),
        (12.0, 0.5),
    ]
    shapes += [(0.8, 0.1), (0.01, 3.0), (5.0, 1e-6), (3e8, 7e8), (2.0, 1e9)]
    df = tuples_to_df(spark, shapes, "a double, b double")
    for a, b, bound in df.withColumn("x", beta_lower_bound(df.a, df.b, 0.95)).collect():
        samples = np.random.default_rng(0).beta(a, b, 200_000)
        assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.005)


def test_empty_input_returns_no_rows(spark):
    assert (
        classify_urls(
            tuples_to_df(spark, [], PAGES_SCHEMA),
            tuples_to_df(spark, [], OUTCOMES_SCHEMA),
        ).count()
        == 0
    )
