"""Test URL rules on handwritten cases, and host reputation against its closed form and simulations. Hosts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlab.llm.reputation import DEFAULT_STRENGTH, beta_lower_bound, host_reputation
from cohortlab.llm.urls import ALLOW, BLOCK, Rule, filter_urls, label_pages
from cohortlab.runtime import create_local_df
from tests.helpers import to_pandas, collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS


def _run_url_filter(spark, urls, host_counts=(), rules=()):
    pages_df = create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    outcomes = [
        (f"https://{host}/", i < n_bad)
        for host, n_bad, n_pages in host_counts
        for i in range(n_pages)
    ]
    outcomes = create_local_df(
        spark,
        [*outcomes, (None, True), ("http://x.test", None)],
        "url string, bad boolean",
    )
    conflicting_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "host", "path", "rule", "verdict"], F.lit(1)
    )
    return to_pandas(
        filter_urls(
            pages_df.withColumns(conflicting_columns),
            outcomes.withColumns(conflicting_columns),
            rules,
        ),
        "page_id",
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule(BLOCK, "net", "/"),
        Rule(ALLOW, "a.net", "/en/"),
        Rule(ALLOW, "b.net"),
        Rule(BLOCK, "b.net"),
    ]
    cases = {
        "HTTP://WWW.A.Net/en/x?y#z": ("www.a.net", "/en/x", "a.net/en/", ALLOW),
        "http://a.net/EN/": ("a.net", "/EN/", "net/", BLOCK),
        "http://aa.net/en/": ("aa.net", "/en/", "net/", BLOCK),
        "http://a.net?/en/": ("a.net", "", None, ALLOW),
        "x://ÉNET/a://b\n": ("Énet", "/a://b\n", None, ALLOW),
        "http://b.net": ("b.net", "", "b.net", BLOCK),
        "a.net/en/": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    rows = _run_url_filter(spark, cases, rules=rules)
    assert list(map(tuple, rows[["host", "path", "rule", "verdict"]].values)) == list(
        cases.values()
    )


def test_hosts_with_few_observations_shrink_toward_domain_rate(spark):
    host_counts = [
        (f"h{i}.{domain}.co.uk", 2, 40)
        for i in range(5)
        for domain in ("fine", "good", "nice")
    ]
    host_counts += [(f"h{i}.spam.co.uk", 38, 40) for i in range(5)]
    host_counts += [("once.fine.co.uk", 1, 1), ("rogue.good.co.uk", 90, 99)]
    expected = {
        "http://once.fine.co.uk": ALLOW,
        "http://rogue.good.co.uk": BLOCK,
        "http://user@ROGUE.good.co.uk.:8080/": BLOCK,
        "http://new.good.co.uk": ALLOW,
        "http://h1.spam.co.uk": BLOCK,
        "http://new.spam.co.uk": None,
        "http://unheard.of": ALLOW,
    }
    rows = _run_url_filter(spark, expected, host_counts)
    assert all(
        verdict in (None, actual)
        for verdict, actual in zip(expected.values(), rows.verdict, strict=True)
    )
    assert (
        rows.bad_rate[5] > 0.8 > 0.3 > rows.bad_rate[3]
        and (rows.bad_rate_bound < rows.bad_rate).all()
    )


def test_single_host_is_excluded_from_its_own_prior(spark):
    (row,) = host_reputation(
        create_local_df(spark, [("10.0.0.1", True)] * 30, "site string, bad boolean")
    ).collect()
    prior_n = 2
    for _ in ("suffix", "domain", "site"):
        prior_n = DEFAULT_STRENGTH * prior_n / (DEFAULT_STRENGTH + prior_n + 1)
    assert row.domain == "10.0.0.1" and row.bad_rate == pytest.approx(
        (30 + prior_n / 2) / (30 + prior_n)
    )


def test_shrinkage_reduces_mse_and_bounds_have_expected_coverage(spark):
    rng = np.random.default_rng(0)
    domain_rates = rng.beta(2, 3, 60).repeat(12)
    true_rates = rng.beta(20 * domain_rates, 20 * (1 - domain_rates))
    page_counts = rng.integers(1, 15, 720)
    sites = [f"h{host:03d}.d{host // 12}.test" for host in range(720)]
    pages = [
        (sites[host], bool(rng.random() < true_rates[host]))
        for host in np.repeat(range(720), page_counts)
    ]
    rows = to_pandas(
        host_reputation(create_local_df(spark, pages, "site string, bad boolean")),
        "site",
    )
    assert ((rows.bad_rate - true_rates) ** 2).mean() < (
        (rows.n_bad / rows.n - true_rates) ** 2
    ).mean() / 3
    assert (rows.bad_rate_bound <= true_rates).mean() == pytest.approx(0.95, abs=0.05)


def test_beta_lower_bound_approximates_true_quantile(spark):
    shape_params = [
        (alpha, beta)
        for alpha in (0.01, 0.5, 2.0, 30.0, 5000.0)
        for beta in (1.0, 4.0, 800.0)
    ]
    bounds_df = create_local_df(spark, shape_params, "a double, b double").select(
        "*", beta_lower_bound(*map(F.col, "ab"), 0.95)
    )
    for alpha, beta, bound in bounds_df.collect():
        assert bound == pytest.approx(
            np.quantile(np.random.default_rng(0).beta(alpha, beta, 10**5), 0.05),
            abs=0.01,
        )


def test_page_labels_use_only_visible_text(spark):
    cases = {
        "<p>Plain words, and more words.</p><script>casino(); {{{{}}}}</script><!-- pills -->": False,
        "<a href='/casino'>The best CASINO</a>": True,
        "<p>a$$$ b### c%%%</p>": True,
        "Some words <script>" + "<" * 200_000: False,
        "<p> &nbsp; </p>": None,
        None: None,
    }
    pages_df = create_local_df(
        spark, zip("abcdef", cases, strict=True), "url string, html string"
    )
    assert [
        is_bad for _, is_bad in collect_sorted_tuples(label_pages(pages_df))
    ] == list(cases.values())


def test_url_filter_handles_host_skew_duplicates_and_empty_input(spark):
    rows = _run_url_filter(
        spark,
        ["http://hot.test/"] * 3000 + ["http://" + "a." * 100_000],
        [("hot.test", 50, 50)],
    )
    assert (
        list(rows.verdict) == [BLOCK] * 3000 + [ALLOW]
        and _run_url_filter(spark, []).empty
    )
