"""Test URL rules and host reputation. All hosts and outcomes are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.llm.corpus import read_table_rows, add_conflicting_columns
from tidytill.llm import queries
from tidytill.llm.url_filter import (
    beta_quantile,
    compute_host_reputation,
    classify_urls,
)

OUTCOMES_SCHEMA = "url string, bad boolean"


def pages(spark, urls):
    return add_conflicting_columns(
        make_df(spark, list(enumerate(urls)), "page_id long, url string")
    )


def make_outcomes_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"http://{host}/", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return make_df(spark, [*rows, (None, None)], OUTCOMES_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/A?x=/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?a=/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "x://É.ORG/fr/\n://z": ("É.org", "/fr/\n://z", "org/fr/", "allow"),
        "http://a.net/"
        + "x" * 100_000: ("a.net", "/" + "x" * 100_000, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    duplicated_df = pages(spark, cases).union(pages(spark, cases))
    result_df = classify_urls(
        duplicated_df, make_df(spark, [], OUTCOMES_SCHEMA), queries.URL_RULES
    ).orderBy("page_id")
    assert [row[1:5] for row in result_df.collect()] == [
        row for row in cases.values() for _ in range(2)
    ]


def test_hosts_with_few_observations_inherit_domain_reputation(spark):
    counts = {f"h{n}.site{n % 9}.co.uk": (n % 3, 30) for n in range(200)}
    counts |= {f"h{n}.spam.co.uk": (24 + n % 4, 30) for n in range(60)}
    counts |= {
        "unlucky.site1.co.uk": (2, 2),
        "rogue.site1.co.uk": (40, 50),
        "ok.spam.co.uk": (1, 50),
    }
    verdicts = {
        "new.spam.co.uk": "block",
        "user@NEW.spam.co.uk.:8080": "block",
        "ok.spam.co.uk": "allow",
        "new.site1.co.uk": "allow",
        "unlucky.site1.co.uk": "allow",
        "rogue.site1.co.uk": "block",
        "unknown.org": "allow",
        "10.0.0.1": "allow",
    }
    result_df = classify_urls(
        pages(spark, [f"http://{host}/" for host in verdicts]),
        make_outcomes_df(spark, counts),
    )
    assert [row.verdict for row in result_df.orderBy("page_id").collect()] == list(
        verdicts.values()
    )


def test_shrinkage_estimates_have_lower_error_than_raw_rates(spark):
    rng, true_rates = random.Random(3), {}
    for domain in range(40):
        mean = rng.betavariate(2, 6)
        true_rates |= {
            f"h{n}.d{domain}.com": rng.betavariate(30 * mean, 30 * (1 - mean))
            for n in range(10)
        }
    counts = {
        host: (sum(rng.random() < rate for _ in range(6)), 6)
        for host, rate in true_rates.items()
    }
    estimates = (
        compute_host_reputation(make_outcomes_df(spark, counts))
        .filter("machine <> ''")
        .collect()
    )
    squared_error = sum(
        (row.bad_rate - true_rates[row.machine]) ** 2 for row in estimates
    )
    assert squared_error < 0.4 * sum(
        (bad / total - true_rates[host]) ** 2 for host, (bad, total) in counts.items()
    )
    assert (
        0.9
        < np.mean([row.bad_rate_low < true_rates[row.machine] for row in estimates])
        < 1
    )


@pytest.mark.parametrize(
    ("alpha", "beta"), [(2, 8), (30, 10), (5, 5), (0.3, 40), (1e-9, 5)]
)
def test_beta_quantile_approximates_empirical_quantile(spark, alpha, beta):
    (bound,) = (
        spark.range(1).select(beta_quantile(F.lit(alpha), F.lit(beta), 0.05)).first()
    )
    samples = np.random.default_rng(1).beta(alpha, beta, 200_000)
    assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        pages(spark, []), make_df(spark, [], OUTCOMES_SCHEMA)
    ).isEmpty()


def test_query_classifies_every_page(spark, medium_tables):
    rows_by_page_id = {
        row.page_id: row for row in queries.url_verdicts(spark, medium_tables).collect()
    }
    for page in read_table_rows(medium_tables, "pages"):
        host, path = re.search(r"://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            r
            for r in queries.URL_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        row = rows_by_page_id.pop(page["page_id"])
        assert row[1:4] == (host, path, rule and rule.name)
        assert row.verdict == (
            rule.verdict if rule else "block" if row.bad_rate_low > 0.3 else "allow"
        )
    assert not rows_by_page_id
