"""Classify URLs by explicit rules, falling back to host reputation.

Reputation is an empirical Bayes estimate of a host's bad-page rate. The model is hierarchical:
host, registered domain, public suffix and crawl. Each rate follows a beta distribution centred on
its parent's rate, with dispersion estimated from the data. Counts are aggregated bottom-up and
priors are propagated top-down, so hosts with few labelled pages are shrunk towards their parent's
rate, while hosts with many rely on their own counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm import urls
from tidytill.operators.joins import lookup_join
from tidytill.runtime.workspace import checkpoint

_LEVELS = ("machine", "domain", "suffix", "crawl")
# Bounds on the intraclass correlation, and the default when there is too little data to estimate it.
_LEAST_CORRELATION = 0.001
_MOST_CORRELATION = 0.5
_ASSUMED_CORRELATION = 0.1


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns a verdict by host (including subdomains) and ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
    suffixes: Sequence[str] = urls.COMMON_SUFFIXES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and host reputation per row.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, a page
    is blocked when its host's bad-page rate exceeds ``max_bad_rate`` at the given ``confidence``,
    and allowed otherwise. See ``compute_host_reputation`` for the ``outcomes`` schema.

    A URL that is null or lacks ``://`` has an empty host and path. Duplicate rows and rows with a
    null id are classified individually. Extra columns are ignored. Empty input returns no rows.
    """
    host, path = F.col("host"), F.col("path")
    parsed_df = pages.select(
        "page_id",
        urls.extract_host(F.col("url")).alias("host"),
        urls.extract_path(F.col("url")).alias("path"),
    ).withColumn("machine", urls.normalize_host(host))
    unlabelled_df = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    all_outcomes_df = unlabelled_df.union(
        outcomes.select("url", F.col("bad").cast("boolean"))
    )
    reputation_df = compute_host_reputation(all_outcomes_df, confidence, suffixes)

    rule_matches = (
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    reputation_verdict = F.when(
        F.col("bad_rate_low") > max_bad_rate, "block"
    ).otherwise("allow")
    rule_and_verdict = F.coalesce(
        *rule_matches, F.array(F.lit(None), reputation_verdict)
    )
    return (
        lookup_join(parsed_df, reputation_df, ["machine"], "page_id")
        .withColumn("ruling", rule_and_verdict)
        .selectExpr(
            "page_id",
            "host",
            "path",
            "ruling[0] AS rule",
            "ruling[1] AS verdict",
            "bad_rate",
            "bad_rate_low",
        )
    )


def compute_host_reputation(
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = urls.COMMON_SUFFIXES,
) -> DataFrame:
    """Compute the posterior bad-page rate of each host from the ``url`` and ``bad`` columns.

    Returns one row per ``machine`` (the host without user info or port) with the beta parameters
    ``alpha`` and ``beta``, the posterior mean ``bad_rate``, and the lower credible bound
    ``bad_rate_low`` at the given ``confidence``. A null ``bad`` is not counted, but its host still
    appears in the output. With no labelled pages at all, the mean is 0.5.
    """
    domain, suffix = urls.extract_domain_and_suffix(F.col("machine"), suffixes)
    counts_df = (
        outcomes.groupBy(
            urls.normalize_host(urls.extract_host(F.col("url"))).alias("machine")
        )
        .agg(
            F.expr("double(count(bad)) AS n"),
            F.expr("double(count_if(boolean(bad))) AS bad"),
        )
        .withColumns({"domain": domain, "suffix": suffix, "crawl": F.lit(0)})
    )
    levels = []
    for level in range(1, len(_LEVELS)):
        counts_df = checkpoint(counts_df)
        parent_keys = _LEVELS[level:]
        correlation = _estimate_intraclass_correlation(counts_df, parent_keys)
        # Cap each group's effective sample size in its parent at 1 / correlation.
        counts_df = counts_df.withColumn(
            "weight", 1 / (1 + (F.col("n") - 1) * correlation)
        )
        levels.append((counts_df, parent_keys, correlation))
        counts_df = counts_df.groupBy(*parent_keys).agg(
            F.expr("sum(weight * n) AS n"), F.expr("sum(weight * bad) AS bad")
        )

    posteriors_df = counts_df.selectExpr(
        "crawl", "1 + bad AS alpha", "1 + n - bad AS beta"
    )
    for counts_df, parent_keys, correlation in reversed(levels):
        level_col = counts_df.drop(*parent_keys).columns[0]
        posteriors_df = lookup_join(
            counts_df, posteriors_df, parent_keys, level_col
        ).select(level_col, *parent_keys, *_posterior(correlation))
    alpha, beta = F.col("alpha"), F.col("beta")
    return posteriors_df.drop("crawl").withColumns(
        {
            "bad_rate": alpha / (alpha + beta),
            "bad_rate_low": beta_quantile(alpha, beta, 1 - confidence),
        }
    )


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Estimate a beta quantile using a normal approximation to the log odds."""

    def digamma(x: Column) -> Column:
        return F.log(x + 0.5) - 1 / x

    def trigamma(x: Column) -> Column:
        return 1 / (x + 0.5) + 1 / (x * x)

    stddev = F.sqrt(trigamma(alpha) + trigamma(beta))
    log_odds = (
        digamma(alpha) - digamma(beta) + NormalDist().inv_cdf(probability) * stddev
    )
    return 1 / (1 + F.exp(-log_odds))


def _estimate_intraclass_correlation(
    counts_df: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate overdispersion among groups with the same parent by the method of moments."""
    parent_stats_df = (
        counts_df.filter("n > 0")
        .groupBy(*parent_keys)
        .agg(
            F.expr("sum(bad * bad / n) - sum(bad) * sum(bad) / sum(n) AS scatter"),
            F.expr("sum(bad) / sum(n) * (1 - sum(bad) / sum(n)) AS variance"),
            F.expr("count(*) - 1 AS freedom"),
            F.expr("sum(n) - sum(n * n) / sum(n) AS pairs"),
        )
    )
    excess_dispersion, denominator = parent_stats_df.selectExpr(
        "sum(scatter - variance * freedom)", "sum(variance * (pairs - freedom))"
    ).first()
    if denominator is None or denominator < 1e-6:
        return _ASSUMED_CORRELATION
    return min(
        max(excess_dispersion / denominator, _LEAST_CORRELATION), _MOST_CORRELATION
    )


def _posterior(correlation: float) -> tuple[Column, Column]:
    """Return a group's beta parameters from its counts and a leave-one-out prior from its parent."""
    parent_concentration = F.expr("alpha + beta - weight * n")
    prior_mean = F.expr("alpha - weight * bad") / parent_concentration
    # The prior variance combines between-group variance with uncertainty in the parent's rate.
    prior_strength = (
        1 / (correlation + (1 - correlation) / (parent_concentration + 1)) - 1
    )
    return (
        (prior_strength * prior_mean + F.col("bad")).alias("alpha"),
        (prior_strength * (1 - prior_mean) + F.col("n") - F.col("bad")).alias("beta"),
    )
