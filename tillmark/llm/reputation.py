"""Filter URLs using empirical Bayes estimates of host reputation.

Bad-page rates use hierarchical beta priors: a host's prior is centred on its registered domain's
rate, a domain's on its suffix's rate, and a suffix's on the global rate. Prior strength is
estimated from the variance between sibling groups. Hosts with few labelled pages therefore shrink
towards the parent rate, while hosts with many are scored mostly on their own observations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tillmark.llm.beta import beta_lower_bound
from tillmark.llm.urls import (
    COMPOUND_SUFFIXES,
    UrlRule,
    extract_host,
    extract_domain_parts,
    longest_matching_rule,
    extract_path,
)
from tillmark.operators.joins import lookup_join
from tillmark.workspace import materialize

_LEVELS = ("everything", "suffix", "domain", "host")

# Prior for the intraclass correlation, which dominates when there are few groups to estimate it
# from, and the prior's weight as a pseudo-count of groups.
_PRIOR_CORRELATION = 0.1
_PRIOR_GROUP_COUNT = 2


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Allow or block each of the `pages` (page_id, url), given labelled `outcomes` (url, bad).

    The longest matching rule takes precedence. If none matches, a page is blocked when its host's
    bad-page rate exceeds `max_bad_rate` at the given `confidence`. Returns one row per input row:
    `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `bad_rate` and `bad_rate_bound`.

    Null URLs and URLs without '://' get an empty host and path. Null outcomes are ignored; with no
    outcomes, only rules can block a page. Duplicate rows and rows with null IDs are counted and
    preserved. Extra columns are ignored, and empty `pages` produces empty output.
    """
    url = col("url")
    parsed = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    reputation = host_reputation(parsed, outcomes, confidence, suffixes)
    host_rates = materialize(reputation.select("host", "bad_rate", "bad_rate_bound"))
    with_rule = parsed.withColumn(
        "fit", longest_matching_rule(col("host"), col("path"), rules)
    )
    reputation_verdict = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    return lookup_join(with_rule, host_rates, ["host"]).select(
        "page_id",
        "host",
        "path",
        concat("fit.host", "fit.path").alias("rule"),
        coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_bound",
    )


def host_reputation(
    hosts: DataFrame,
    outcomes: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Estimate the bad-page rate for each distinct `host` in `hosts` or `outcomes` (url, bad).

    The posterior is a beta distribution with parameters `alpha` and `beta`. `bad_rate` is its mean,
    and `bad_rate_bound` is its lower credible bound at the given `confidence`.
    """
    labelled = outcomes.select(
        extract_host(col("url")).alias("host"), col("bad").cast("boolean")
    )
    all_hosts = labelled.unionByName(hosts.select("host"), allowMissingColumns=True)
    host_counts = all_hosts.groupBy("host").agg(
        count("bad").alias("pages"), count_if("bad").alias("bad")
    )
    groups = host_counts.withColumns(
        {"everything": lit(0), **extract_domain_parts(col("host"), suffixes)}
    )

    levels = []
    for depth in range(len(_LEVELS) - 1, 0, -1):
        groups = materialize(groups)
        parent_keys = _LEVELS[:depth]
        correlation = _estimate_intraclass_correlation(groups, parent_keys)
        levels.append((groups, parent_keys, correlation))
        groups = _pool_counts_by_parent(groups, parent_keys, correlation)

    posterior = _update_posterior(groups, lit(0.5), lit(0.5))
    for groups, parent_keys, correlation in reversed(levels):
        parents = materialize(posterior.select(*parent_keys, "alpha", "beta"))
        posterior = _apply_shrinkage(
            lookup_join(groups, parents, parent_keys), correlation
        )
    alpha, beta = col("alpha"), col("beta")
    lower_bound = beta_lower_bound(alpha, beta, confidence)
    rates = {"bad_rate": alpha / (alpha + beta), "bad_rate_bound": lower_bound}
    return posterior.drop("everything").withColumns(rates)


def _effective_page_weight(correlation: float) -> Column:
    """Return each page's weight in the parent estimate: the inverse of its group's design effect.

    This caps the group's effective sample size, so one large host cannot dominate its domain.
    """
    return 1 / (1 + greatest(col("pages") - 1, lit(0)) * correlation)


def _estimate_intraclass_correlation(
    groups: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate intraclass correlation by the method of moments, controlling for the parent."""
    page_count = col("pages")
    rate = col("bad") / col("pages")
    weight = page_count * _effective_page_weight(_PRIOR_CORRELATION)

    def expected_sum_of_squares(variance: Column) -> Column:
        """Return the expected weighted sum of squared deviations given each sibling's variance."""
        return F.sum(weight * variance) - F.sum(weight**2 * variance) / F.sum(weight)

    moments = {
        "scatter": F.sum(weight * rate**2) - F.sum(weight * rate) ** 2 / F.sum(weight),
        "per_signal": expected_sum_of_squares(lit(1)),
        "per_noise": expected_sum_of_squares(1 / page_count),
        "within": F.sum(weight * rate * (1 - rate)),
        "within_size": F.sum(weight * (1 - 1 / page_count)),
        "freedom": count("*") - 1,
    }
    by_parent = groups.where(page_count > 0).groupBy(*parent_keys)
    parent_stats = by_parent.agg(
        *(moment.alias(name) for name, moment in moments.items())
    )
    [total] = (
        parent_stats.where("freedom > 0")
        .agg(*(F.sum(x).alias(x) for x in moments))
        .collect()
    )
    if (
        not total.freedom
        or total.within_size < 1e-9
        or total.scatter + total.within < 1e-9
    ):
        return _PRIOR_CORRELATION
    within_var = total.within / total.within_size
    between_var = (
        max(total.scatter - within_var * total.per_noise, 0) / total.per_signal
    )
    weighted_sum = (
        total.freedom * between_var / (between_var + within_var)
        + _PRIOR_GROUP_COUNT * _PRIOR_CORRELATION
    )
    return weighted_sum / (total.freedom + _PRIOR_GROUP_COUNT)


def _pool_counts_by_parent(
    groups: DataFrame, parent_keys: Sequence[str], correlation: float
) -> DataFrame:
    counts = [
        F.sum(col(name) * _effective_page_weight(correlation)).alias(name)
        for name in ("pages", "bad")
    ]
    return groups.groupBy(*parent_keys).agg(*counts)


def _apply_shrinkage(groups: DataFrame, correlation: float) -> DataFrame:
    """Replace the parent's `alpha` and `beta` with the group's own posterior parameters.

    The prior is the parent's posterior, excluding this group's pages to avoid double counting,
    and widened to account for between-group variance.
    """
    alpha = col("alpha") - _effective_page_weight(correlation) * col("bad")
    beta = col("beta") - _effective_page_weight(correlation) * (
        col("pages") - col("bad")
    )
    prior_scale = (1 - correlation) / (1 + correlation * (alpha + beta))
    return _update_posterior(groups, alpha * prior_scale, beta * prior_scale)


def _update_posterior(groups: DataFrame, alpha: Column, beta: Column) -> DataFrame:
    """Add each group's counts to a beta prior, clamped to stay positive despite rounding error."""
    alpha, beta = (greatest(param, lit(1e-9)) for param in (alpha, beta))
    good_count = greatest(col("pages") - col("bad"), lit(0))
    return groups.withColumns({"alpha": alpha + col("bad"), "beta": beta + good_count})
