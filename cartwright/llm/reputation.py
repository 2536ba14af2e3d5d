"""URL filtering based on host reputation, with explicit rule overrides.

Few hosts have enough labelled pages to be scored on their own, so a host's share of good pages has
a beta prior centred on its registered domain, the domain's on its suffix, and the suffix's on the
whole crawl. Each prior's strength is estimated from the variance between siblings (empirical
Bayes). A host is blocked only when its posterior upper bound is below the threshold.
"""

import math
import re
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from cartwright.llm.rows import pack_rows, store, unpack_rows
from cartwright.llm.text import url_host, url_path
from cartwright.operators.joins import join_dimension

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
PUBLIC_SUFFIXES = tuple(
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.za co.in co.jp ne.jp co.kr com.cn "
    "com.tw com.br com.ar com.co com.mx com.tr blogspot.com github.io wordpress.com".split()
)

# Maps each hierarchy level to the parent level that provides its prior.
_PARENT_LEVELS = {"site": "domain", "domain": "suffix", "suffix": "crawl"}
# Prior strength in pages: minimum, maximum, and the default when no siblings can be compared.
_WEAKEST = 1.0
_STRONGEST = 1000.0
_UNMEASURED = 10.0


class UrlRule(NamedTuple):
    """An allow or block rule for URLs under ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    min_good_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign each page a ``verdict`` of ``allow`` or ``block`` based on its URL.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, the
    host's reputation is used. URLs that are null or lack ``://`` have an empty host and path and
    share one reputation. An unlabelled host inherits its domain's reputation, and with no labels
    at all nothing is blocked by default. Neither pages nor outcomes are deduplicated.

    Args:
        pages: Rows with a ``url``. Input columns are kept unless an output column replaces them.
        outcomes: Labelled pages: ``url`` and a boolean ``good``. Null outcomes are ignored.
        rules: Rules that override the reputation.
        min_good_share: A host is blocked if the upper bound on its good page share is below this.
        confidence: The posterior probability that the share is below ``upper_bound``.
        suffixes: Multi-label public suffixes.

    Returns:
        The input rows with ``host``, ``path``, ``rule``, ``verdict``, ``good_share`` (the
        posterior mean) and ``upper_bound``.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule must allow or block, not {sorted(invalid_verdicts)}")
    parsed_pages = pack_rows(
        pages, host=url_host("url"), path=url_path("url"), site=_normalize_host("url")
    )
    labelled = outcomes.select(_normalize_host("url").alias("site"), "good")
    observations = parsed_pages.select("site").unionByName(
        labelled, allowMissingColumns=True
    )
    upper_bound = _beta_upper_bound(
        col("share"), col("doubt"), NormalDist().inv_cdf(confidence)
    )
    reputations = store(
        _compute_site_posteriors(observations, suffixes).select(
            "site", "share", upper_bound.alias("bound")
        )
    )

    scored_pages = join_dimension(
        parsed_pages, reputations, "site", spread_by=["path"], repeats=True
    )
    reputation_verdict = when(col("bound") < min_good_share, "block").otherwise("allow")
    return unpack_rows(
        scored_pages.withColumn("rule", _match_longest_rule(rules)),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", reputation_verdict),
        good_share=col("share"),
        upper_bound=col("bound"),
    )


def _normalize_host(url_column: str) -> Column:
    """Extract the host without user info, port or trailing dot, which do not identify a site."""
    return regexp_replace(
        substring_index(url_host(url_column), "@", -1), r"\.?(:[0-9]*+)?\z", ""
    )


def _domain_hierarchy(suffixes: Sequence[str]) -> dict[str, Column]:
    """Return the levels above ``site``. An IP address or single-label host is its own domain."""
    site = col("site")
    hostname = when(~site.rlike(r"^[0-9.]*+\z|^\["), site).otherwise("")
    suffix_pattern = "|".join([*map(re.escape, suffixes), "[^.]++"])
    domain = regexp_extract(hostname, rf"(?:^|\.)([^.]++\.(?:{suffix_pattern}))\z", 1)
    return {
        "domain": when(domain == "", site).otherwise(domain),
        "suffix": regexp_extract(hostname, rf"(?:^|\.)({suffix_pattern})\z", 1),
        "crawl": lit(""),
    }


def _compute_site_posteriors(
    observations: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Compute the mean (``share``) and variance (``doubt``) of each site's beta posterior."""
    good, pages = col("good"), col("pages")
    counts = observations.groupBy("site").agg(
        count_if(good).alias("good"), count(good).alias("pages")
    )
    counts = counts.withColumns(_domain_hierarchy(suffixes))

    levels = []
    for level, parent in _PARENT_LEVELS.items():
        counts = store(counts)
        strength = _estimate_prior_strength(counts, parent)
        levels.append((level, counts, strength))
        # A child is one draw from its parent regardless of page count, so cap its effective size.
        discount = (strength + 1) / (strength + pages)
        counts = counts.groupBy(counts.drop(level, "good", "pages").columns).agg(
            F.sum(good * discount).alias("good"), F.sum(pages * discount).alias("pages")
        )

    def compute_posterior(
        prior_mean: Column, prior_variance: Column, strength: float
    ) -> list[Column]:
        mean = (good + strength * prior_mean) / (pages + strength)
        # Propagate the parent's uncertainty according to the weight of the prior.
        inherited_variance = (strength / (pages + strength)) ** 2 * prior_variance
        variance = mean * (1 - mean) / (pages + strength + 1) + inherited_variance
        return [mean.alias("share"), variance.alias("doubt")]

    posteriors = counts.select(
        "crawl", *compute_posterior(lit(0.5), lit(0.0), strength=2.0)
    )
    for level, counts, strength in reversed(levels):
        priors = store(posteriors.toDF(_PARENT_LEVELS[level], "prior", "prior_doubt"))
        posterior_columns = compute_posterior(
            col("prior"), col("prior_doubt"), strength
        )
        posteriors = join_dimension(counts, priors, _PARENT_LEVELS[level]).select(
            level, *posterior_columns
        )
    return posteriors


def _estimate_prior_strength(counts: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial concentration by the method of moments (Kleinman 1973).

    Moments are pooled over all parents. Overdispersion is floored at the sampling noise.
    """
    good = col("good").cast("double")
    pages = col("pages").cast("double")
    total_pages, dof = F.sum(pages), count("*") - 1
    mean = F.sum(good) / total_pages
    variance = mean * (1 - mean) * try_divide(total_pages, total_pages - 1)
    sum_of_squares = F.sum(good * good / pages) - mean * F.sum(good)
    by_parent = counts.filter(pages > 0).groupBy(parent)
    moments = by_parent.agg(
        (sum_of_squares - variance * dof).alias("excess"),
        (2 * variance**2 * dof).alias("noise"),
        (variance * (total_pages - F.sum(pages * pages) / total_pages - dof)).alias(
            "most"
        ),
    )
    excess, noise, max_excess = (
        moments.groupBy().sum("excess", "noise", "most").fillna(0).first()
    )
    if not noise:
        return _UNMEASURED
    return min(
        max(max_excess / max(excess, math.sqrt(noise)) - 1, _WEAKEST), _STRONGEST
    )


def _beta_upper_bound(mean: Column, variance: Column, z_score: float) -> Column:
    """Approximate a beta quantile from its mean, variance and skewness (Cornish-Fisher)."""
    skew_term = (1 - 2 * mean) * zeroifnull(
        try_divide(variance, mean * (1 - mean) + variance)
    )
    return least(
        mean + z_score * sqrt(variance) + (z_score**2 - 1) / 3 * skew_term, lit(1.0)
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_struct = struct(name.alias("name"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)
