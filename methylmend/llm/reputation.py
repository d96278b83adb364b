"""Empirical Bayes host reputation: hosts with few labelled pages are shrunk towards their prior.

A host's bad-page rate has a beta prior centred on the rate of its registered domain. The domain's
prior is centred on the rate of its public suffix, and the suffix's on the rate of the whole crawl.
The prior strength at each level is estimated from the variance between siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.functions.distributions import Beta
from methylmend.llm.joins import lookup_join
from methylmend.llm.urls import bare_host, public_suffix, registered_domain, url_host
from methylmend.runtime.scratch import materialise

# Prior strength as a pseudo-count of pages. The default applies when no siblings can be compared.
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

# Floor for the shape parameters, which can round to zero when nearly all labels agree.
_MIN_SHAPE = 1e-12


def compute_host_reputation(
    pages: DataFrame, extra_suffixes: Sequence[str] = ()
) -> DataFrame:
    """Compute the Beta(``alpha``, ``beta``) posterior of each bare host's bad-page rate.

    ``pages`` has a ``url`` and a boolean ``bad`` label, which is null for unlabelled pages. A host
    without labels gets its prior. Rows are not deduplicated, and URLs without a host are grouped
    under the host ''. The result also has ``domain``, ``suffix``, ``n_rows``, ``n_labelled`` and
    ``n_bad``. ``extra_suffixes`` extends the default public suffixes.
    """
    host = F.col("host")
    hosts = (
        pages.groupBy(bare_host(url_host(F.col("url"))).alias("host"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("bad").alias("n_labelled"),
            F.count_if("bad").alias("n_bad"),
        )
        .withColumn("suffix", public_suffix(host, extra_suffixes))
        .withColumn("domain", registered_domain(host, F.col("suffix")))
    )
    return _with_posterior(hosts, ["domain", "suffix"]).select(
        "host", "domain", "suffix", "n_rows", "n_labelled", "n_bad", "alpha", "beta"
    )


def lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower credible bound of Beta(``alpha``, ``beta``) at ``confidence``."""
    if not 0 < confidence < 1:
        raise ValueError("confidence must be above 0 and below 1")

    def compute_quantile(a: pa.Array, b: pa.Array) -> pa.Array:
        shapes = (np.maximum(shape.to_numpy(), _MIN_SHAPE) for shape in (a, b))
        return pa.array(Beta(*shapes).quantile(1 - confidence))

    return F.arrow_udf(compute_quantile, "double")(alpha, beta)


def estimate_prior_strength(children: DataFrame, parent_keys: Sequence[str]) -> float:
    """Estimate the beta-binomial alpha + beta from sibling overdispersion (Kleinman, 1973)."""
    n = F.col("n_labelled").cast("double")
    n_bad = F.col("n_bad").cast("double")
    total, dof = F.sum(n), F.count("*") - 1
    rate = F.sum(n_bad) / total
    variance = rate * (1 - rate)
    sibling_stats = (
        children.filter(n > 0)
        .groupBy(*parent_keys)
        .agg(
            (F.sum(n_bad * n_bad / n) - total * rate * rate - variance * dof).alias(
                "excess"
            ),
            (variance * (total - F.sum(n * n) / total - dof)).alias("room"),
        )
    )
    excess, scale = sibling_stats.agg(F.sum("excess"), F.sum("room")).first()
    if scale is None or scale < 1e-6:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess > 0
        else MAX_STRENGTH
    )


def _with_posterior(nodes: DataFrame, ancestors: list[str]) -> DataFrame:
    """Add ``alpha`` and ``beta`` by aggregating counts up the hierarchy and passing priors down."""
    nodes = materialise(nodes)
    strength = estimate_prior_strength(nodes, ancestors)
    # Use effective sample sizes: even a large node is only one draw from its parent's prior.
    weight = (strength + 1) / (strength + F.col("n_labelled"))
    effective_n = weight * F.col("n_labelled")
    effective_bad = weight * F.col("n_bad")
    parents = nodes.groupBy(*ancestors).agg(
        F.count("*").alias("n_rows"),
        F.sum(effective_n).alias("n_labelled"),
        F.sum(effective_bad).alias("n_bad"),
    )
    if ancestors:
        key = F.struct(*ancestors)
        value = F.struct("alpha", "beta")
        lookup = _with_posterior(parents, ancestors[1:]).withColumns(
            {"key": key, "value": value}
        )
        nodes = lookup_join(nodes, key, lookup, "parent")
        alpha = F.col("parent.alpha")
        beta = F.col("parent.beta")
    else:
        _, n_labelled, n_bad = parents.fillna(0).first()
        alpha = F.lit(1 + n_bad)
        beta = F.lit(1 + n_labelled - n_bad)
    # Leave-one-out prior: subtract the node's own counts to avoid double counting.
    prior_rate = (alpha - effective_bad) / (alpha + beta - effective_n)
    return nodes.withColumns(
        {
            "alpha": strength * prior_rate + F.col("n_bad"),
            "beta": strength * (1 - prior_rate) + F.col("n_labelled") - F.col("n_bad"),
        }
    )
