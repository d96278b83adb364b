"""Allow or block pages using explicit URL rules, falling back to host reputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.joins import lookup_join
from methylmend.llm.reputation import compute_host_reputation, lower_bound
from methylmend.llm.urls import bare_host, url_host, url_path
from methylmend.runtime.scratch import materialise

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains with path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(f".{self.host.lower()}")
        return host_matches & path.startswith(self.path)


def classify_urls(
    pages_df: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    *,
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The longest matching rule applies, with block rules taking precedence on ties. If none matches,
    a page is blocked when its host's bad page rate exceeds ``max_bad_rate`` at the given
    ``confidence`` level.

    ``is_bad`` is the page's label, or null if unlabelled. URLs that are null or lack ``://`` get an
    empty host and path and are scored as one group. There is no limit on URL length.

    Returns the id column, ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` (the rate's
    posterior mean) and ``bad_rate_low`` (its lower bound). There is one output row per input row,
    even for null or duplicate ids. Other columns are ignored. Empty input produces an empty result.
    """
    outcomes_df = materialise(
        pages_df.select(
            F.col(id_column).alias("id"),
            F.col(url_column).alias("url"),
            is_bad.alias("bad"),
        )
    )
    alpha, beta = F.col("alpha"), F.col("beta")
    estimate = F.struct(
        (alpha / (alpha + beta)).alias("bad_rate"),
        lower_bound(alpha, beta, confidence).alias("bad_rate_low"),
    )
    reputation_df = compute_host_reputation(outcomes_df, suffixes).withColumns(
        {"key": F.col("host"), "value": estimate}
    )
    url_parts_df = outcomes_df.select(
        "id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")
    )
    reputation_verdict = F.when(
        F.col("estimate.bad_rate_low") > max_bad_rate, BLOCK
    ).otherwise(ALLOW)
    return (
        lookup_join(url_parts_df, bare_host(F.col("host")), reputation_df, "estimate")
        .withColumn("rule", _match_longest_rule(rules, F.col("host"), F.col("path")))
        .select(
            F.col("id").alias(id_column),
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            "estimate.*",
        )
    )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
