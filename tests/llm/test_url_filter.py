import numpy as np
import pytest
from pyspark.sql import functions as F

from methylmend.llm.queries import classify_page_urls
from methylmend.llm.reputation import (
    compute_host_reputation,
    lower_bound,
    estimate_prior_strength,
)
from methylmend.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from methylmend.llm.urls import bare_host, public_suffix, registered_domain
from tests.llm.corpus import DOCS_SCHEMA, generate_low_quality_text, prose
from tests.support import rows

# All hosts in these tests are fictitious.
PAGES_SCHEMA = "page_id long, url string, bad boolean"


def test_extracts_registered_domain_and_public_suffix(frame):
    expected = {
        "a.b.example.com": ("example.com", "com"),
        "me@www.example.co.uk.:8080": ("example.co.uk", "co.uk"),
        "x.me.pages.test": ("me.pages.test", "pages.test"),
        "192.0.2.7:80": ("192.0.2.7", ""),
        "[::1]:80": ("[::1]", ""),
        "localhost": ("localhost", "localhost"),
        "": ("", ""),
    }
    host = bare_host(F.col("host"))
    suffix = public_suffix(host, ["pages.test"])
    hosts_df = frame([(name,) for name in expected], "host string")
    assert hosts_df.select(registered_domain(host, suffix), suffix).collect() == [
        *expected.values()
    ]


def test_recovers_prior_strength_from_simulated_data(frame):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    means = np.tile([0.2, 0.6], 2000)
    n_bad = rng.binomial(sizes, rng.beta(12 * means, 12 * (1 - means)))
    host_rows = zip(means.tolist(), sizes.tolist(), n_bad.tolist())
    hosts_df = frame(host_rows, "domain double, n_labelled long, n_bad long")
    assert estimate_prior_strength(hosts_df, ["domain"]) == pytest.approx(12, rel=0.15)


def test_lower_bound_matches_beta_quantile(frame):
    shapes = [
        (3.0, 9.0),
        (20.0, 5.0),
        (400.0, 300.0),
        (0.2, 30.0),
        (5.0, 1.0),
        (3.0, 0.1),
    ]
    bounds_df = frame(shapes, "a double, b double").select(
        lower_bound(F.col("a"), F.col("b"), 0.95)
    )
    rng = np.random.default_rng(0)
    quantiles = [np.quantile(rng.beta(*shape, 1_000_000), 0.05) for shape in shapes]
    assert [row[0] for row in bounds_df.collect()] == pytest.approx(
        quantiles, abs=0.002
    )


def test_labels_are_pooled_by_domain_and_weighted_by_sample_size(frame):
    def make_pages(host: str, n_pages: int, n_bad: int) -> list[tuple]:
        return [(0, f"http://{host}/{i}", i < n_bad) for i in range(n_pages)]

    pages = [
        p
        for d in range(8)
        for h in range(4)
        for p in make_pages(f"h{h}.fine{d}.test", 20, h)
    ]
    pages += [p for h in range(4) for p in make_pages(f"h{h}.farm.test", 30, 26 + h)]
    pages += make_pages("unlucky.fine0.test", 1, 1) + make_pages(
        "hacked.fine1.test", 90, 80
    )
    pages += [
        (0, f"http://{host}/", None)
        for host in ("new.farm.test", "new.fine2.test", "x.y")
    ]
    classified_df = classify_urls(
        frame(pages, PAGES_SCHEMA), F.col("bad"), max_bad_rate=0.3
    )

    verdicts = {row.host: row for row in classified_df.collect()}
    for posterior in compute_host_reputation(frame(pages, PAGES_SCHEMA)).collect():
        samples = np.random.default_rng(0).beta(
            posterior.alpha, posterior.beta, 200_000
        )
        tail_probability = np.mean(samples < verdicts[posterior.host].bad_rate_low)
        assert tail_probability == pytest.approx(0.05, abs=0.003)
    blocked_hosts = {host for host, row in verdicts.items() if row.verdict == BLOCK}
    assert blocked_hosts == {
        "hacked.fine1.test",
        "new.farm.test",
        *(f"h{h}.farm.test" for h in range(4)),
    }
    rates = [
        verdicts[host].bad_rate for host in ("new.fine2.test", "x.y", "new.farm.test")
    ]
    # An unlabelled host inherits its domain's rate, or the crawl-wide rate if the domain is unknown.
    assert rates == sorted(rates) and rates[0] < 0.2 and rates[2] > 0.7


def test_longest_matching_rule_takes_precedence(frame):
    rules = [Rule(BLOCK, "net"), Rule(ALLOW, "example.net", "/en/")]
    rules += [Rule(ALLOW, "a.org", "/"), Rule(BLOCK, "org", "/ab")]
    expected = {
        "http://M.Example.NET/en/x?q=/de/": (
            "m.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://badexample.net/en/#top": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://example.net?to=http://b/": ("example.net", "", None, ALLOW),
        "x://a.org/abc": ("a.org", "/abc", "org/ab", BLOCK),
        "://É.planet/\n": ("É.planet", "/\n", None, ALLOW),
        "example.net/en/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [(i, url, None) for i, url in enumerate(expected)] + [
        (None, None, None)
    ] * 2
    pages_df = frame(pages, PAGES_SCHEMA).withColumns(
        {"host": F.lit(1), "verdict": F.lit(2)}
    )
    actual = rows(
        classify_urls(pages_df, F.col("bad"), rules).drop("bad_rate", "bad_rate_low")
    )
    expected_with_ids = [(i, *parts) for i, parts in enumerate(expected.values())]
    assert actual == [(None, *expected[None])] * 2 + expected_with_ids


def test_posteriors_match_recursive_reference_implementation(frame):
    rng = np.random.default_rng(3)
    host_keys = [
        (f"h{h}", f"d{d}", suffix)
        for suffix in "xyz"
        for d in range(3)
        for h in range(d + 2)
    ]
    domain_rates = {key[1:]: rng.uniform(0.1, 0.9) for key in host_keys}
    sizes = rng.integers(1, 30, len(host_keys)).tolist()
    n_bad = rng.binomial(
        sizes, [domain_rates[key[1:]] ** rng.uniform(0.3, 2) for key in host_keys]
    )
    host_counts = dict(zip(host_keys, zip(sizes, n_bad.tolist())))

    def compute_posteriors(nodes: dict) -> dict:
        if () in nodes:
            return {(): (1 + nodes[()][1], 1 + nodes[()][0] - nodes[()][1])}
        parents = {key[1:] for key in nodes}
        counts_by_parent = {
            p: np.array([nodes[key] for key in nodes if key[1:] == p]) for p in parents
        }
        excess_variance = max_excess_variance = 0
        for n, bad in (counts.T for counts in counts_by_parent.values()):
            p = bad.sum() / n.sum()
            excess_variance += n @ (bad / n - p) ** 2 - p * (1 - p) * (len(n) - 1)
            max_excess_variance += (
                p * (1 - p) * (n.sum() - n @ n / n.sum() - len(n) + 1)
            )
        strength = (
            np.clip(max_excess_variance / excess_variance - 1, 2, 1000)
            if excess_variance > 0
            else 1000
        )
        effective_counts = {
            key: (strength + 1) / (strength + counts[:, 0]) @ counts
            for key, counts in counts_by_parent.items()
        }
        parent_posteriors = compute_posteriors(effective_counts)
        posteriors = {}
        for key, (n, bad) in nodes.items():
            leave_one_out = parent_posteriors[key[1:]] - (strength + 1) / (
                strength + n
            ) * np.array([bad, n - bad])
            posteriors[key] = strength * leave_one_out / leave_one_out.sum() + [
                bad,
                n - bad,
            ]
        return posteriors

    pages = [
        (0, f"x://{'.'.join(k)}", i < bad)
        for k, (n, bad) in host_counts.items()
        for i in range(n)
    ]
    expected = compute_posteriors(host_counts)
    for host, *shape in rows(
        compute_host_reputation(frame(pages, PAGES_SCHEMA)), "host", "alpha", "beta"
    ):
        assert shape == pytest.approx(expected.pop(tuple(host.split("."))))
    assert not expected


def test_classifies_hosts_by_page_content_not_hostname(spark, frame, tmp_path):
    text_generators = {
        "casino-spam.test": prose,
        "library.test": generate_low_quality_text,
        "plain.test": prose,
    }
    pages = [
        (
            3 * n + i,
            f"http://{host}/{'x' * 5000 * n}",
            generate_text(900 + n).replace("\n", "<p>"),
        )
        for i, (host, generate_text) in enumerate(text_generators.items())
        for n in range(30)
    ]
    tables = {
        "pages": frame(pages, "page_id long, url string, html string"),
        "documents": frame(
            [
                (n, prose(n) if n < 200 else generate_low_quality_text(n))
                for n in range(260)
            ],
            DOCS_SCHEMA,
        ),
        "labels": frame([(n, 1) for n in range(200)], "doc_id long, quality int"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    def get_blocked_hosts(**options) -> set:
        verdicts_df = classify_page_urls(spark, str(tmp_path), **options)
        return {
            host
            for host, verdict in rows(verdicts_df, "host", "verdict")
            if verdict == BLOCK
        }

    assert get_blocked_hosts() == {"library.test"}
    page_labels_df = frame(
        [(n, n % 3 == 2) for n in range(60)], "page_id long, bad boolean"
    )
    assert get_blocked_hosts(page_labels=page_labels_df) == {"plain.test"}


def test_empty_crawl_returns_no_verdicts(frame):
    assert rows(classify_urls(frame([], PAGES_SCHEMA), F.col("bad"))) == []
