"""Extract the main text of web pages using per-host consensus on the content path.

Scoring a page in isolation is unreliable: a long advert can outscore a short article. Pages on the
same host share a few templates, so each page votes for the path of its highest-scoring container.
Votes are aggregated by host, and each page is then extracted at the consensus path. A path lists
the tags and classes of the containers from the body down, with page-specific parts removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylmend.llm.html_page import Page
from methylmend.llm.joins import lookup_join
from methylmend.llm.tasks import map_texts
from methylmend.llm.urls import url_host
from methylmend.runtime.scratch import materialise

_PATH_VOTES_SCHEMA = "array<struct<path_key: long, chosen_path: string>>"
_EXTRACTION_SCHEMA = "struct<text: string, path: string, by_consensus: boolean>"


def count_path_votes(
    pages_df: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Count pages (``n_pages``) and votes (``n_votes``) per ``host`` and ``path_key``.

    ``path`` holds the path string if it received a vote. Pages without prose do not vote.
    """
    page_votes = map_texts(
        F.col(html_column), lambda: _get_page_votes, _PATH_VOTES_SCHEMA
    )
    return (
        pages_df.select(
            url_host(F.col(url_column)).alias("host"), page_votes.alias("ballot")
        )
        .select("host", F.inline_outer("ballot"))
        .groupBy("host", "path_key")
        .agg(
            F.max("chosen_path").alias("path"),
            F.count("*").alias("n_pages"),
            F.count("chosen_path").alias("n_votes"),
        )
    )


def extract_main_text(
    pages_df: DataFrame,
    *,
    min_votes: int = 2,
    min_agreement: float = 0.5,
    max_listed_paths: int = 32,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main ``text``, container ``path`` and ``by_consensus`` flag.

    The text has one line per block, with character references decoded and whitespace collapsed.
    Each page uses the best of its host's consensus paths that it contains, ranked by agreement,
    then votes, then path string. It falls back to its own highest-scoring container if it has none
    of them, or if its URL is null or has no host. Null HTML gives empty text, and malformed or
    arbitrarily long markup is accepted. Rows are not deduplicated by id: each one votes and yields
    one output row. Other columns are ignored, and empty input gives an empty result.

    Args:
        pages_df: Crawled pages. This DataFrame is scanned twice.
        min_votes: Minimum number of votes for a consensus path.
        min_agreement: Minimum fraction of the pages containing a path that must vote for it.
        max_listed_paths: Maximum number of consensus paths attached to each page of a host.
            Pages of hosts above this limit are scanned again and joined to the consensus paths
            on their own paths. This does not affect the result.
    """
    pages_df = pages_df.select(F.col(id_column), F.col(url_column), F.col(html_column))
    pages_df = pages_df.toDF("id", "url", "html").withColumn(
        "host", url_host(F.col("url"))
    )
    votes_df = materialise(count_path_votes(pages_df))
    votes_df = votes_df.withColumn(
        "precedence", _path_priority(min_votes, min_agreement)
    )
    # Every page contains the body path, so that path's count is the host's page count.
    hosts_df = materialise(
        votes_df.groupBy("host").agg(
            F.max("n_pages").alias("n_rows"),
            (F.count("precedence") > max_listed_paths).alias("crowded"),
        )
    )
    joined_df = lookup_join(
        pages_df,
        F.col("host"),
        _consensus_paths_by_host(votes_df, hosts_df),
        "guide",
        wide=True,
    )
    consensus_paths = F.col("guide.winners")
    if not hosts_df.filter("crowded").isEmpty():
        # Pages of hosts within the limit need no lookup entry, only a join key that avoids skew.
        id_and_url = F.concat_ws(" ", "id", "url")
        hash_input = F.when(F.col("guide.crowded"), F.col("html")).otherwise(id_and_url)
        page_key = F.struct("host", F.sha1(hash_input).alias("digest"))
        page_lookup_df = _consensus_paths_by_page(
            joined_df.filter("guide.crowded").withColumn("page", page_key), votes_df
        )
        joined_df = lookup_join(
            joined_df, page_key, page_lookup_df, "chosen", wide=True
        )
        consensus_paths = F.when(F.col("guide.crowded"), F.col("chosen")).otherwise(
            consensus_paths
        )
    extraction = map_texts(
        F.col("html"), lambda: _extract_page, _EXTRACTION_SCHEMA, consensus_paths
    )
    return joined_df.select("id", "url", extraction.alias("extract")).select(
        F.col("id").alias(id_column), F.col("url").alias(url_column), "extract.*"
    )


def extract_single_page_text(html: Column) -> Column:
    """Extract text from each page's highest-scoring container in one pass, without consensus."""
    return map_texts(html, lambda: lambda page: _extract_page(page, None)[0], "string")


def _path_priority(min_votes: int, min_agreement: float) -> Column:
    """Return a sort key that orders a host's consensus paths best first. Other paths get null."""
    n_votes = F.col("n_votes")
    agreement = n_votes / F.col("n_pages")
    has_consensus = (
        (F.col("host") != "")
        & (n_votes >= max(min_votes, 1))
        & (agreement >= min_agreement)
    )
    return F.when(has_consensus, F.struct(-agreement, -n_votes, "path", "path_key"))


def _consensus_paths_by_host(votes_df: DataFrame, hosts_df: DataFrame) -> DataFrame:
    """Build a ``lookup_join`` table of each host's ``crowded`` flag and consensus paths.

    The path list, ``winners``, is null for hosts that exceed the path limit.
    """
    host_paths_df = (
        votes_df.dropna(subset=["precedence"])
        .join(hosts_df.filter("crowded"), "host", "left_anti")
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("precedence"))["path_key"].alias("winners"))
    )
    return hosts_df.join(host_paths_df, "host", "left").withColumns(
        {"key": F.col("host"), "value": F.struct("crowded", "winners")}
    )


def _consensus_paths_by_page(pages_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    """Build a ``lookup_join`` table of the best consensus path for each ``page``.

    The value is an array of one path key, or an empty array if the page has no consensus path.
    """
    path_keys = map_texts(F.col("html"), lambda: _get_page_votes, _PATH_VOTES_SCHEMA)[
        "path_key"
    ]
    paths_df = pages_df.select(
        "page", "host", F.posexplode(path_keys).alias("place", "path_key")
    )
    join_key = F.struct("host", "path_key")
    priority_df = votes_df.withColumns(
        {"key": join_key, "n_rows": F.col("n_pages"), "value": F.col("precedence")}
    )
    return (
        lookup_join(paths_df, join_key, priority_df, "precedence")
        .groupBy(F.col("page").alias("key"))
        .agg(
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.array_compact(F.array(F.min("precedence")["path_key"])).alias("value"),
        )
    )


def _get_page_votes(html: bytes) -> list[tuple[int, str | None]]:
    page = Page(html.decode(errors="replace"))
    votes = dict.fromkeys(container.path_key for container in page.containers)
    if (best := page.best()).score:
        votes[best.path_key] = best.path
    return list(votes.items())


def _extract_page(html: bytes, winners: list[int] | None) -> tuple[str, str, bool]:
    page = Page(html.decode(errors="replace"))
    consensus_containers = next(filter(None, map(page.at_path, winners or [])), None)
    containers = consensus_containers or page.at_path(page.best().path_key)
    return (
        page.text_of(containers),
        containers[0].path,
        consensus_containers is not None,
    )
