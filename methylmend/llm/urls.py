"""Column expressions that parse URLs without failing on malformed input."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common country-code second-level domains, such as ``co.uk``.
_COUNTRY_SUFFIX = r"(?:^|\.)((?:ac|co|com|edu|gob|gov|ne|net|or|org)\.[a-z]{2})\z"
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])\z"


def url_host(url: Column) -> Column:
    """Extract the host with ASCII letters lowercased, or '' if there is none.

    The host is everything from the first ``://`` to the next ``/``, ``?`` or ``#``, exclusive.
    """
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path without query or fragment, or '' if the URL is null or lacks ``://``."""
    return _extract_url_part(url, 2)


def bare_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def public_suffix(host: Column, known_suffixes: Sequence[str] = ()) -> Column:
    """Return a bare host's longest match in ``known_suffixes``, or '' for an IP address.

    Falls back to a common country-code second-level domain, then to the top-level domain.
    """
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in known_suffixes}, reverse=True
    )
    candidates = [F.substring_index(host, ".", -n_labels) for n_labels in label_counts]
    return F.coalesce(
        F.when(host.rlike(_IP_ADDRESS), ""),
        *[
            F.when(candidate.isin(list(known_suffixes)), candidate)
            for candidate in candidates
        ],
        F.nullif(F.regexp_extract(host, _COUNTRY_SUFFIX, 1), F.lit("")),
        F.substring_index(host, ".", -1),
    )


def registered_domain(host: Column, suffix: Column) -> Column:
    """Return a bare host's public suffix plus one label (eTLD+1). IP addresses are unchanged."""
    n_labels = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", host, F.lit("."), -n_labels)
    return F.when(suffix == "", host).otherwise(domain)


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
