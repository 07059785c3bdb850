"""Storefront host and its last label, the base of the country lookup."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme, optional user info, then the host up to the port, path, query or fragment.
HOST_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def url_host(url: Column) -> Column:
    """Lower-cased host of a URL; NULL without a scheme, or for empty or NULL text.

    A regular expression is used instead of parse_url, which gives up on
    query strings holding spaces or '|'.
    """
    host = F.regexp_extract(F.lower(url), HOST_PATTERN, 1)
    return F.when(host != "", host)


def host_tld(host: Column) -> Column:
    """Text after the last dot of a host, or all of it when there is no dot."""
    return F.substring_index(host, ".", -1)
