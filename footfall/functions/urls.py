"""Extract domains from URLs and country codes from domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match leading spaces and control characters, an optional scheme, then the authority after "//". Tabs and
# line breaks are ignored at any position; handling them here avoids an extra pass over the whole URL.
_AUTHORITY_PATTERN = (
    r"^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.\-\t\r\n]*:[\t\r\n]*)?/[\t\r\n]*/([^/?#]*)"
)
_STRIPPED_SUBSTRINGS = ("\t", "\r", "\n", "www.")


def url_domain(url: Column | str) -> Column:
    """Extract the URL authority, removing any ``www.`` and preserving case, user info and port.

    Return an empty string for a URL without ``//``. Return null for a null or empty URL, or for an
    authority with only one of ``[`` and ``]``. Spark's ``parse_url`` is not used because it drops
    the port and cannot parse hosts with spaces, underscores or non-ASCII letters.
    """
    domain = authority = F.regexp_extract(url, _AUTHORITY_PATTERN, 1)
    for substring in _STRIPPED_SUBSTRINGS:
        domain = F.replace(domain, F.lit(substring))
    return F.when(
        (authority.contains("[") == authority.contains("]"))
        & (F.octet_length(url) > 0),
        domain,
    )


def domain_country(domain: Column | str) -> Column:
    """Return the uppercased suffix after the last dot, or null if there is no dot. Each country has its own site."""
    return F.when(
        F.contains(domain, F.lit(".")), F.upper(F.substring_index(domain, ".", -1))
    )
