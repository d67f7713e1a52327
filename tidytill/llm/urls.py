"""Column expressions for parsing URLs."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMMON_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is an empty string if missing."""
    return _extract_url_part(url, 2)


def url_sort_key(url: Column) -> Column:
    """Build a SURT-style key (reversed host labels, path, query) so a site's URLs sort together."""
    labels = F.reverse(F.split(extract_host(url), r"\."))
    return F.concat(
        F.array_join(labels, ","),
        F.lit(")"),
        extract_path(url),
        _extract_url_part(url, 3),
    )


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")


def extract_domain_and_suffix(
    hostname: Column, suffixes: Sequence[str]
) -> tuple[Column, Column]:
    """Extract the registered domain and public suffix.

    An IP address is returned as the domain, with an empty suffix.
    """
    suffix_depth = F.lit(1)
    for label_count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_known_suffix = F.substring_index(hostname, ".", -label_count).isin(*suffixes)
        suffix_depth = F.when(is_known_suffix, label_count).otherwise(suffix_depth)

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])\z")
    return (
        F.when(is_ip_address, hostname).otherwise(get_last_labels(suffix_depth + 1)),
        F.when(is_ip_address, "").otherwise(get_last_labels(suffix_depth)),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group_index), F.lit(""))
