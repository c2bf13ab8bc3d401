"""Parsing of web analytics URLs, which often lack a scheme and are never percent-decoded.

Spark's `parse_url` requires well-formed URLs, so these functions use string operations instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.names import ColumnOrName, as_column

# Scheme prefixes that are stripped, in order, before extracting a path or host.
WEB_SCHEMES = ("http://", "https://")
HOST_SCHEMES = ("android-app://", *WEB_SCHEMES)


def _strip_schemes(url: ColumnOrName, schemes: tuple[str, ...]) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = F.replace(stripped_url, F.lit(scheme))
    return stripped_url


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and port: the substring between the scheme and the first '/' or '?'."""
    return F.substring_index(
        F.substring_index(_strip_schemes(url, HOST_SCHEMES), "/", 1), "?", 1
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the leading '/' and the query string.

    A URL with a query string but no '/' has an empty path; one with neither is treated as a bare path.
    App schemes aren't stripped, so their path starts with '/' and the app name.
    """
    stripped_url = _strip_schemes(url, WEB_SCHEMES)
    return F.when(
        stripped_url.rlike("[/?]"), F.regexp_extract(stripped_url, "/([^?]*)", 1)
    ).otherwise(stripped_url)


def url_parameter(url: ColumnOrName, name: str, whole_name: bool = False) -> Column:
    """Return the first value of a query parameter, or null if it is missing or empty.

    Unless `whole_name` is set, `name` also matches as a suffix of a longer parameter name.
    """
    if whole_name:
        value = F.regexp_extract(url, f"[?&]{re.escape(name)}=([^&]*)", 1)
    else:
        value = F.substring_index(
            F.split_part(url, F.lit(f"{name}="), F.lit(2)), "&", 1
        )
    return F.nullif(value, F.lit(""))
