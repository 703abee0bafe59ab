"""Extract the host and path of a URL. Both are empty if the URL is null or has no ``://``."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Return the text between the first ``://`` and the path, query or fragment, lowercasing A-Z."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
