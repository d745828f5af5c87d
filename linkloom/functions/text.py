"""String cleaning rules for crawl URLs, judgement labels and feed operations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space of a free-text field.
_EDGE_WS = r"^\s+|\s+\z"
# Scheme and host: everything up to the first '/', '?' or '#' after '://'.
_SCHEME_HOST = r"(?s)^(.*?://[^/?#]*)(.*)\z"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_WS, "")


def url_key(col: Column | str) -> Column:
    """Canonical key of a page URL.

    White space around the URL is removed and the scheme and host are
    lower-cased; the path, query and fragment are kept byte for byte, so
    path case and a trailing '/' still distinguish two URLs.  A URL without
    '://' is only trimmed.  NULL stays NULL.
    """
    u = strip_ws(col)
    has_sep = u.contains("://")
    head = F.regexp_extract(u, _SCHEME_HOST, 1)
    rest = F.regexp_extract(u, _SCHEME_HOST, 2)
    return F.when(has_sep, F.concat(F.lower(head), rest)).otherwise(u)


def host_of_key(col: Column | str) -> Column:
    """Lower-cased text between '://' and the next '/', '?' or '#'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_extract(c, r"://([^/?#]*)", 1))


def clean_label(col: Column | str) -> Column:
    """Trimmed, lower-cased judgement label; NULL unless 'trusted' or 'spam'."""
    c = F.lower(strip_ws(col))
    return F.when(c.isin("trusted", "spam"), c)


def clean_op(col: Column | str) -> Column:
    """Trimmed, lower-cased link operation of the change feed."""
    return F.lower(strip_ws(col))
