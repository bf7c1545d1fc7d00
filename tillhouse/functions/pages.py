"""URL parsing and page type classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    substring_index,
    translate,
    trim,
    try_url_decode,
    when,
)

CONVERSION = "conversion"
CART = "cart"
PRODUCT_VIEW = "product_view"
BROWSE = "browse"

# (URL substring, page type) pairs, highest priority first.
PAGE_RULES = (("checkout", CONVERSION), ("cart", CART), ("product", PRODUCT_VIEW))


def page_type(
    url: str, rules: Sequence[tuple[str, str]] = PAGE_RULES, default: str = BROWSE
) -> Column:
    """Return the label of the first rule whose substring occurs in the URL (case-sensitive)."""
    labels = [when(col(url).contains(substring), label) for substring, label in rules]
    return coalesce(*labels, lit(default))


def is_page_type(label: str) -> Column:
    return col("page_type") == label


def page_path(url: str) -> Column:
    """Strip the query string and fragment from a URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def viewed_product(url: str) -> Column:
    """Extract the product ID from a /product/ID URL; null for any other URL."""
    return nullif(regexp_extract(url, r"^/product/([^/?#]*)", 1), lit(""))


def search_term(url: str) -> Column:
    """Extract the decoded, lowercase term from a /search?q=TERM URL; null for any other URL."""
    encoded = regexp_extract(url, r"^/search\?(?:[^#]*?&)??q=([^&#]*)", 1)
    decoded = coalesce(try_url_decode(encoded), translate(encoded, "+", " "))
    return nullif(lower(trim(decoded)), lit(""))
