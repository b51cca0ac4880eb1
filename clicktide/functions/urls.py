"""Column expressions for parsing and classifying shop URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, substr, substring_index, when

from clicktide.functions.columns import ColumnOrName, as_column

START_PAGE = "/start"
BASKET_PAGE = "/basket"
CHECKOUT_PAGE = "/checkout"
ITEM_PREFIX = "/item?"
CHECKOUT_PREFIX = "/checkout?order="
# Page types used in visitor profiles; each is the URL prefix after the leading slash.
PAGE_KINDS = ("shelf", "search", "item", "basket", "checkout")


def page_path(url: ColumnOrName = "url") -> Column:
    """Strip the query string and fragment from a URL."""
    return _substring_before(url, "?", "#")


def item_url(url: ColumnOrName = "url") -> Column:
    """Strip tracking parameters and the fragment from an item URL; return null for other pages."""
    return when(
        as_column(url).startswith(ITEM_PREFIX), _substring_before(url, "&", "#")
    )


def checkout_order_id(url: ColumnOrName = "url") -> Column:
    """Extract the order ID from a checkout URL without decoding it; null if empty or missing."""
    order_id = _substring_before(substr(url, lit(len(CHECKOUT_PREFIX) + 1)), "&", "#")
    return when(as_column(url).startswith(CHECKOUT_PREFIX) & (order_id != ""), order_id)


def is_page_kind(kind: str, url: ColumnOrName = "url") -> Column:
    """Check whether the URL matches `kind`, one of `PAGE_KINDS`."""
    return as_column(url).startswith(f"/{kind}")


def _substring_before(text: ColumnOrName, *delimiters: str) -> Column:
    text = as_column(text)
    for delimiter in delimiters:
        text = substring_index(text, delimiter, 1)
    return text
