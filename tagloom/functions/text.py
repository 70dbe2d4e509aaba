"""Text fields: titles, prices, product ids, Chinese-only normalisation, stop words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules as R


def title_clean(title: Column) -> Column:
    """Delete carriage returns and line feeds; nothing else changes."""
    return F.translate(title, "\r\n", "")


def contains_any(text: Column, keywords) -> Column:
    """True when the text holds any of the keywords; false for null text."""
    expr = F.lit(False)
    for word in keywords:
        expr = expr | F.coalesce(text.contains(word), F.lit(False))
    return expr


def product_id_from_url(link: Column, prefix: str = R.ITEM_URL_PREFIX,
                        suffix: str = R.ITEM_URL_SUFFIX) -> Column:
    """Delete every occurrence of the item prefix and the page suffix; the rest stays."""
    return F.replace(F.replace(link, F.lit(prefix), F.lit("")), F.lit(suffix), F.lit(""))


def review_url(product_id: Column, template: str = R.REVIEW_URL_TEMPLATE) -> Column:
    """Put a product id into the slot ``{}`` of a URL template, character for character."""
    head, _, tail = template.partition("{}")
    return F.concat(F.lit(head), product_id, F.lit(tail))


def han_only(text: Column) -> Column:
    """Delete every character outside U+4E00-U+9FA5, so the remaining runs fuse."""
    low, high = R.HAN_RANGE
    return F.regexp_replace(text, f"[^{low}-{high}]", "")


def stopword_clean(line: Column) -> Column:
    """A stop-word line with edge spaces, tabs, CR, LF and U+3000 removed."""
    chars = "".join({" ": " ", "\t": "\\t", "\r": "\\r", "\n": "\\n", "　": "\\x{3000}"}[c]
                    for c in R.STOPWORD_EDGE_CHARS)
    return F.regexp_replace(line, f"^[{chars}]+|[{chars}]+$", "")
