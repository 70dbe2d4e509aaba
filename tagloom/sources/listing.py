"""Product cards from stored search-result pages.

Pages are ordinary, often sloppy HTML (unclosed ``<br>`` and cards, long inline
scripts), which Spark's XML functions reject, so each page is parsed in a
Python worker with the standard library's ``html.parser``. ``mapInPandas``
streams pages to the workers in Arrow batches; everything after the extraction
(cleaning, validation, joins) runs as Spark expressions.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from .. import rules as R
from ..schemas import CARDS

# Elements that never have content or an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stop an implied </li> from reaching further up.
_LIST_SCOPE = frozenset("ul ol table body html".split())


class _Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """A forgiving element tree: stray end tags are ignored, open elements close at EOF."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            n = self.cur
            while n is not self.root and n.tag not in _LIST_SCOPE:
                if n.tag == "li":
                    self.cur = n.parent
                    break
                n = n.parent
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in _VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = _Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def _elements(node):
    """Descendant elements in document order."""
    stack = list(reversed([c for c in node.children if isinstance(c, _Node)]))
    while stack:
        n = stack.pop()
        yield n
        stack.extend(reversed([c for c in n.children if isinstance(c, _Node)]))


def _text(node) -> str:
    parts = []
    stack = [node]
    while stack:
        n = stack.pop()
        if isinstance(n, str):
            parts.append(n)
        else:
            stack.extend(reversed(n.children))
    return "".join(parts)


def _first_em_in_a(div):
    """The first ``em`` (document order) that sits inside an ``a`` within ``div``."""
    for el in _elements(div):
        if el.tag == "em":
            p = el.parent
            while p is not None and p is not div:
                if p.tag == "a":
                    return el
                p = p.parent
    return None


def extract_cards(html: str, page_url: str, card_token: str = R.CARD_CLASS_TOKEN,
                  name_class: str = R.NAME_DIV_CLASS, price_class: str = R.PRICE_DIV_CLASS):
    """Yield (title, link, price_text) for every card of one page, in document order.

    A card is an element whose class holds ``card_token``. In its first ``div``
    of class exactly ``name_class`` the title is all text of the first ``em``
    inside an ``a`` and the link is the ``href`` of the first ``a``, resolved
    against the page URL; a link that is no valid URL counts as missing. The price text is that of the first ``i`` in the first
    ``div`` of class exactly ``price_class``. Missing parts are None. A page that
    can't be parsed to its end gives the cards before the fault.
    """
    builder = _TreeBuilder()
    try:
        builder.feed(html or "")
        builder.close()
    except (AssertionError, ValueError) as fault:
        logging.getLogger(__name__).warning("page %s is readable only in part: %s", page_url, fault)
    for el in _elements(builder.root):
        if card_token not in el.attrs.get("class", "").split():
            continue
        title = link = price = None
        name_div = next((d for d in _elements(el)
                         if d.tag == "div" and d.attrs.get("class") == name_class), None)
        if name_div is not None:
            em = _first_em_in_a(name_div)
            if em is not None:
                title = _text(em)
            a = next((x for x in _elements(name_div) if x.tag == "a"), None)
            if a is not None and "href" in a.attrs:
                try:
                    link = urljoin(page_url or "", a.attrs["href"])
                except ValueError:
                    link = None
        price_div = next((d for d in _elements(el)
                          if d.tag == "div" and d.attrs.get("class") == price_class), None)
        if price_div is not None:
            i = next((x for x in _elements(price_div) if x.tag == "i"), None)
            if i is not None:
                price = _text(i)
        yield title, link, price


def _cards_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for fetch_id, url, html in zip(pages["fetch_id"], pages["url"], pages["html"]):
            for no, (title, link, price) in enumerate(extract_cards(html, url), start=1):
                rows.append((fetch_id, no, title, link, price))
        yield pd.DataFrame(rows, columns=CARDS.fieldNames()).astype(
            {"fetch_id": "int64", "card_no": "int32"})


def listing_cards(pages: DataFrame) -> DataFrame:
    """One row per card of every page: fetch_id, card_no (1-based, document order),
    title, link and price_text as extracted, null when absent.

    Parsing is CPU-bound Python, so when the scan yields fewer partitions than
    the session can run at once (a few large files), pages are first spread
    over that many partitions; a scan of many files is parsed where it is read.
    """
    selected = pages.select("fetch_id", "url", "html")
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if selected.rdd.getNumPartitions() < parallelism:
        selected = selected.repartition(parallelism, "fetch_id")
    return selected.mapInPandas(_cards_of_batches, CARDS)


# Ship this module's code with the task, so workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
