"""The product catalogue: cards from listing pages, validated, with category persona."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import text as T
from ..functions.users import parse_decimal_double
from ..sources.listing import listing_cards

CATALOG_COLUMNS = ["product_id", "product_name", "product_price", "product_type", "user_type"]


def judged_cards(cards: DataFrame, pages: DataFrame, personas: DataFrame,
                 rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """Every extracted card with page fields, cleaned values and the first reason to drop it.

    ``reason`` is null for a kept card; otherwise the first of no_title, no_link,
    bad_price, no_category, second_hand.
    """
    page_cols = pages.select("fetch_id", "product_type", "page_no", "fetched_at")
    title = T.title_clean(F.col("title"))
    price = parse_decimal_double(F.col("price_text"))
    joined = (cards.join(page_cols, "fetch_id")
              .join(personas.select("product_type", "user_type"), "product_type", "left"))
    return joined.select(
        "fetch_id", "card_no", "page_no", "fetched_at", title.alias("title"), "link", "price_text",
        price.alias("product_price"), "product_type", "user_type",
        F.when(F.col("title").isNull(), "no_title")
        .when(F.col("link").isNull(), "no_link")
        .when(price.isNull(), "bad_price")
        .when(F.col("product_type").isNull(), "no_category")
        .when(T.contains_any(title, rules.second_hand_keywords), "second_hand")
        .alias("reason"))


def extract_judged_cards(pages: DataFrame, personas: DataFrame,
                         rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    return judged_cards(listing_cards(pages), pages, personas, rules)


def catalog_from_judged(judged: DataFrame) -> DataFrame:
    """Kept cards as catalogue rows; a product on several cards gives several rows."""
    return judged.filter(F.col("reason").isNull()).select(
        T.product_id_from_url(F.col("link")).alias("product_id"),
        F.col("title").alias("product_name"), "product_price", "product_type", "user_type")


def catalog_with_fetch(judged: DataFrame) -> DataFrame:
    """Kept cards with product_id, price and the fetch they come from."""
    return judged.filter(F.col("reason").isNull()).select(
        T.product_id_from_url(F.col("link")).alias("product_id"), "product_price",
        "product_type", "fetch_id", "fetched_at")


def keyed_catalog(judged: DataFrame) -> DataFrame:
    """Catalogue rows with their card key (fetch_id, card_no), unique per row."""
    return judged.filter(F.col("reason").isNull()).select(
        "fetch_id", "card_no", T.product_id_from_url(F.col("link")).alias("product_id"),
        "product_price", "product_type")


def card_quarantine(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("reason").isNotNull()).select(
        "fetch_id", "card_no", "title", "link", "price_text", "reason")


def crawl_page_stats(pages: DataFrame, judged: DataFrame) -> DataFrame:
    """Per fetched page: cards found and cards kept; pages without cards give 0 and 0."""
    counts = judged.groupBy("fetch_id").agg(
        F.count(F.lit(1)).cast("int").alias("cards"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("int").alias("kept"))
    return (pages.select("fetch_id", "product_type", "page_no").join(counts, "fetch_id", "left")
            .select("fetch_id", "product_type", "page_no",
                    F.coalesce("cards", F.lit(0)).alias("cards"),
                    F.coalesce("kept", F.lit(0)).alias("kept")))


def product_price_history(kept: DataFrame) -> DataFrame:
    return kept.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("fetch_id").alias("fetches"),
        F.min("product_price").alias("min_price"), F.max("product_price").alias("max_price"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def product_category_conflicts(catalog: DataFrame) -> DataFrame:
    return (catalog.groupBy("product_id").agg(
        F.array_sort(F.collect_set("product_type")).alias("categories"),
        F.count(F.lit(1)).alias("listings"))
        .filter(F.size("categories") >= 2))


def review_urls(catalog: DataFrame, template: str = R.REVIEW_URL_TEMPLATE) -> DataFrame:
    return (catalog.select("product_id").distinct()
            .select("product_id", T.review_url(F.col("product_id"), template).alias("review_url")))


def product_lookup(catalog: DataFrame) -> DataFrame:
    """One row per product id: its least category and that category's persona."""
    return (catalog.groupBy("product_id")
            .agg(F.min(F.struct("product_type", "user_type")).alias("__p"))
            .select("product_id", F.col("__p.product_type").alias("product_type"),
                    F.col("__p.user_type").alias("user_type")))


# Reference SQL (DuckDB): cards are cut out of the pages with regular expressions
# rather than an HTML parser, as an independent cross-check of the extraction.
CARDS_SQL = r"""
card_chunks AS (
  SELECT fetch_id, url, product_type, page_no, fetched_at, card_no, parts[card_no + 1] AS chunk
  FROM (SELECT fetch_id, url, product_type, page_no, fetched_at, parts,
               unnest(generate_series(1, len(parts) - 1)) AS card_no
        FROM (SELECT *, string_split_regex(html, '<li class="([^"]*\s)?gl-item(\s[^"]*)?"') AS parts
              FROM listing_pages))
),
card_parts AS (
  SELECT *,
         CASE WHEN regexp_matches(chunk, '<div class="p-name p-name-type-2">')
              THEN regexp_extract(chunk, '(?s)<div class="p-name p-name-type-2">(.*)', 1) END AS name_part,
         regexp_extract(chunk, '(?s)<div class="p-price">(.*?)</div>', 1) AS price_part
  FROM card_chunks
),
card_fields AS (
  SELECT *,
         CASE WHEN regexp_matches(name_part, '(?s)^.*?<a(\s[^>]*)?>.*?<em(\s[^>]*)?>')
              THEN regexp_extract(name_part, '(?s)^.*?<a(\s[^>]*)?>.*?<em(\s[^>]*)?>(.*?)</em>', 3) END AS em_html,
         regexp_extract(name_part, '<a(\s[^>]*)?>', 0) AS a_tag,
         CASE WHEN regexp_matches(price_part, '<i(\s[^>]*)?>')
              THEN regexp_extract(price_part, '(?s)<i(\s[^>]*)?>(.*?)</i>', 2) END AS price_text
  FROM card_parts
),
cards AS (
  SELECT fetch_id, card_no, page_no, fetched_at, url, product_type, price_text,
         replace(replace(replace(replace(replace(replace(
           regexp_replace(em_html, '<[^>]*>', '', 'g'),
           '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
           chr(13), '') AS title0,
         CASE WHEN regexp_matches(a_tag, 'href="') THEN
              CASE WHEN starts_with(regexp_extract(a_tag, 'href="([^"]*)"', 1), '//')
                   THEN 'https:' || regexp_extract(a_tag, 'href="([^"]*)"', 1)
                   ELSE regexp_extract(a_tag, 'href="([^"]*)"', 1) END END AS link,
         CASE WHEN regexp_full_match(trim(price_text), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN CAST(trim(price_text) AS DOUBLE) END AS product_price
  FROM card_fields
),
judged_cards AS (
  SELECT c.*, replace(title0, chr(10), '') AS title, p.user_type,
         CASE WHEN title0 IS NULL THEN 'no_title' WHEN link IS NULL THEN 'no_link'
              WHEN product_price IS NULL THEN 'bad_price'
              WHEN c.product_type IS NULL OR p.user_type IS NULL THEN 'no_category'
              WHEN contains(replace(title0, chr(10), ''), '二手')
                   OR contains(replace(title0, chr(10), ''), '拍拍') THEN 'second_hand' END AS reason
  FROM cards c LEFT JOIN category_personas p USING (product_type)
),
product_info AS (
  SELECT replace(replace(link, 'https://item.example.com/', ''), '.html', '') AS product_id,
         title AS product_name, product_price, product_type, user_type
  FROM judged_cards WHERE reason IS NULL
),
product_lookup AS (
  SELECT DISTINCT ON (product_id) product_id, product_type, user_type
  FROM product_info ORDER BY product_id, product_type, user_type
)
"""

PRODUCT_CATALOG_BUILD_SQL = "WITH " + CARDS_SQL + " SELECT * FROM product_info"

CARD_QUARANTINE_SQL = ("WITH " + CARDS_SQL + """
SELECT fetch_id, CAST(card_no AS INTEGER) AS card_no, title, link, price_text, reason
FROM judged_cards WHERE reason IS NOT NULL""")

CRAWL_PAGE_STATS_SQL = ("WITH " + CARDS_SQL + """
SELECT p.fetch_id, p.product_type, p.page_no,
       CAST(count(j.fetch_id) AS INTEGER) AS cards,
       CAST(count(j.fetch_id) FILTER (WHERE j.reason IS NULL) AS INTEGER) AS kept
FROM listing_pages p LEFT JOIN judged_cards j USING (fetch_id)
GROUP BY p.fetch_id, p.product_type, p.page_no""")

PRODUCT_PRICE_HISTORY_SQL = ("WITH " + CARDS_SQL + """
SELECT replace(replace(link, 'https://item.example.com/', ''), '.html', '') AS product_id,
       count(*) AS listings, count(DISTINCT fetch_id) AS fetches,
       min(product_price) AS min_price, max(product_price) AS max_price,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM judged_cards WHERE reason IS NULL GROUP BY 1""")

PRODUCT_CATEGORY_CONFLICTS_SQL = ("WITH " + CARDS_SQL + """
SELECT product_id, list_sort(list(DISTINCT product_type)) AS categories, count(*) AS listings
FROM product_info GROUP BY product_id HAVING count(DISTINCT product_type) >= 2""")

REVIEW_URL_FORMAT_SQL = ("WITH " + CARDS_SQL + """
SELECT DISTINCT product_id,
       'https://review.example.com/comment/productPageComments.action?productId=' || product_id
       || '&score=0&sortType=5&page=0&pageSize=10' AS review_url
FROM product_info""")

CSV_SCAN_INFERRED_SQL = ("WITH " + CARDS_SQL + """
SELECT CAST(product_id AS BIGINT) AS product_id, nullif(product_name, '') AS product_name, product_price,
       product_type, user_type
FROM product_info""")
