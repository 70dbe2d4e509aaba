"""The product-word table: titles cut into dictionary words, stop words removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..functions import text as T
from ..operators.segment import longest_match_words
from ..session import stage


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words: each line with edge blanks removed; empty lines are none."""
    return (stop_words.select(T.stopword_clean(F.col("word")).alias("word"))
            .filter(F.length("word") > 0).distinct())


def segmented_titles(catalog: DataFrame, seg_dict: DataFrame) -> DataFrame:
    """Catalogue rows with ``norm`` (Chinese characters only) and ``words`` (its segmentation)."""
    with_norm = catalog.withColumn("norm", T.han_only(F.col("product_name")))
    return longest_match_words(with_norm, "norm", seg_dict, "word", "words")


def product_words(catalog: DataFrame, seg_dict: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row per word occurrence of every catalogue row, repeats kept, stop words removed."""
    cols = [c for c in catalog.columns]
    exploded = (segmented_titles(catalog, seg_dict)
                .select(*cols, F.explode("words").alias("product_word")))
    stops = stop_word_set(stop_words).withColumnRenamed("word", "product_word")
    return exploded.join(stops, "product_word", "left_anti").select(*cols, "product_word")


def title_word_frequency(words: DataFrame) -> DataFrame:
    return words.groupBy("product_type", "product_word").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("product_id").alias("products"))


def dictionary_candidates(catalog: DataFrame, seg_dict: DataFrame, longest: int = 4, min_count: int = 5,
                          min_cohesion: float = 30, min_freedom: float = 0.5) -> DataFrame:
    """Strings of 2 to ``longest`` Chinese characters in titles that behave like words but aren't in the dictionary.

    ``cohesion`` is how many times as often the characters stand together as chance would have it, for the
    weakest way to cut the string in two. ``freedom`` is low where one neighbouring character always comes along,
    as it does for parts of a longer word. Strings are counted with their neighbours before anything is shuffled.
    """
    runs = (catalog.select("product_name").distinct()
            .select(F.explode(F.regexp_extract_all("product_name", F.lit(f"[{R.HAN_RANGE[0]}-{R.HAN_RANGE[1]}]+"), F.lit(0)))
                    .alias("run")))
    places = runs.select("run", F.length("run").alias("size"), F.explode(F.sequence(F.lit(1), F.length("run"))).alias("at"))
    spans = places.select("run", "size", "at", F.explode(F.sequence(
        F.lit(1), F.least(F.lit(longest), F.col("size") - F.col("at") + 1))).alias("n"))

    def character(at):
        return F.when(at.between(1, F.col("size")), F.substring(F.col("run"), at, F.lit(1)))

    strings = stage(spans.groupBy(F.substring(F.col("run"), F.col("at"), F.col("n")).alias("word"),
                                  character(F.col("at") - 1).alias("before"), character(F.col("at") + F.col("n")).alias("after"))
                    .agg(F.count(F.lit(1)).alias("n")), "title-strings")

    def most(side: str) -> DataFrame:
        return (strings.filter(F.col(side).isNotNull()).groupBy("word", side).agg(F.sum("n").alias("n"))
                .groupBy("word").agg(F.max("n").alias(f"most_{side}")))

    counts = strings.groupBy("word").agg(F.sum("n").alias("occurrences"))
    characters = strings.filter(F.length("word") == 1).select(F.sum("n")).scalar()
    common = (counts.filter((F.length("word") >= 2) & (F.col("occurrences") >= min_count))
              .join(seg_dict.select("word").distinct(), "word", "left_anti"))
    parts = common.select("word", "occurrences", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("cut")).select(
        "word", "occurrences", F.substring(F.col("word"), F.lit(1), F.col("cut")).alias("left"),
        F.substring(F.col("word"), F.col("cut") + 1, F.lit(longest)).alias("right"))
    cohesion = F.min(F.col("occurrences").cast("double") * characters / (F.col("n_left").cast("double") * F.col("n_right")))
    bound = (parts.join(counts.select(F.col("word").alias("left"), F.col("occurrences").alias("n_left")), "left")
             .join(counts.select(F.col("word").alias("right"), F.col("occurrences").alias("n_right")), "right")
             .groupBy("word", "occurrences").agg(cohesion.alias("cohesion")).filter(F.col("cohesion") >= min_cohesion))
    freedom = 1 - F.greatest(F.coalesce("most_before", F.lit(0)), F.coalesce("most_after", F.lit(0))) / F.col("occurrences")
    return (bound.join(most("before"), "word", "left").join(most("after"), "word", "left")
            .select("word", "occurrences", "cohesion", freedom.alias("freedom")).filter(F.col("freedom") >= min_freedom))


# Reference SQL (DuckDB): forward longest match as a regular expression whose
# alternatives are the dictionary words, longest first, then any one character.
PRODUCT_WORDS_SQL = r"""
seg_pattern AS (
  SELECT '(' || coalesce(string_agg(word, '|' ORDER BY length(word) DESC, word), '') || '|.)' AS pat
  FROM (SELECT DISTINCT word FROM seg_dict WHERE regexp_full_match(word, '[一-龥]{2,}'))
),
stop_set AS (
  SELECT DISTINCT regexp_replace(word, '^[ \t\r\n　]+|[ \t\r\n　]+$', '', 'g') AS w FROM stop_words
),
product_word_info AS (
  SELECT product_id, product_name, product_price, product_type, user_type, product_word
  FROM (SELECT p.*, unnest(regexp_extract_all(regexp_replace(product_name, '[^一-龥]', '', 'g'),
                                              (SELECT pat FROM seg_pattern))) AS product_word
        FROM product_info p)
  WHERE product_word NOT IN (SELECT w FROM stop_set WHERE w <> '')
)
"""


def words_sql(body: str) -> str:
    from .catalog import CARDS_SQL
    return "WITH " + CARDS_SQL + "," + PRODUCT_WORDS_SQL + body


PRODUCT_WORD_BUILD_SQL = words_sql(" SELECT * FROM product_word_info")

TITLE_WORD_FREQUENCY_SQL = words_sql("""
SELECT product_type, product_word, count(*) AS occurrences, count(DISTINCT product_id) AS products
FROM product_word_info GROUP BY 1, 2""")

TOP_TITLE_WORDS_PER_CATEGORY_SQL = words_sql("""
SELECT product_type, product_word, occurrences, CAST(position AS INTEGER) AS position FROM (
  SELECT product_type, product_word, count(*) AS occurrences,
         row_number() OVER (PARTITION BY product_type ORDER BY count(*) DESC, product_word) AS position
  FROM product_word_info GROUP BY 1, 2) WHERE position <= 20""")


_TITLE_WORDS = "regexp_extract_all(regexp_replace({}, '[^一-龥]', '', 'g'), (SELECT pat FROM seg_pattern))"

STOPWORD_SCAN_SQL = words_sql(f"""
SELECT w AS word, count(t.word) AS removed
FROM stop_set LEFT JOIN (SELECT unnest({_TITLE_WORDS.format("product_name")}) AS word FROM product_info) t ON t.word = w
WHERE w <> '' GROUP BY w""")

STOPWORD_REMOVE_SQL = words_sql(f"""
SELECT fetch_id, CAST(card_no AS INTEGER) AS card_no, title AS product_name,
       list_filter({_TITLE_WORDS.format("title")}, lambda x: NOT list_contains(stops, x)) AS words
FROM judged_cards, (SELECT coalesce(list(w), []) AS stops FROM stop_set WHERE w <> '') WHERE reason IS NULL""")

DICTIONARY_CANDIDATES_SQL = words_sql("""
, runs AS (SELECT row_number() OVER () AS id, run FROM (
  SELECT unnest(regexp_extract_all(product_name, '[一-龥]+')) AS run FROM (SELECT DISTINCT product_name FROM product_info))),
spots AS (SELECT id, run, unnest(generate_series(1, length(run))) AS i FROM runs),
grams AS (
  SELECT substr(run, i, n) AS w, CASE WHEN i > 1 THEN substr(run, i - 1, 1) END AS b, nullif(substr(run, i + n, 1), '') AS a
  FROM spots, (SELECT unnest([1, 2, 3, 4]) AS n) WHERE i + n - 1 <= length(run)),
c AS (SELECT w, count(*) AS n FROM grams GROUP BY w),
most AS (
  SELECT w, max(m) AS m FROM (SELECT w, count(*) AS m FROM grams WHERE b IS NOT NULL GROUP BY w, b UNION ALL
                              SELECT w, count(*) FROM grams WHERE a IS NOT NULL GROUP BY w, a) GROUP BY w),
cut AS (SELECT w, n, unnest(generate_series(1, length(w) - 1)) AS k FROM c
        WHERE length(w) >= 2 AND n >= 5 AND w NOT IN (SELECT word FROM seg_dict)),
tied AS (
  SELECT cut.w, cut.n, min(CAST(cut.n AS DOUBLE) * (SELECT sum(length(run)) FROM runs) / (CAST(x.n AS DOUBLE) * y.n)) AS cohesion
  FROM cut JOIN c x ON x.w = substr(cut.w, 1, k) JOIN c y ON y.w = substr(cut.w, k + 1) GROUP BY cut.w, cut.n)
SELECT w AS word, n AS occurrences, cohesion, 1 - coalesce(m, 0) / n AS freedom
FROM tied LEFT JOIN most USING (w) WHERE cohesion >= 30 AND 1 - coalesce(m, 0) / n >= 0.5""")
