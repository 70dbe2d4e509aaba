"""Keyword tags: the title words that weigh most in what a user acted on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ranking import top_k_per_group
from .actions import fact_sql
from .words import PRODUCT_WORDS_SQL


def user_keyword_interests(fact: DataFrame, product_words: DataFrame, k: int = 10) -> DataFrame:
    """Each user's ``k`` words of highest summed action score over the products whose titles hold them.

    Scores are summed per user and product before words are attached, so repeated actions cost nothing there.
    """
    scored = (fact.filter(F.col("action_score").isNotNull()).groupBy("user_id", "product_id")
              .agg(F.sum("action_score").cast("long").alias("score")))
    words = product_words.select("product_id", "product_word").distinct()
    summed = scored.join(words, "product_id").groupBy("user_id", "product_word").agg(F.sum("score").alias("score"))
    return top_k_per_group(summed, ["user_id"], [F.col("score").desc(), F.col("product_word").asc()], k)


# Reference SQL (DuckDB) over the action fact and the product-word table.
USER_KEYWORD_INTERESTS_SQL = fact_sql("," + PRODUCT_WORDS_SQL + """
SELECT user_id, product_word, CAST(score AS BIGINT) AS score, CAST(position AS INTEGER) AS position FROM (
  SELECT user_id, product_word, sum(action_score) AS score,
         row_number() OVER (PARTITION BY user_id ORDER BY sum(action_score) DESC, product_word) AS position
  FROM action_info JOIN (SELECT DISTINCT product_id, product_word FROM product_word_info) USING (product_id)
  WHERE action_score IS NOT NULL GROUP BY user_id, product_word) WHERE position <= 10""")
