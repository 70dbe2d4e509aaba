"""Schemas of the raw inputs and of the tables the jobs build."""

from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


SHOP_USERS = _s(("user_id", LongType()), ("user_name", StringType()), ("user_age", StringType()),
                ("user_gender", StringType()), ("user_city", StringType()),
                ("user_city_type", StringType()), ("user_wage", StringType()))

LISTING_PAGES = _s(("fetch_id", LongType()), ("url", StringType()), ("product_type", StringType()),
                   ("page_no", IntegerType()), ("fetched_at", TimestampNTZType()),
                   ("html", StringType()))

ACTION_LOG = _s(("log_id", LongType()), ("user_id", LongType()), ("product_id", StringType()),
                ("action", StringType()), ("ts", TimestampNTZType()),
                ("recv_ts", TimestampNTZType()))

USER_INFO = _s(("user_id", LongType()), ("user_name", StringType()), ("user_age", IntegerType()),
               ("user_gender", StringType()), ("user_city", StringType()),
               ("user_city_type", StringType()), ("user_wage", IntegerType()),
               ("user_age_flag", StringType()), ("user_wage_flag", StringType()),
               ("user_action_start", IntegerType()), ("user_action_end", IntegerType()),
               ("product_type_list", ArrayType(StringType())))

# The user table as published to flat sinks: the category list is printed text.
USER_INFO_FLAT = _s(*[(f.name, StringType() if f.name == "product_type_list" else f.dataType)
                      for f in USER_INFO.fields])

PRODUCT_INFO = _s(("product_id", StringType()), ("product_name", StringType()),
                  ("product_price", DoubleType()), ("product_type", StringType()),
                  ("user_type", StringType()))

PRODUCT_WORD_INFO = _s(*[(f.name, f.dataType) for f in PRODUCT_INFO.fields],
                       ("product_word", StringType()))

ACTION_INFO = _s(("user_id", LongType()), ("user_name", StringType()), ("user_age", IntegerType()),
                 ("user_gender", StringType()), ("user_wage", IntegerType()),
                 ("product_id", StringType()), ("product_type", StringType()),
                 ("user_type", StringType()), ("action", StringType()),
                 ("action_score", IntegerType()), ("action_time", StringType()),
                 ("action_range", StringType()))

CONSOLE_ACCOUNTS = _s(("userid", LongType()), ("username", StringType()),
                      ("password", StringType()), ("realname", StringType()))

STOP_WORDS = _s(("word", StringType()))

SEG_DICT = _s(("word", StringType()), ("freq", LongType()), ("tag", StringType()))

CATEGORY_PERSONAS = _s(("type_order", IntegerType()), ("product_type", StringType()), ("user_type", StringType()))

CARDS = _s(("fetch_id", LongType()), ("card_no", IntegerType()), ("title", StringType()),
           ("link", StringType()), ("price_text", StringType()))

TAG_USER_TYPE = _s(("user_id", LongType()), ("user_type", StringType()))
TAG_USER_CONSUMPTION = _s(("user_id", LongType()), ("user_sale_type", StringType()))
TAG_USER_TIME = _s(("user_id", LongType()), ("user_time_type", StringType()))
STACKED_TAGS = _s(("user_id", LongType()), ("tag_kind", StringType()), ("tag", StringType()))

