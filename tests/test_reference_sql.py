"""Every job with reference SQL returns the same bag of rows as DuckDB over the raw tables."""

import collections

import duckdb
import pytest

from tagloom import jobs
from tagloom.plans import (actions, attribution, audiences, baskets, catalog, interests, reports, retention, sales, tags,
                           users, words)
from tagloom.sources.tables import RAW_TABLES

fact = actions.fact_sql

CASES = {
    "user_info_build": users.USER_INFO_BUILD_SQL,
    "user_quarantine": users.USER_QUARANTINE_SQL,
    "user_record_conflicts": users.USER_RECORD_CONFLICTS_SQL,
    "product_catalog_build": catalog.PRODUCT_CATALOG_BUILD_SQL,
    "card_quarantine": catalog.CARD_QUARANTINE_SQL,
    "crawl_page_stats": catalog.CRAWL_PAGE_STATS_SQL,
    "product_price_history": catalog.PRODUCT_PRICE_HISTORY_SQL,
    "product_category_conflicts": catalog.PRODUCT_CATEGORY_CONFLICTS_SQL,
    "review_url_format": catalog.REVIEW_URL_FORMAT_SQL,
    "csv_scan_inferred": catalog.CSV_SCAN_INFERRED_SQL,
    "csv_round_trip": users.CSV_ROUND_TRIP_SQL,
    "category_list_codec": users.CATEGORY_LIST_CODEC_SQL,
    "interest_product_candidates": actions.INTEREST_PRODUCT_CANDIDATES_SQL,
    "product_word_build": words.PRODUCT_WORD_BUILD_SQL,
    "title_word_frequency": words.TITLE_WORD_FREQUENCY_SQL,
    "top_title_words_per_category": words.TOP_TITLE_WORDS_PER_CATEGORY_SQL,
    "action_fact_build": actions.ACTION_FACT_BUILD_SQL,
    "action_log_dedup": actions.ACTION_LOG_DEDUP_SQL,
    "action_quarantine": actions.ACTION_QUARANTINE_SQL,
    "action_date_spine": actions.ACTION_DATE_SPINE_SQL,
    "persona_scores": fact(tags.PERSONA_SCORES_BODY),
    "tag_user_type": fact(tags.TAG_USER_TYPE_BODY),
    "purchaser_rank": fact(tags.PURCHASER_RANK_BODY),
    "tag_user_consumption": fact(tags.TAG_USER_CONSUMPTION_BODY),
    "tag_user_time": fact(tags.TAG_USER_TIME_BODY),
    "profile_publish": fact(tags.STACKED_TAGS_BODY),
    "daily_active_users": reports.DAILY_ACTIVE_USERS_SQL,
    "daily_action_counts": reports.DAILY_ACTION_COUNTS_SQL,
    "user_last_activity": reports.USER_LAST_ACTIVITY_SQL,
    "late_arrival_report": reports.LATE_ARRIVAL_REPORT_SQL,
    "heavy_user_detection": reports.HEAVY_USER_DETECTION_SQL,
    "category_action_summary": fact(reports.CATEGORY_ACTION_SUMMARY_BODY),
    "category_conversion_rate": fact(reports.CATEGORY_CONVERSION_RATE_BODY),
    "age_band_time_distribution": fact(reports.AGE_BAND_TIME_DISTRIBUTION_BODY),
    "ineligible_category_actions": fact(reports.INELIGIBLE_CATEGORY_ACTIONS_BODY),
    "top_products_per_category": fact(reports.TOP_PRODUCTS_PER_CATEGORY_BODY),
    "repeat_purchases": fact(reports.REPEAT_PURCHASES_BODY),
    "user_category_affinity": fact(reports.USER_CATEGORY_AFFINITY_BODY),
    "monthly_persona_trend": fact(reports.MONTHLY_PERSONA_TREND_BODY),
    "active_hours_adherence": fact(reports.ACTIVE_HOURS_ADHERENCE_BODY),
    "tier_spend_estimate": fact(reports.TIER_SPEND_ESTIMATE_BODY),
    "tier_distribution": fact(reports.TIER_DISTRIBUTION_BODY),
    "persona_distribution": fact(reports.PERSONA_DISTRIBUTION_BODY),
    "persona_by_demographics": fact(reports.PERSONA_BY_DEMOGRAPHICS_BODY),
    "wage_band_tier_crosstab": fact(reports.WAGE_BAND_TIER_CROSSTAB_BODY),
    "visitor_time_by_city_tier": fact(reports.VISITOR_TIME_BY_CITY_TIER_BODY),
    "city_tier_summary": fact(reports.CITY_TIER_SUMMARY_BODY),
    "user_profile_wide": fact(reports.USER_PROFILE_WIDE_BODY),
    "tag_coverage_report": fact(reports.TAG_COVERAGE_REPORT_BODY),
    "persona_transition_report": fact(reports.PERSONA_TRANSITION_REPORT_BODY),
    "rule_change_report": fact(reports.RULE_CHANGE_REPORT_BODY),
    "audience_sizes": fact(audiences.AUDIENCE_SIZES_BODY),
    "purchase_last_touch": attribution.PURCHASE_LAST_TOUCH_SQL,
    "products_bought_together": fact(baskets.PRODUCTS_BOUGHT_TOGETHER_BODY),
    "user_keyword_interests": interests.USER_KEYWORD_INTERESTS_SQL,
    "user_retention_cohorts": retention.USER_RETENTION_COHORTS_SQL,
    "rfm_scores": fact(sales.RFM_SCORES_BODY),
    "monthly_sales_report": fact(sales.MONTHLY_SALES_REPORT_BODY),
    "price_drop_alerts": fact(sales.PRICE_DROP_ALERTS_BODY),
    "profile_from_csv": fact(tags.STACKED_TAGS_BODY),
    "dictionary_candidates": words.DICTIONARY_CANDIDATES_SQL,
    "stopword_scan": words.STOPWORD_SCAN_SQL,
    "stopword_remove": words.STOPWORD_REMOVE_SQL,
    "purchaser_total": fact(tags.PURCHASER_TOTAL_BODY),
    "view_sql": fact(tags.PERSONA_SUMS_BODY),
    "csv_sink_overwrite": actions.ACTION_FACT_BUILD_SQL,
    "csv_sink_quoted": users.USER_INFO_FLAT_SQL,
    "jdbc_sink_overwrite": users.USER_INFO_FLAT_SQL,
}


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    got = collections.Counter(normalise(tuple(r)) for r in getattr(jobs, name)(spark, folder).collect())
    want = collections.Counter(normalise(tuple(r)) for r in duckdb_rows(folder, CASES[name]))
    assert got == want
