"""Runnable jobs: each takes a session and the folder of raw input tables.

Every job reads the raw parquet tables of ``source_dir`` (``shop_users``,
``listing_pages``, ``action_log``, ``stop_words``, ``seg_dict``,
``category_personas``, ``console_accounts``), shares base tables through the
session's workspace, and returns a DataFrame. Jobs that publish a table write it
under the session's output folder (see ``tagloom.plans.base.output_folder``),
replacing any earlier one, and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import rules as R
from . import schemas
from .functions import actions as action_fn
from .functions import codec
from .functions import text as text_fn
from .functions import users as user_fn
from .operators.ranking import first_per_group
from .plans import (actions, approx, attribution, audiences, audit, baskets, catalog, history, interests, models,
                    propensity, publish, reports, retention, sales, tags, users, words)
from .plans.base import output_folder, workspace, write_table
from .session import stage
from .sources.csv import read_csv_inferred, read_csv_typed, read_lines, write_csv
from .sources.listing import listing_cards


# Base tables ---------------------------------------------------------------

def user_info_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated, enriched users with a sampled interest list; written as ``user_info``."""
    return write_table(workspace(spark, source_dir).users(), "user_info", source_dir)


def product_catalog_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean catalogue extracted from listing pages; written as ``product_info``."""
    return write_table(workspace(spark, source_dir).catalog(stage=False), "product_info", source_dir)


def product_word_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per title word occurrence of the catalogue; written as ``product_word_info``."""
    return write_table(workspace(spark, source_dir).product_words(stage=False), "product_word_info", source_dir)


def action_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched, deduplicated action fact; written as ``action_info``."""
    return write_table(workspace(spark, source_dir).action_fact(stage=False), "action_info", source_dir)


def action_log_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The action log with redelivered copies removed; written as ``action_log_dedup``."""
    return write_table(workspace(spark, source_dir).log_dedup(), "action_log_dedup", source_dir)


# Tags ----------------------------------------------------------------------

def tag_user_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's three personas of highest summed action score; written as ``tag_user_type``."""
    return write_table(tags.tag_user_type(workspace(spark, source_dir).action_fact(stage=False)), "tag_user_type", source_dir)


def tag_user_consumption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchaser's consumption tier; written as ``tag_user_consumption``."""
    return write_table(tags.tag_user_consumption(workspace(spark, source_dir).action_fact(stage=False)),
                       "tag_user_consumption", source_dir)


def tag_user_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's preferred visiting time; written as ``tag_user_time``."""
    return write_table(tags.tag_user_time(workspace(spark, source_dir).action_fact(stage=False)), "tag_user_time", source_dir)


def persona_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summed score and action count per user and persona, before the top-three cut."""
    return tags.persona_scores(workspace(spark, source_dir).action_fact(stage=False))


def purchaser_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """All purchasers ranked by purchase count, the order behind consumption tiers."""
    return tags.purchaser_rank(workspace(spark, source_dir).action_fact(stage=False))


# Quarantines ---------------------------------------------------------------

def user_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw user records that fail validation, with the first reason; written as ``user_quarantine``."""
    return write_table(users.user_quarantine(workspace(spark, source_dir).raw.shop_users),
                       "user_quarantine", source_dir)


def card_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product cards the catalogue drops, with the first reason; written as ``card_quarantine``."""
    return write_table(catalog.card_quarantine(workspace(spark, source_dir).judged_cards(stage=False)),
                       "card_quarantine", source_dir)


def action_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log rows that cannot be enriched or scored, with the first reason; written as ``action_quarantine``."""
    ws = workspace(spark, source_dir)
    return write_table(actions.action_quarantine(ws.log_dedup(), *ws.dimensions(), ws.rules),
                       "action_quarantine", source_dir)


# Catalogue and words -----------------------------------------------------------

def crawl_page_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fetched listing page: product cards found and kept."""
    ws = workspace(spark, source_dir)
    return catalog.crawl_page_stats(ws.raw.listing_pages, ws.judged_cards(stage=False))


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: listings, fetches, price range and first and last fetch time."""
    return catalog.product_price_history(
        catalog.catalog_with_fetch(workspace(spark, source_dir).judged_cards(stage=False)))


def product_category_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids listed under more than one category."""
    return catalog.product_category_conflicts(workspace(spark, source_dir).catalog())


def review_url_format(spark: SparkSession, source_dir: str, template: str | None = None) -> DataFrame:
    """Each catalogue product id put into the review-endpoint URL template."""
    args = (template,) if template else ()
    return catalog.review_urls(workspace(spark, source_dir).catalog(), *args)


def title_word_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category and title word: occurrences and distinct products."""
    return words.title_word_frequency(workspace(spark, source_dir).product_words())


def top_title_words_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most frequent title words of each category."""
    return reports.top_title_words_per_category(
        words.title_word_frequency(workspace(spark, source_dir).product_words()))


def dictionary_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words in product titles that the segmentation dictionary lacks."""
    ws = workspace(spark, source_dir)
    return words.dictionary_candidates(ws.catalog(stage=False), ws.raw.seg_dict)


# Users -------------------------------------------------------------------------

def user_record_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """User ids whose raw records disagree, naming the differing fields."""
    return users.user_record_conflicts(workspace(spark, source_dir).raw.shop_users)


def category_list_codec(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users' category lists printed for flat sinks and parsed back."""
    ws = workspace(spark, source_dir)
    encoded = codec.encode_list(F.col("product_type_list"))
    return ws.users().select("user_id", "product_type_list", encoded.alias("encoded"),
                             codec.decode_list(encoded).alias("decoded"))


def interest_product_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user paired with every catalogue product of each of their interest categories."""
    ws = workspace(spark, source_dir)
    return actions.interest_candidates(ws.users(), ws.catalog())


def candidate_sample(spark: SparkSession, source_dir: str, seed: int = R.DEFAULT_SEED) -> DataFrame:
    """A repeatable stratified share of each user's candidate products per category.

    Only the kept (user, product) rows are generated; the full candidate pairs are never built.
    """
    ws = workspace(spark, source_dir)
    return actions.sample_interest_candidates(ws.users(), catalog.keyed_catalog(ws.judged_cards()), seed)


def user_profile_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per user: demographic bands with the three computed tags."""
    ws = workspace(spark, source_dir)
    activity = ws.activity()
    return reports.user_profile_wide(ws.canonical_users(), tags.personas_of(activity),
                                     tags.tiers_of(activity, ws.rules), tags.times_of(activity, ws.rules))


def tag_coverage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many valid users carry each kind of tag."""
    ws = workspace(spark, source_dir)
    activity = ws.activity()
    return reports.tag_coverage_report(ws.users(), tags.personas_of(activity), tags.tiers_of(activity, ws.rules),
                                       tags.times_of(activity, ws.rules))


# Log reports -------------------------------------------------------------------

def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users and actions for every calendar day, including days without activity."""
    return reports.daily_active_users(workspace(spark, source_dir).log_dedup())


def daily_action_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions and users per day and raw action text."""
    return reports.daily_action_counts(workspace(spark, source_dir).log_dedup())


def user_last_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each acting user's first and last action time, action count and active days."""
    return reports.user_last_activity(workspace(spark, source_dir).log_dedup())


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event day, how many actions reached the collector late."""
    return reports.late_arrival_report(workspace(spark, source_dir).log_dedup())


def heavy_user_detection(spark: SparkSession, source_dir: str, threshold: float = 0.01) -> DataFrame:
    """Accounts producing at least ``threshold`` of all collected actions."""
    ws = workspace(spark, source_dir)
    return reports.heavy_user_detection(ws.log_dedup(), ws.raw.shop_users, threshold)


def action_date_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of the six months up to each acting user's last action day."""
    return actions.action_date_spine(workspace(spark, source_dir).raw.action_log)


# Fact reports ------------------------------------------------------------------

def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The action fact for a job that reads it once."""
    return workspace(spark, source_dir).action_fact(stage=False)


def category_action_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions, distinct users, purchases and total score per category."""
    return reports.category_action_summary(_fact(spark, source_dir))


def category_conversion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, how many viewing users also purchased."""
    return reports.category_conversion_rate(_fact(spark, source_dir))


def age_band_time_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions and users per age band and hour bucket."""
    return reports.age_band_time_distribution(_fact(spark, source_dir))


def ineligible_category_actions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, actions from users not eligible for it."""
    return reports.ineligible_category_actions(_fact(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most purchased products of each category."""
    return reports.top_products_per_category(_fact(spark, source_dir))


def repeat_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users who bought the same product more than once."""
    return reports.repeat_purchases(_fact(spark, source_dir))


def user_category_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's share of action score per category."""
    return reports.user_category_affinity(_fact(spark, source_dir))


def monthly_persona_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's persona scores month by month."""
    return reports.monthly_persona_trend(_fact(spark, source_dir))


def active_hours_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each user's actions inside the active hours of their profile."""
    ws = workspace(spark, source_dir)
    return reports.active_hours_adherence(ws.action_fact(), ws.canonical_users())


def tier_spend_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchaser's spend from catalogue prices beside their tier."""
    ws = workspace(spark, source_dir)
    fact = ws.action_fact()
    return reports.tier_spend_estimate(fact, ws.product_prices(), tags.tag_user_consumption(fact, ws.rules))


def tier_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasers and purchase-count range per consumption tier."""
    fact = workspace(spark, source_dir).action_fact()
    return reports.tier_distribution(tags.tag_user_consumption(fact), tags.purchaser_rank(fact))


def persona_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users tagged with each persona, overall and as their first persona."""
    return reports.persona_distribution(tags.ranked_personas(_fact(spark, source_dir)))


def persona_by_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persona tags per age band and gender."""
    ws = workspace(spark, source_dir)
    return reports.persona_by_demographics(tags.tag_user_type(ws.action_fact()), ws.canonical_users())


def wage_band_tier_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchasers per wage band and consumption tier."""
    ws = workspace(spark, source_dir)
    return reports.wage_band_tier_crosstab(tags.tag_user_consumption(ws.action_fact(), ws.rules),
                                           ws.canonical_users())


def visitor_time_by_city_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users per city tier and preferred visiting time."""
    ws = workspace(spark, source_dir)
    return reports.visitor_time_by_city_tier(tags.tag_user_time(ws.action_fact(), ws.rules), ws.canonical_users())


def city_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, mean wage, purchasers and purchases per city tier."""
    ws = workspace(spark, source_dir)
    fact = ws.action_fact()
    return reports.city_tier_summary(ws.canonical_users(), tags.tag_user_consumption(fact, ws.rules), fact)


def tag_change_report(spark: SparkSession, source_dir: str, cutoff: str = "2024-08-01 00:00:00") -> DataFrame:
    """Users whose tags change when actions arriving after ``cutoff`` are added."""
    ws = workspace(spark, source_dir)
    early = ws.raw.action_log.filter(F.col("recv_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    before = tags.all_tags(ws.action_fact_of(early), ws.rules)
    after = tags.all_tags(ws.action_fact(stage=False), ws.rules)
    return reports.tag_change_report(before, after)


def profile_tag_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's tags on the first of each month, as stretches of time; written as ``profile_tag_history``."""
    ws = workspace(spark, source_dir)
    return history.monthly_tag_history(ws.timed_fact(), f"{output_folder(spark, source_dir)}/profile_tag_history", ws.rules)


def persona_transition_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How users' first persona moves from each month to the next."""
    return reports.persona_transition_report(reports.monthly_persona_trend(_fact(spark, source_dir)))


def rule_change_report(spark: SparkSession, source_dir: str, rules: R.ProfileRules = R.GAP_FREE_RULES) -> DataFrame:
    """Users whose age band or active hours change under ``rules``, and how many of their actions fit before and after."""
    ws = workspace(spark, source_dir)
    return reports.rule_change_report(ws.action_fact(stage=False), ws.canonical_users(), ws.rules, rules)


# Audiences and sales -----------------------------------------------------------

def audience_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users in every audience that persona, consumption tier and visiting time can select."""
    ws = workspace(spark, source_dir)
    activity = ws.activity()
    return audiences.audience_sizes(ws.users(), tags.personas_of(activity), tags.tiers_of(activity, ws.rules),
                                    tags.times_of(activity, ws.rules))


def campaign_groups(spark: SparkSession, source_dir: str, control_percent: int = 10, seed: int = R.DEFAULT_SEED) -> DataFrame:
    """All users split into a campaign and a control group with alike tags."""
    ws = workspace(spark, source_dir)
    activity = ws.activity()
    return audiences.campaign_groups(ws.users(), tags.personas_of(activity), tags.tiers_of(activity, ws.rules),
                                     tags.times_of(activity, ws.rules), control_percent, seed)


def purchase_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each purchase with the user's last earlier view, favourite, share or recommendation of the product."""
    ws = workspace(spark, source_dir)
    return attribution.purchase_last_touch(ws.raw.action_log, ws.rules)


def products_bought_together(spark: SparkSession, source_dir: str, min_support: float = 0.001) -> DataFrame:
    """Pairs of products that at least ``min_support`` of all purchasers bought both, with the strength of each link."""
    return baskets.products_bought_together(_fact(spark, source_dir), min_support)


def user_keyword_interests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's ten title words of highest score."""
    ws = workspace(spark, source_dir)
    return interests.user_keyword_interests(ws.action_fact(stage=False), ws.product_words(stage=False))


def user_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Of the users who first acted in each month, how many are active in every later month."""
    return retention.user_retention_cohorts(workspace(spark, source_dir).raw.action_log)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchaser scored by how recently, how often and for how much they bought."""
    ws = workspace(spark, source_dir)
    return sales.rfm_scores(ws.action_fact(stage=False), ws.product_prices())


def monthly_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases, buyers and revenue per month and category, with totals."""
    ws = workspace(spark, source_dir)
    return sales.monthly_sales_report(ws.timed_fact(), catalog.catalog_with_fetch(ws.judged_cards()))


def price_drop_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users whose favourited and not yet bought products are listed cheaper now."""
    ws = workspace(spark, source_dir)
    return sales.price_drop_alerts(ws.timed_fact(), catalog.catalog_with_fetch(ws.judged_cards()))


# Approximate -------------------------------------------------------------------

def approx_distinct_users_per_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct users acting on each product."""
    return approx.approx_distinct_users_per_product(_fact(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active users per event day."""
    return approx.approx_daily_active_users(workspace(spark, source_dir).raw.action_log)


def approx_distinct_words_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated title vocabulary size per category."""
    return approx.approx_distinct_words_per_category(workspace(spark, source_dir).product_words())


def approx_purchase_count_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated quantiles of purchase counts among purchasers."""
    return approx.approx_count_quantiles(tags.purchase_counts(_fact(spark, source_dir)))


def approx_top_products(spark: SparkSession, source_dir: str, support: float = 0.001) -> DataFrame:
    """Products drawing at least ``support`` of all actions, with their counts."""
    return approx.frequent_products(_fact(spark, source_dir), support)


# Files and publishing ------------------------------------------------------------

def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users written as headed quoted CSV and read back with the declared schema."""
    path = f"{output_folder(spark, source_dir)}/csv/shop_users"
    write_csv(workspace(spark, source_dir).raw.shop_users.select(*schemas.SHOP_USERS.fieldNames()), path)
    return read_csv_typed(spark, path, schemas.SHOP_USERS)


def csv_scan_inferred(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue exported as CSV and read back with inferred types."""
    path = f"{output_folder(spark, source_dir)}/csv/product_info_export"
    write_csv(workspace(spark, source_dir).catalog(), path)
    return read_csv_inferred(spark, path)


def profile_publish(spark: SparkSession, source_dir: str, database: publish.DatabaseTarget | None = None,
                    files_root: str | None = None) -> DataFrame:
    """Build and publish base tables, read the published actions back, compute and publish the tags.

    Without arguments the database is a folder of parquet tables and the CSV
    folders sit under the session's output folder.
    """
    root = output_folder(spark, source_dir)
    database = database or publish.DatabaseTarget(folder=f"{root}/database")
    return publish.profile_publish(workspace(spark, source_dir), database, files_root or f"{root}/files")


def profile_from_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the input tables as headed CSV files and run the whole profiling job on these files alone."""
    exported = f"{output_folder(spark, source_dir)}/csv_inputs"
    workspace(spark, source_dir).raw.export_csv(exported)
    return profile_publish(spark, exported)


def publish_audit(spark: SparkSession, source_dir: str, database: publish.DatabaseTarget | None = None,
                  files_root: str | None = None) -> DataFrame:
    """Missing and stale rows of every table that ``profile_publish`` published, against what it would publish now."""
    root = output_folder(spark, source_dir)
    return audit.audit(workspace(spark, source_dir), database or publish.DatabaseTarget(folder=f"{root}/database"),
                       files_root or f"{root}/files")


def profile_erase_users(spark: SparkSession, source_dir: str, user_ids: DataFrame | None = None,
                        database: publish.DatabaseTarget | None = None, files_root: str | None = None) -> DataFrame:
    """Remove users from every published table; by default the accounts that ``heavy_user_detection`` finds."""
    ws, root = workspace(spark, source_dir), output_folder(spark, source_dir)
    return audit.erase_users(spark, user_ids or heavy_user_detection(spark, source_dir),
                             database or publish.DatabaseTarget(folder=f"{root}/database"),
                             files_root or f"{root}/files", ws.rules)


# Single operators over the whole tables ------------------------------------------
# Each shows one step of the pipelines above on its own, for inspection and tests.

def listing_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product card of every stored page, as extracted: title, link, price text."""
    return listing_cards(workspace(spark, source_dir).raw.listing_pages)


def stopword_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop words read from a UTF-8 text file, one stripped entry per line, with how many title
    word occurrences of the catalogue each one removes."""
    ws = workspace(spark, source_dir)
    path = f"{output_folder(spark, source_dir)}/text/stop_words"
    ws.raw.stop_words.select("word").write.mode("overwrite").text(path)
    scanned = (read_lines(spark, path).select(text_fn.stopword_clean(F.col("word")).alias("word"))
               .filter(F.length("word") > 0).distinct())
    title_words = (words.segmented_titles(ws.catalog(), ws.raw.seg_dict)
                   .select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("removed")))
    return (scanned.join(title_words, "word", "left")
            .select("word", F.coalesce("removed", F.lit(0)).alias("removed")))


def csv_scan_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The catalogue written as CSV and read back with its declared schema."""
    path = f"{output_folder(spark, source_dir)}/csv/product_info"
    write_csv(workspace(spark, source_dir).catalog(), path)
    return read_csv_typed(spark, path, schemas.PRODUCT_INFO)


def csv_sink_quoted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user table written as quoted CSV, its category list printed, and read back."""
    path = f"{output_folder(spark, source_dir)}/csv/user_info"
    write_csv(workspace(spark, source_dir).users(), path)
    return read_csv_typed(spark, path, schemas.USER_INFO_FLAT)


def csv_sink_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product table, then the action table, written to one folder; only the second remains."""
    ws = workspace(spark, source_dir)
    path = f"{output_folder(spark, source_dir)}/csv/overwrite_target"
    write_csv(ws.catalog(), path)
    write_csv(ws.action_fact(stage=False), path)
    return read_csv_typed(spark, path, schemas.ACTION_INFO)


def jdbc_sink_overwrite(spark: SparkSession, source_dir: str,
                        database: publish.DatabaseTarget | None = None) -> DataFrame:
    """The raw users, then the enriched user table, published to one database table; only the
    second write remains."""
    ws = workspace(spark, source_dir)
    database = database or publish.DatabaseTarget(folder=f"{output_folder(spark, source_dir)}/database_overwrite")
    database.write(ws.raw.shop_users, "user_info")
    database.write(ws.users(), "user_info")
    return database.read(spark, "user_info")


def view_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published CSV folders read back as views, then summed persona scores in SQL."""
    root = f"{output_folder(spark, source_dir)}/files_view"
    ws = workspace(spark, source_dir)
    write_csv(ws.action_fact(), f"{root}/action_info")
    write_csv(ws.catalog(), f"{root}/product_info")
    write_csv(ws.product_words(), f"{root}/product_word_info")
    publish.read_published_folders(spark, root)
    return spark.sql("SELECT user_id, user_type, CAST(sum(action_score) AS BIGINT) AS score "
                     "FROM action_info GROUP BY user_id, user_type")


def user_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw users that pass validation, with age and wage as integers."""
    return workspace(spark, source_dir).users().select(*users.RAW_USER_COLUMNS)


def user_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age band of every valid user record."""
    return workspace(spark, source_dir).users().select("user_id", "user_age", "user_age_flag")


def user_active_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active start and end hour of every valid user record."""
    return workspace(spark, source_dir).users().select("user_id", "user_age", "user_action_start",
                                                        "user_action_end")


def user_wage_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wage band of every valid user record."""
    return workspace(spark, source_dir).users().select("user_id", "user_wage", "user_wage_flag")


def user_eligible_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category each valid user qualifies for, in category order, before sampling."""
    u = workspace(spark, source_dir).users()
    return u.select("user_id", "user_age", "user_gender", "user_wage",
                    user_fn.eligible_categories(F.col("user_age"), F.col("user_gender"), F.col("user_wage"))
                    .alias("eligible"))


def interest_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each valid user's eligible categories and the repeatable sample of four taken from them."""
    u = workspace(spark, source_dir).users()
    return u.select("user_id", "user_age", "user_gender", "user_wage",
                    user_fn.eligible_categories(F.col("user_age"), F.col("user_gender"), F.col("user_wage"))
                    .alias("eligible"), "product_type_list")


def product_required_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards that have a title, a link, a parsable price and a category."""
    judged = workspace(spark, source_dir).judged_cards()
    return judged.filter(F.col("reason").isNull() | (F.col("reason") == "second_hand")).select(
        "fetch_id", "card_no", "title", "link", "product_price", "product_type")


def product_keyword_exclude(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards whose title holds no second-hand keyword."""
    judged = workspace(spark, source_dir).judged_cards()
    return judged.filter(~text_fn.contains_any(F.col("title"), R.SECOND_HAND_KEYWORDS)).select(
        "fetch_id", "card_no", "title")


def category_persona_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept cards with the persona of their category."""
    return catalog.catalog_from_judged(workspace(spark, source_dir).judged_cards()).select(
        "product_id", "product_type", "user_type")


def title_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extracted titles with line breaks deleted."""
    cards = listing_cards(workspace(spark, source_dir).raw.listing_pages)
    return cards.select("fetch_id", "card_no", F.col("title").alias("raw_title"),
                        text_fn.title_clean(F.col("title")).alias("title"))


def price_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card price texts and their parsed values (null when not a decimal number)."""
    judged = workspace(spark, source_dir).judged_cards()
    return judged.select("fetch_id", "card_no", "price_text", "product_price")


def product_id_from_url(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card links and the product ids derived from them."""
    judged = workspace(spark, source_dir).judged_cards()
    return judged.filter(F.col("link").isNotNull()).select(
        "fetch_id", "card_no", "link", text_fn.product_id_from_url(F.col("link")).alias("product_id"))


def han_text_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue titles with every character outside U+4E00-U+9FA5 deleted."""
    return workspace(spark, source_dir).catalog().select(
        "product_id", "product_name", text_fn.han_only(F.col("product_name")).alias("normalized"))


def title_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalogue row's normalised title and its words by forward longest match."""
    ws = workspace(spark, source_dir)
    return words.segmented_titles(ws.catalog(), ws.raw.seg_dict).select(
        "product_id", "product_name", "norm", "words")


def stopword_remove(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kept card's title words with stop words dropped, order and repeats kept."""
    ws = workspace(spark, source_dir)
    kept = (ws.judged_cards().filter(F.col("reason").isNull())
            .select("fetch_id", "card_no", F.col("title").alias("product_name")))
    seg = words.segmented_titles(kept, ws.raw.seg_dict)
    exploded = seg.select("fetch_id", "card_no", F.posexplode("words").alias("pos", "word"))
    remaining = exploded.join(words.stop_word_set(ws.raw.stop_words), "word", "left_anti")
    gathered = (remaining.groupBy("fetch_id", "card_no")
                .agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("__w")))
    return (seg.join(gathered, ["fetch_id", "card_no"], "left")
            .select("fetch_id", "card_no", "product_name",
                    F.coalesce(F.transform("__w", lambda x: x["word"]), F.array().cast("array<string>"))
                    .alias("words")))


def word_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per remaining title word occurrence; titles without words give none."""
    return workspace(spark, source_dir).product_words()


def action_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight of every deduplicated log row's action; unknown actions get null."""
    return workspace(spark, source_dir).log_dedup().select(
        "log_id", "action", action_fn.action_score(F.col("action")).alias("action_score"))


def action_hour_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hour-of-day bucket of every deduplicated log row."""
    return workspace(spark, source_dir).log_dedup().select(
        "log_id", "ts", action_fn.hour_bucket(F.col("ts")).alias("action_range"))


def action_time_format(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event time of every deduplicated log row as 'yyyy-MM-dd HH:mm'."""
    return workspace(spark, source_dir).log_dedup().select(
        "log_id", "ts", action_fn.action_time_text(F.col("ts")).alias("action_time"))


def purchase_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Action fact rows that are purchases."""
    return _fact(spark, source_dir).filter(F.col("action") == R.PURCHASE)


def purchase_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per purchaser."""
    return tags.purchase_counts(_fact(spark, source_dir))


def time_bucket_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Actions per user and hour bucket."""
    return tags.time_bucket_counts(_fact(spark, source_dir))


def purchaser_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: the number of purchasers, null when there are none."""
    purchasers = tags.purchase_counts(_fact(spark, source_dir)).agg(F.count(F.lit(1)).alias("n"))
    return purchasers.select(F.nullif("n", F.lit(0)).alias("purchasers"))


def rank_total_cross_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every ranked purchaser with the number of purchasers attached."""
    return tags.purchaser_rank(_fact(spark, source_dir), with_total=True)


def rank_tier_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranked purchasers with the purchaser total and their consumption tier."""
    ranked = tags.purchaser_rank(_fact(spark, source_dir), with_total=True)
    return ranked.withColumn("user_sale_type", action_fn.tier_label(F.col("purchase_rank"), F.col("purchasers")))


def top_k_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's three best personas with score and position."""
    return tags.ranked_personas(_fact(spark, source_dir))


def modal_time_bucket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's most frequent hour bucket (ties to the smallest, null last)."""
    counts = tags.time_bucket_counts(_fact(spark, source_dir))
    return first_per_group(counts, ["user_id"], [F.col("counts").desc(), F.col("action_range").asc_nulls_last()])


def visitor_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's modal hour bucket and its visitor label."""
    modal = modal_time_bucket(spark, source_dir)
    return modal.select("user_id", "action_range", action_fn.visitor_label(F.col("action_range")).alias("user_time_type"))


# Models --------------------------------------------------------------------------

def title_category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category predicted from title words for held-out products (ids ending in 0 or 1).

    Trains naive Bayes on the other products and saves the fitted pipeline under
    the output folder (``models/title_classifier``) for later scoring.
    """
    product_words = workspace(spark, source_dir).product_words()
    model = models.fit_title_classifier(models.product_word_bags(product_words))
    model.write().overwrite().save(f"{output_folder(spark, source_dir)}/models/title_classifier")
    return models.predict_categories(model, product_words)


def cold_start_persona_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """First persona predicted for users without actions from age, gender, wage and city tier.

    Trained on users with actions and their first persona; the fitted pipeline is
    saved under the output folder (``models/cold_start_persona``).
    """
    ws = workspace(spark, source_dir)
    fact = ws.action_fact()
    model = models.fit_cold_start(ws.canonical_users(), models.first_personas(fact), ws.rules.seed)
    model.write().overwrite().save(f"{output_folder(spark, source_dir)}/models/cold_start_persona")
    return models.predict_cold_start(model, ws.canonical_users(), fact)


def purchase_propensity_model(spark: SparkSession, source_dir: str, month: str = "2024-08") -> DataFrame:
    """How likely each earlier user is to purchase in ``month``, learned from the months before it.

    The fitted pipeline is saved under the output folder (``models/purchase_propensity``).
    """
    monthly = stage(propensity.monthly_behaviour(_fact(spark, source_dir)), "monthly-behaviour")
    target = int(month[:4]) * 12 + int(month[5:7]) - 1
    model = propensity.fit(monthly, target)
    if model:
        model.write().overwrite().save(f"{output_folder(spark, source_dir)}/models/purchase_propensity")
    return propensity.predict(model, monthly, target)


def action_score_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products per user that they never acted on, from ALS over summed action scores."""
    return models.recommend_unseen(_fact(spark, source_dir))


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means segments of users by their category score shares."""
    ws = workspace(spark, source_dir)
    categories = [name for _, name, _ in sorted(ws.rules.categories)]
    return models.segment_users(ws.action_fact(), categories, seed=ws.rules.seed)


# Sessions ------------------------------------------------------------------------

def user_session_stats(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per acting user: visit sessions (actions closer than ``gap_minutes``), their count and length."""
    from .plans import sessions
    return sessions.user_session_stats(workspace(spark, source_dir).log_dedup(), gap_minutes)
