"""Attribution: which earlier action led to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..operators.asof import latest_before


def purchase_last_touch(log: DataFrame, rules: R.ProfileRules = R.DEFAULT_RULES) -> DataFrame:
    """Each purchase with the user's latest earlier action of another kind on the same product.

    Event time decides; equal times go to the greatest log_id. Rows without user, product or time take
    no part. Copies of a log row count once: purchases are deduplicated, and a repeated touch changes nothing.
    """
    complete = log.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("ts").isNotNull())
    purchases = (complete.filter(F.col("action") == R.PURCHASE).select("log_id", "user_id", "product_id", "ts")
                 .distinct())
    touches = (complete.filter(F.col("action").isin([a for a, _ in rules.action_scores if a != R.PURCHASE]))
               .select("user_id", "product_id", "ts", "log_id", "action"))
    return latest_before(purchases, touches, ["user_id", "product_id"], "ts", "log_id", prefix="touch_").select(
        "log_id", "user_id", "product_id", "ts", "touch_log_id", "touch_action", "touch_ts")


# Reference SQL (DuckDB) over the raw log.
PURCHASE_LAST_TOUCH_SQL = """
WITH l AS (
  SELECT DISTINCT ON (log_id) log_id, user_id, product_id, action, ts FROM action_log
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL),
touch AS (SELECT * FROM l WHERE action IN ('浏览', '收藏', '分享', '推荐'))
SELECT p.log_id, p.user_id, p.product_id, p.ts, t.log_id AS touch_log_id, t.action AS touch_action, t.ts AS touch_ts
FROM l p LEFT JOIN touch t ON t.user_id = p.user_id AND t.product_id = p.product_id AND t.ts < p.ts
WHERE p.action = '购买'
QUALIFY row_number() OVER (PARTITION BY p.log_id ORDER BY t.ts DESC NULLS LAST, t.log_id DESC) = 1"""
