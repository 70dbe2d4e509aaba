"""Audiences: how many users any choice of tags selects, and which of them to hold back from a campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import rules as R
from ..operators.ranking import global_rank
from . import tags as TG


def audience_sizes(users: DataFrame, personas: DataFrame, tiers: DataFrame, times: DataFrame) -> DataFrame:
    """Users of every audience that names a persona, a consumption tier and a visiting time, or leaves some open.

    A user can hold several personas and may lack any kind of tag; open is null. Users with the same tags are counted
    first, so only the few different sets of tags are spread over their audiences, and no user counts twice in one.
    """
    held = personas.groupBy("user_id").agg(F.array_sort(F.collect_set("user_type")).alias("personas"))
    profiles = (users.select("user_id").distinct().join(held, "user_id", "left").join(tiers, "user_id", "left")
                .join(times, "user_id", "left")
                .groupBy("personas", "user_sale_type", "user_time_type").agg(F.count(F.lit(1)).alias("n")))

    def or_open(tags, name: str):
        """Each tag of the list and null; lists of structs, since exploding must keep the null."""
        return F.explode(F.transform(F.array_append(tags, F.lit(None).cast("string")), lambda t: F.struct(t.alias(name))))

    def single(name: str):
        return F.when(F.col(name).isNull(), F.array().cast("array<string>")).otherwise(F.array(name))

    spread = (profiles
              .select(or_open(F.coalesce("personas", F.array().cast("array<string>")), "user_type").alias("p"),
                      "user_sale_type", "user_time_type", "n")
              .select("p", or_open(single("user_sale_type"), "user_sale_type").alias("s"), "user_time_type", "n")
              .select("p", "s", or_open(single("user_time_type"), "user_time_type").alias("t"), "n"))
    return (spread.groupBy("p.user_type", "s.user_sale_type", "t.user_time_type")
            .agg(F.sum("n").cast("long").alias("users")))


def campaign_groups(users: DataFrame, ranked_personas: DataFrame, tiers: DataFrame, times: DataFrame,
                    control_percent: int = 10, seed: int = R.DEFAULT_SEED) -> DataFrame:
    """Every user with their first persona, tier and visiting time, and 'control' or 'campaign'.

    Users are numbered by their tags and, among equal tags, in a random order that depends only on ``seed``.
    Taking users at even distances along these numbers gives every set of tags its share of the
    control group, to within one user, and the group as a whole its exact size (halves are rounded up).
    """
    first = ranked_personas.filter("position = 1").select("user_id", F.col("user_type").alias("first_persona"))
    tagged = (users.select("user_id").distinct().join(first, "user_id", "left").join(tiers, "user_id", "left")
              .join(times, "user_id", "left"))
    tags = ["first_persona", "user_sale_type", "user_time_type"]
    drawn = tagged.withColumn("__draw", F.sha2(F.concat_ws("|", F.lit(seed), "user_id"), 256))
    numbered = global_rank(drawn, [*[F.col(t).asc() for t in tags], F.col("__draw").asc(), F.col("user_id").asc()], "__n")

    def controls(until):
        return F.floor((until * control_percent + 50) / 100)

    is_control = controls(F.col("__n")) > controls(F.col("__n") - 1)
    return numbered.select("user_id", *tags, F.when(is_control, "control").otherwise("campaign").alias("campaign_group"))


# Reference SQL (DuckDB) over the action fact.
AUDIENCE_SIZES_BODY = f"""
, everyone AS (SELECT DISTINCT user_id FROM user_info),
held AS (
  SELECT u.user_id, p.user_type, s.user_sale_type, t.user_time_type
  FROM everyone u LEFT JOIN ({TG.TAG_USER_TYPE_BODY}) p USING (user_id) LEFT JOIN ({TG.TAG_USER_CONSUMPTION_BODY}) s USING (user_id)
  LEFT JOIN ({TG.TAG_USER_TIME_BODY}) t USING (user_id))
SELECT CASE WHEN gp = 0 THEN user_type END AS user_type, CASE WHEN gs = 0 THEN user_sale_type END AS user_sale_type,
       CASE WHEN gt = 0 THEN user_time_type END AS user_time_type, users
FROM (SELECT user_type, user_sale_type, user_time_type, count(DISTINCT user_id) AS users,
             grouping(user_type) AS gp, grouping(user_sale_type) AS gs, grouping(user_time_type) AS gt
      FROM held GROUP BY CUBE (user_type, user_sale_type, user_time_type))
WHERE (gp = 1 OR user_type IS NOT NULL) AND (gs = 1 OR user_sale_type IS NOT NULL)
  AND (gt = 1 OR user_time_type IS NOT NULL)"""
