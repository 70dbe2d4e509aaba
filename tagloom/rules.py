"""Business rules as data: labels, bands and scores.

The label strings are output values; downstream consumers match on them, so
they are written out exactly as published.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

# Age bands: (label, lowest age, highest age, active start hour, active end hour).
# Ages outside every band (19, 25, 36, 46 and over 55) fall to OTHER_AGE_BAND.
AGE_BANDS: tuple[tuple[str, int | None, int, int, int], ...] = (
    ("青少年", None, 18, 10, 19),
    ("青年", 20, 24, 10, 22),
    ("中青年", 26, 35, 5, 23),
    ("中年", 37, 45, 0, 23),
    ("中老年", 47, 55, 10, 21),
)
OTHER_AGE_BAND: tuple[str, int, int] = ("老年", 10, 19)

# Wage bands: (label, highest wage inclusive); above the last bound is HIGH_WAGE_BAND.
WAGE_BANDS: tuple[tuple[str, int], ...] = (
    ("低收入人群", 5199),
    ("普通收入人群", 6500),
    ("中收入人群", 10000),
)
HIGH_WAGE_BAND = "高收入人群"

# The product categories in their fixed order, with the persona of each.
CATEGORIES: tuple[tuple[int, str, str], ...] = (
    (0, "时尚服装", "时尚达人"),
    (1, "美食", "饮食男女"),
    (2, "娱乐", "娱乐至上"),
    (3, "宝妈", "全职宝妈"),
    (4, "程序", "IT精英"),
    (5, "退休礼物", "功成退休"),
    (6, "影视", "影视星迷"),
    (7, "健身", "健身达人"),
)

MALE = "男"
FEMALE = "女"


@dataclass(frozen=True)
class Eligibility:
    """Whom a category is open to; limits left out don't apply.

    ``oldest_by_gender`` replaces ``oldest`` for single genders, with None for those the category is closed to.
    """

    youngest: int | None = None
    oldest: int | None = None
    oldest_by_gender: tuple[tuple[str, int | None], ...] = ()
    least_wage: int | None = None


# Categories that aren't listed are open to nobody.
ELIGIBILITY: tuple[tuple[str, Eligibility], ...] = (
    ("时尚服装", Eligibility(oldest=49)),
    ("美食", Eligibility()),
    ("娱乐", Eligibility(oldest=49)),
    ("宝妈", Eligibility(oldest=49, oldest_by_gender=((MALE, None), (FEMALE, 35)))),
    ("程序", Eligibility(oldest=49, least_wage=6000)),
    ("退休礼物", Eligibility(youngest=50)),
    ("影视", Eligibility()),
    ("健身", Eligibility(oldest=49)),
)

# Action weights.
ACTION_SCORES: tuple[tuple[str, int], ...] = (
    ("浏览", 1),
    ("收藏", 2),
    ("分享", 3),
    ("推荐", 4),
    ("购买", 5),
)
VIEW = "浏览"
FAVOURITE = "收藏"
PURCHASE = "购买"

# Hour-of-day buckets: (label, first hour, last hour) and the visitor label of each.
HOUR_BUCKETS: tuple[tuple[str, int, int], ...] = (
    ("00~08时", 0, 8),
    ("08~13时", 9, 13),
    ("13-20时", 14, 20),
    ("20-23时", 21, 23),
)
VISITOR_LABELS: tuple[tuple[str, str], ...] = (
    ("00~08时", "凌晨访客"),
    ("08~13时", "上午访客"),
    ("13-20时", "下午访客"),
)
OTHER_VISITOR_LABEL = "晚上访客"

# Consumption tiers: (label, share of purchasers in percent); the rest is OTHER_TIER.
TIERS: tuple[tuple[str, int], ...] = (
    ("鲸鱼", 10),
    ("海豚", 30),
    ("虾米", 50),
)
OTHER_TIER = "普通"

# Title keywords that mark second-hand goods, which the catalogue leaves out.
SECOND_HAND_KEYWORDS: tuple[str, ...] = ("二手", "拍拍")

# Product links look like https://item.example.com/<id>.html.
ITEM_URL_PREFIX = "https://item.example.com/"
ITEM_URL_SUFFIX = ".html"
REVIEW_URL_TEMPLATE = (
    "https://review.example.com/comment/productPageComments.action"
    "?productId={}&score=0&sortType=5&page=0&pageSize=10"
)

# Listing-page markup: card class token, title and price containers.
CARD_CLASS_TOKEN = "gl-item"
NAME_DIV_CLASS = "p-name p-name-type-2"
PRICE_DIV_CLASS = "p-price"

# Characters kept for title segmentation: the CJK unified ideographs U+4E00-U+9FA5.
HAN_RANGE = ("一", "龥")

# Characters stripped from the edges of stop-word lines.
STOPWORD_EDGE_CHARS = " \t\r\n　"

INTEREST_SAMPLE_SIZE = 4
DEFAULT_SEED = 42


@dataclass(frozen=True)
class ProfileRules:
    """One bundle of rules; the module constants are the defaults."""

    age_bands: tuple = AGE_BANDS
    other_age_band: tuple = OTHER_AGE_BAND
    wage_bands: tuple = WAGE_BANDS
    high_wage_band: str = HIGH_WAGE_BAND
    categories: tuple = CATEGORIES
    action_scores: tuple = ACTION_SCORES
    hour_buckets: tuple = HOUR_BUCKETS
    visitor_labels: tuple = VISITOR_LABELS
    other_visitor_label: str = OTHER_VISITOR_LABEL
    tiers: tuple = TIERS
    other_tier: str = OTHER_TIER
    second_hand_keywords: tuple = SECOND_HAND_KEYWORDS
    eligibility: tuple = ELIGIBILITY
    interest_sample_size: int = INTEREST_SAMPLE_SIZE
    seed: int = DEFAULT_SEED

    @classmethod
    def from_json(cls, text: str) -> ProfileRules:
        """The default rules with the fields of a JSON object in place of theirs.

        ``{"age_bands": [["青少年", null, 18, 10, 19], ...], "eligibility": [["美食", {"youngest": 18}]]}``
        """
        def fixed(value):
            return tuple(map(fixed, value)) if isinstance(value, list) else value

        given = json.loads(text)
        if "eligibility" in given:
            given["eligibility"] = [[name, Eligibility(**{k: fixed(v) for k, v in limits.items()})]
                                    for name, limits in given["eligibility"]]
        return cls(**{name: fixed(value) for name, value in given.items()})


DEFAULT_RULES = ProfileRules()

# Without gaps: ages between two bands belong to the older one.
GAP_FREE_AGE_BANDS: tuple[tuple[str, int | None, int, int, int], ...] = (
    ("青少年", None, 18, 10, 19),
    ("青年", 19, 24, 10, 22),
    ("中青年", 25, 35, 5, 23),
    ("中年", 36, 45, 0, 23),
    ("中老年", 46, 55, 10, 21),
)
GAP_FREE_RULES = ProfileRules(age_bands=GAP_FREE_AGE_BANDS)
