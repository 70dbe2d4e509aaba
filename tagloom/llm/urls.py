"""URL filters: fixed rules first, a learned classifier for the rest.

A rule names a host and the start of a path. URLs that no rule decides are judged by
gradient-boosted trees on the look of the URL alone: lengths, depth, share of digits, entropy,
parameters, and how the labelled URLs with the same host ending were judged.
"""

from __future__ import annotations

import string

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage

ALLOW, BLOCK = "allow", "block"
# The classifier learns from about this many labelled URLs at most, chosen by a hash of the URL.
TRAINING_URLS = 200_000
TREES = 20
DEPTH = 4
# Labelled URLs that a host ending needs before its own share of blocked ones outweighs the overall share.
PRIOR_URLS = 20
FEATURES = ["url_length", "host_length", "path_length", "depth", "host_labels", "digits", "host_digits", "entropy",
            "parameters", "hyphens", "last_number", "ending_urls", "ending_blocked"]


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (host/path-start to verdict) that fits the columns host and path, and its verdict.

    A rule fits its host and all subdomains. Both are null where no rule fits.
    """
    name = verdict = F.lit(None).cast("string")
    for rule, decision in sorted(rules.items(), key=lambda item: len(item[0])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((F.col("host") == rule_host) | F.col("host").endswith(f".{rule_host}")) & \
            F.col("path").startswith(slash + rest)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _share(part: Column, pattern: str) -> Column:
    return F.regexp_count(part, F.lit(pattern)) / F.greatest(F.char_length(part), F.lit(1))


def _entropy(part: Column) -> Column:
    """Bits for each character."""
    size = F.char_length(part)
    return F.aggregate(
        F.array_distinct(F.regexp_extract_all(part, F.lit("(?s)."), F.lit(0))), F.lit(0.0),
        lambda total, char: total - (size - F.char_length(F.replace(part, char, F.lit("")))) / size
        * F.log2((size - F.char_length(F.replace(part, char, F.lit("")))) / size))


def _described(urls: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with their lexical features and the ending of the host."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    number = F.regexp_extract("path", r"(\d{1,12})\D*$", 1)
    return urls.select(
        "*",
        F.char_length(url).alias("url_length"), F.char_length("host").alias("host_length"),
        F.char_length("path").alias("path_length"),
        F.regexp_count("path", F.lit("/[^/]")).alias("depth"),
        F.regexp_count("host", F.lit("[^.]+")).alias("host_labels"),
        _share(url, r"\d").alias("digits"), _share(F.col("host"), r"\d").alias("host_digits"),
        _entropy(url).alias("entropy"),
        F.regexp_count(query, F.lit("[^&]+")).alias("parameters"),
        F.regexp_count("host", F.lit("-")).alias("hyphens"),
        F.log1p(F.coalesce(F.when(number != "", number.cast("double")), F.lit(0.0))).alias("last_number"),
        F.regexp_extract("host", r"([^.]*\.?[^.]*)$", 1).alias("ending"))


def _with_endings(described: DataFrame, endings: DataFrame, blocked: float) -> DataFrame:
    return described.join(endings, "ending", "left").withColumns({
        "ending_urls": F.log1p(F.coalesce("ending_urls", F.lit(0))),
        "ending_blocked": F.coalesce("ending_blocked", F.lit(blocked))})


def train(labelled: DataFrame) -> tuple[PipelineModel, DataFrame, float]:
    """A classifier for ``labelled`` (url, host, path, blocked), the statistics of host endings and the share blocked.

    Both kinds of URLs must occur.
    """
    described = stage(_described(labelled), "labelled-urls")
    total, blocked = described.agg(F.count("*"), F.avg(F.col("blocked").cast("double"))).first()
    endings = stage(described.groupBy("ending").agg(
        F.count("*").alias("ending_urls"),
        ((F.sum(F.col("blocked").cast("double")) + PRIOR_URLS * blocked) / (F.count("*") + PRIOR_URLS))
        .alias("ending_blocked")), "host-endings")
    every = -(-total // TRAINING_URLS)
    chosen = described.filter(F.pmod(F.xxhash64("url"), F.lit(every)) == 0)
    sample = stage(_with_endings(chosen, endings, blocked).select(
        F.col("blocked").cast("double").alias("label"), *[F.col(f).cast("double").alias(f) for f in FEATURES]),
        "url-training-rows")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(assembler.transform(sample))
    return PipelineModel([assembler, trees]), endings, blocked


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """page_id, host, path, rule and verdict (allow or block) for every row of ``pages`` (page_id, url).

    The URLs that rules decide are the labelled ones from which the classifier learns. If those are all
    allowed or all blocked, or there are none, the rest is judged the same way, or allowed. Null and empty URLs,
    and those without ://, have an empty host and path. Repeated rows are judged alike; no rows give no rows.
    """
    split = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, verdict = longest_rule(rules)
    ruled = stage(split.select("*", rule.alias("rule"), verdict.alias("verdict")), "ruled-urls")
    decided = ruled.filter("verdict is not null")
    kinds = [r[0] for r in decided.select("verdict").distinct().collect()]
    if len(kinds) < 2:
        return ruled.select("page_id", "host", "path", "rule",
                            F.coalesce("verdict", F.lit(kinds[0] if kinds else ALLOW)).alias("verdict"))
    model, endings, blocked = train(decided.select("url", "host", "path", (F.col("verdict") == BLOCK).alias("blocked")))
    rest = _with_endings(_described(ruled.filter("verdict is null")), endings, blocked)
    judged = model.transform(rest.withColumns({f: F.col(f).cast("double") for f in FEATURES}))
    return decided.select("page_id", "host", "path", "rule", "verdict").unionByName(judged.select(
        "page_id", "host", "path", "rule",
        F.when(F.col("prediction") > 0, F.lit(BLOCK)).otherwise(F.lit(ALLOW)).alias("verdict")))
