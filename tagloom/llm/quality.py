"""Quality rules: reject documents whose text statistics are far from those of their language and source.

Fixed rules first reject very short and very repetitive texts. For the rest, each group
of documents (language and source) gets a centre and a covariance by the minimum
covariance determinant: start from medians and quartile ranges, then repeatedly keep the
closest three quarters of the group and estimate from those alone, so junk
can't widen the picture of normal text. A document is rejected when its Mahalanobis
distance from the centre is beyond a limit. Groups too small for an estimate of their own are
judged by that of all documents in their language, or of all documents if the language is small too.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SHARE = 0.75
STEPS = 3
MIN_GROUP = 50
# Of normally distributed texts one in 100,000 lies farther out (chi-squared, five degrees of freedom).
MAX_SQUARED_DISTANCE = 30.86
# Variance of five normal variables over that of their closest three quarters.
CONSISTENCY = 1.41
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
# Spread that normal text may always have, however uniform a group is.
LEAST_SPREAD = {"log_words": 0.5, "word_length": 0.5, "symbols": 0.1, "repeated_lines": 0.15, "repeated_words": 0.15}
FEATURES = list(LEAST_SPREAD)


def _repeat_words() -> Column:
    """How many words lie in a window of WINDOW words that occurs twice or more (column ``hashes``)."""
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(WINDOW)])))
    return windows.alias("windows")


def _covered() -> Column:
    """Words under repeated windows: equal windows become neighbours by sorting, then their places are merged."""
    return F.expr(f"""
        aggregate(
          array_sort(transform(
            filter(sorted, (x, i) -> (i > 0 AND get(sorted, i - 1).h = x.h) OR get(sorted, i + 1).h <=> x.h),
            x -> x.i)),
          named_struct('n', 0L, 'end', 0),
          (s, i) -> named_struct('n', s.n + i + {WINDOW} - greatest(i, s.end), 'end', i + {WINDOW}),
          s -> s.n)""")


def text_statistics(documents: DataFrame, *carried: str) -> DataFrame:
    """Counts for every row of ``documents`` (doc_id, text, lang, source), which keep their names.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that equal an
    earlier one) and n_repeat_words. A null text has no words. Columns named in ``carried`` stay.
    """
    text = F.coalesce("text", F.lit(""))
    in_words = F.translate(text, SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    counted = documents.select(
        *carried, "doc_id", "lang", "source", hashes.alias("hashes"),
        F.char_length(in_words).cast("long").alias("word_chars"),
        F.char_length(F.translate(in_words, SYMBOLS, "")).alias("no_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))
    windowed = counted.select("*", _repeat_words())
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.when(repeats, F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    return (windowed.select("*", ordered.alias("sorted"))
            .select(*carried, "doc_id", "lang", "source", F.size("hashes").cast("long").alias("n_words"), "word_chars",
                    (F.col("word_chars") - F.col("no_symbols")).cast("long").alias("n_symbols"), "n_dup_lines",
                    F.coalesce(_covered(), F.lit(0)).cast("long").alias("n_repeat_words")))


def _features(counts: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return counts.select(
        "*",
        F.log1p("n_words").alias("log_words"),
        (F.col("word_chars") / words).alias("word_length"),
        F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / words).alias("repeated_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeated_words"))


def _squared_distance() -> Column:
    """Of FEATURES from the centre, after the whitening that a group's row holds as w_i_j."""
    total = F.lit(0.0)
    for i in range(len(FEATURES)):
        part = F.lit(0.0)
        for j in range(i + 1):
            part += F.col(f"w_{i}_{j}") * (F.col(FEATURES[j]) - F.col(f"centre_{j}"))
        total += part * part
    return total


def _pools(points: DataFrame) -> DataFrame:
    """For each language and source the ``pool`` whose estimate judges it, and those that it ``feeds``."""
    groups = stage(points.groupBy("lang", "source").agg(F.count("*").alias("n")), "quality-group-sizes")
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n_lang"), F.min("n").alias("least")).select(
        F.col("lang").alias("own_lang"), "n_lang", "least")
    everything_judges = F.lit(bool(languages.filter(F.col("n_lang") < MIN_GROUP).limit(1).count()))
    own, language, everything = (F.to_json(F.struct(F.lit(len(names)).alias("keys"), *names))
                                 for names in (["lang", "source"], ["lang"], []))
    large, large_language = F.col("n") >= MIN_GROUP, F.col("n_lang") >= MIN_GROUP
    feeds = F.array_compact(F.array(
        F.when(large, own), F.when(large_language & (F.col("least") < MIN_GROUP), language),
        F.when(everything_judges, everything)))
    return stage(groups.join(languages, F.col("lang").eqNullSafe(F.col("own_lang"))).select(
        "lang", "source", F.when(large, own).when(large_language, language).otherwise(everything).alias("pool"),
        feeds.alias("feeds")), "quality-pools")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    found = groups.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    return rows.join(found, rows.lang.eqNullSafe(found.group_lang) & rows.source.eqNullSafe(found.group_source)
                     ).drop("group_lang", "group_source")


def _start(points: DataFrame) -> DataFrame:
    """Medians as centres and quartile ranges as spreads."""
    quartiles = points.groupBy("pool").agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75], 1000).alias(name) for name in FEATURES])
    columns = []
    for i, name in enumerate(FEATURES):
        spread = F.greatest((F.get(name, 2) - F.get(name, 0)) / 1.349, F.lit(LEAST_SPREAD[name]))
        columns += [F.get(name, 1).alias(f"centre_{i}"), (1 / spread).alias(f"w_{i}_{i}")]
        columns += [F.lit(0.0).alias(f"w_{i}_{j}") for j in range(i)]
    return stage(quartiles.select("pool", *columns), "quality-groups")


def _estimate(points: DataFrame) -> DataFrame:
    """Centre and whitening (the inverse of the covariance's Cholesky factor) of each pool."""
    size = len(FEATURES)
    groups = points.groupBy("pool").agg(
        *[F.avg(name).alias(f"centre_{i}") for i, name in enumerate(FEATURES)],
        *[(F.covar_pop(FEATURES[i], FEATURES[j]) * CONSISTENCY
           + (LEAST_SPREAD[FEATURES[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}")
          for i in range(size) for j in range(i + 1)])
    for j in range(size):
        for i in range(j, size):
            rest = F.col(f"c_{i}_{j}")
            for k in range(j):
                rest -= F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            groups = groups.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in range(size):
        for i in range(j, size):
            rest = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                rest -= F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            groups = groups.withColumn(f"w_{i}_{j}", rest / F.col(f"l_{i}_{i}"))
    return stage(groups.select("pool", *[f"centre_{i}" for i in range(size)],
                               *[f"w_{i}_{j}" for i in range(size) for j in range(i + 1)]), "quality-groups")


def keep(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with all their columns; ids may be null or repeated.

    Texts are counted once for the estimates and again for the verdicts, so no copy of them is written or shuffled.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    rows = documents.select("doc_id", "text", "lang", "source", row.alias("row"))
    found = _estimates(_with_base(stage(_features(text_statistics(documents)), "text-statistics")))
    counts = _features(text_statistics(rows, "row"))
    # Otherwise the filter would move below the counts and repeat them for each place that it names them.
    once = counts.select(F.inline(F.array(F.struct(*counts.columns))))
    return _judged(_with_base(once), found, "row").filter("kept").select("row.*")


def _with_base(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (F.lit(100) * F.col("n_repeat_words") > F.lit(MAX_REPEATED_PERCENT) * F.col("n_words")))


def _estimates(counts: DataFrame) -> DataFrame:
    """The estimate that judges each language and source (``group_lang``, ``group_source``)."""
    points = counts.filter("NOT base_failed")
    pools = _pools(points)
    members = _with_group(points, pools.select("lang", "source", F.explode("feeds").alias("pool")))
    groups = _start(members)
    for _ in range(STEPS):
        near = members.join(groups, "pool").withColumn("distance", _squared_distance())
        limit = stage(near.groupBy("pool").agg(
            F.percentile_approx("distance", SHARE, 1000).alias("limit")), "quality-limits")
        groups = _estimate(near.join(limit, "pool").filter("distance <= limit"))
    return stage(pools.drop("feeds").join(groups, "pool").withColumnsRenamed(
        {"lang": "group_lang", "source": "group_source"}), "quality-estimates")


def _judged(counts: DataFrame, found: DataFrame, *carried: str) -> DataFrame:
    judged = counts.join(found, ~F.col("base_failed") & counts.lang.eqNullSafe(found.group_lang)
                         & counts.source.eqNullSafe(found.group_source), "left")
    distance = _squared_distance()
    return judged.select(*carried, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", distance.alias("distance"),
                         (~F.col("base_failed") & (distance <= MAX_SQUARED_DISTANCE)).alias("kept"))


def judge(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` (doc_id, text, lang, source) with its counts, base_failed, distance and kept.

    ``distance`` is the squared distance from the row's group, or from a wider one if fewer than MIN_GROUP rows
    of the group pass the fixed rules; it is null for rows that fail them. Rows with a null language or source
    form groups of their own. Repeated rows are judged alike; no rows give no rows.
    """
    counts = _with_base(stage(_features(text_statistics(documents)), "text-statistics"))
    return _judged(counts, _estimates(counts))
