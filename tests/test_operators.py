"""Properties of the ranking, sampling, segmentation and calendar operators."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagloom.operators.calendar import months_back_days
from tagloom.operators.dedup import least_per_key
from tagloom.operators.ranking import dense_index, global_rank, top_k_per_group
from tagloom.operators.sampling import sample_list, stratified_sample
from tagloom.operators.segment import longest_match_words


@pytest.mark.parametrize("uid", ["id", "xxhash64(id)"])
def test_global_rank_equals_row_number(spark, uid):
    # Many equal values, under dense and under random 64-bit ids.
    df = spark.range(0, 3000).select(F.expr(uid).alias("uid"),
                                     (F.col("id") % 7 + F.when(F.col("id") % 5 == 0, 100).otherwise(0)).alias("v"))
    order = [F.col("v").desc(), F.col("uid").asc()]
    ranked = global_rank(df, order, "r", total_col="n").select("uid", "v", "r", "n").collect()
    plain = df.withColumn("r", F.row_number().over(Window.orderBy(*order))).withColumn("n", F.lit(3000))
    assert sorted(map(tuple, ranked)) == sorted(map(tuple, plain.collect()))
    assert global_rank(df.limit(0), order, "r", total_col="n").count() == 0


def test_dense_index_is_a_bijection(spark):
    df = spark.createDataFrame([(str(i * 31),) for i in range(500)] * 2, "k string")
    idx = dense_index(df, "k", "i", blocks=16)
    assert idx.count() == 500
    assert sorted(r.i for r in idx.collect()) == list(range(500))


def test_top_k_and_least_per_key(spark):
    df = spark.createDataFrame([(1, "a", 9), (1, "b", 5), (1, "c", 5), (1, "d", 5), (2, "x", None)],
                               "u int, t string, s int")
    top = top_k_per_group(df, ["u"], [F.col("s").desc_nulls_last(), F.col("t")], 3)
    assert sorted((r.u, r.t) for r in top.collect()) == [(1, "a"), (1, "b"), (1, "c"), (2, "x")]
    least = least_per_key(spark.createDataFrame([(1, 30, None), (1, 30, "b"), (1, 20, "z")], "k int, a int, n string"),
                          ["k"], ["a", "n"])
    assert least.collect()[0].a == 20
    nulls_first = least_per_key(spark.createDataFrame([(1, 30, "b"), (1, 30, None)], "k int, a int, n string"),
                                ["k"], ["a", "n"])
    assert nulls_first.collect()[0].n is None


def test_sample_list_is_repeatable_subset_in_order(spark):
    items = ["时尚服装", "美食", "娱乐", "宝妈", "程序", "影视", "健身"]
    df = spark.createDataFrame([(i, items) for i in range(200)] + [(999, items[:3])], "k long, l array<string>")
    out = df.select("k", "l", sample_list(F.col("l"), 4, 42, F.col("k")).alias("s"))
    rows = out.collect()
    again = {r.k: r.s for r in out.repartition(7).collect()}
    for r in rows:
        assert again[r.k] == r.s
        if r.k == 999:
            assert r.s == items[:3]
        else:
            assert len(r.s) == 4 and r.s == [x for x in items if x in r.s]
    assert len({tuple(r.s) for r in rows}) > 5


def test_stratified_sample_sizes(spark):
    sizes = {("u1", "c"): 1, ("u2", "c"): 3, ("u3", "c"): 5, ("u4", "c"): 45, ("u5", "c"): 20}
    rows = [(u, c, f"p{i}", float(i % 3)) for (u, c), n in sizes.items() for i in range(n)]
    rows += [("u4", "c", "p0", 0.0)]  # a repeated candidate row
    df = spark.createDataFrame(rows, "user_id string, product_type string, product_id string, price double")
    kept = stratified_sample(df, ["user_id", "product_type"], ["product_id", "price"], 42)
    counts = dict(kept.groupBy("user_id").count().collect())
    from tagloom.operators.sampling import group_share_tenths
    ks = dict(df.select("user_id", group_share_tenths(42, [F.col("user_id"), F.col("product_type")]).alias("k"))
              .distinct().collect())
    for (u, _), n in sizes.items():
        n = n + (1 if u == "u4" else 0)
        assert counts.get(u, 0) == round(ks[u] / 10.0 * n)
    assert kept.subtract(df).count() == 0
    again = stratified_sample(df.repartition(5), ["user_id", "product_type"], ["product_id", "price"], 42)
    assert sorted(again.collect()) == sorted(kept.collect())


def test_round_half_even_sample_sizes(spark):
    df = spark.createDataFrame([(0.5, 1), (0.5, 3), (0.5, 5), (0.7, 45)], "f double, n int")
    got = [r[0] for r in df.select(F.bround(F.col("f") * F.col("n"), 0)).collect()]
    assert got == [0, 2, 2, 31]


@pytest.mark.parametrize("trie_bytes", [1_000_000, 0])
def test_longest_match_segmentation(spark, trie_bytes):
    """The trie and the join for dictionaries too large for it give the same words."""
    words = spark.createDataFrame([(w,) for w in ["春季", "夏季", "新款", "运动服", "运动", "夹克", "款夹克衫", "夹"]], "word string")
    texts = spark.createDataFrame([("春季的运动服衬衫",), ("夹克的夹克",), ("",), ("运动运动服",), ("新款夹克衫",), (None,)], "t string")
    got = {r.t: r.words for r in longest_match_words(texts, "t", words, trie_bytes=trie_bytes).collect()}
    assert got == {"春季的运动服衬衫": ["春季", "的", "运动服", "衬", "衫"], "夹克的夹克": ["夹克", "的", "夹克"], "": [], None: [],
                   "运动运动服": ["运动", "运动服"], "新款夹克衫": ["新款", "夹克", "衫"]}


def test_date_spine(spark):
    df = spark.createDataFrame([(dt.date(2024, 8, 31),)], "d date")
    days = [r[0] for r in df.select(F.explode(months_back_days(F.col("d")))).collect()]
    assert len(days) == 185 and days[0] == dt.date(2024, 2, 29) and days[-1] == dt.date(2024, 8, 31)


def test_salted_join_equals_plain_join(spark):
    from tagloom.operators.joins import hot_key_values, salted_join
    # One key holds a third of the rows.
    facts = spark.range(0, 3000).select(F.col("id").alias("row"),
                                        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"))
    dim = spark.range(0, 400).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    hot = hot_key_values(facts, "k", 0.01)
    assert hot == [7]
    salted = salted_join(facts, dim, "k", hot, "row")
    assert sorted(salted.collect()) == sorted(facts.join(dim, "k").collect())
    assert sorted(salted_join(facts, dim, "k", [], "row").collect()) == sorted(facts.join(dim, "k").collect())
