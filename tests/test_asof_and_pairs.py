"""As-of joins and frequent pairs against brute-force versions, with a key that holds a third of the rows."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagloom.operators.asof import latest_before
from tagloom.plans.baskets import frequent_pairs

T0 = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("same_time", [False, True])
def test_latest_before_equals_a_search(spark, same_time):
    rng = random.Random(5)

    def rows(n, first_id):
        # Whole hours over ten days, so that many times are equal.
        return [(first_id + i, rng.choice([7, 7, *range(20, 26)]), T0 + dt.timedelta(hours=rng.randrange(240))) for i in range(n)]
    events, earlier = rows(300, 0), rows(400, 1000)
    odd = [(900, None, T0), (901, 7, None), (902, 99, T0)]
    schema = "id long, user long, at timestamp_ntz"
    found = latest_before(spark.createDataFrame(events + odd, schema),
                          spark.createDataFrame(earlier + [(2000, None, T0), (2001, 7, None)], schema),
                          ["user"], "at", "id", same_time=same_time).collect()
    expected = []
    for event_id, user, at in events:
        fits = [(t, i) for i, u, t in earlier if u == user and (t < at or same_time and t == at)]
        expected.append((event_id, user, at, *max(fits, default=(None, None))))
    expected += [(*r, None, None) for r in odd]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_a_heavy_key_is_searched_in_buckets(spark):
    rows = spark.range(10_000).select(F.lit(7).alias("user"), "id", F.expr(
        "timestampadd(MINUTE, CAST(id * 10 AS INT), TIMESTAMP_NTZ'2024-03-01 00:00:00')").alias("at"))
    found = latest_before(rows, rows, ["user"], "at", "id")
    assert found.filter("last_id <> id - 1 OR (last_id IS NULL) <> (id = 0)").count() == 0
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(user" in plan and "__bucket" in plan


def test_frequent_pairs_equal_a_count_of_all_pairs(spark):
    rng = random.Random(2)
    baskets = {(u, rng.randrange(30)) for u in range(60) for _ in range(rng.randrange(12))}
    baskets |= {(999, p) for p in range(200)}  # one group holds everything
    held = {}
    for user, product in baskets:
        held.setdefault(user, set()).add(product)
    counts = Counter(pair for products in held.values() for pair in itertools.combinations(sorted(products), 2))
    df = spark.createDataFrame(sorted(baskets), "user int, product int")
    for least, part_items in [(1, 16), (3, 4), (3, 1000), (100, 4)]:
        found = frequent_pairs(df, "user", "product", least, part_items)
        assert {(r.a, r.b): r["count"] for r in found.collect()} == {p: n for p, n in counts.items() if n >= least}
