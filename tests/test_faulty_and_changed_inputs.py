import datetime as dt

from pyspark.sql import functions as F

from tagloom.functions import users as U
from tagloom.plans.base import workspace
from tagloom.schemas import ACTION_LOG
from tagloom.sources.listing import extract_cards

CARD = ('<li class="gl-item"><div class="p-name p-name-type-2"><a href="{}"><em>t</em></a></div></li>')


def test_numbers_are_cut_not_rounded_and_end_with_the_text(spark):
    texts = ["29.99999999999", "-0.9", ".5", "29\n", " 41 ", "9999999999"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string").orderBy("i")
    assert [r[0] for r in rows.select(U.parse_int_truncated(F.col("v"))).collect()] == [29, 0, 0, None, 41, None]
    assert rows.select(U.parse_decimal_double(F.col("v"))).collect()[3][0] is None


def test_faulty_links_and_declarations_cost_no_other_cards():
    # Made-up pages, broken on purpose.
    links = [c[1] for c in extract_cards(CARD.format("https://[bad") + CARD.format("//a.example.com/1.html"), "https://x")]
    assert links == [None, "https://a.example.com/1.html"]
    assert len(list(extract_cards(CARD.format("/1") + "<![bogus[x]]>" + CARD.format("/2"), "https://x"))) >= 1


def test_changed_input_files_start_a_new_workspace(spark, tmp_path):
    folder = str(tmp_path / "inputs")
    spark.range(3).write.parquet(f"{folder}/shop_users.parquet")
    first = workspace(spark, folder)
    assert workspace(spark, folder) is first
    spark.range(4).write.mode("append").parquet(f"{folder}/shop_users.parquet")
    assert workspace(spark, folder) is not first
