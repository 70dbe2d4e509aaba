"""CSV round trips, overwrites and typed scans in fresh folders."""

import pytest

from tagloom.schemas import SHOP_USERS
from tagloom.sources.csv import read_csv_inferred, read_csv_typed, write_csv


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Values made up for the test: commas, quotes, line breaks, edge and full-width spaces, empty vs null.
    rows = [(1, None, "", " a ", 'x,"y"', "line\nbreak\r\nz", "　w　"),
            (2, "n" * 260, "29.7", "女", None, "", '"'),
            (2, "n" * 260, "29.7", "女", None, "", '"')]
    df = spark.createDataFrame(rows, SHOP_USERS)
    path = str(tmp_path / "users")
    write_csv(df, path)
    back = read_csv_typed(spark, path, SHOP_USERS)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_csv_files_stay_small_unless_one_is_asked_for(spark, tmp_path):
    df = spark.range(25).coalesce(1)
    for name, options, files in (("many", {}, 3), ("one", {"single_file": True}, 1)):
        write_csv(df, str(tmp_path / name), rows_per_file=10, **options)
        assert len(list((tmp_path / name).glob("*.csv"))) == files
        assert sorted(read_csv_typed(spark, str(tmp_path / name), df.schema).collect()) == df.collect()


def test_csv_overwrite_keeps_only_last(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([(1, "a", "1", "男", "c", "1线", "5000")], SHOP_USERS)
    b = spark.createDataFrame([(2, "b", "2", "女", "d", "2线", "6000")], SHOP_USERS)
    write_csv(a, path)
    write_csv(b, path)
    assert read_csv_typed(spark, path, SHOP_USERS).collect() == b.collect()


def test_typed_scan_rejects_wrong_header(spark, tmp_path):
    path = str(tmp_path / "t")
    write_csv(spark.createDataFrame([(1, "x")], "other long, cols string"), path)
    with pytest.raises(Exception):
        read_csv_typed(spark, path, SHOP_USERS).collect()


def test_inferred_scan_types(spark, tmp_path):
    path = str(tmp_path / "p")
    df = spark.createDataFrame([("10000042660231", "", 6.9), ("300009847228", "茶", 152.3)],
                               "product_id string, product_name string, product_price double")
    write_csv(df, path)
    back = read_csv_inferred(spark, path)
    types = dict(back.dtypes)
    assert types == {"product_id": "bigint", "product_name": "string", "product_price": "double"}
    assert sorted(back.collect()) == [(300009847228, "茶", 152.3), (10000042660231, None, 6.9)]
