"""All personal data and secrets here are made up for the tests."""

import datetime
import hashlib
import re

from pyspark.sql import functions as F

from tagloom.llm import pseudonyms as P


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def replaced(spark, texts, key="k"):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return [r.text for r in P.pseudonymise(rows, key).orderBy("doc_id").collect()]


def test_values_keep_format_and_links(spark):
    values = ["und.34@mail7.example.com", "+1 (017) 555-7713", "4111 1111 1111 1111", "4111111111111111",
              "219-09-9999", 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"']
    once = replaced(spark, [f"é {v}, end" for v in values])
    again = replaced(spark, [f"{v}{v[:0]}" for v in values])
    for value, text, alone in zip(values, once, again, strict=True):
        assert text == f"é {alone}, end"
        assert alone != value and shape(alone) == shape(value)
    assert luhn(again[2]) and luhn(again[3])
    assert again[0].endswith("@mail7.example.com") and again[1].startswith("+1 (") and again[5].startswith('token = "')
    assert replaced(spark, values, key="other") != again


def test_addresses_and_dates_stay_valid(spark):
    ip, iso, dotted = replaced(spark, ["10.0.255.7", "1985-02-28", "29.02.2024"])
    assert len(ip.split(".")) == 4 and all(0 <= int(o) <= 255 for o in ip.split("."))
    assert datetime.date.fromisoformat(iso).year // 100 == 19
    assert datetime.datetime.strptime(dotted, "%d.%m.%Y").year // 100 == 20


def test_other_text_stays(spark):
    texts = ["", None, "no data", "4111111111111112", "2021-02-30", "256.1.1.1", "version 3.1.4", "a @ b", "1 2 3",
             "12345678", "x" * 100_000]
    assert replaced(spark, texts) == texts


def test_every_date_of_a_century_has_its_own_pseudonym(spark):
    days = spark.range(36525).select(F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")),
                                                   "yyyy-MM-dd").alias("text"))
    found = P.pseudonymise(days, "k").agg(F.countDistinct("text"), F.min("text"), F.max("text")).first()
    assert tuple(found) == (36525, "2000-01-01", "2099-12-31")


def test_short_texts_are_permuted(spark):
    pairs = spark.range(1000).select(F.format_string("%03d", "id").alias("v"))
    found = pairs.select(P.permuted_text(F.col("v"), "k").alias("p")).distinct().count()
    assert found == 1000


def test_other_columns_rows_and_counts(spark):
    rows = [(1, "mail a.b@example.org", "x", None), (1, "mail a.b@example.org", "x", None), (None, None, None, 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, `found` string, `odd.name` int")
    out = P.pseudonymise(documents, "k", count_as="n")
    assert out.columns == [*documents.columns, "n"]
    assert sorted((r.n, r.found or "") for r in out.collect()) == [(0, ""), (1, "x"), (1, "x")]
    assert P.pseudonymise(documents.limit(0), "k").count() == 0


def permuted_digits(digits, key):
    """The Feistel network in plain Python."""
    for turn in range(P.ROUNDS):
        half = len(digits) // 2
        first, second = digits[:half], digits[half:]
        moving, other = (second, first) if turn % 2 == 0 else (first, second)
        moved = "".join(str((int(c) + int(hashlib.sha256("\0".join([key, str(turn), str(i), other]).encode())
                                          .hexdigest()[:12], 16)) % 10) for i, c in enumerate(moving, 1))
        digits = first + moved if turn % 2 == 0 else moved + second
    return digits


def test_every_valid_social_security_number_gets_one_of_its_own(spark):
    numbers = [f"{a:03}-{b:02}-{c:04}" for a in range(1, 899, 31) if a != 666 for b in (1, 50, 99) for c in range(1, 9999, 700)]
    found = replaced(spark, numbers)
    assert len(set(found)) == len(numbers)
    for number, text in zip(numbers, found, strict=True):
        digits = permuted_digits(number.replace("-", ""), "k")
        while not re.match(P.VALID_DIGITS, digits):
            digits = permuted_digits(digits, "k")
        assert text == f"{digits[:3]}-{digits[3:5]}-{digits[5:]}" and re.fullmatch(P.SOCIAL_SECURITY, text)


def test_spellings_of_a_number_stay_linked(spark):
    for spellings in (["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111"],
                      ["+1 (017) 555-7713", "+1 017 555 7713", "017-555-7713", "017.555.7713"]):
        found = replaced(spark, spellings)
        assert len({re.sub(r"^\+1|\D", "", text) for text in found}) == 1
        assert [shape(text) for text in found] == [shape(text) for text in spellings]


def test_a_clashing_count_is_replaced(spark):
    documents = spark.createDataFrame([(1, "a.b@example.org", 7)], "doc_id long, text string, n long")
    out = P.pseudonymise(documents, "k", count_as="n")
    assert out.columns == ["doc_id", "text", "n"] and out.first().n == 1
