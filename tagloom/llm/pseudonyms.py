"""Pseudonyms for personal data that keep each value's format.

Email addresses, phone, card and social-security numbers, IPv4 addresses, dates and
access tokens are replaced by others of the same form. A keyed Feistel network permutes the
values of each form: equal values get equal pseudonyms in all documents, different
values stay different, and without the key there is no way back. Numbers are validated
first: a card number must pass its check digit, and its pseudonym passes too. Dates stay real
dates of the same century.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}"
IP = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
ISO_DATE = r"(?<![\w-])(?:1[6-9]|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
DOTTED_DATE = r"(?<![\w.])(?:0[1-9]|[12]\d|3[01])\.(?:0[1-9]|1[0-2])\.(?:1[6-9]|20)\d\d(?!\d|\.\d)"
SOCIAL_SECURITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
VALID_DIGITS = r"^(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}$"
# One in nine permuted numbers isn't valid, so this many repeats never run out.
REPEATS = 40
PHONE = (r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]\d{3,4}(?!\w)"
         r"|(?<![\w+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\w)"
         r"|(?<![\w.-])\d{3}([.-])\d{3}\1\d{4}(?![\w-])")
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])"
SECRET = r"(?i:token|secret|password|api[_-]?key)\s{0,2}[=:]\s{0,2}[\"']?[A-Za-z0-9_+/-]{16,}"
PRIVATE = "|".join([EMAIL, IP, ISO_DATE, DOTTED_DATE, SOCIAL_SECURITY, PHONE, CARD, SECRET])
# Parts that a pseudonym takes over: country codes, and what stands before a secret.
KEPT_HEAD = r"^(?:\+\d{1,3}(?=\D)|[A-Za-z_-]+\s*[=:]\s*[\"']?)"


def _noise(key: str, *parts: Column) -> Column:
    """A number that depends on the key and all ``parts``."""
    digest = F.sha2(F.concat_ws("\0", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def _moved(char: Column, by: Column) -> Column:
    """``char`` moved on within the digits, lower-case or upper-case letters; others stay."""
    code = F.ascii(char)
    moved = char
    for first, size in (("0", 10), ("a", 26), ("A", 26)):
        start = ord(first)
        moved = F.when((code >= start) & (code < start + size) & (F.octet_length(char) == 1),
                       F.char(F.lit(start) + F.pmod(code - start + by, F.lit(size)))).otherwise(moved)
    return moved


def permuted_text(value: Column, key: str) -> Column:
    """``value`` with its ASCII letters and digits permuted, each within its kind."""

    def one_round(text: Column, turn: Column) -> Column:
        half = F.floor(F.char_length(text) / 2).cast("int")
        first = F.substring(text, F.lit(1), half)
        second = F.substring(text, half + 1, F.char_length(text))
        even = turn % 2 == 0
        moving, other = F.when(even, second).otherwise(first), F.when(even, first).otherwise(second)
        changed = F.array_join(F.transform(
            F.filter(F.sequence(F.lit(1), F.greatest(F.char_length(moving), F.lit(1))),
                     lambda i: i <= F.char_length(moving)),
            lambda i: _moved(F.substring(moving, i, F.lit(1)), _noise(key, turn, i, other))), "")
        return F.when(even, F.concat(first, changed)).otherwise(F.concat(changed, second))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), value, one_round)


def _permuted_pair(x: Column, y: Column, x_size: Column, y_size: Column, key: str) -> Column:
    """The pair x, y permuted within its sizes, as a struct."""

    def one_round(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, F.pmod(pair.x + _noise(key, turn, pair.y), x_size)).otherwise(pair.x).alias("x"),
            F.when(even, pair.y).otherwise(F.pmod(pair.y + _noise(key, turn, pair.x), y_size)).alias("y"))

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("long"))
    size = F.lit(65536).cast("long")
    pair = _permuted_pair(F.get(octets, 0) * 256 + F.get(octets, 1), F.get(octets, 2) * 256 + F.get(octets, 3),
                          size, size, key)
    return F.element_at(F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", F.floor(p.x / 256), p.x % 256, F.floor(p.y / 256), p.y % 256)), 1)


def _date(value: Column, form: str, key: str) -> Column:
    """A century has 92 * 397 days, or 75 * 487 if its first year is a leap year."""
    day = F.try_to_timestamp(value, F.lit(form)).cast("date")
    century = F.floor(F.year(day) / 100).cast("int") * 100
    start = F.make_date(century, F.lit(1), F.lit(1))
    long_century = century % 400 == 0
    rows, columns = (F.when(long_century, a).otherwise(b).cast("long") for a, b in ((75, 92), (487, 397)))
    index = F.datediff(day, start)
    pair = _permuted_pair(F.floor(index / columns), index % columns, rows, columns, key)
    moved = F.element_at(F.transform(F.array(pair), lambda p: F.date_format(
        F.date_add(start, (p.x * columns + p.y).cast("int")), form)), 1)
    return F.coalesce(moved, value)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _respelled(value: Column, digits: Column) -> Column:
    """``value`` with ``digits`` in place of its own, so that all spellings of a number get the same ones."""
    def char(i: Column, new: Column) -> Column:
        own = F.substring(value, i, F.lit(1))
        return F.when(own.between("0", "9"), F.substring(
            new, F.char_length(_digits(F.substring(value, F.lit(1), i))), F.lit(1))).otherwise(own)

    return F.element_at(F.transform(F.array(digits), lambda new: F.array_join(F.transform(
        F.sequence(F.lit(1), F.char_length(value)), lambda i: char(i, new)), "")), 1)


def _social_security(value: Column, key: str) -> Column:
    """The digits are permuted again while they are no valid number, which keeps different numbers apart."""
    permuted = F.aggregate(F.sequence(F.lit(1), F.lit(REPEATS)), permuted_text(_digits(value), key),
                           lambda new, _: F.when(new.rlike(VALID_DIGITS), new).otherwise(permuted_text(new, key)))
    return _respelled(value, permuted)


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted, then the last is made to fit."""
    digits = _digits(value)
    body = permuted_text(F.substring(digits, F.lit(1), F.char_length(digits) - 1), key)
    with_check = F.element_at(F.transform(F.array(body), lambda b: F.concat(b, F.element_at(F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")),
        lambda d: F.call_function("luhn_check", F.concat(b, d))), 1))), 1)
    return F.when(F.call_function("luhn_check", digits), _respelled(value, with_check)).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that PRIVATE matches; values that fail their validation stay."""
    whole = {name: f"^(?:{pattern})$" for name, pattern in
             {"ip": IP, "iso": ISO_DATE, "dotted": DOTTED_DATE, "card": CARD, "social": SOCIAL_SECURITY,
              "phone": PHONE}.items()}
    head = F.regexp_extract(value, KEPT_HEAD, 0)
    rest = F.substring(value, F.char_length(head) + 1, F.char_length(value))
    at = F.instr(value, "@")
    return (F.when(at > 0, F.concat(permuted_text(F.substring(value, F.lit(1), at - 1), key),
                                    F.substring(value, at, F.char_length(value))))
            .when(value.rlike(whole["ip"]), _ip(value, key))
            .when(value.rlike(whole["iso"]), _date(value, "yyyy-MM-dd", key))
            .when(value.rlike(whole["dotted"]), _date(value, "dd.MM.yyyy", key))
            .when(value.rlike(whole["card"]), _card(value, key))
            .when(value.rlike(whole["social"]), _social_security(value, key))
            .when(value.rlike(whole["phone"]), F.concat(head, _respelled(rest, permuted_text(_digits(rest), key))))
            .otherwise(F.concat(head, permuted_text(rest, key))))


def pseudonymise(documents: DataFrame, key: str, count_as: str | None = None) -> DataFrame:
    """``documents`` with the personal data in ``text`` replaced; all other columns and all rows stay.

    ``count_as`` names a further column for the number of values replaced; a column of that name is left out. A
    null text stays null, repeated rows stay alike, and a table without rows stays empty.
    """
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    found = row.select("row", F.regexp_extract_all("row.text", F.lit(PRIVATE), F.lit(0)).alias("found"))
    changed = found.select("row", "found", F.transform("found", lambda value: pseudonym(value, key)).alias("new"))
    gaps = F.split("row.text", PRIVATE, -1)
    joined = F.when(F.size("found") > 0, F.array_join(F.transform(
        F.arrays_zip(gaps.alias("gap"), F.col("new").alias("value")),
        lambda part: F.concat(part["gap"], F.coalesce(part["value"], F.lit("")))), "")).otherwise(F.col("row.text"))
    columns = [joined.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in documents.columns
               if c != count_as]
    if count_as:
        columns.append(F.coalesce(F.size(F.filter(F.arrays_zip(F.col("found").alias("old"), F.col("new").alias("new")),
                                                  lambda x: x["old"] != x["new"])), F.lit(0)).alias(count_as))
    return changed.select(*columns)
