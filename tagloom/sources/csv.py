"""Headed UTF-8 CSV in the spreadsheet dialect: quotes doubled, values never trimmed.

The writer and the readers agree on every option that decides a value, so a
round trip is lossless: a null is an empty field, an empty string is a quoted
empty field, and edge spaces, commas, quotes and line breaks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from ..functions.codec import encode_list

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # An unquoted empty field is null and a quoted one is the empty string: the
    # parser reports the first as this marker, which no real value spells.
    "nullValue": NULL_MARKER,
    "emptyValue": "",
}


# A file whose fields may hold line breaks is read by one task, so files must stay small however large the table.
ROWS_PER_FILE = 250_000


def flatten_lists(df: DataFrame) -> DataFrame:
    """Print every array column as ['a', 'b'] so the table fits a flat sink."""
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            df = df.withColumn(field.name, encode_list(df[field.name]))
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
              rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a headed CSV folder, replacing any earlier one by default.

    No file has more than ``rows_per_file`` rows, unless a single file is asked for.
    """
    out = flatten_lists(df)
    if single_file:
        out, rows_per_file = out.coalesce(1), 0
    out.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; a header that disagrees fails."""
    return (spark.read.options(**READ_OPTIONS).option("enforceSchema", "false")
            .schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV folder, inferring column types from the values (one extra pass).

    As preparation steps read one another's files: empty fields, quoted or not, are null.
    """
    options = {**READ_OPTIONS, "nullValue": ""}
    options.pop("emptyValue")
    return spark.read.options(**options).option("inferSchema", "true").csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A UTF-8 text file as one ``word`` row per line, lines kept raw."""
    return spark.read.text(path).withColumnRenamed("value", "word")
