"""Printing category lists for flat sinks and parsing them back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_list(items: Column) -> Column:
    """Print a list as ['a', 'b']; an empty list prints []; null stays null."""
    quoted = F.transform(items, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def decode_list(text: Column) -> Column:
    """Delete brackets, spaces and single quotes, then split on commas; [] gives ['']."""
    return F.split(F.translate(text, "[] '", ""), ",")
