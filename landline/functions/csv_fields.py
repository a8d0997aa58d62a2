"""Checks and conversions for one CSV line held in a string column.

Lines are comma separated, fields optionally quoted with '"' and quotes doubled inside. Spark's
``from_csv`` splits the fields; this module counts them (``from_csv`` pads or drops silently)
and converts each text field to its typed column, telling a bad value apart from an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A complete quoted field: opening quote, any text with doubled quotes, closing quote.
# Possessive, so that a long field needs no backtracking.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
# Text forms accepted for each typed column.
_WHOLE_NUMBER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
_BLANK = r"^\s*$"

CSV_READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def is_blank(line: Column) -> Column:
    return line.rlike(_BLANK)


def field_count(line: Column) -> Column:
    """1 + the number of commas outside quoted fields."""
    unquoted = F.regexp_replace(line, F.lit(_QUOTED_FIELD), F.lit(""))
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit("")))) + 1


def split_fields(line: Column, names: list[str]) -> Column:
    """A struct of the line's fields as text (empty field -> NULL, quotes removed)."""
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, ddl, CSV_READ_OPTIONS)


def convert(text: Column, dtype: T.DataType) -> Column:
    """Typed value of a field's text; NULL when the text is NULL or does not convert."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.LongType):
        return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(_DATE), text.try_cast("date"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))
    raise TypeError(f"no CSV conversion for {dtype}")
