"""Typed fields out of JSON documents held as Spark VARIANT values.

Keys are matched case-sensitively; a missing key or a JSON null gives NULL. Conversions are
explicit about what they accept, so that bad values become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DIGITS = r"^[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
SECONDS_PER_DAY = 86400


def parse(text: Column) -> Column:
    """VARIANT of a JSON text; NULL when the text is not exactly one JSON value.

    The parser ignores what follows a complete value, so the text must also parse as the only
    element of an array and as the only value of an object.
    """
    inside = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    return F.when(_is_alone(text), F.try_variant_get(inside, "$.d", "variant"))


def _is_alone(text: Column) -> Column:
    return F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<variant>")) == 1


def accept_repeated_keys(df: DataFrame) -> None:
    """Let objects that repeat a key parse in the session of ``df``; the last value counts.

    Such objects are valid JSON, but Spark refuses them as VARIANT unless the session allows them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the VARIANT parsed from column ``text``, computed once per row.

    The parse sits behind a generator (``inline`` of a one-element array), so filters and
    projections that read ``out`` several times never copy the parser into each of them.
    """
    accept_repeated_keys(df)
    return df.select("*", F.inline(F.array(F.struct(parse(F.col(text)).alias(out)))))


def with_elements(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the elements of the JSON array in ``text`` as ``array<variant>``.

    NULL for anything that is not exactly one JSON array. Spark limits the size of one VARIANT, so a
    large array is read element by element instead of as one value.
    """
    accept_repeated_keys(df)
    inside = F.from_json(F.concat(F.lit('{"d":'), F.col(text), F.lit("}")), "d array<variant>")["d"]
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col(text), F.lit("]")), "array<string>")) == 1
    return df.select("*", F.inline(F.array(F.struct(F.when(alone, inside).alias(out)))))


def value_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. BIGINT, STRING, OBJECT...), NULL when missing."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def text(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def boolean(v: Column, path: str) -> Column:
    return F.when(value_type(v, path) == "BOOLEAN", F.try_variant_get(v, path, "boolean"))


def whole_number(v: Column, path: str) -> Column:
    """bigint from a JSON number (rounded half away from zero) or a text of digits; else NULL."""
    t = value_type(v, path)
    s = F.try_variant_get(v, path, "string")
    as_number = F.round(F.try_variant_get(v, path, "decimal(38,9)"), 0).try_cast("bigint")
    return F.when(t.rlike(_NUMBER_TYPES), as_number).when(
        (t == "STRING") & s.rlike(_DIGITS), s.try_cast("bigint")
    )


def date_or_epoch(v: Column, path: str) -> Column:
    """date from an ISO date text, or from a JSON number of seconds since 1970-01-01 UTC."""
    t = value_type(v, path)
    s = F.try_variant_get(v, path, "string")
    seconds = F.try_variant_get(v, path, "decimal(38,9)")
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return F.when((t == "STRING") & s.rlike(_ISO_DATE), s.try_cast("date")).when(
        t.rlike(_NUMBER_TYPES), F.date_from_unix_date(days)
    )


def records(v: Column, path: str) -> Column:
    """A value that is an object or an array of objects, as a non-empty ``array<variant>``.

    An object gives a one-element array; an array gives its elements; a missing value, JSON null
    or empty array gives ``[NULL]`` so that exploding it keeps the row with NULL fields.
    """
    t = value_type(v, path)
    as_array = F.try_variant_get(v, path, "array<variant>")
    one = F.array(F.try_variant_get(v, path, "variant"))
    none = F.array(F.lit(None).cast("variant"))
    return F.when(t.startswith("ARRAY") & (F.size(as_array) > 0), as_array).when(t.startswith("OBJECT"), one).otherwise(none)
