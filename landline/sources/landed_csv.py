"""Landed CSV files, held as one row per physical line, parsed into typed rows and rejects.

Input rows carry ``feed, file_name, modified_at, line_number, line``. Line 1 of each file is the
header; blank lines are ignored. Every other line (a *data line*) either converts to one typed row
or is set aside with a reason:

* ``field count`` -- too few or too many fields;
* ``bad value``   -- a non-empty field that does not convert to its column's type.

Parsing is a per-row projection (no shuffle), so it runs at the speed of the scan and works the
same on a stream. Lines of several feeds are checked in one pass: the check of each feed's layout
is chosen by the ``feed`` column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landline.functions import csv_fields

FIELD_COUNT, BAD_VALUE, UNKNOWN_FEED = "field count", "bad value", "unknown feed"


def is_data_line(line_number: Column, line: Column) -> Column:
    return (line_number > 1) & ~csv_fields.is_blank(line)


def _names(layout: T.StructType) -> list[str]:
    return [f.name for f in layout.fields]


def _with_fields(lines: DataFrame, layouts: Mapping[str, T.StructType], by_feed: bool = True) -> DataFrame:
    """Add each line's split fields (``_raw_<feed>``) and its field count ``_n``.

    With ``by_feed`` a line is split only by the layout of its own ``feed``; without it, every
    line is split by the single layout given. The split is computed once per line behind a
    generator (``inline`` of a one-element array): Catalyst then cannot copy the CSV parser into
    every expression that reads a field, which would parse each line once per field.
    """
    parts = []
    for feed, layout in layouts.items():
        split = csv_fields.split_fields(F.col("line"), _names(layout))
        parts.append((F.when(F.col("feed") == feed, split) if by_feed else split).alias(f"_raw_{feed}"))
    parts.append(csv_fields.field_count(F.col("line")).alias("_n"))
    return lines.select("*", F.inline(F.array(F.struct(*parts))))


def _typed_fields(raw: Column, n: Column, layout: T.StructType) -> tuple[list[Column], Column]:
    """Typed values from already split fields, and the reason a line is rejected (NULL if loaded)."""
    bad_value: Column = F.lit(False)
    typed = []
    for f in layout.fields:
        text = raw[f.name]
        value = csv_fields.convert(text, f.dataType)
        typed.append(value.alias(f.name))
        bad_value = bad_value | (text.isNotNull() & value.isNull())
    reason = F.when(n != len(layout.fields), FIELD_COUNT).when(bad_value, BAD_VALUE)
    return typed, reason


def parse_feed(lines: DataFrame, layout: T.StructType) -> DataFrame:
    """Data lines parsed by position into ``layout`` plus ``feed``, ``file_name``, ``modified_at``,
    ``line_number``, ``line`` and ``_reason`` (NULL for a loaded row). Every line is read with ``layout``."""
    data = lines.where(is_data_line(F.col("line_number"), F.col("line")))
    split = _with_fields(data, {"layout": layout}, by_feed=False)
    typed, reason = _typed_fields(F.col("_raw_layout"), F.col("_n"), layout)
    return split.select(*typed, "feed", "file_name", "modified_at", "line_number", "line", reason.alias("_reason"))


def loaded_rows(parsed: DataFrame, layout: T.StructType) -> DataFrame:
    """The typed rows of lines that converted, with their file as ``source_file``."""
    return parsed.where(F.col("_reason").isNull()).select(
        *[f.name for f in layout.fields], F.col("file_name").alias("source_file")
    )


def parsed_lines(lines: DataFrame, layouts: Mapping[str, T.StructType]) -> DataFrame:
    """Every landed line as :func:`line_checks` returns it, with its typed values in ``_row_<feed>``.

    One pass gives the loaded rows of all feeds (:func:`rows_of_feed`), the rejected lines and the audit.
    """
    split = _with_fields(lines, layouts)
    data = is_data_line(F.col("line_number"), F.col("line"))
    rows, reason = [], F.when(~F.col("feed").isin(*layouts) | F.col("feed").isNull(), UNKNOWN_FEED)
    for feed, layout in layouts.items():
        typed, own_reason = _typed_fields(F.col(f"_raw_{feed}"), F.col("_n"), layout)
        mine = F.col("feed") == feed
        reason = reason.when(mine, own_reason)
        rows.append(F.when(mine & data, F.struct(*typed)).alias(f"_row_{feed}"))
    return split.select(
        "feed", "file_name", "modified_at", "line_number", "line", data.alias("_data"),
        F.when(data, reason).alias("_reason"), *rows,
    )


def rows_of_feed(parsed: DataFrame, feed: str) -> DataFrame:
    """The typed rows of ``feed`` among parsed lines, with their file as ``source_file``."""
    mine = parsed.where((F.col("feed") == feed) & F.col("_data") & F.col("_reason").isNull())
    return mine.select(f"_row_{feed}.*", F.col("file_name").alias("source_file"))


def line_checks(lines: DataFrame, layouts: Mapping[str, T.StructType]) -> DataFrame:
    """Every landed line with ``_data`` (is a data line) and ``_reason`` (why a data line is rejected).

    One pass for all feeds: the layout is picked by the line's ``feed``.
    """
    split = _with_fields(lines, layouts)
    reason: Column | None = None
    for feed, layout in layouts.items():
        _, r = _typed_fields(F.col(f"_raw_{feed}"), F.col("_n"), layout)
        cond = F.col("feed") == feed
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    reason = reason.otherwise(F.lit(UNKNOWN_FEED)) if reason is not None else F.lit(UNKNOWN_FEED)
    data = is_data_line(F.col("line_number"), F.col("line"))
    return split.select(
        "feed", "file_name", "modified_at", "line_number", "line",
        data.alias("_data"), F.when(data, reason).alias("_reason"),
    )


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Data lines set aside, with file, feed, position, text and reason."""
    return checked.where(F.col("_data") & F.col("_reason").isNotNull()).select(
        "file_name", "feed", "line_number", "line", F.col("_reason").alias("reason")
    )


def file_audit(checked: DataFrame) -> DataFrame:
    """Per file: data lines read, rows loaded and lines rejected (files with no data lines included)."""
    return checked.groupBy("file_name", "feed").agg(
        F.count(F.when(F.col("_data"), 1)).alias("lines_read"),
        F.count(F.when(F.col("_data") & F.col("_reason").isNull(), 1)).alias("rows_loaded"),
        F.count(F.when(F.col("_data"), F.col("_reason"))).alias("rows_rejected"),
    )


def landed_file_inventory(lines: DataFrame) -> DataFrame:
    """Per landed file: feed, landing time, number of lines and size in bytes (UTF-8, with newlines)."""
    return lines.groupBy("file_name", "feed").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("size_bytes"),
    )
