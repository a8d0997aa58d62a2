"""Landed files read from a landing folder, in the shapes the ingest jobs take.

A landing folder holds one sub-folder per feed (``<landing>/<feed>/...``). Readers return

* lines:     ``feed, file_name, modified_at, line_number, line``   (CSV and JSON Lines feeds)
* documents: ``feed, file_name, modified_at, body``                  (whole JSON documents)

exactly like the landed-lines and landed-documents tables, so every ingest job runs unchanged on
either. Files are read whole (``wholetext``) so that line numbers and whole documents are known;
each file is one task, which is also how gzip files are read, so land many moderate files rather
than one huge one. Both readers work as batch reads and as file streams (new files only).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.sources.large_files import CSV_RECORDS, RANGE_BYTES, split_records
from landline.streaming.runner import FILES_PER_BATCH


def _whole_files(spark: SparkSession, folder: str, streaming: bool, glob: str | None) -> DataFrame:
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH) if streaming else spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    reader = reader.option("recursiveFileLookup", "true")
    return reader.text(folder, wholetext=True)


def _file_columns(folder: str, feed: str | None) -> list[Column]:
    """File name, landing time, and the feed: given, or the first folder under the landing root."""
    path = F.col("_metadata.file_path")
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", folder).rstrip("/")
    feed_col = F.lit(feed) if feed else F.regexp_extract(path, re.escape(root) + r"/([^/]+)/", 1)
    return [
        feed_col.alias("feed"),
        path.alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
    ]


def landed_documents(spark: SparkSession, folder: str, feed: str | None = None, streaming: bool = False,
                     glob: str | None = None) -> DataFrame:
    """One row per landed file with its whole text as ``body``."""
    files = _whole_files(spark, folder, streaming, glob)
    return files.select(*_file_columns(folder, feed), F.col("value").alias("body"))


def landed_lines(spark: SparkSession, folder: str, feed: str | None = None, streaming: bool = False,
                 glob: str | None = None) -> DataFrame:
    """One row per physical line of every landed file, numbered from 1 (``\\n`` or ``\\r\\n`` ends a line).

    A final newline does not start another line.
    """
    files = _whole_files(spark, folder, streaming, glob)
    text = F.regexp_replace(F.col("value"), r"\r?\n$", "")
    split = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(text, r"\r?\n"))
    exploded = files.select(*_file_columns(folder, feed), F.posexplode(split).alias("_pos", "line"))
    return exploded.select("feed", "file_name", "modified_at", (F.col("_pos") + 1).cast("bigint").alias("line_number"), "line")


def landed_records(spark: SparkSession, path: str, feed: str, work: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of landed CSV files of any size, whose quoted fields may hold line breaks.

    The shape of :func:`landed_lines`, with a whole record as ``line`` and its first line's number. A
    file is read by many tasks; intermediate tables go to the new folder ``work``.
    """
    records = split_records(spark, path, CSV_RECORDS, work, range_bytes)
    return records.select(
        F.lit(feed).alias("feed"), "file_name", F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        (F.col("number") + 1).alias("line_number"), F.regexp_replace("text", r"\r\z", "").alias("line"),
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of files under ``folder``: path, size in bytes and modification time (content not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(
        F.col("path").alias("file_name"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def json_lines_documents(lines: DataFrame) -> DataFrame:
    """Landed JSON Lines as one VARIANT document per line (NULL ``doc`` when a line does not parse)."""
    return lines.withColumn("doc", F.try_parse_json("line"))
