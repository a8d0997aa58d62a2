"""Incremental load of the bank's landed CSV files into stage tables, and stage -> load promotion.

Layout under ``root``::

    ingest/stage/<table>/   typed rows per feed, with source_file and loaded_at
    ingest/quarantine/      rejected data lines with file, position, text and reason
    ingest/audit/           per file and batch: lines read, rows loaded, rows rejected
    load/<table>/rows/      load tables fed from the stage tables
    _checkpoints/<query>/   one checkpoint per query

One query parses every landed line once and writes all ingest tables as one batch, which readers see
when it is complete. A promotion copies the stage rows of finished batches and records which ones it
took, so pending rows are found from those records, not by comparing tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landline.sources import landed_csv
from landline.sources.batches import (
    Batch,
    finished_batches,
    follow_batches,
    merge_small_parts,
    numbered_batch,
    read_batches,
    read_parts,
)
from landline.streaming.runner import append_to_table, stream_table
from landline.tables import BANK_FEEDS, TRANSACTIONS

AUDIT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("lines_read", T.LongType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("line_number", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])
LAYOUTS = {feed: layout for feed, (_, layout) in BANK_FEEDS.items()}


def stage_schema(feed: str) -> T.StructType:
    """Columns of a feed's stage and load tables: the feed's fields, source file and load time."""
    _, layout = BANK_FEEDS[feed]
    return T.StructType(layout.fields + [
        T.StructField("source_file", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
    ])


def write_feed_tables(batch: Batch, parsed: DataFrame, stamp: Mapping[str, Column]) -> None:
    """Write the stage rows of every feed, rejected lines and file audit of ``parsed`` lines.

    ``parsed`` is read once per table, so pass it persisted. ``stamp`` adds columns to the stage rows.
    """
    for feed, (table, _) in BANK_FEEDS.items():
        batch.write(f"stage/{table}", landed_csv.rows_of_feed(parsed, feed).withColumns(dict(stamp)))
    batch.write("quarantine", landed_csv.rejected_lines(parsed))
    batch.write("audit", landed_csv.file_audit(parsed))


def start_feed_ingest(lines: DataFrame, root: str, trigger: dict) -> list[StreamingQuery]:
    """Load a stream of landed lines into stage, quarantine and audit tables, each line parsed once."""

    def load(new: DataFrame, number: int) -> None:
        batch = numbered_batch(new.sparkSession, f"{root}/ingest", number)
        if batch is None:
            return
        parsed = landed_csv.parsed_lines(new, LAYOUTS).persist()
        try:
            write_feed_tables(batch, parsed, {"loaded_at": F.current_timestamp().cast("timestamp_ntz")})
        finally:
            parsed.unpersist()
        batch.finish()

    checkpoint = f"{root}/_checkpoints/ingest"
    return [lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(**trigger).start()]


def stage_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    table, _ = BANK_FEEDS[feed]
    return read_batches(spark, f"{root}/ingest", f"stage/{table}", stage_schema(feed))


def load_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    table, _ = BANK_FEEDS[feed]
    return read_batches(spark, f"{root}/load/{table}", "rows", stage_schema(feed))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/ingest", "quarantine", QUARANTINE_SCHEMA)


def audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file totals over every batch that read some of its lines."""
    parts = read_batches(spark, f"{root}/ingest", "audit", AUDIT_SCHEMA)
    return parts.groupBy("file_name", "feed").agg(
        F.sum("lines_read").cast("bigint").alias("lines_read"),
        F.sum("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.sum("rows_rejected").cast("bigint").alias("rows_rejected"),
    )


def start_stage_to_load(spark: SparkSession, root: str, feed: str, trigger: dict) -> StreamingQuery:
    """Append newly staged rows of ``feed`` to its load table, without deduplication.

    A trigger that finds no new batch writes nothing.
    """
    table, _ = BANK_FEEDS[feed]

    def promote(staged: list[Row], number: int) -> None:
        batch = numbered_batch(spark, f"{root}/load/{table}", number)
        if batch is not None:
            parts = [b.part for b in staged]
            batch.write("rows", read_parts(spark, f"{root}/ingest", f"stage/{table}", stage_schema(feed), parts))
            batch.finish(consumed=[b.first for b in staged])

    return follow_batches(spark, f"{root}/ingest", promote, f"{root}/_checkpoints/load_{table}", trigger)


def compact_load_table(spark: SparkSession, root: str, feed: str) -> list[tuple[int, int]]:
    """Merge the small files of a load table while loads go on; files before and after, per merge."""
    return merge_small_parts(spark, f"{root}/load/{BANK_FEEDS[feed][0]}", "rows", stage_schema(feed))


def start_transactions_to_load(spark: SparkSession, stage_folder: str, file_name: str | None, load_path: str,
                               checkpoint: str, trigger: dict) -> StreamingQuery:
    """Promote a transactions stage table (a folder, or one file in it) to a load table."""
    source = stream_table(spark, stage_folder, TRANSACTIONS, file_name)
    return append_to_table(source, load_path, checkpoint, trigger)


def pending_stage_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Stage rows of ``feed`` in batches that its load table has not taken yet.

    Opens only the files of those batches, and consumes nothing.
    """
    table, _ = BANK_FEEDS[feed]
    taken = {number for b in finished_batches(spark, f"{root}/load/{table}") for number in b.consumed}
    pending = [b.part for b in finished_batches(spark, f"{root}/ingest") if b.first not in taken]
    return read_parts(spark, f"{root}/ingest", f"stage/{table}", stage_schema(feed), pending)
