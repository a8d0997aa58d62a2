"""Bank files loaded in successive batch runs, and the clean tables built from all landed files.

State of the successive runs, all under a folder that the caller names::

    history/            one row per loaded file: counts and load time
    stage/<table>/      typed rows per feed, with source_file and loaded_at
    quarantine/         rejected data lines

Each run is one batch (``landline.sources.batches``). Nobody sees the rows of a run that was stopped,
and the next run loads its files again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landline.functions.times import local_time
from landline.operators.latest import pick_per_key
from landline.session import new_run_dir
from landline.sources import landed_csv, landing_files
from landline.sources.batches import next_batch, read_batches
from landline.sources.large_files import RANGE_BYTES
from landline.streaming.bank_feeds import LAYOUTS, QUARANTINE_SCHEMA, stage_schema, write_feed_tables
from landline.tables import BANK_FEEDS, read_table

HISTORY = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])
RUN_TIMES = tuple(dt.datetime(*day) for day in ((2025, 7, 1), (2026, 1, 1), (2026, 7, 1), (2027, 2, 1), (2027, 2, 1)))


def load_history(spark: SparkSession, root: str, since: dt.datetime | None = None) -> DataFrame:
    """Every loaded file with its load time and counts; with ``since``, those loaded from then on."""
    history = read_batches(spark, root, "history", HISTORY)
    return history if since is None else history.where(F.col("loaded_at") >= local_time(since))


def staged_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Typed rows of ``feed`` from all finished runs."""
    return read_batches(spark, root, f"stage/{BANK_FEEDS[feed][0]}", stage_schema(feed))


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines rejected by all finished runs, with the reason."""
    return read_batches(spark, root, "quarantine", QUARANTINE_SCHEMA)


def not_loaded(landed: DataFrame, files: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Landed lines of files that ``files`` does not list and that landed up to ``run_time``."""
    return landed.where(F.col("modified_at") <= local_time(run_time)).join(files.select("file_name"), "file_name", "left_anti")


def load_landed_until(lines: DataFrame, root: str, run_time: dt.datetime) -> None:
    """Load the files landed up to ``run_time`` that no earlier run on ``root`` has loaded.

    Each new line is parsed once, and the run's tables and history become visible together.
    """
    spark = lines.sparkSession
    parsed = landed_csv.parsed_lines(not_loaded(lines, load_history(spark, root), run_time), LAYOUTS).persist()
    try:
        if not parsed.isEmpty():
            batch, stamp = next_batch(spark, root), {"loaded_at": local_time(run_time)}
            write_feed_tables(batch, parsed, stamp)
            batch.write("history", landed_csv.file_audit(parsed).withColumns(stamp).select(*HISTORY.fieldNames()))
            batch.finish()
    finally:
        parsed.unpersist()


def load_csv_files(spark: SparkSession, path: str, feed: str, root: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Load CSV files of ``feed`` whose quoted fields may hold line breaks, however large a file is.

    Returns the typed rows; records that do not parse go to ``root/quarantine``.
    """
    parsed_path, layout = f"{root}/parsed", BANK_FEEDS[feed][1]
    records = landing_files.landed_records(spark, path, feed, f"{root}/records", range_bytes)
    landed_csv.parse_feed(records, layout).write.parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    parsed.where("_reason IS NOT NULL").select(
        "file_name", "feed", "line_number", "line", F.col("_reason").alias("reason")
    ).write.parquet(f"{root}/quarantine")
    return parsed.where("_reason IS NULL").select(*layout.fieldNames())


def clean_feed(lines: DataFrame, feed: str) -> DataFrame:
    """The current row per id of ``feed``: the accepted line of the latest file, then the later line."""
    _, layout = BANK_FEEDS[feed]
    parsed = landed_csv.parse_feed(lines.where(F.col("feed") == feed), layout)
    key = layout.fieldNames()[0]
    accepted = parsed.where(F.col("_reason").isNull() & F.col(key).isNotNull())
    latest = pick_per_key(
        accepted.select(*layout.fieldNames(), F.col("file_name").alias("source_file"), "modified_at", "line_number"),
        [key], [F.col("modified_at"), F.col("source_file"), F.col("line_number")],
    )
    return latest.drop("modified_at", "line_number")


def write_clean_tables(lines: DataFrame, root: str) -> None:
    """Write the clean table of every feed under ``root/clean`` and the rejected lines beside them."""
    for feed, (table, _) in BANK_FEEDS.items():
        clean_feed(lines, feed).write.parquet(f"{root}/clean/{table}")
    landed_csv.rejected_lines(landed_csv.line_checks(lines, LAYOUTS)).write.parquet(f"{root}/quarantine")


def with_known_customers(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_known``: whether the customer master has the transaction's customer."""
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    return transactions.join(known, "customer_id", "left").select(
        *transactions.columns, F.coalesce("_known", F.lit(False)).alias("customer_known")
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------

def bank_incremental_loads_job(spark: SparkSession, tables: str) -> DataFrame:
    """Five load runs, half a year apart and the last one repeated, on one state; the load history."""
    root = new_run_dir(spark, "bank_incremental_loads")
    for run_time in RUN_TIMES:
        load_landed_until(read_table(spark, tables, "bank_landing_lines"), root, run_time)
    return load_history(spark, root)


def bank_load_new_files_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Load the bank files that landed since the last run on ``root``; returns its load history."""
    root = root or new_run_dir(spark, "bank_load_new_files")
    load_landed_until(read_table(spark, tables, "bank_landing_lines"), root, dt.datetime.now(dt.UTC).replace(tzinfo=None))
    return load_history(spark, root)


def bank_landing_to_clean_tables_job(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files to clean tables of current rows; returns the clean transactions."""
    root = new_run_dir(spark, "bank_landing_to_clean_tables")
    write_clean_tables(read_table(spark, tables, "bank_landing_lines"), root)
    clean = f"{root}/clean"
    return with_known_customers(
        spark.read.parquet(f"{clean}/bank_transactions"), spark.read.parquet(f"{clean}/bank_customers")
    )
