"""Bank landing jobs: parse landed CSV lines, quarantine bad ones, audit files, load incrementally
and refresh the reports end to end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from landline.functions.times import local_time
from landline.plans import bank_reports
from landline.session import new_run_dir
from landline.sources import landed_csv
from landline.sources.batches import follow_batches, merge_small_parts, next_batch, numbered_batch, read_batches, read_parts
from landline.streaming import bank_feeds
from landline.streaming.runner import CATCH_UP, finish, stream_table
from landline.tables import BANK_FEEDS, BANK_LANDING_LINES, TRANSACTION_FIELDS, TRANSACTIONS, read_table

CONSUMED_UNTIL = dt.datetime(2026, 7, 1, 0, 0, 0)
REPORTS = (
    "fraud_detection", "customer_risk_profiling", "credit_utilization", "customer_segmentation",
    "customer_lifetime_value", "transaction_trend",
)


def transactions_csv_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed transaction rows by position with ``source_file``, and the rejected lines."""
    parsed = landed_csv.parse_feed(lines.where(F.col("feed") == "transactions"), TRANSACTION_FIELDS)
    rejects = parsed.where(F.col("_reason").isNotNull()).select(
        "file_name", "feed", "line_number", "line", F.col("_reason").alias("reason")
    )
    return landed_csv.loaded_rows(parsed, TRANSACTION_FIELDS), rejects


def bank_feed_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected data line of the five feeds, with the reason."""
    return landed_csv.rejected_lines(landed_csv.line_checks(lines, bank_feeds.LAYOUTS))


def pending_transaction_rows(stage: DataFrame, consumed_until: dt.datetime = CONSUMED_UNTIL) -> DataFrame:
    """Stage rows loaded after the consumer's position; reading them does not move the position."""
    return stage.where(F.col("loaded_at") > local_time(consumed_until))


def load_status(inventory: DataFrame, audit: DataFrame) -> DataFrame:
    """Every landed file with its ingest counts and a load state.

    States: 'not loaded' (no audit yet), 'no data lines', 'loaded' (nothing rejected),
    'partly rejected', 'rejected' (no line loaded).
    """
    a = audit.select("file_name", "lines_read", "rows_loaded", "rows_rejected")
    j = inventory.join(a, "file_name", "left")
    state = (
        F.when(F.col("lines_read").isNull(), "not loaded")
        .when(F.col("lines_read") == 0, "no data lines")
        .when(F.col("rows_rejected") == 0, "loaded")
        .when(F.col("rows_loaded") > 0, "partly rejected")
        .otherwise("rejected")
    )
    return j.select(
        "file_name", "feed", "modified_at", "line_count", "size_bytes", "lines_read", "rows_loaded", "rows_rejected",
        state.alias("load_state"),
    )


def landed_lines_stream(spark: SparkSession, tables: str) -> DataFrame:
    return stream_table(spark, tables, BANK_LANDING_LINES, "bank_landing_lines.parquet")


def ingest_landed_files(spark: SparkSession, lines_stream: DataFrame, root: str, trigger: dict = CATCH_UP) -> None:
    """Load landed lines into stage, quarantine and audit tables under ``root`` (catch-up run)."""
    finish(bank_feeds.start_feed_ingest(lines_stream, root, trigger))


def promote_all(spark: SparkSession, root: str, trigger: dict = CATCH_UP) -> None:
    """Append newly staged rows of every feed to the load tables."""
    finish([bank_feeds.start_stage_to_load(spark, root, feed, trigger) for feed in BANK_FEEDS])


def refresh_reports(spark: SparkSession, root: str) -> dict[str, str]:
    """Compute the six bank reports on the load tables and write each as a table."""
    load = {feed: bank_feeds.load_table(spark, root, feed).drop("loaded_at") for feed in BANK_FEEDS}
    customers, txns = load["customers"].drop("source_file"), load["transactions"]
    credit, watch = load["credit_data"].drop("source_file"), load["watchlist"].drop("source_file")
    built = {
        "fraud_detection": bank_reports.fraud_detection(txns, watch),
        "customer_risk_profiling": bank_reports.customer_risk_profiling(customers, credit),
        "credit_utilization": bank_reports.credit_utilization(customers, credit),
        "customer_segmentation": bank_reports.customer_segmentation(customers, txns),
        "customer_lifetime_value": bank_reports.customer_lifetime_value(customers, txns),
        "transaction_trend": bank_reports.transaction_trend(txns),
    }
    paths = {}
    for name in REPORTS:
        paths[name] = f"{root}/reports/{name}"
        built[name].write.mode("overwrite").parquet(paths[name])
    return paths


def start_table_reader(spark: SparkSession, table_root: str, out: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Copy every batch of a transactions table once, whatever merges happen to the table meanwhile."""

    def copy(batches: list[Row], number: int) -> None:
        batch = numbered_batch(spark, out, number)
        if batch is not None:
            batch.write("rows", read_parts(spark, table_root, "rows", TRANSACTIONS, [b.part for b in batches]))
            batch.finish(consumed=[b.first for b in batches])

    return follow_batches(spark, table_root, copy, checkpoint, trigger)


def load_in_quarters(transactions: DataFrame, root: str, merge_every: int = 4) -> None:
    """Append ``transactions`` to ``root/load`` by quarter of loading, merging small files on the way.

    After each quarter a reader that resumes from its checkpoint copies what is new to ``root/reader``.
    """
    spark, table = transactions.sparkSession, f"{root}/load"
    quarter = 4 * F.year("loaded_at") + F.quarter("loaded_at")
    quarters = [r.quarter for r in transactions.select(quarter.alias("quarter")).distinct().orderBy("quarter").collect()]
    for number, start in enumerate(quarters, 1):
        batch = next_batch(spark, table)
        batch.write("rows", transactions.where(quarter.eqNullSafe(F.lit(start))))
        batch.finish()
        finish([start_table_reader(spark, table, f"{root}/reader", f"{root}/_checkpoints/reader", CATCH_UP)])
        if number % merge_every == 0 or number == len(quarters):
            merge_small_parts(spark, table, "rows", TRANSACTIONS)


def rows_per_file(stored: DataFrame, received: DataFrame) -> DataFrame:
    """Rows of every landed file in a load table and at its reader."""
    counts = [df.groupBy("source_file").agg(F.count(F.lit(1)).alias(name)) for df, name in ((stored, "rows_stored"), (received, "rows_streamed"))]
    return counts[0].join(counts[1], "source_file", "full").select(
        "source_file", *(F.coalesce(name, F.lit(0)).alias(name) for name in ("rows_stored", "rows_streamed"))
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------

def transactions_csv_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the transactions feed; write loaded rows and the quarantine; return the loaded rows."""
    root = new_run_dir(spark, "transactions_csv_load")
    lines = read_table(spark, tables, "bank_landing_lines").where(F.col("feed") == "transactions")
    parsed = landed_csv.parse_feed(lines, TRANSACTION_FIELDS)
    parsed.write.parquet(f"{root}/parsed")
    checked = spark.read.parquet(f"{root}/parsed")
    checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "feed", "line_number", "line", F.col("_reason").alias("reason")
    ).write.parquet(f"{root}/quarantine")
    return landed_csv.loaded_rows(checked, TRANSACTION_FIELDS)


def bank_feed_rejects_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every rejected data line of the five feeds, with the reason."""
    return bank_feed_rejects(read_table(spark, tables, "bank_landing_lines"))


def list_landed_files_job(spark: SparkSession, tables: str) -> DataFrame:
    """Inventory of landed bank files: feed, landing time, line count and size in bytes."""
    return landed_csv.landed_file_inventory(read_table(spark, tables, "bank_landing_lines"))


def bank_feed_ingest_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Catch-up run of the incremental CSV ingest; returns the per-file audit. Resumes on ``root``."""
    root = root or new_run_dir(spark, "bank_feed_ingest")
    ingest_landed_files(spark, landed_lines_stream(spark, tables), root)
    return bank_feeds.audit(spark, root)


def landed_file_load_status_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catch-up ingest, then every landed file with its counts and load state."""
    root = new_run_dir(spark, "landed_file_load_status")
    ingest_landed_files(spark, landed_lines_stream(spark, tables), root)
    inventory = landed_csv.landed_file_inventory(read_table(spark, tables, "bank_landing_lines"))
    return load_status(inventory, bank_feeds.audit(spark, root))


def bank_stage_to_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Promote the transactions stage table to a load table; returns the load table."""
    root = new_run_dir(spark, "bank_stage_to_load")
    load_path = f"{root}/load/bank_transactions"
    finish([bank_feeds.start_transactions_to_load(
        spark, tables, "bank_transactions.parquet", load_path, f"{root}/_checkpoints/load", CATCH_UP
    )])
    return spark.read.parquet(load_path)


def load_table_compaction_job(spark: SparkSession, tables: str) -> DataFrame:
    """Quarterly loads with a reader and merges of small files; rows stored and read per landed file."""
    root = new_run_dir(spark, "load_table_compaction")
    load_in_quarters(read_table(spark, tables, "bank_transactions"), root)
    return rows_per_file(*(read_batches(spark, f"{root}/{part}", "rows", TRANSACTIONS) for part in ("load", "reader")))


def pending_transaction_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stage rows loaded after the consumer's position; reading them does not move the position."""
    return pending_transaction_rows(read_table(spark, tables, "bank_transactions"))


def bank_landing_to_reports_job(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files -> stage -> load -> six reports; returns the written fraud labels."""
    root = new_run_dir(spark, "bank_landing_to_reports")
    ingest_landed_files(spark, landed_lines_stream(spark, tables), root)
    promote_all(spark, root)
    paths = refresh_reports(spark, root)
    return spark.read.parquet(paths["fraud_detection"])




# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables of the same names.
# ---------------------------------------------------------------------------------------------

LANDED_FILE_INVENTORY_SQL = """
SELECT file_name, any_value(feed) AS feed, max(modified_at) AS modified_at, COUNT(*) AS line_count,
       CAST(SUM(strlen(line) + 1) AS BIGINT) AS size_bytes
FROM bank_landing_lines GROUP BY file_name
"""

PENDING_TRANSACTION_ROWS_SQL = """
SELECT * FROM bank_transactions WHERE loaded_at > TIMESTAMP '2026-07-01 00:00:00'
"""

STAGED_TRANSACTIONS_SQL = """
SELECT * FROM bank_transactions
"""
