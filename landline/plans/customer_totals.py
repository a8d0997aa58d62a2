"""Customers' spending totals kept current load by load, from the new files and the stored totals alone.

State under a folder that the caller names, written as batches (``landline.sources.batches``)::

    totals/        snapshot: per customer, transactions counted and amounts summed so far
    updates/       per run: the new totals of every customer with rows in that run's files
    quarantine/    rejected data lines
    files/         files taken

Counts and exact decimal sums add up, so each load aggregates only its own rows, per customer, and
adds them to the stored totals in the buckets that hold these customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landline.functions import risk
from landline.functions.times import local_time
from landline.plans.bank_reports import spend_per_customer
from landline.session import materialize, new_run_dir
from landline.sources import landed_csv
from landline.sources.batches import next_batch, read_batches, read_snapshot, snapshot_parts
from landline.streaming.bank_feeds import QUARANTINE_SCHEMA
from landline.tables import TRANSACTION_FIELDS, read_table

TOTALS = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("transactions", T.LongType()),
    T.StructField("spent", T.DecimalType(38, 6)),
])
UPDATES = T.StructType([
    T.StructField("run_at", T.TimestampNTZType()), T.StructField("customer_id", T.StringType()),
    T.StructField("total_transactions", T.LongType()), T.StructField("total_spent", T.DoubleType()),
    T.StructField("spending_category", T.StringType()),
])
FILES = T.StructType([T.StructField("file_name", T.StringType())])
RUN_TIMES = tuple(dt.datetime(*day) for day in ((2025, 7, 1), (2026, 1, 1), (2026, 7, 1), (2027, 2, 1)))
FEED = "transactions"
BUCKETS = 64


def add_landed_until(lines: DataFrame, root: str, run_time: dt.datetime, buckets: int = BUCKETS) -> None:
    """Add the transaction files landed up to ``run_time`` that no earlier run on ``root`` has taken."""
    spark = lines.sparkSession
    taken = read_batches(spark, root, "files", FILES)
    landed = lines.where((F.col("feed") == FEED) & (F.col("modified_at") <= local_time(run_time)))
    parsed = landed_csv.parsed_lines(landed.join(taken, "file_name", "left_anti"), {FEED: TRANSACTION_FIELDS}).persist()
    try:
        if parsed.isEmpty():
            return
        batch, parts = next_batch(spark, root), snapshot_parts(spark, root, buckets)
        batch.write("quarantine", landed_csv.rejected_lines(parsed))
        batch.write("files", parsed.select("file_name").distinct())
        bucket = F.pmod(F.xxhash64("customer_id"), F.lit(len(parts))).cast("int")
        rows = landed_csv.rows_of_feed(parsed, FEED).where("customer_id IS NOT NULL")
        added = materialize(spend_per_customer(rows).withColumn("bucket", bucket))
    finally:
        parsed.unpersist()
    touched = {r.bucket: parts[r.bucket] for r in added.select("bucket").distinct().collect()}
    stored = read_snapshot(spark, root, "totals", TOTALS, touched).withColumn("new", F.lit(False))
    new = added.select("customer_id", F.col("_txn").alias("transactions"), F.col("_spent").cast("decimal(38,6)").alias("spent"), F.lit(True).alias("new"))
    totals = materialize(stored.unionByName(new).groupBy("customer_id").agg(
        F.sum("transactions").alias("transactions"), F.sum("spent").cast("decimal(38,6)").alias("spent"), F.max("new").alias("new"),
    ))
    batch.write_snapshot("totals", totals.select(*TOTALS.fieldNames(), bucket.alias("bucket")))
    updates = totals.where("new").select(
        local_time(run_time).alias("run_at"), "customer_id", F.col("transactions").alias("total_transactions"),
        risk.as_money("spent").alias("total_spent"), risk.spending_category(risk.as_money("spent")).alias("spending_category"),
    )
    batch.write("updates", updates)
    batch.finish(buckets=parts | dict.fromkeys(touched, batch.part))


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals of every customer: ``customer_id, transactions, spent`` (exact decimal)."""
    return read_snapshot(spark, root, "totals", TOTALS, snapshot_parts(spark, root, BUCKETS))


def total_updates(spark: SparkSession, root: str) -> DataFrame:
    """The totals that each run changed, with their spending category."""
    return read_batches(spark, root, "updates", UPDATES)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, "quarantine", QUARANTINE_SCHEMA)


def customer_totals_incremental_job(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Four runs half a year apart on one set of stored totals; the totals that each run changed."""
    root = root or new_run_dir(spark, "customer_totals_incremental")
    for run_time in RUN_TIMES:
        add_landed_until(read_table(spark, tables, "bank_landing_lines"), root, run_time)
    return total_updates(spark, root)
