"""Bank reports maintained continuously while transactions are staged.

* Fraud labels: a stream-static join of new transactions to the (distinct) watchlist names, written
  with the file sink, so each staged row is labelled exactly once across restarts.
* Monthly trend: a streaming aggregation whose running totals live in the checkpoint's state store.
  No watermark is set: a row arriving long after its month still updates it. Each trigger appends
  the months it changed to an update log (one folder per batch, overwritten on replay); the
  published table is the latest update of every month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landline.functions import risk
from landline.operators.latest import pick_per_key
from landline.plans.bank_reports import fraud_detection
from landline.streaming.runner import append_to_table, read_table_or_empty

TREND_LOG = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("total_transactions", T.LongType()), T.StructField("total_amount", T.DoubleType()),
    T.StructField("average_transaction_amount", T.DoubleType()), T.StructField("batch_id", T.LongType()),
])


def start_fraud_labels(transactions: DataFrame, watchlist: DataFrame, path: str, checkpoint: str,
                       trigger: dict) -> StreamingQuery:
    """Label a stream of staged transactions against a static watchlist and append the labels."""
    return append_to_table(fraud_detection(transactions, watchlist), path, checkpoint, trigger)


def running_month_totals(transactions: DataFrame) -> DataFrame:
    """Streaming aggregate per (year, month): ids counted, amounts summed exactly and counted."""
    return transactions.groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
    ).agg(
        F.count("transaction_id").alias("total_transactions"),
        risk.money_sum("amount").alias("_total"),
        F.count("amount").alias("_n"),
    )


def start_trend(transactions: DataFrame, root: str, trigger: dict) -> StreamingQuery:
    """Keep monthly totals in state and publish changed months after each trigger."""

    def publish(updates: DataFrame, batch_id: int) -> None:
        out = updates.select(
            "year", "month", "total_transactions",
            risk.as_money("_total").alias("total_amount"),
            F.try_divide(risk.as_money("_total"), F.col("_n").cast("double")).alias("average_transaction_amount"),
        )
        out.write.mode("overwrite").parquet(f"{root}/trend_updates/batch_id={batch_id}")

    return (
        running_month_totals(transactions).writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/_checkpoints/trend")
        .trigger(**trigger)
        .start()
    )


def published_trend(spark: SparkSession, root: str) -> DataFrame:
    """The latest totals of every month seen so far."""
    log = read_table_or_empty(spark, f"{root}/trend_updates", TREND_LOG)
    latest = pick_per_key(log, ["year", "month"], [F.col("batch_id")], largest=True)
    return latest.select("year", "month", "total_transactions", "total_amount", "average_transaction_amount")
