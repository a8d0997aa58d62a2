"""All fraud signals of the bank brought together into one ranked queue of cases.

A case is a customer's day with at least one signalled transaction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.functions import risk
from landline.functions.text import normalized_name
from landline.plans.bank_monitoring import (
    AMOUNT_SPIKE_ALERTS_SQL,
    IMPOSSIBLE_TRAVEL_ALERTS_SQL,
    IN_PERSON_CHANNELS,
    amount_spikes,
    impossible_travel,
    loaded_once,
)
from landline.plans.bank_reports import flag_watchlisted, watchlist_names
from landline.session import materialize, new_run_dir
from landline.tables import read_table

SIGNALS = ("high_value", "watchlist", "flagged", "watchlist_spelling", "travel", "spikes")
CASE = ("customer_id", "case_date")


def _marked(rows: DataFrame, found: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``rows`` with Boolean ``name``: whether ``found`` lists their ``keys``. NULL keys never match."""
    listed = found.select(*keys).distinct().withColumn(name, F.lit(True))
    return rows.join(listed, keys, "left").select(*rows.columns, F.coalesce(name, F.lit(False)).alias(name))


def signalled_transactions(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every transaction with at least one signal, once however often it was loaded, and its signals."""
    rows = flag_watchlisted(loaded_once(transactions), watchlist)
    label = risk.fraud_risk("amount", "on_watchlist", "is_flagged")
    rows = rows.withColumns({
        "high_value": label == risk.HIGH_VALUE, "watchlist": label == risk.WATCHLIST_MERCHANT, "flagged": label == risk.FLAGGED,
        "spelling": normalized_name("merchant_name"),
    })
    names = watchlist_names(watchlist).select(normalized_name("entity_name").alias("spelling"))
    rows = _marked(rows, names, ["spelling"], "watchlist_spelling")
    rows = rows.withColumn("watchlist_spelling", F.col("watchlist_spelling") & ~F.coalesce("on_watchlist", F.lit(False)))
    trips = impossible_travel(transactions)
    rows = _marked(rows, trips, ["transaction_id", "customer_id", "transaction_date", "location_country"], "travel")
    rows = rows.withColumn("travel", F.col("travel") & F.coalesce(F.col("channel").isin(*IN_PERSON_CHANNELS), F.lit(False)))
    rows = _marked(rows, amount_spikes(transactions), ["transaction_id", "customer_id", "transaction_date", "amount"], "spikes")
    any_signal = reduce(Column.__or__, [F.col(s) for s in SIGNALS])
    return rows.where(any_signal).drop("on_watchlist", "spelling").withColumn("case_date", F.to_date("transaction_date"))


def case_queue(signalled: DataFrame) -> DataFrame:
    """Cases with the number of transactions per signal, ranked by how many kinds of signals they have.

    ``priority`` is 1 plus the number of cases with more kinds, so equal cases share it.
    """
    cases = signalled.dropna(subset=CASE).groupBy(*CASE).agg(*[F.count_if(F.col(s)).alias(s) for s in SIGNALS])
    kinds = reduce(Column.__add__, [(F.col(s) > 0).cast("bigint") for s in SIGNALS])
    cases = materialize(cases.withColumn("signal_kinds", kinds))
    sizes = {r.signal_kinds: r["count"] for r in cases.groupBy("signal_kinds").count().collect()}  # one row per number of kinds
    priority = F.lit(None).cast("bigint")
    for kind in sizes:
        ahead = sum(size for other, size in sizes.items() if other > kind)
        priority = F.when(F.col("signal_kinds") == kind, F.lit(1 + ahead).cast("bigint")).otherwise(priority)
    return cases.withColumn("priority", priority)


def fraud_case_queue_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ranked queue of fraud cases; writes the transactions behind them, and those of no case, beside it."""
    root = new_run_dir(spark, "fraud_case_queue")
    found = signalled_transactions(read_table(spark, tables, "bank_transactions"), read_table(spark, tables, "watchlist_entities"))
    found = materialize(found)
    found.dropna(subset=CASE).write.parquet(f"{root}/case_transactions")
    found.where("customer_id IS NULL OR case_date IS NULL").write.parquet(f"{root}/unassigned_transactions")
    return case_queue(spark.read.parquet(f"{root}/case_transactions"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables of the same names.
# ---------------------------------------------------------------------------------------------

FRAUD_CASE_QUEUE_SQL = f"""
WITH t AS (SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM bank_transactions),
names AS (SELECT DISTINCT entity_name AS name FROM watchlist_entities WHERE entity_name IS NOT NULL),
travel AS ({IMPOSSIBLE_TRAVEL_ALERTS_SQL}), spikes AS ({AMOUNT_SPIKE_ALERTS_SQL}),
labelled AS (
  SELECT *, coalesce(merchant_name IN (SELECT name FROM names), false) AS listed FROM t),
signals AS (
  SELECT customer_id, CAST(transaction_date AS DATE) AS case_date,
         coalesce(amount > 5000, false) AS hv, NOT hv AND listed AS wl, NOT hv AND NOT listed AND coalesce(is_flagged, false) AS fl,
         NOT listed AND coalesce(lower(trim(merchant_name)) IN (SELECT lower(trim(name)) FROM names), false) AS sp,
         channel IN ('ATM', 'in-branch') AND EXISTS (FROM travel a WHERE a.transaction_id = l.transaction_id AND a.customer_id = l.customer_id
           AND a.transaction_date = l.transaction_date AND a.location_country = l.location_country) AS tr,
         EXISTS (FROM spikes a WHERE a.transaction_id = l.transaction_id AND a.customer_id = l.customer_id
           AND a.transaction_date = l.transaction_date AND a.amount = l.amount) AS sk
  FROM labelled l WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL),
cases AS (
  SELECT customer_id, case_date, count_if(hv) AS high_value, count_if(wl) AS watchlist, count_if(fl) AS flagged,
         count_if(sp) AS watchlist_spelling, count_if(tr) AS travel, count_if(sk) AS spikes,
         CAST(bool_or(hv) AS BIGINT) + CAST(bool_or(wl) AS BIGINT) + CAST(bool_or(fl) AS BIGINT) + CAST(bool_or(sp) AS BIGINT)
           + CAST(coalesce(bool_or(tr), false) AS BIGINT) + CAST(bool_or(sk) AS BIGINT) AS signal_kinds
  FROM signals GROUP BY 1, 2)
SELECT *, rank() OVER (ORDER BY signal_kinds DESC) AS priority FROM cases WHERE signal_kinds > 0
"""
