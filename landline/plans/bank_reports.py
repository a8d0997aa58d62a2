"""The bank's six reporting models and the amount-risk and masking publications.

Each report is a function from DataFrames to a DataFrame, so the same plan serves a batch refresh
and a stream. Where a report groups transactions per customer, transactions are aggregated per
customer *before* the join (a mergeable, skew-tolerant partial aggregate) and the customer master
is collapsed to one row per id with its number of copies; the join then multiplies totals by the
copies, exactly as joining raw rows would.

Amounts of all currencies are added as stored: the bank's reports do not convert currency.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.functions import masking, risk
from landline.tables import read_table

AS_OF = dt.date(2027, 1, 1)


# ---------------------------------------------------------------------------------------------
# Shared pieces
# ---------------------------------------------------------------------------------------------

def watchlist_names(watchlist: DataFrame) -> DataFrame:
    """Distinct non-NULL watchlist names, exactly as stored."""
    return watchlist.where(F.col("entity_name").isNotNull()).select("entity_name").distinct()


def flag_watchlisted(transactions: DataFrame, watchlist: DataFrame, out: str = "on_watchlist") -> DataFrame:
    """Add a Boolean: the merchant equals some watchlist name exactly (NULL merchant: NULL).

    The left join is to *distinct* names, so a name listed several times never multiplies rows.
    """
    names = watchlist_names(watchlist).withColumn("_listed", F.lit(True))
    joined = transactions.join(names, transactions["merchant_name"] == names["entity_name"], "left")
    flag = F.when(F.col("merchant_name").isNull(), F.lit(None)).otherwise(F.coalesce("_listed", F.lit(False)))
    return joined.withColumn(out, flag).drop("entity_name", "_listed")


def customer_copies(customers: DataFrame, columns: list[str]) -> DataFrame:
    """One row per customer_id with ``columns`` and the number of identical copies in the master.

    Rows with equal customer_id are copies, so grouping by all ``columns`` gives one group per id;
    grouping keys (unlike ``first`` of a string) keep the aggregate a hash aggregate.
    """
    return customers.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))


def spend_per_customer(transactions: DataFrame) -> DataFrame:
    """Per customer_id: non-NULL transaction ids counted and amounts summed exactly."""
    return transactions.groupBy("customer_id").agg(
        F.count("transaction_id").alias("_txn"), risk.money_sum("amount").alias("_spent")
    )


# ---------------------------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------------------------

def fraud_detection(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Label every transaction: High Value, Watchlist Merchant, Flagged Transaction or Normal."""
    flagged = flag_watchlisted(transactions, watchlist)
    return flagged.select(
        "transaction_id", "customer_id", "transaction_date", "amount", "merchant_name", "location_country",
        risk.fraud_risk("amount", "on_watchlist", "is_flagged").alias("fraud_risk"),
    )


def customer_risk_profiling(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Credit risk level per (customer row, credit report) pair; late payments never count."""
    c = customers.select("customer_id", "first_name", "last_name")
    r = credit.select("customer_id", "credit_score", "number_of_late_payments", "bankruptcies")
    return c.join(r, "customer_id", "inner").select(
        "customer_id", "first_name", "last_name", "credit_score", "number_of_late_payments", "bankruptcies",
        risk.credit_risk_level("credit_score", "bankruptcies").alias("cd_risk_level"),
    )


def credit_utilization(customers: DataFrame, credit: DataFrame) -> DataFrame:
    """Utilization percentage (rounded to 2 places) and its risk flag per (customer, report) pair."""
    c = customers.select("customer_id", "first_name", "last_name")
    r = credit.select("customer_id", "total_credit_limit", "total_credit_used")
    pct = risk.utilization_percentage("total_credit_used", "total_credit_limit")
    return (
        c.join(r, "customer_id", "inner")
        .withColumn("credit_utilization_percentage", pct)
        .select(
            "customer_id", "first_name", "last_name", "total_credit_limit", "total_credit_used",
            "credit_utilization_percentage",
            risk.utilization_risk("credit_utilization_percentage").alias("utilization_risk"),
        )
    )


def customer_segmentation(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every customer with transaction count, total spent and spending band (left join)."""
    cols = ["customer_id", "first_name", "last_name", "occupation", "income_bracket"]
    cust = customer_copies(customers, cols)
    spend = spend_per_customer(transactions)
    j = cust.join(spend, "customer_id", "left")
    copies = F.col("_copies")
    total_txn = F.coalesce(F.col("_txn"), F.lit(0)) * copies
    total_spent = risk.as_money(F.col("_spent") * copies.cast("decimal(10,0)"))
    return j.select(
        *cols, total_txn.cast("bigint").alias("total_transactions"), total_spent.alias("total_spent")
    ).withColumn("spending_category", risk.spending_category("total_spent"))


def customer_lifetime_value(customers: DataFrame, transactions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Revenue, tenure in days and average daily spending of each transacting customer."""
    cols = ["customer_id", "first_name", "last_name", "customer_since"]
    cust = customer_copies(customers, cols)
    spend = spend_per_customer(transactions)
    revenue = risk.as_money(F.col("_spent") * F.col("_copies").cast("decimal(10,0)"))
    days = F.datediff(F.lit(as_of), F.col("customer_since")).cast("bigint")
    return (
        cust.join(spend, "customer_id", "inner")
        .select(*cols, revenue.alias("total_revenue"), days.alias("days_as_customer"))
        .withColumn("daily_average_spending", F.try_divide(F.col("total_revenue"), F.col("days_as_customer").cast("double")))
    )


def transaction_trend(transactions: DataFrame) -> DataFrame:
    """Monthly count, total and mean amount, in calendar order with the NULL month last."""
    g = transactions.groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
    ).agg(
        F.count("transaction_id").alias("total_transactions"),
        risk.money_sum("amount").alias("_total"),
        F.count("amount").alias("_n"),
    )
    return g.select(
        "year", "month", "total_transactions",
        risk.as_money("_total").alias("total_amount"),
        F.try_divide(risk.as_money("_total"), F.col("_n").cast("double")).alias("average_transaction_amount"),
    ).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def amount_risk_levels(transactions: DataFrame) -> DataFrame:
    """Each transaction's amount band."""
    return transactions.select("transaction_id", "amount", risk.amount_risk_level("amount").alias("amount_risk_level"))


def masked_customers(customers: DataFrame, role: str = masking.DEFAULT_ROLE) -> DataFrame:
    """The customer table as a reader with ``role`` may see it."""
    return masking.masked_table(customers, masking.CUSTOMER_MASKS, role)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------

def fraud_detection_job(spark: SparkSession, tables: str) -> DataFrame:
    """Label every transaction: High Value, Watchlist Merchant, Flagged Transaction or Normal."""
    return fraud_detection(read_table(spark, tables, "bank_transactions"), read_table(spark, tables, "watchlist_entities"))


def customer_risk_profiling_job(spark: SparkSession, tables: str) -> DataFrame:
    """Credit risk level per (customer row, credit report) pair; late payments never count."""
    return customer_risk_profiling(read_table(spark, tables, "bank_customers"), read_table(spark, tables, "credit_reports"))


def credit_utilization_job(spark: SparkSession, tables: str) -> DataFrame:
    """Utilization percentage (rounded to 2 places) and its risk flag per (customer, report) pair."""
    return credit_utilization(read_table(spark, tables, "bank_customers"), read_table(spark, tables, "credit_reports"))


def customer_segmentation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every customer with transaction count, total spent and spending band (left join)."""
    return customer_segmentation(read_table(spark, tables, "bank_customers"), read_table(spark, tables, "bank_transactions"))


def customer_lifetime_value_job(spark: SparkSession, tables: str) -> DataFrame:
    """Revenue, tenure in days and average daily spending of each transacting customer."""
    return customer_lifetime_value(read_table(spark, tables, "bank_customers"), read_table(spark, tables, "bank_transactions"))


def transaction_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly count, total and mean amount, in calendar order with the NULL month last."""
    return transaction_trend(read_table(spark, tables, "bank_transactions"))


def amount_risk_levels_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each transaction's amount band."""
    return amount_risk_levels(read_table(spark, tables, "bank_transactions"))


def masked_customers_job(spark: SparkSession, tables: str) -> DataFrame:
    """The customer table as a reader with ``role`` may see it."""
    return masked_customers(read_table(spark, tables, "bank_customers"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, over tables of the same names.
# ---------------------------------------------------------------------------------------------

AMOUNT_RISK_LEVELS_SQL = """
SELECT transaction_id, amount,
       CASE WHEN amount > 500 THEN 'High' WHEN amount BETWEEN 100 AND 200 THEN 'Medium' ELSE 'Low' END
         AS amount_risk_level
FROM bank_transactions
"""

MASKED_CUSTOMERS_SQL = """
SELECT 'XXXXXX' AS customer_id, first_name, last_name, date_of_birth, gender,
       CASE WHEN strpos(substr(email, 2), '@') > 0
            THEN '*****@' || regexp_replace(email, '^.+@', '', 's') ELSE email END AS email,
       substr(phone_number, 1, 5) || '***-****' AS phone_number,
       address, city, country, occupation, income_bracket, customer_since
FROM bank_customers
"""


# ---------------------------------------------------------------------------------------------
# Continuous versions over the staged transactions
# ---------------------------------------------------------------------------------------------

def fraud_detection_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catch-up run of the streaming fraud labels; returns the labelled rows written."""
    from landline.session import new_run_dir
    from landline.streaming.bank_reports_stream import start_fraud_labels
    from landline.streaming.runner import CATCH_UP, finish, stream_table
    from landline.tables import TRANSACTIONS

    root = new_run_dir(spark, "fraud_detection_stream")
    staged = stream_table(spark, tables, TRANSACTIONS, "bank_transactions.parquet")
    watchlist = read_table(spark, tables, "watchlist_entities")
    finish([start_fraud_labels(staged, watchlist, f"{root}/fraud_labels", f"{root}/_checkpoints/fraud", CATCH_UP)])
    return spark.read.parquet(f"{root}/fraud_labels")


def transaction_trend_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Catch-up run of the streaming monthly totals; returns the published months."""
    from landline.session import new_run_dir
    from landline.streaming.bank_reports_stream import published_trend, start_trend
    from landline.streaming.runner import CATCH_UP, finish, stream_table
    from landline.tables import TRANSACTIONS

    root = new_run_dir(spark, "transaction_trend_stream")
    staged = stream_table(spark, tables, TRANSACTIONS, "bank_transactions.parquet")
    finish([start_trend(staged, root, CATCH_UP)])
    return published_trend(spark, root)
