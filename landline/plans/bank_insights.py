"""Bank analytics beyond the six reports: customer 360, portfolio summaries, merchant rankings,
watchlist exposure and screening, data-quality views and approximate monthly statistics.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.functions import risk
from landline.functions.text import normalized_name
from landline.operators.latest import pick_per_key
from landline.operators.lists import sorted_value_list
from landline.operators.topk import top_with_ties
from landline.plans.bank_reports import AS_OF, fraud_detection, spend_per_customer, watchlist_names
from landline.session import materialize
from landline.tables import read_table

RISK_ORDER = {"low": 1, "medium": 2, "high": 3}


def customer_profile_360(
    customers: DataFrame, credit: DataFrame, transactions: DataFrame, as_of: dt.date = AS_OF
) -> DataFrame:
    """One row per customer: worst credit and utilization risk, spending totals and tenure."""
    cust = customers.select("customer_id", "first_name", "last_name", "customer_since").distinct()
    reports = credit.select(
        "customer_id",
        risk.credit_risk_level("credit_score", "bankruptcies").alias("_level"),
        risk.utilization_risk(risk.utilization_percentage("total_credit_used", "total_credit_limit")).alias("_util"),
    ).groupBy("customer_id").agg(
        risk.worst_credit_risk("_level").alias("cd_risk_level"), risk.worst_utilization("_util").alias("utilization_risk")
    )
    spend = spend_per_customer(transactions)
    j = cust.join(reports, "customer_id", "left").join(spend, "customer_id", "left")
    total_spent = risk.as_money("_spent")
    return j.select(
        "customer_id", "first_name", "last_name", "cd_risk_level", "utilization_risk",
        F.coalesce(F.col("_txn"), F.lit(0)).cast("bigint").alias("total_transactions"),
        total_spent.alias("total_spent"),
        risk.spending_category(total_spent).alias("spending_category"),
        F.datediff(F.lit(as_of), F.col("customer_since")).cast("bigint").alias("days_as_customer"),
    )


def segment_risk_matrix(customers: DataFrame, credit: DataFrame, transactions: DataFrame) -> DataFrame:
    """Number of customers per (spending category, credit risk level)."""
    profile = customer_profile_360(customers, credit, transactions)
    return profile.groupBy("spending_category", "cd_risk_level").agg(F.count(F.lit(1)).alias("customers"))


def account_types_by_customer(accounts: DataFrame) -> DataFrame:
    """Each account holder's account types as one sorted, comma-separated text."""
    owned = accounts.where(F.col("customer_id").isNotNull()).select("customer_id", "account_type")
    return sorted_value_list(owned, ["customer_id"], "account_type", "account_types", ", ", "account_count")


def account_portfolio_summary(accounts: DataFrame) -> DataFrame:
    """Account counts, balances and credit limits by type, status and currency."""
    g = accounts.groupBy("account_type", "account_status", "currency").agg(
        F.count(F.lit(1)).alias("accounts"),
        risk.money_sum("current_balance").alias("_bal"),
        F.count("current_balance").alias("_nbal"),
        risk.money_sum("credit_limit").alias("_lim"),
    )
    return g.select(
        "account_type", "account_status", "currency", "accounts",
        risk.as_money("_bal").alias("total_balance"),
        F.try_divide(risk.as_money("_bal"), F.col("_nbal").cast("double")).alias("average_balance"),
        risk.as_money("_lim").alias("total_credit_limit"),
    )


def top_merchants_by_spend(transactions: DataFrame, k: int = 20) -> DataFrame:
    """Merchants ranked by total amount; every merchant ranked k or better, ties included."""
    per_merchant = (
        transactions.where(F.col("merchant_name").isNotNull() & F.col("amount").isNotNull())
        .groupBy("merchant_name")
        .agg(risk.as_money(risk.money_sum("amount")).alias("total_amount"), F.count(F.lit(1)).alias("transactions"))
    )
    ranked = top_with_ties(materialize(per_merchant), "total_amount", k, "spend_rank")
    return ranked.select("merchant_name", "total_amount", "transactions", F.col("spend_rank").cast("int"))


def watchlist_merchant_exposure(watchlist: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per watchlisted name: listings, highest risk, and the transactions made with that merchant."""
    rank = F.when(F.lower("risk_category") == "high", 3).when(F.lower("risk_category") == "medium", 2).when(
        F.lower("risk_category") == "low", 1
    )
    listed = (
        watchlist.where(F.col("entity_name").isNotNull())
        .groupBy("entity_name")
        .agg(F.count(F.lit(1)).alias("listings"), F.max(rank).alias("_risk"))
    )
    names = watchlist_names(watchlist)
    matched = transactions.join(names, transactions["merchant_name"] == names["entity_name"], "left_semi")
    exposure = matched.groupBy(F.col("merchant_name").alias("entity_name")).agg(
        F.count(F.lit(1)).alias("_txn"),
        risk.money_sum("amount").alias("_amt"),
        F.countDistinct("customer_id").alias("_cust"),
    )
    j = listed.join(exposure, "entity_name", "left")
    return j.select(
        "entity_name", "listings",
        F.when(F.col("_risk") == 3, "high").when(F.col("_risk") == 2, "medium").when(F.col("_risk") == 1, "low")
        .alias("highest_risk"),
        F.coalesce("_txn", F.lit(0)).cast("bigint").alias("transactions"),
        risk.as_money("_amt").alias("total_amount"),
        F.coalesce("_cust", F.lit(0)).cast("bigint").alias("customers"),
    )


def fraud_label_trend(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Monthly transactions and amounts per fraud label."""
    labelled = fraud_detection(transactions, watchlist)
    return labelled.groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"), "fraud_risk"
    ).agg(F.count(F.lit(1)).alias("transactions"), risk.as_money(risk.money_sum("amount")).alias("total_amount"))


def transactions_dedup(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id: the first load (earliest loaded_at, then smallest source_file)."""
    return pick_per_key(transactions, ["transaction_id"], [F.col("loaded_at"), F.col("source_file")], largest=False)


def orphan_transactions(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Transactions whose customer_id is NULL or unknown to the customer master.

    Rows without a customer_id are orphans by definition and bypass the anti join, which would
    otherwise send all of them to one task.
    """
    known = customers.select("customer_id").distinct()
    unknown = transactions.where(F.col("customer_id").isNotNull()).join(known, "customer_id", "left_anti")
    orphans = unknown.unionByName(transactions.where(F.col("customer_id").isNull()))
    return orphans.select(
        "transaction_id", "customer_id", "transaction_date", "amount", "source_file",
        F.when(F.col("customer_id").isNull(), "missing customer_id").otherwise("unknown customer").alias("reason"),
    )


def watchlist_screening_normalized(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Transactions that match a watchlist name only after trimming and lower-casing both sides.

    Exact matches are screened by the fraud labels already; this reports the near misses.
    """
    names = watchlist_names(watchlist).withColumn("_norm", normalized_name("entity_name"))
    exact = names.select(F.col("entity_name").alias("merchant_name"))
    candidates = transactions.where(F.col("merchant_name").isNotNull()).join(exact, "merchant_name", "left_anti")
    keyed = candidates.select("transaction_id", "merchant_name", "amount", normalized_name("merchant_name").alias("_norm"))
    pairs = keyed.join(names, "_norm", "inner")
    return pairs.select("transaction_id", "merchant_name", "entity_name", "amount")


def monthly_active_customers_approx(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active customers per month (HyperLogLog++, mergeable across tasks)."""
    dated = transactions.where(F.col("transaction_date").isNotNull())
    return dated.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("active_customers")
    )


def transaction_amount_quantiles_approx(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per merchant category."""
    valid = transactions.where(F.col("merchant_category").isNotNull() & F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = valid.groupBy("merchant_category").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return g.select(
        "merchant_category", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------

def _t(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return read_table(spark, tables, name)


def customer_profile_360_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer: worst credit and utilization risk, spending totals and tenure."""
    return customer_profile_360(
        _t(spark, tables, "bank_customers"), _t(spark, tables, "credit_reports"), _t(spark, tables, "bank_transactions")
    )


def segment_risk_matrix_job(spark: SparkSession, tables: str) -> DataFrame:
    """Number of customers per (spending category, credit risk level)."""
    return segment_risk_matrix(
        _t(spark, tables, "bank_customers"), _t(spark, tables, "credit_reports"), _t(spark, tables, "bank_transactions")
    )


def account_types_by_customer_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each account holder's account types as one sorted, comma-separated text."""
    return account_types_by_customer(_t(spark, tables, "bank_accounts"))


def account_portfolio_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Account counts, balances and credit limits by type, status and currency."""
    return account_portfolio_summary(_t(spark, tables, "bank_accounts"))


def top_merchants_by_spend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Merchants ranked by total amount; every merchant ranked k or better, ties included."""
    return top_merchants_by_spend(_t(spark, tables, "bank_transactions"))


def watchlist_merchant_exposure_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per watchlisted name: listings, highest risk, and the transactions made with that merchant."""
    return watchlist_merchant_exposure(_t(spark, tables, "watchlist_entities"), _t(spark, tables, "bank_transactions"))


def fraud_label_trend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly transactions and amounts per fraud label."""
    return fraud_label_trend(_t(spark, tables, "bank_transactions"), _t(spark, tables, "watchlist_entities"))


def transactions_dedup_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per transaction_id: the first load (earliest loaded_at, then smallest source_file)."""
    return transactions_dedup(_t(spark, tables, "bank_transactions"))


def orphan_transactions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions whose customer_id is NULL or unknown to the customer master."""
    return orphan_transactions(_t(spark, tables, "bank_transactions"), _t(spark, tables, "bank_customers"))


def watchlist_screening_normalized_job(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions that match a watchlist name only after trimming and lower-casing both sides."""
    return watchlist_screening_normalized(_t(spark, tables, "bank_transactions"), _t(spark, tables, "watchlist_entities"))


def monthly_active_customers_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct active customers per month (HyperLogLog++, mergeable across tasks)."""
    return monthly_active_customers_approx(_t(spark, tables, "bank_transactions"))


def transaction_amount_quantiles_approx_job(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per merchant category."""
    return transaction_amount_quantiles_approx(_t(spark, tables, "bank_transactions"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables of the same names.
# ---------------------------------------------------------------------------------------------

_CUSTOMER_FACTS_SQL = """
WITH cust AS (
  SELECT customer_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name,
         any_value(customer_since) AS customer_since
  FROM bank_customers GROUP BY customer_id),
rep AS (
  SELECT customer_id,
         max(CASE WHEN credit_score < 600 OR bankruptcies > 0 THEN 3
                  WHEN credit_score BETWEEN 600 AND 700 THEN 2 ELSE 1 END) AS lvl,
         max(CASE WHEN CAST(ROUND(CAST(CAST(total_credit_used / NULLIF(total_credit_limit, 0) * 100.0 AS VARCHAR)
                                      AS DECIMAL(38,18)), 2) AS DOUBLE) > 80 THEN 2 ELSE 1 END) AS util
  FROM credit_reports GROUP BY customer_id),
sp AS (
  SELECT customer_id, COUNT(transaction_id) AS n, CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS spent
  FROM bank_transactions GROUP BY customer_id),
prof AS (
  SELECT c.customer_id, c.first_name, c.last_name,
         CASE r.lvl WHEN 3 THEN 'High Risk' WHEN 2 THEN 'Medium Risk' WHEN 1 THEN 'Low Risk' END AS cd_risk_level,
         CASE r.util WHEN 2 THEN 'High Utilization' WHEN 1 THEN 'Normal Utilization' END AS utilization_risk,
         CAST(COALESCE(s.n, 0) AS BIGINT) AS total_transactions, s.spent AS total_spent,
         CASE WHEN s.spent > 10000 THEN 'High Spender' WHEN s.spent BETWEEN 5000 AND 10000 THEN 'Medium Spender'
              ELSE 'Low Spender' END AS spending_category,
         CAST(DATE '2027-01-01' - c.customer_since AS BIGINT) AS days_as_customer
  FROM cust c LEFT JOIN rep r ON c.customer_id = r.customer_id LEFT JOIN sp s ON c.customer_id = s.customer_id)
"""

CUSTOMER_PROFILE_360_SQL = _CUSTOMER_FACTS_SQL + "SELECT * FROM prof"

SEGMENT_RISK_MATRIX_SQL = (
    _CUSTOMER_FACTS_SQL
    + "SELECT spending_category, cd_risk_level, COUNT(DISTINCT customer_id) AS customers FROM prof GROUP BY 1, 2"
)

ACCOUNT_TYPES_BY_CUSTOMER_SQL = """
SELECT customer_id, string_agg(account_type, ', ' ORDER BY account_type) AS account_types,
       COUNT(*) AS account_count
FROM bank_accounts WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ACCOUNT_PORTFOLIO_SUMMARY_SQL = """
SELECT account_type, account_status, currency, COUNT(*) AS accounts,
       CAST(SUM(CAST(current_balance AS DECIMAL(28,6))) AS DOUBLE) AS total_balance,
       CAST(SUM(CAST(current_balance AS DECIMAL(28,6))) AS DOUBLE) / CAST(NULLIF(COUNT(current_balance), 0) AS DOUBLE)
         AS average_balance,
       CAST(SUM(CAST(credit_limit AS DECIMAL(28,6))) AS DOUBLE) AS total_credit_limit
FROM bank_accounts GROUP BY 1, 2, 3
"""

TOP_MERCHANTS_BY_SPEND_SQL = """
WITH m AS (
  SELECT merchant_name, CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount,
         COUNT(*) AS transactions
  FROM bank_transactions WHERE merchant_name IS NOT NULL AND amount IS NOT NULL GROUP BY 1),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_amount DESC) AS INTEGER) AS spend_rank FROM m)
SELECT * FROM r WHERE spend_rank <= 20
"""

WATCHLIST_MERCHANT_EXPOSURE_SQL = """
WITH l AS (
  SELECT entity_name, COUNT(*) AS listings,
         max(CASE lower(risk_category) WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1 END) AS r
  FROM watchlist_entities WHERE entity_name IS NOT NULL GROUP BY 1),
e AS (
  SELECT merchant_name, COUNT(*) AS n, CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS amt,
         COUNT(DISTINCT customer_id) AS c
  FROM bank_transactions WHERE merchant_name IN (SELECT entity_name FROM l) GROUP BY 1)
SELECT l.entity_name, l.listings,
       CASE l.r WHEN 3 THEN 'high' WHEN 2 THEN 'medium' WHEN 1 THEN 'low' END AS highest_risk,
       CAST(COALESCE(e.n, 0) AS BIGINT) AS transactions, e.amt AS total_amount,
       CAST(COALESCE(e.c, 0) AS BIGINT) AS customers
FROM l LEFT JOIN e ON l.entity_name = e.merchant_name
"""

FRAUD_LABEL_TREND_SQL = """
WITH f AS (
  SELECT t.transaction_date, t.amount,
         CASE WHEN t.amount > 5000 THEN 'High Value'
              WHEN t.merchant_name IN (SELECT entity_name FROM watchlist_entities WHERE entity_name IS NOT NULL)
                   THEN 'Watchlist Merchant'
              WHEN t.is_flagged THEN 'Flagged Transaction'
              ELSE 'Normal' END AS fraud_risk
  FROM bank_transactions t)
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       fraud_risk, COUNT(*) AS transactions, CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount
FROM f GROUP BY 1, 2, 3
"""

TRANSACTIONS_DEDUP_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, currency, transaction_type, channel, merchant_name,
       merchant_category, location_country, location_city, is_flagged, source_file, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY loaded_at, source_file) AS rn
      FROM bank_transactions)
WHERE rn = 1
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, amount, source_file,
       CASE WHEN customer_id IS NULL THEN 'missing customer_id' ELSE 'unknown customer' END AS reason
FROM bank_transactions t
WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.customer_id = t.customer_id)
"""

WATCHLIST_SCREENING_NORMALIZED_SQL = """
WITH n AS (SELECT DISTINCT entity_name FROM watchlist_entities WHERE entity_name IS NOT NULL)
SELECT t.transaction_id, t.merchant_name, n.entity_name, t.amount
FROM bank_transactions t
JOIN n ON lower(regexp_replace(t.merchant_name, '^\\s+|\\s+$', '', 'g'))
        = lower(regexp_replace(n.entity_name, '^\\s+|\\s+$', '', 'g'))
WHERE t.merchant_name NOT IN (SELECT entity_name FROM n)
"""


# ---------------------------------------------------------------------------------------------
# Further bank views
# ---------------------------------------------------------------------------------------------

def customer_currency_spend(transactions: DataFrame) -> DataFrame:
    """Per customer and currency: transactions, exact total amount, first and last transaction time.

    The bank's reports add amounts of all currencies as stored; this view keeps them apart.
    """
    known = transactions.where(F.col("customer_id").isNotNull())
    return known.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("transactions"),
        risk.as_money(risk.money_sum("amount")).alias("total_amount"),
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
    )


def flag_rates_by_category_channel(transactions: DataFrame) -> DataFrame:
    """Share of transactions the bank flagged, per merchant category (as stored) and channel."""
    g = transactions.groupBy("merchant_category", "channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(F.col("is_flagged"), 1)).alias("flagged"),
        F.count("is_flagged").alias("_known"),
    )
    return g.select(
        "merchant_category", "channel", "transactions", "flagged",
        F.try_divide(F.col("flagged").cast("double"), F.col("_known").cast("double")).alias("flagged_share"),
    )


LATE_AFTER_DAYS = 20


def late_arrivals_by_month(transactions: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per (year, month) of transaction_date: rows loaded more than ``late_after_days`` days after the
    transaction, and the longest delay in days. Months without late rows are absent."""
    delay = F.datediff(F.to_date("loaded_at"), F.to_date("transaction_date"))
    late = transactions.where(F.col("transaction_date").isNotNull()).withColumn("_delay", delay).where(
        F.col("_delay") > late_after_days
    )
    return late.groupBy(F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("_delay").cast("bigint").alias("max_delay_days")
    )


def account_balances_by_currency(accounts: DataFrame) -> DataFrame:
    """Per account holder and currency: accounts, exact total balance and total credit limit."""
    owned = accounts.where(F.col("customer_id").isNotNull())
    return owned.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("accounts"),
        risk.as_money(risk.money_sum("current_balance")).alias("total_balance"),
        risk.as_money(risk.money_sum("credit_limit")).alias("total_credit_limit"),
    )


def account_balances_by_currency_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per account holder and currency: accounts, exact total balance and total credit limit."""
    return account_balances_by_currency(_t(spark, tables, "bank_accounts"))


def customer_currency_spend_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer and currency: transactions, exact total amount, first and last transaction time."""
    return customer_currency_spend(_t(spark, tables, "bank_transactions"))


def flag_rates_by_category_channel_job(spark: SparkSession, tables: str) -> DataFrame:
    """Share of transactions the bank flagged, per merchant category (as stored) and channel."""
    return flag_rates_by_category_channel(_t(spark, tables, "bank_transactions"))


def late_arrivals_by_month_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per month: rows loaded more than 20 days after their transaction, and the longest delay."""
    return late_arrivals_by_month(_t(spark, tables, "bank_transactions"))


CUSTOMER_CURRENCY_SPEND_SQL = """
SELECT customer_id, currency, COUNT(*) AS transactions,
       CAST(SUM(CAST(amount AS DECIMAL(28,6))) AS DOUBLE) AS total_amount,
       min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
FROM bank_transactions WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""

FLAG_RATES_BY_CATEGORY_CHANNEL_SQL = """
SELECT merchant_category, channel, COUNT(*) AS transactions, COUNT(*) FILTER (WHERE is_flagged) AS flagged,
       CAST(COUNT(*) FILTER (WHERE is_flagged) AS DOUBLE) / CAST(NULLIF(COUNT(is_flagged), 0) AS DOUBLE)
         AS flagged_share
FROM bank_transactions GROUP BY 1, 2
"""

LATE_ARRIVALS_BY_MONTH_SQL = """
SELECT CAST(year(transaction_date) AS INTEGER) AS year, CAST(month(transaction_date) AS INTEGER) AS month,
       COUNT(*) AS late_rows, CAST(max(CAST(loaded_at AS DATE) - CAST(transaction_date AS DATE)) AS BIGINT)
         AS max_delay_days
FROM bank_transactions
WHERE transaction_date IS NOT NULL AND CAST(loaded_at AS DATE) - CAST(transaction_date AS DATE) > 20
GROUP BY 1, 2
"""

ACCOUNT_BALANCES_BY_CURRENCY_SQL = """
SELECT customer_id, currency, COUNT(*) AS accounts,
       CAST(SUM(CAST(current_balance AS DECIMAL(28,6))) AS DOUBLE) AS total_balance,
       CAST(SUM(CAST(credit_limit AS DECIMAL(28,6))) AS DOUBLE) AS total_credit_limit
FROM bank_accounts WHERE customer_id IS NOT NULL GROUP BY 1, 2
"""
