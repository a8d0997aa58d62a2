"""Bank amounts in US dollars, monthly statements, data tests and alerts on single transactions.

A transaction file may land and load more than once, so statements and alerts first reduce rows that
differ only in their file and load time to one. A busy customer may own a large share of all rows:
running totals and comparisons in time are therefore computed within short periods of one customer,
and longer spans come from totals per period.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landline.tables import TRANSACTION_FIELDS, read_table

BASE_CURRENCY = "USD"
IN_PERSON_CHANNELS = ("ATM", "in-branch")
TRAVEL_SECONDS = 2 * 60 * 60
SPIKE_FACTOR = 5
SPIKE_HISTORY = 5

CUSTOMER_TABLES = ("bank_accounts", "bank_transactions", "credit_reports")
TESTED_TABLES = ("bank_customers", *CUSTOMER_TABLES, "watchlist_entities")
ACCEPTED_VALUES = {
    "bank_accounts": {
        "account_type": ("checking", "savings", "credit card", "loan"),
        "account_status": ("active", "dormant", "closed"),
    },
    "bank_transactions": {
        "currency": ("USD", "EUR", "GBP", "JPY", "INR"),
        "transaction_type": ("purchase", "transfer", "withdrawal", "deposit"),
        "channel": ("online", "mobile", "ATM", "in-branch"),
        "merchant_category": ("retail", "groceries", "entertainment", "utilities", "travel", "Electronics"),
    },
    "watchlist_entities": {"risk_category": ("low", "medium", "high")},
}


def loaded_once(transactions: DataFrame) -> DataFrame:
    """The distinct transactions, whatever file and load they came with."""
    return transactions.select(*TRANSACTION_FIELDS.fieldNames()).distinct()


def microseconds(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, independent of the session's zone."""
    seconds = F.unix_date(F.to_date(time)) * F.lit(86400).cast("bigint") + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


# ---------------------------------------------------------------------------------------------
# US dollars and statements
# ---------------------------------------------------------------------------------------------

def with_usd(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_date`` and ``amount_usd``: the amount at the latest rate on or before its date.

    The rate is looked up once per currency and day that occurs, not once per transaction. US dollars
    keep their amount; without a rate or a date both columns are NULL.
    """
    foreign = F.col("currency") != BASE_CURRENCY
    day = F.to_date("transaction_date").alias("_day")
    days = transactions.where(foreign & F.col("transaction_date").isNotNull()).select("currency", day).distinct()
    known = rates.where(foreign & F.col("rate_date").isNotNull()).select(
        "currency", F.to_date("rate_date").alias("_day"), F.struct(F.to_date("rate_date").alias("date"), "usd_per_unit").alias("_rate")
    )
    until = Window.partitionBy("currency").orderBy("_day")
    in_force = days.join(known, ["currency", "_day"], "full").select(
        "currency", "_day", F.last("_rate", ignorenulls=True).over(until).alias("_rate")
    )
    usd = F.when(F.col("currency") == BASE_CURRENCY, F.col("amount")).otherwise(F.col("amount") * F.col("_rate.usd_per_unit"))
    return transactions.withColumn("_day", F.to_date("transaction_date")).join(in_force, ["currency", "_day"], "left").select(
        *transactions.columns, F.col("_rate.date").alias("rate_date"), usd.alias("amount_usd")
    )


def monthly_statements(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Per customer and month: number of transactions and US dollars by transaction type."""
    dated = loaded_once(transactions).where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())

    def total(kind: str) -> Column:
        amounts = F.sum(F.when(F.col("transaction_type") == kind, F.col("amount_usd")))
        return F.coalesce(amounts, F.lit(0.0)).alias(f"{kind}s_usd")

    return with_usd(dated, rates).groupBy(
        "customer_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("amount_usd").isNull()).alias("not_converted"),
        *[total(kind) for kind in ("deposit", "purchase", "transfer", "withdrawal")],
    )


# ---------------------------------------------------------------------------------------------
# Data tests
# ---------------------------------------------------------------------------------------------

def value_tests(table: DataFrame, name: str, accepted: Mapping[str, Sequence[str]]) -> DataFrame:
    """NULLs of every column and values outside the accepted ones, counted in one pass."""
    counts = [("not_null", c, F.count_if(F.col(c).isNull())) for c in table.columns]
    counts += [("accepted_values", c, F.count_if(~F.col(c).isin(*values))) for c, values in accepted.items()]
    rows = [
        F.struct(F.lit(test).alias("test"), F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                 F.col(f"_{i}").alias("failures"))
        for i, (test, column, _) in enumerate(counts)
    ]
    return table.agg(*[count.alias(f"_{i}") for i, (_, _, count) in enumerate(counts)]).select(F.inline(F.array(*rows)))


def _one_test(failures: DataFrame, count: Column, test: str, table: str, column: str) -> DataFrame:
    return failures.agg(F.coalesce(count, F.lit(0)).cast("bigint").alias("failures")).select(
        F.lit(test).alias("test"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures"
    )


def data_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of every test of the five bank tables: one row per test, table and column."""
    results = [value_tests(t, name, ACCEPTED_VALUES.get(name, {})) for name, t in tables.items()]
    for name, table in tables.items():
        key = table.columns[0]
        repeated = table.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")
        results.append(_one_test(repeated, F.count(F.lit(1)), "unique", name, key))
    customers = tables["bank_customers"].select("customer_id")
    for name in CUSTOMER_TABLES:
        rows = tables[name].where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
        unknown = rows.join(customers, "customer_id", "left_anti")
        results.append(_one_test(unknown, F.sum("count"), "relationships", name, "customer_id"))
    return reduce(DataFrame.unionByName, results)


# ---------------------------------------------------------------------------------------------
# Alerts
# ---------------------------------------------------------------------------------------------

def impossible_travel(transactions: DataFrame, within_seconds: int = TRAVEL_SECONDS) -> DataFrame:
    """In-person transactions at most ``within_seconds`` after one of the same customer elsewhere.

    Time is cut into periods of that length, and every period also sees the rows of the one before.
    ``seconds_apart`` is the time since the latest transaction in another country.
    """
    key = ["transaction_id", "customer_id", "transaction_date", "location_country"]
    present = reduce(Column.__and__, [F.col(c).isNotNull() for c in key[1:]])
    rows = transactions.where(F.col("channel").isin(*IN_PERSON_CHANNELS) & present).select(*key).distinct()
    rows = rows.withColumn("_at", microseconds(F.col("transaction_date")))
    own = F.floor(F.col("_at") / (within_seconds * 1_000_000))
    rows = rows.select("*", F.posexplode(F.array(own, own + 1)).alias("_context", "_period"))

    period = Window.partitionBy("customer_id", "_period")
    in_order = period.orderBy("_at", "location_country")
    same_time = Window.partitionBy("customer_id", "_period", "_at")
    # Rows in one country follow each other until the country changes: all of them share the last
    # time before that change.
    moved = F.when(F.lag("location_country").over(in_order) != F.col("location_country"), F.lag("_at").over(in_order))
    together = F.min("location_country").over(same_time) != F.max("location_country").over(same_time)
    found = rows.withColumn("_moved", moved).withColumn("_together", together).withColumn(
        "_elsewhere", F.when(F.col("_together"), F.col("_at")).otherwise(F.last("_moved", ignorenulls=True).over(in_order))
    )
    apart = (F.col("_at") - F.col("_elsewhere")) / 1_000_000
    return found.where((F.col("_context") == 0) & (apart <= within_seconds)).select(*key, apart.alias("seconds_apart"))


def amount_spikes(transactions: DataFrame, factor: float = SPIKE_FACTOR, history: int = SPIKE_HISTORY) -> DataFrame:
    """Transactions of more than ``factor`` times the mean of the customer's earlier amounts.

    At least ``history`` transactions must be earlier; those at the same time do not count. Earlier
    days enter as daily totals, so only one day of a customer is ever sorted together.
    """
    complete = F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("amount").isNotNull()
    rows = loaded_once(transactions).where(complete).withColumn("_day", F.to_date("transaction_date"))
    days_before = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")).select(
        "customer_id", "_day", F.sum("_n").over(days_before).alias("_n_before"), F.sum("_sum").over(days_before).alias("_sum_before")
    )
    earlier = Window.partitionBy("customer_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    today = rows.withColumn("_at", microseconds(F.col("transaction_date"))).select(
        "transaction_id", "customer_id", "transaction_date", "amount", "_day",
        F.count(F.lit(1)).over(earlier).alias("_n_today"), F.sum("amount").over(earlier).alias("_sum_today"),
    )
    zero = F.lit(0)
    count = F.coalesce("_n_before", zero) + F.col("_n_today")
    mean = F.try_divide(F.coalesce("_sum_before", zero) + F.coalesce("_sum_today", zero), count)
    return today.join(days, ["customer_id", "_day"]).select(
        "transaction_id", "customer_id", "transaction_date", "amount",
        count.alias("earlier_transactions"), mean.alias("usual_amount"),
    ).where((F.col("earlier_transactions") >= history) & (F.col("amount") > factor * F.col("usual_amount")))


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------

def transactions_in_usd_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every transaction in US dollars at the exchange rate in force on its date."""
    transactions = read_table(spark, tables, "bank_transactions").select("transaction_id", "transaction_date", "amount", "currency")
    return with_usd(transactions, read_table(spark, tables, "exchange_rates"))


def customer_monthly_statements_job(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly statement of every customer in US dollars by transaction type."""
    return monthly_statements(read_table(spark, tables, "bank_transactions"), read_table(spark, tables, "exchange_rates"))


def bank_data_tests_job(spark: SparkSession, tables: str) -> DataFrame:
    """Nulls, repeated ids, unknown customers and unexpected values in the five bank tables."""
    return data_tests({name: read_table(spark, tables, name) for name in TESTED_TABLES})


def impossible_travel_alerts_job(spark: SparkSession, tables: str) -> DataFrame:
    """In-person transactions within two hours of one by the same customer in another country."""
    return impossible_travel(read_table(spark, tables, "bank_transactions"))


def amount_spike_alerts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions far above the customer's own earlier amounts."""
    return amount_spikes(read_table(spark, tables, "bank_transactions"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables of the same names.
# ---------------------------------------------------------------------------------------------

TRANSACTIONS_IN_USD_SQL = """
SELECT t.transaction_id, t.transaction_date, t.amount, t.currency, r.rate_date,
       CASE WHEN t.currency = 'USD' THEN t.amount ELSE t.amount * r.usd_per_unit END AS amount_usd
FROM bank_transactions t
LEFT JOIN LATERAL (
    SELECT e.rate_date, e.usd_per_unit FROM exchange_rates e
    WHERE e.currency = t.currency AND t.currency <> 'USD' AND e.rate_date <= CAST(t.transaction_date AS DATE)
    ORDER BY e.rate_date DESC LIMIT 1
) r ON true
"""

_DISTINCT_TRANSACTIONS = "SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM bank_transactions"

CUSTOMER_MONTHLY_STATEMENTS_SQL = f"""
WITH t AS ({_DISTINCT_TRANSACTIONS}),
usd AS (
    SELECT t.*, CASE WHEN t.currency = 'USD' THEN t.amount ELSE t.amount * (
        SELECT arg_max(e.usd_per_unit, e.rate_date) FROM exchange_rates e
        WHERE e.currency = t.currency AND e.rate_date <= CAST(t.transaction_date AS DATE)) END AS amount_usd
    FROM t
)
SELECT customer_id, CAST(year(transaction_date) AS INT) AS year, CAST(month(transaction_date) AS INT) AS month,
       count(*) AS transactions, count(*) - count(amount_usd) AS not_converted,
       coalesce(sum(amount_usd) FILTER (transaction_type = 'deposit'), 0) AS deposits_usd,
       coalesce(sum(amount_usd) FILTER (transaction_type = 'purchase'), 0) AS purchases_usd,
       coalesce(sum(amount_usd) FILTER (transaction_type = 'transfer'), 0) AS transfers_usd,
       coalesce(sum(amount_usd) FILTER (transaction_type = 'withdrawal'), 0) AS withdrawals_usd
FROM usd WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
GROUP BY ALL
"""

IMPOSSIBLE_TRAVEL_ALERTS_SQL = """
WITH p AS (
    SELECT DISTINCT transaction_id, customer_id, transaction_date, location_country FROM bank_transactions
    WHERE channel IN ('ATM', 'in-branch') AND customer_id IS NOT NULL AND transaction_date IS NOT NULL
      AND location_country IS NOT NULL
)
SELECT a.transaction_id, a.customer_id, a.transaction_date, a.location_country,
       min(date_diff('microsecond', b.transaction_date, a.transaction_date)) / 1e6 AS seconds_apart
FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.location_country <> b.location_country
 AND b.transaction_date <= a.transaction_date AND b.transaction_date >= a.transaction_date - INTERVAL 2 HOUR
GROUP BY ALL
"""

AMOUNT_SPIKE_ALERTS_SQL = f"""
WITH t AS (
    SELECT * FROM ({_DISTINCT_TRANSACTIONS})
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
),
h AS (
    SELECT transaction_id, customer_id, transaction_date, amount, count(*) OVER w AS earlier_transactions,
           avg(amount) OVER w AS usual_amount
    FROM t WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT * FROM h WHERE earlier_transactions >= 5 AND amount > 5 * usual_amount
"""
