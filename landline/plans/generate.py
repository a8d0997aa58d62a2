"""Synthetic bank tables generated at scale, as Spark jobs over ``spark.range(n)``.

Every field is a function of (seed, row id, column name) through a 64-bit hash, so the output is
repeatable from ``n`` and ``seed`` and does not depend on how rows are partitioned. Foreign keys
are drawn by number: existing customers get consecutive numbers in hash order (see
:func:`landline.operators.indexing.dense_index`) and each generated row joins to the customer whose
number its hash picks, so no id list ever passes through the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.functions.times import local_time
from landline.operators.indexing import dense_index
from landline.session import new_run_dir
from landline.sources import staged_files
from landline.sources import landed_csv
from landline.tables import ACCOUNTS, CREDIT_REPORTS, CUSTOMERS, TRANSACTIONS, WATCHLIST, read_table

SEED = 42
AS_OF = dt.date(2027, 1, 1)
FIRST_OPEN_DATE = dt.date(2020, 1, 1)

# Category values of the generated columns.
ACCOUNT_TYPES = ["checking", "savings", "credit card", "loan"]
ACCOUNT_STATUSES = ["active", "dormant", "closed"]
ACCOUNT_CURRENCIES = ["USD", "EUR", "GBP", "JPY"]
TRANSACTION_CURRENCIES = ["USD", "EUR", "GBP", "JPY", "INR"]
TRANSACTION_TYPES = ["purchase", "transfer", "withdrawal", "deposit"]
CHANNELS = ["online", "mobile", "ATM", "in-branch"]
MERCHANT_CATEGORIES = ["retail", "groceries", "entertainment", "utilities", "travel", "Electronics"]
COUNTRIES = ["USA", "UK", "Germany", "Japan", "IND", "CANADA"]
ENTITY_TYPES = ["individual", "organization"]
RISK_CATEGORIES = ["low", "medium", "high"]
SOURCES = ["government", "financial institution", "international organization"]

# Word lists for invented company names and cities.
NAME_PREFIXES = ["North", "Blue", "Cedar", "Harbor", "Summit", "River", "Oak", "Prime", "Golden", "Silver"]
NAME_STEMS = ["Ridge", "Stone", "Field", "Brook", "Vale", "Crest", "Lake", "Pine", "Bay", "Hill"]
NAME_KINDS = ["Logistics", "Foods", "Travel", "Books", "Energy", "Outfitters", "Pharmacy", "Telecom", "Motors", "Cafe"]
NAME_SUFFIXES = ["", ", LLC", ", Inc", " Group", ", Ltd", " Partners"]
CITIES = ["Northfield", "Lakeport", "Westford", "Ashhaven", "Clearton", "Redfield", "Oakton", "Bayview"]
# Customer master values.
GENDERS = ["Male", "Female", "Other"]
OCCUPATIONS = ["Engineer", "Doctor", "Teacher", "Artist", "Lawyer"]
INCOME_BRACKETS = ["low", "middle", "high"]
HOME_COUNTRIES = ["Arland", "Belmora", "Corvia", "Dunmark", "Estoria", "Falland"]
FIRST_NAMES = ["Ada", "Bela", "Cato", "Dara", "Emil", "Fina", "Goran", "Hana", "Ivo", "Juna", "Kai", "Lena"]
LAST_NAMES = ["Arden", "Brook", "Colm", "Dorne", "Ellis", "Fairn", "Grey", "Holt", "Ives", "Jory", "Kerr", "Lund"]
STREETS = ["Oak", "Maple", "Cedar", "Pine", "Elm", "Birch", "Willow", "Ash"]
STREET_KINDS = ["St", "Ave", "Rd", "Ln", "Blvd"]
EMAIL_DOMAINS = ["mailbox.example", "post.example", "inbox.example"]

_TWO_POW_53 = float(1 << 53)


def _h(seed: int, column: str, *parts: Column) -> Column:
    """64-bit hash of (seed, column name, parts)."""
    return F.xxhash64(F.lit(seed), F.lit(column), *parts)


def _uniform(seed: int, column: str, row: Column) -> Column:
    """A uniform double in [0, 1) for this row and column."""
    return F.pmod(_h(seed, column, row), F.lit(1 << 53)).cast("double") / F.lit(_TWO_POW_53)


def _below(seed: int, column: str, row: Column, k: int) -> Column:
    """A uniform whole number in [0, k)."""
    return F.pmod(_h(seed, column, row), F.lit(k))


def _pick(values: list[str], seed: int, column: str, row: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_below(seed, column, row, len(values)) + 1).cast("int"))


def _uuid(seed: int, column: str, row: Column) -> Column:
    """UUID-shaped text; the last group is the row number in hex, so ids are unique by construction."""
    a = F.lpad(F.hex(_h(seed, column + "#a", row)), 16, "0")
    b = F.lpad(F.hex(_h(seed, column + "#b", row)), 16, "0")
    tail = F.lpad(F.lower(F.hex(row)), 12, "0")
    return F.lower(F.concat_ws("-", F.substring(a, 1, 8), F.substring(a, 9, 4), F.concat(F.lit("4"), F.substring(a, 14, 3)),
                               F.substring(b, 1, 4), tail))


def _cents_between(seed: int, column: str, row: Column, low_cents: int, high_cents: int) -> Column:
    """A 2-decimal amount uniform over [low, high] (given in cents)."""
    return ((_below(seed, column, row, high_cents - low_cents + 1) + F.lit(low_cents)) / F.lit(100.0)).cast("double")


def _date_between(seed: int, column: str, row: Column, start: dt.date, end: dt.date) -> Column:
    days = (end - start).days
    return F.date_add(F.lit(start), _below(seed, column, row, days + 1).cast("int"))


def generate_customers(spark: SparkSession, n: int = 1_000, seed: int = SEED, as_of: dt.date = AS_OF) -> DataFrame:
    """Customer master rows: ages 18 to 80 at ``as_of``, categories drawn evenly, some addresses with commas."""
    i = F.col("id")
    first = _pick(FIRST_NAMES, seed, "first_name", i)
    last = _pick(LAST_NAMES, seed, "last_name", i)
    age_days = _below(seed, "date_of_birth", i, (80 - 18) * 365) + F.lit(18 * 365)
    apartment = F.when(_uniform(seed, "apartment", i) < 0.3,
                       F.concat(F.lit(", Apt. "), (_below(seed, "apt_no", i, 400) + 1).cast("string"))).otherwise(F.lit(""))
    return spark.range(n).select(
        _uuid(seed, "customer_id", i).alias("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.date_sub(F.lit(as_of), age_days.cast("int")).alias("date_of_birth"),
        _pick(GENDERS, seed, "gender", i).alias("gender"),
        F.lower(F.concat(first, F.lit("."), last, _below(seed, "email_no", i, 1000).cast("string"), F.lit("@"),
                         _pick(EMAIL_DOMAINS, seed, "email_domain", i))).alias("email"),
        F.lpad((_below(seed, "phone", i, 9_000_000_000) + F.lit(1_000_000_000)).cast("string"), 10, "0").alias("phone_number"),
        F.concat((_below(seed, "house", i, 9000) + 100).cast("string"), F.lit(" "), _pick(STREETS, seed, "street", i),
                 F.lit(" "), _pick(STREET_KINDS, seed, "street_kind", i), apartment).alias("address"),
        _pick(CITIES, seed, "city", i).alias("city"),
        _pick(HOME_COUNTRIES, seed, "country", i).alias("country"),
        _pick(OCCUPATIONS, seed, "occupation", i).alias("occupation"),
        _pick(INCOME_BRACKETS, seed, "income_bracket", i).alias("income_bracket"),
        _date_between(seed, "customer_since", i, FIRST_OPEN_DATE, as_of).alias("customer_since"),
    )


def numbered_customers(customers: DataFrame, seed: int) -> DataFrame:
    """Distinct customer ids numbered 0..n-1 in hash order."""
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return dense_index(ids.withColumn("_h", _h(seed, "order", F.col("customer_id"))), [F.col("_h")], "_cust").drop("_h")


def _with_owner(rows: DataFrame, customers: DataFrame, seed: int) -> DataFrame:
    """Attach a uniformly drawn existing customer_id to each generated row."""
    numbered = numbered_customers(customers, seed)
    count = numbered.count()
    if count == 0:
        raise ValueError("no customers to own the generated rows")
    drawn = rows.withColumn("_cust", _below(seed, "customer_id", F.col("id"), count))
    return drawn.join(numbered, "_cust", "inner").drop("_cust")


def generate_accounts(spark: SparkSession, customers: DataFrame, n: int = 100_000, seed: int = SEED,
                      as_of: dt.date = AS_OF) -> DataFrame:
    rows = spark.range(n)
    i = F.col("id")
    typ = _pick(ACCOUNT_TYPES, seed, "account_type", i)
    base = rows.select(
        "id",
        _uuid(seed, "account_id", i).alias("account_id"),
        typ.alias("account_type"),
        _pick(ACCOUNT_STATUSES, seed, "account_status", i).alias("account_status"),
        _date_between(seed, "open_date", i, FIRST_OPEN_DATE, as_of).alias("open_date"),
        _cents_between(seed, "current_balance", i, -100_000, 5_000_000).alias("current_balance"),
        _pick(ACCOUNT_CURRENCIES, seed, "currency", i).alias("currency"),
        F.when(typ == "credit card", _cents_between(seed, "credit_limit", i, 100_000, 5_000_000)).alias("credit_limit"),
    )
    owned = _with_owner(base, customers, seed)
    return owned.select(
        "account_id", "customer_id", "account_type", "account_status", "open_date", "current_balance", "currency",
        "credit_limit",
    )


def merchant_name(seed: int, row: Column) -> Column:
    """An invented company name; some carry a comma ("..., LLC")."""
    return F.concat(
        _pick(NAME_PREFIXES, seed, "m1", row), F.lit(" "), _pick(NAME_STEMS, seed, "m2", row), F.lit(" "),
        _pick(NAME_KINDS, seed, "m3", row), _pick(NAME_SUFFIXES, seed, "m4", row),
    )


def generate_transactions(spark: SparkSession, customers: DataFrame, n: int = 1_000_000, seed: int = SEED,
                          as_of: dt.date = AS_OF) -> DataFrame:
    """Transactions with planted anomalies: 1% carry ten times a base amount and are flagged;
    5% of the others are flagged."""
    rows = spark.range(n)
    i = F.col("id")
    window_seconds = 730 * 86400
    start = dt.datetime.combine(as_of, dt.time()) - dt.timedelta(seconds=window_seconds)
    offset_us = _below(seed, "transaction_date", i, window_seconds * 1_000_000)
    anomaly = _uniform(seed, "anomaly", i) < 0.01
    flagged = anomaly | (_uniform(seed, "is_flagged", i) < 0.05)
    base_amount = _cents_between(seed, "amount", i, 500, 200_000)
    base = rows.select(
        "id",
        _uuid(seed, "transaction_id", i).alias("transaction_id"),
        F.timestamp_add("MICROSECOND", offset_us, local_time(start)).alias("transaction_date"),
        F.when(anomaly, F.round(base_amount * 10, 2)).otherwise(base_amount).alias("amount"),
        _pick(TRANSACTION_CURRENCIES, seed, "currency", i).alias("currency"),
        _pick(TRANSACTION_TYPES, seed, "transaction_type", i).alias("transaction_type"),
        _pick(CHANNELS, seed, "channel", i).alias("channel"),
        merchant_name(seed, i).alias("merchant_name"),
        _pick(MERCHANT_CATEGORIES, seed, "merchant_category", i).alias("merchant_category"),
        _pick(COUNTRIES, seed, "location_country", i).alias("location_country"),
        _pick(CITIES, seed, "location_city", i).alias("location_city"),
        flagged.alias("is_flagged"),
    )
    owned = _with_owner(base, customers, seed)
    return owned.select(
        "transaction_id", "customer_id", "transaction_date", "amount", "currency", "transaction_type", "channel",
        "merchant_name", "merchant_category", "location_country", "location_city", "is_flagged",
    )


def generate_credit_data(customers: DataFrame, seed: int = SEED) -> DataFrame:
    """One report per distinct customer.

    Whole-number fields step through their ranges along the customers' hash order, each with its
    own stride coprime to the range size: every value's share is even (to one row per cycle) even
    for a few hundred customers, and the fields do not move in lockstep.
    """
    numbered = numbered_customers(customers, seed)
    k = F.col("_cust")
    limit_cents = _below(seed, "total_credit_limit", k, 9_900_001) + F.lit(100_000)
    used_cents = F.pmod(_h(seed, "total_credit_used", k), limit_cents + 1)
    return numbered.select(
        "customer_id",
        (F.lit(300) + F.pmod(k * 7919 + 13, F.lit(551))).cast("bigint").alias("credit_score"),
        (F.lit(1) + F.pmod(k * 7 + 3, F.lit(10))).cast("bigint").alias("number_of_credit_accounts"),
        (limit_cents / F.lit(100.0)).cast("double").alias("total_credit_limit"),
        (used_cents / F.lit(100.0)).cast("double").alias("total_credit_used"),
        F.pmod(k * 5 + 1, F.lit(11)).cast("bigint").alias("number_of_late_payments"),
        F.pmod(k * 2 + 1, F.lit(3)).cast("bigint").alias("bankruptcies"),
    )


def generate_watchlist(spark: SparkSession, transactions: DataFrame, n: int = 100, seed: int = SEED,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """Watchlist entries whose names are drawn, with replacement, from merchants seen in transactions."""
    names = transactions.where(F.col("merchant_name").isNotNull()).select("merchant_name").distinct()
    numbered = dense_index(names.withColumn("_h", _h(seed, "order", F.col("merchant_name"))), [F.col("_h")], "_m").drop("_h")
    count = numbered.count()
    if count == 0:
        raise ValueError("no merchant names to draw from")
    i = F.col("id")
    rows = spark.range(n).select(
        "id",
        _uuid(seed, "entity_id", i).alias("entity_id"),
        _below(seed, "entity_name", i, count).alias("_m"),
        _pick(ENTITY_TYPES, seed, "entity_type", i).alias("entity_type"),
        _pick(RISK_CATEGORIES, seed, "risk_category", i).alias("risk_category"),
        _date_between(seed, "listed_date", i, FIRST_OPEN_DATE, as_of).alias("listed_date"),
        _pick(SOURCES, seed, "source", i).alias("source"),
    )
    j = rows.join(numbered, "_m", "inner")
    return j.select("entity_id", F.col("merchant_name").alias("entity_name"), "entity_type", "risk_category",
                    "listed_date", "source")


# ---------------------------------------------------------------------------------------------
# Landing exports
# ---------------------------------------------------------------------------------------------

LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def export_to_landing(df: DataFrame, landing: str, feed: str, batch: str) -> str:
    """Write ``df`` as header CSV files into a new folder ``<landing>/<feed>/<batch>``."""
    folder = f"{landing}/{feed}/{batch}"
    df.write.mode("errorifexists").options(**staged_files.LANDING_OPTIONS).option(
        "timestampNTZFormat", LANDING_TIMESTAMP_FORMAT
    ).csv(folder)
    return folder


def _generated_job(spark: SparkSession, tables: str, job: str, feed: str, build) -> DataFrame:
    root = new_run_dir(spark, job)
    data_path = f"{root}/tables/{feed}"
    build().write.parquet(data_path)
    written = spark.read.parquet(data_path)
    export_to_landing(written, f"{root}/landing", feed, "batch-0001")
    return written


def generate_accounts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate accounts owned by existing customers, store them and land them as CSV."""
    customers = read_table(spark, tables, "bank_customers")
    return _generated_job(spark, tables, "generate_accounts", "accounts", lambda: generate_accounts(spark, customers))


def generate_transactions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate transactions with planted flagged and ten-times anomalies, store and land them as CSV."""
    customers = read_table(spark, tables, "bank_customers")
    return _generated_job(spark, tables, "generate_transactions", "transactions",
                          lambda: generate_transactions(spark, customers))


def generate_credit_data_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate one credit report per existing customer, store and land them as CSV."""
    customers = read_table(spark, tables, "bank_customers")
    return _generated_job(spark, tables, "generate_credit_data", "credit_data", lambda: generate_credit_data(customers))


def generate_watchlist_job(spark: SparkSession, tables: str) -> DataFrame:
    """Generate a watchlist drawn from merchants seen in transactions, store and land it as CSV."""
    txns = read_table(spark, tables, "bank_transactions")
    return _generated_job(spark, tables, "generate_watchlist", "watchlist", lambda: generate_watchlist(spark, txns))


# Bank table -> (landing feed, column layout of the table).
EXPORTED_TABLES = {
    "bank_customers": ("customers", CUSTOMERS),
    "bank_accounts": ("accounts", ACCOUNTS),
    "bank_transactions": ("transactions", TRANSACTIONS),
    "credit_reports": ("credit_data", CREDIT_REPORTS),
    "watchlist_entities": ("watchlist", WATCHLIST),
}


def count_read_back(spark: SparkSession, folder: str, layout) -> DataFrame:
    """Rows that parse back from exported files with the table's types, by the landing rules."""
    header = ",".join(f.name for f in layout.fields)
    lines = spark.read.text(folder).select(
        F.lit("export").alias("feed"), F.input_file_name().alias("file_name"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"),
        F.when(F.col("value") == header, F.lit(1)).otherwise(F.lit(2)).cast("bigint").alias("line_number"),
        F.col("value").alias("line"),
    )
    parsed = landed_csv.parse_feed(lines, layout)
    return parsed.agg(F.count(F.when(F.col("_reason").isNull(), 1)).alias("rows_read_back"))


def export_bank_tables(spark: SparkSession, tables: dict[str, DataFrame], landing: str, batch: str) -> DataFrame:
    """Export each table to ``<landing>/<feed>/<batch>`` and report rows written and read back."""
    reports = []
    for name, (feed, layout) in EXPORTED_TABLES.items():
        df = tables[name].select(*[f.name for f in layout.fields])
        folder = export_to_landing(df, landing, feed, batch)
        written = df.agg(F.count(F.lit(1))).scalar()
        back = count_read_back(spark, folder, layout).scalar()
        reports.append(spark.range(1).select(
            F.lit(name).alias("table_name"), written.alias("rows_written"), back.alias("rows_read_back")
        ))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def bank_tables_export_csv_job(spark: SparkSession, tables: str) -> DataFrame:
    """Export the five bank tables as header CSV to a landing folder and count rows read back."""
    import uuid

    root = new_run_dir(spark, "bank_tables_export_csv")
    loaded = {name: read_table(spark, tables, name) for name in EXPORTED_TABLES}
    report = export_bank_tables(spark, loaded, f"{root}/landing", f"export-{uuid.uuid4().hex[:12]}")
    report.write.parquet(f"{root}/export_report")
    return spark.read.parquet(f"{root}/export_report")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): every row is written once and read back.
# ---------------------------------------------------------------------------------------------

EXPORT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_written, COUNT(*) AS rows_read_back FROM {name}"
    for name in EXPORTED_TABLES
)
