"""Table names, typed schemas and readers for the bank, chess, person and shopper data.

Tables are stored as Parquet, one dataset per table: ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, TS, DT, B = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampNTZType(),
    T.DateType(),
    T.BooleanType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema(
    ("customer_id", S), ("first_name", S), ("last_name", S), ("date_of_birth", DT), ("gender", S),
    ("email", S), ("phone_number", S), ("address", S), ("city", S), ("country", S),
    ("occupation", S), ("income_bracket", S), ("customer_since", DT),
)
ACCOUNTS = _schema(
    ("account_id", S), ("customer_id", S), ("account_type", S), ("account_status", S),
    ("open_date", DT), ("current_balance", D), ("currency", S), ("credit_limit", D),
)
# The twelve columns a transactions feed file carries, in file order.
TRANSACTION_FIELDS = _schema(
    ("transaction_id", S), ("customer_id", S), ("transaction_date", TS), ("amount", D),
    ("currency", S), ("transaction_type", S), ("channel", S), ("merchant_name", S),
    ("merchant_category", S), ("location_country", S), ("location_city", S), ("is_flagged", B),
)
# The stage/load transaction table adds the landed file and its load time.
TRANSACTIONS = T.StructType(
    TRANSACTION_FIELDS.fields + [T.StructField("source_file", S, True), T.StructField("loaded_at", TS, True)]
)
CREDIT_REPORTS = _schema(
    ("customer_id", S), ("credit_score", L), ("number_of_credit_accounts", L),
    ("total_credit_limit", D), ("total_credit_used", D), ("number_of_late_payments", L),
    ("bankruptcies", L),
)
WATCHLIST = _schema(
    ("entity_id", S), ("entity_name", S), ("entity_type", S), ("risk_category", S),
    ("listed_date", DT), ("source", S),
)
SHOPPER_PROFILES = _schema(
    ("c_customer_sk", L), ("c_customer_id", S), ("c_current_cdemo_sk", L), ("c_current_hdemo_sk", L),
    ("c_current_addr_sk", L), ("c_first_shipto_date_sk", L), ("c_first_sales_date_sk", L),
    ("c_salutation", S), ("c_first_name", S), ("c_last_name", S), ("c_preferred_cust_flag", S),
    ("c_birth_day", L), ("c_birth_month", L), ("c_birth_year", L), ("c_birth_country", S),
    ("c_login", S), ("c_email_address", S), ("c_last_review_date_sk", L),
)
BANK_LANDING_LINES = _schema(
    ("feed", S), ("file_name", S), ("modified_at", TS), ("line_number", L), ("line", S),
)
CHESS_LANDING = _schema(("feed", S), ("file_name", S), ("modified_at", TS), ("body", S))
PERSON_LANDING = _schema(("file_name", S), ("modified_at", TS), ("line_number", L), ("body", S))

# Bank feed name -> (typed table name, column layout of the feed's CSV files).
BANK_FEEDS: dict[str, tuple[str, T.StructType]] = {
    "customers": ("bank_customers", CUSTOMERS),
    "accounts": ("bank_accounts", ACCOUNTS),
    "transactions": ("bank_transactions", TRANSACTION_FIELDS),
    "credit_data": ("credit_reports", CREDIT_REPORTS),
    "watchlist": ("watchlist_entities", WATCHLIST),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))
