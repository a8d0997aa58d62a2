"""Bank tables released to analysts, with pseudonyms in place of customer ids."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.session import new_run_dir
from landline.tables import read_table

BLOCK_BYTES = 64
IDENTIFYING = ("first_name", "last_name", "email", "phone_number", "address")
LANDING_COLUMNS = ("source_file", "loaded_at")
RELEASED = ("bank_customers", "bank_accounts", "bank_transactions", "credit_reports")


def keyed_digest(text: Column, key: bytes) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal: equal for equal texts, and not computable without ``key``."""
    if len(key) > BLOCK_BYTES:
        raise ValueError(f"the key may have at most {BLOCK_BYTES} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(BLOCK_BYTES, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymised(table: DataFrame, key: bytes) -> DataFrame:
    """A bank table without what identifies a customer.

    ``customer_pseudonym`` stands in the place of ``customer_id``, ``year_of_birth`` in that of
    ``date_of_birth``; names, contact data and the columns about landed files are left out.
    """
    columns = []
    for name in table.columns:
        if name == "customer_id":
            columns.append(keyed_digest(F.col(name), key).alias("customer_pseudonym"))
        elif name == "date_of_birth":
            columns.append(F.year(name).alias("year_of_birth"))
        elif name not in IDENTIFYING + LANDING_COLUMNS:
            columns.append(F.col(name))
    return table.select(*columns)


def pseudonymised_bank_release_job(spark: SparkSession, tables: str, key: bytes | None = None) -> DataFrame:
    """Write the bank tables with pseudonyms that still join; returns the released transactions.

    The same ``key`` gives the same pseudonyms in a later release. Without one, the run draws its own
    and forgets it. The key is never stored.
    """
    key = key or secrets.token_bytes(32)
    root = new_run_dir(spark, "pseudonymised_bank_release")
    for name in RELEASED:
        pseudonymised(read_table(spark, tables, name), key).write.parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/bank_transactions")
