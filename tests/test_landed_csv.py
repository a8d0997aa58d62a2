"""Landed CSV parsing checked against a plain-Python parse of the same lines."""

import csv
import datetime as dt
import re

import duckdb
import pytest

from landline.plans import bank_ingest
from landline.sources import landed_csv
from landline.tables import BANK_FEEDS
from pyspark.sql import types as T


def _convert(text, dtype):
    if text is None:
        return True
    if isinstance(dtype, T.StringType):
        return True
    if isinstance(dtype, T.LongType):
        return re.fullmatch(r"[+-]?[0-9]+", text) is not None and -(2**63) <= int(text) < 2**63
    if isinstance(dtype, T.DoubleType):
        try:
            float(text)
            return True
        except ValueError:
            return False
    if isinstance(dtype, T.BooleanType):
        return text.lower() in ("true", "false")
    if isinstance(dtype, T.DateType):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return False
        try:
            dt.date.fromisoformat(text)
            return True
        except ValueError:
            return False
    if isinstance(dtype, T.TimestampNTZType):
        m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?", text)
        if not m:
            return False
        try:
            dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    raise TypeError(dtype)


def brute_force_reason(line, layout):
    """Reason a data line is rejected, or None, by Python's csv module."""
    fields = next(csv.reader([line], delimiter=",", quotechar='"', doublequote=True))
    if len(fields) != len(layout.fields):
        return "field count"
    for text, f in zip(fields, layout.fields):
        value = text if text != "" else None
        if not _convert(value, f.dataType):
            return "bad value"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejects_match_python_csv(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = duckdb.sql(
        f"SELECT feed, file_name, line_number, line FROM read_parquet('{folder}/bank_landing_lines.parquet')"
    ).fetchall()
    want = set()
    for feed, file_name, line_number, line in lines:
        if line_number == 1 or line.strip() == "":
            continue
        reason = brute_force_reason(line, BANK_FEEDS[feed][1])
        if reason:
            want.add((file_name, feed, line_number, reason))
    got = {(r.file_name, r.feed, r.line_number, r.reason) for r in bank_ingest.bank_feed_rejects_job(spark, folder).collect()}
    assert got == want


def test_odd_lines_built_here(spark):
    layout = BANK_FEEDS["credit_data"][1]
    # Made-up lines covering quoting, blanks, counts and conversions.
    texts = [
        "header",
        'c1,700,3,"1,000.5",10,0,0',
        "c2,700,3,1000.5,10,0,0",
        "c3,,,,,,",
        "c4,7.5,3,1000,10,0,0",
        "c5,700,3,1000,10,0",
        "c6,700,3,1000,10,0,0,extra",
        "",
        "   ",
        '"c""7",700,3,1000,10,0,0',
        ",700,3,1e3,10,0,0",
    ]
    rows = [("credit_data", "f", None, i + 1, t) for i, t in enumerate(texts)]
    lines = spark.createDataFrame(rows, "feed string, file_name string, modified_at timestamp_ntz, line_number bigint, line string")
    parsed = landed_csv.parse_feed(lines, layout).orderBy("line_number").collect()
    reasons = [(r.line_number, r._reason) for r in parsed]
    assert reasons == [(2, "bad value"), (3, None), (4, None), (5, "bad value"), (6, "field count"), (7, "field count"),
                       (10, None), (11, None)]
    loaded = {r.customer_id: r.total_credit_limit for r in landed_csv.loaded_rows(
        landed_csv.parse_feed(lines, layout), layout).collect()}
    assert loaded == {"c2": 1000.5, "c3": None, 'c"7': 1000.0, None: 1000.0}
    audit = landed_csv.file_audit(landed_csv.line_checks(lines, {"credit_data": layout})).first()
    assert (audit.lines_read, audit.rows_loaded, audit.rows_rejected) == (8, 4, 4)


def test_audit_balances_and_matches_rejects(spark, sf001):
    audit = {r.file_name: r for r in bank_ingest.bank_feed_ingest_job(spark, sf001).collect()}
    rejects = bank_ingest.bank_feed_rejects_job(spark, sf001).groupBy("file_name").count().collect()
    files = duckdb.sql(f"SELECT DISTINCT file_name FROM read_parquet('{sf001}/bank_landing_lines.parquet')").fetchall()
    assert set(audit) == {f[0] for f in files}
    for r in audit.values():
        assert r.lines_read == r.rows_loaded + r.rows_rejected
    for r in rejects:
        assert audit[r.file_name].rows_rejected == r["count"]


def test_transactions_csv_load_counts(spark, sf001):
    rows = bank_ingest.transactions_csv_load_job(spark, sf001)
    audit = bank_ingest.bank_feed_ingest_job(spark, sf001).where("feed = 'transactions'")
    assert rows.count() == sum(r.rows_loaded for r in audit.collect())
    assert rows.columns[-1] == "source_file" and len(rows.columns) == 13


def test_load_status_covers_every_file(spark, sf001):
    status = bank_ingest.landed_file_load_status_job(spark, sf001).collect()
    files = duckdb.sql(f"SELECT DISTINCT file_name FROM read_parquet('{sf001}/bank_landing_lines.parquet')").fetchall()
    assert {r.file_name for r in status} == {f[0] for f in files}
    for r in status:
        assert r.lines_read == r.rows_loaded + r.rows_rejected
        assert r.load_state == ("loaded" if r.rows_rejected == 0 else "partly rejected" if r.rows_loaded else "rejected")


def test_load_status_of_files_not_yet_loaded(spark):
    inventory = spark.createDataFrame([("a", "x", None, 3, 10), ("b", "x", None, 1, 5)],
                                      "file_name string, feed string, modified_at timestamp_ntz, line_count bigint, size_bytes bigint")
    audit = spark.createDataFrame([("b", 0, 0, 0)], "file_name string, lines_read bigint, rows_loaded bigint, rows_rejected bigint")
    got = {r.file_name: r.load_state for r in bank_ingest.load_status(inventory, audit).collect()}
    assert got == {"a": "not loaded", "b": "no data lines"}


def test_long_quoted_fields_and_strict_numbers(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from landline.functions import csv_fields

    # Made-up values for the test.
    line = spark.createDataFrame([('1,"' + 'x""y,' * 25_000 + '",2',)], "line string")
    assert line.select(csv_fields.field_count(F.col("line"))).first()[0] == 3
    texts = ["10", "-1.5", ".5", "2e3", "10d", "NaN", "Infinity", " 12 ", "1.2.3", None]
    values = spark.createDataFrame([(t,) for t in texts], "t string").select(csv_fields.convert(F.col("t"), T.DoubleType()))
    assert [r[0] for r in values.collect()] == [10.0, -1.5, 0.5, 2000.0, None, None, None, None, None, None]
