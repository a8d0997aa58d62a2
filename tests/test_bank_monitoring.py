"""Statements, data tests and alerts, on made-up rows where a case must be exact."""

import datetime as dt

import pytest

from landline.plans import bank_monitoring as monitoring
from landline.tables import TRANSACTIONS, read_table
from oracle import assert_same_rows, duck

CASES = [
    (monitoring.transactions_in_usd_job, monitoring.TRANSACTIONS_IN_USD_SQL),
    (monitoring.customer_monthly_statements_job, monitoring.CUSTOMER_MONTHLY_STATEMENTS_SQL),
    (monitoring.impossible_travel_alerts_job, monitoring.IMPOSSIBLE_TRAVEL_ALERTS_SQL),
    (monitoring.amount_spike_alerts_job, monitoring.AMOUNT_SPIKE_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(job(spark, folder), duck(folder), sql)


def transactions(spark, rows):
    blank = dict.fromkeys(TRANSACTIONS.fieldNames())
    return spark.createDataFrame([tuple((blank | r).values()) for r in rows], TRANSACTIONS)


def test_travel_compares_beyond_own_country_and_at_the_limit(spark):
    start = dt.datetime(2026, 3, 1, 23, 30)
    visits = [("a", 0, "FR"), ("b", 60, "DE"), ("c", 90, "DE"), ("d", 7260, "DE"), ("e", 14460, "IT"), ("f", 14460, "ES"), ("g", 21661, "IT")]
    rows = [
        {"transaction_id": i, "customer_id": "c1", "transaction_date": start + dt.timedelta(seconds=s),
         "location_country": country, "channel": "ATM", "source_file": f}
        for i, s, country in visits for f in ("one", "two")
    ]
    found = monitoring.impossible_travel(transactions(spark, rows)).collect()
    assert {r.transaction_id: r.seconds_apart for r in found} == {"b": 60.0, "c": 90.0, "e": 0.0, "f": 0.0}
    assert len(found) == 4


def test_data_tests_count_failures(spark, odd):
    tables = {name: read_table(spark, odd, name) for name in monitoring.TESTED_TABLES}
    got = {(r.test, r.table_name, r.column_name): r.failures for r in monitoring.data_tests(tables).collect()}
    con = duck(odd)
    customers = "SELECT customer_id FROM bank_customers WHERE customer_id IS NOT NULL"
    for (test, table, column), failures in got.items():
        accepted = monitoring.ACCEPTED_VALUES.get(table, {}).get(column, ())
        sql = {
            "not_null": f"SELECT count(*) FROM {table} WHERE {column} IS NULL",
            "unique": f"SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)",
            "relationships": f"SELECT count(*) FROM {table} WHERE {column} NOT IN ({customers})",
            "accepted_values": f"SELECT count(*) FROM {table} WHERE NOT list_contains({list(accepted)}, {column})",
        }[test]
        assert failures == con.sql(sql).fetchall()[0][0], (test, table, column)
    assert len(got) == sum(len(t.columns) for t in tables.values()) + 5 + 3 + 7


def test_empty_tables(spark, odd):
    none = read_table(spark, odd, "bank_transactions").limit(0)
    rates = read_table(spark, odd, "exchange_rates")
    for result in (monitoring.monthly_statements(none, rates), monitoring.impossible_travel(none), monitoring.amount_spikes(none)):
        assert result.isEmpty()
