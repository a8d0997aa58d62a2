"""Generator properties, model quality and approximate statistics against exact ones."""

import datetime as dt

import duckdb
from pyspark.sql import functions as F

from landline.plans import bank_insights, bank_models, generate
from landline.operators.indexing import dense_index


def test_dense_index_is_a_permutation(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("k", F.xxhash64("id"))
    idx = dense_index(df, [F.col("k")])
    rows = sorted((r.k, r.idx) for r in idx.collect())
    assert [i for _, i in rows] == list(range(5000))


def test_generated_accounts(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/bank_customers.parquet")
    acc = generate.generate_accounts(spark, customers, n=20_000)
    rows = acc.collect()
    assert len(rows) == 20_000 and len({r.account_id for r in rows}) == 20_000
    ids = {r.customer_id for r in customers.select("customer_id").collect()}
    assert all(r.customer_id in ids for r in rows)
    assert all((r.credit_limit is not None) == (r.account_type == "credit card") for r in rows)
    assert all(-1000 <= r.current_balance <= 50000 and dt.date(2020, 1, 1) <= r.open_date <= dt.date(2027, 1, 1) for r in rows)
    for col, values in [("account_type", generate.ACCOUNT_TYPES), ("currency", generate.ACCOUNT_CURRENCIES)]:
        for v in values:
            share = sum(1 for r in rows if r[col] == v) / len(rows)
            assert abs(share - 1 / len(values)) < 0.015


def test_generated_transactions_anomalies_and_repeatability(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/bank_customers.parquet")
    n = 200_000
    tx = generate.generate_transactions(spark, customers, n=n)
    stats = tx.agg(
        F.count("*").alias("n"), F.countDistinct("transaction_id").alias("ids"),
        F.avg(F.col("is_flagged").cast("int")).alias("flag"),
        F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi"),
    ).first()
    assert stats.n == n and stats.ids == n
    assert 0.055 < stats.flag < 0.065
    assert stats.lo >= dt.datetime(2025, 1, 1) and stats.hi < dt.datetime(2027, 1, 1)
    again = generate.generate_transactions(spark, customers.repartition(5), n=n)
    assert tx.exceptAll(again).count() == 0


def test_generated_credit_data_even_and_bounded(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/bank_customers.parquet")
    rows = generate.generate_credit_data(customers).collect()
    distinct = customers.select("customer_id").distinct().count()
    assert len(rows) == distinct == len({r.customer_id for r in rows})
    for col, values in [("bankruptcies", range(3)), ("number_of_credit_accounts", range(1, 11)),
                        ("number_of_late_payments", range(11))]:
        for v in values:
            assert abs(sum(1 for r in rows if r[col] == v) / len(rows) - 1 / len(values)) <= 0.01
    assert all(300 <= r.credit_score <= 850 and 0 <= r.total_credit_used <= r.total_credit_limit for r in rows)


def test_generated_watchlist_names_come_from_transactions(spark, sf001):
    txns = spark.read.parquet(f"{sf001}/bank_transactions.parquet")
    wl = generate.generate_watchlist(spark, txns).collect()
    names = {r[0] for r in txns.select("merchant_name").distinct().collect()}
    assert len(wl) == 100 and len({r.entity_id for r in wl}) == 100
    assert all(r.entity_name in names and None not in tuple(r) for r in wl)


def test_fraud_classifier_quality(spark, data_root):
    folder = f"{data_root}/odd"
    scores = bank_models.fraud_flag_classifier_job(spark, folder)
    txns = spark.read.parquet(f"{folder}/bank_transactions.parquet")
    assert scores.count() == txns.count()
    labelled = scores.join(txns.dropDuplicates(["transaction_id"]).select("transaction_id", "amount", "is_flagged"),
                           "transaction_id")
    held = labelled.where("held_out AND is_flagged IS NOT NULL").select(
        F.col("is_flagged").cast("double").alias("label"), "flag_probability")
    assert bank_models.held_out_auc(held) >= 0.53
    means = {r[0]: r[1] for r in labelled.groupBy(F.col("amount") > 2000).agg(F.avg("flag_probability")).collect()}
    assert means[True] > means[False]


def test_clusters_cover_every_customer(spark, sf001):
    out = bank_models.customer_spending_clusters_job(spark, sf001)
    customers = spark.read.parquet(f"{sf001}/bank_customers.parquet").select("customer_id").distinct().count()
    assert out.count() == customers and out.select("segment").distinct().count() == 4


def test_approximate_statistics_within_bounds(spark, data_root):
    folder = f"{data_root}/odd"
    exact = dict(((y, m), n) for y, m, n in duckdb.sql(
        f"SELECT year(transaction_date), month(transaction_date), COUNT(DISTINCT customer_id) "
        f"FROM read_parquet('{folder}/bank_transactions.parquet') WHERE transaction_date IS NOT NULL GROUP BY 1, 2"
    ).fetchall())
    got = {(r.year, r.month): r.active_customers for r in bank_insights.monthly_active_customers_approx_job(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    amounts = {}
    for cat, amt in duckdb.sql(
        f"SELECT merchant_category, amount FROM read_parquet('{folder}/bank_transactions.parquet') "
        f"WHERE merchant_category IS NOT NULL AND amount IS NOT NULL"
    ).fetchall():
        amounts.setdefault(cat, []).append(amt)
    for r in bank_insights.transaction_amount_quantiles_approx_job(spark, folder).collect():
        values = amounts[r.merchant_category]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert abs(sum(1 for x in values if x <= v) / len(values) - q) <= 0.01 or len(values) < 100
