"""Band boundaries, NULL fall-through and masks on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from landline.functions import masking, risk
from landline.plans import bank_insights, bank_reports


def test_amount_bands_at_boundaries(spark):
    rows = [(99.99,), (100.0,), (200.0,), (200.01,), (500.0,), (500.01,), (None,)]
    df = spark.createDataFrame(rows, "amount double")
    got = [r[0] for r in df.select(risk.amount_risk_level("amount")).collect()]
    assert got == ["Low", "Medium", "Medium", "Low", "Low", "High", "Low"]


def test_amount_band_sql_function_agrees(spark):
    risk.register_sql_functions(spark)
    got = spark.sql("SELECT amount_risk_level(150.0), amount_risk_level(NULL), credit_risk_level(650, NULL)").first()
    assert tuple(got) == ("Medium", "Low", "Medium Risk")


def test_credit_risk_null_rules(spark):
    rows = [(None, 0), (650, None), (None, 1), (599, 0), (600, 0), (700, 0), (701, 0), (800, 2)]
    df = spark.createDataFrame(rows, "s bigint, b bigint")
    got = [r[0] for r in df.select(risk.credit_risk_level("s", "b")).collect()]
    assert got == ["Low Risk", "Medium Risk", "High Risk", "High Risk", "Medium Risk", "Medium Risk", "Low Risk", "High Risk"]


def test_utilization_rounding_and_zero_limit(spark):
    rows = [(80.004, 100.0), (80.01, 100.0), (1.0, 0.0), (None, 10.0), (2.0, 2.0)]
    df = spark.createDataFrame(rows, "used double, lim double")
    pct = risk.utilization_percentage("used", "lim")
    got = [tuple(r) for r in df.select(pct, risk.utilization_risk(pct)).collect()]
    assert got == [(80.0, "Normal Utilization"), (80.01, "High Utilization"), (None, "Normal Utilization"),
                   (None, "Normal Utilization"), (100.0, "High Utilization")]


def test_masks(spark):
    # Made-up contact data for the test.
    rows = [("a@b@c", "12345678", "id1"), ("nobody", "123", None), ("@lead", None, "x"), (None, "555-0100", "y")]
    df = spark.createDataFrame(rows, "email string, phone_number string, customer_id string")
    got = [tuple(r) for r in masking.masked_table(df).collect()]
    assert got == [("*****@c", "12345***-****", "XXXXXX"), ("nobody", "123***-****", "XXXXXX"),
                   ("@lead", None, "XXXXXX"), (None, "555-0***-****", "XXXXXX")]
    assert [tuple(r) for r in masking.masked_table(df, role="ADMIN").collect()] == rows


def test_fraud_labels_first_match_and_repeated_watchlist_names(spark):
    txns = spark.createDataFrame(
        [("t1", 5000.0, "Acme", True), ("t2", 5000.01, "Acme", False), ("t3", 10.0, "Acme", True),
         ("t4", 10.0, "acme ", True), ("t5", None, None, None), ("t5", None, None, None)],
        "transaction_id string, amount double, merchant_name string, is_flagged boolean",
    ).withColumns({"customer_id": F.lit("c"), "transaction_date": F.lit(None).cast("timestamp_ntz"),
                   "location_country": F.lit("UK")})
    watch = spark.createDataFrame([("Acme",), ("Acme",), (None,)], "entity_name string")
    got = sorted((r.transaction_id, r.fraud_risk) for r in bank_reports.fraud_detection(txns, watch).collect())
    assert got == [("t1", "Watchlist Merchant"), ("t2", "High Value"), ("t3", "Watchlist Merchant"),
                   ("t4", "Flagged Transaction"), ("t5", "Normal"), ("t5", "Normal")]
    near = bank_insights.watchlist_screening_normalized(txns, watch).collect()
    assert [(r.transaction_id, r.entity_name) for r in near] == [("t4", "Acme")]


def test_segmentation_multiplies_repeated_customer_rows(spark):
    cust = spark.createDataFrame(
        [("c1", "A", "B", "x", "low"), ("c1", "A", "B", "x", "low"), ("c2", "C", "D", "y", "high")],
        "customer_id string, first_name string, last_name string, occupation string, income_bracket string",
    )
    txns = spark.createDataFrame([("t1", "c1", 3000.0), ("t2", "c1", None), ("t3", None, 5.0)],
                                 "transaction_id string, customer_id string, amount double")
    got = {r.customer_id: (r.total_transactions, r.total_spent, r.spending_category)
           for r in bank_reports.customer_segmentation(cust, txns).collect()}
    assert got == {"c1": (4, 6000.0, "Medium Spender"), "c2": (0, None, "Low Spender")}


def test_lifetime_value_zero_days_gives_null_average(spark):
    cust = spark.createDataFrame([("c1", "A", "B", dt.date(2027, 1, 1))],
                                 "customer_id string, first_name string, last_name string, customer_since date")
    txns = spark.createDataFrame([("t1", "c1", 10.0)], "transaction_id string, customer_id string, amount double")
    r = bank_reports.customer_lifetime_value(cust, txns).first()
    assert (r.total_revenue, r.days_as_customer, r.daily_average_spending) == (10.0, 0, None)


def test_top_merchants_keeps_boundary_ties(spark):
    rows = [(f"m{i}", float(100 - i)) for i in range(19)] + [("tieA", 50.0), ("tieB", 50.0), ("low", 1.0)]
    df = spark.createDataFrame(rows, "merchant_name string, amount double")
    got = {r.merchant_name: r.spend_rank for r in bank_insights.top_merchants_by_spend(df).collect()}
    assert got["tieA"] == got["tieB"] == 20 and "low" not in got and len(got) == 21
