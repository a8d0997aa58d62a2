"""Tables and reports can be queried with SQL by name."""

from landline.plans import bank_reports
from landline.views import register_views


def test_sql_over_registered_views(spark, sf0001):
    names = register_views(spark, sf0001)
    assert "fraud_detection" in names and "bank_transactions" in names
    by_sql = spark.sql("SELECT fraud_risk, count(*) AS n FROM fraud_detection GROUP BY fraud_risk").collect()
    by_api = bank_reports.fraud_detection_job(spark, sf0001).groupBy("fraud_risk").count().collect()
    assert sorted(map(tuple, by_sql)) == sorted(map(tuple, by_api))
    levels = spark.sql("SELECT amount_risk_level(amount) AS l, count(*) FROM bank_transactions GROUP BY 1").collect()
    assert {r.l for r in levels} <= {"High", "Medium", "Low"}
