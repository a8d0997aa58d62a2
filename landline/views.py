"""SQL access: tables and reports as temporary views of a session.

``register_views(spark, folder)`` names every stored table and every batch report so that they
can be queried with ``spark.sql``; report views are lazy plans over the tables, evaluated on each
query like any view, and the risk bands are available as SQL functions::

    register_views(spark, "/data/bank")
    spark.sql("SELECT fraud_risk, count(*) FROM fraud_detection GROUP BY fraud_risk")
    spark.sql("SELECT amount_risk_level(amount) FROM bank_transactions")
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from landline.functions.risk import register_sql_functions
from landline.plans import bank_insights, bank_reports, chess
from landline.tables import read_table

TABLES = (
    "bank_customers", "bank_accounts", "bank_transactions", "credit_reports", "watchlist_entities",
    "bank_landing_lines", "chess_landing", "person_landing", "shopper_profiles",
)

# Report view name -> job computing it from the table folder (batch reports only; ingest jobs write
# tables and are run as jobs).
REPORTS = {
    "fraud_detection": bank_reports.fraud_detection_job,
    "customer_risk_profiling": bank_reports.customer_risk_profiling_job,
    "credit_utilization": bank_reports.credit_utilization_job,
    "customer_segmentation": bank_reports.customer_segmentation_job,
    "customer_lifetime_value": bank_reports.customer_lifetime_value_job,
    "transaction_trend": bank_reports.transaction_trend_job,
    "amount_risk_levels": bank_reports.amount_risk_levels_job,
    "masked_customers": bank_reports.masked_customers_job,
    "customer_profile_360": bank_insights.customer_profile_360_job,
    "segment_risk_matrix": bank_insights.segment_risk_matrix_job,
    "account_types_by_customer": bank_insights.account_types_by_customer_job,
    "account_portfolio_summary": bank_insights.account_portfolio_summary_job,
    "watchlist_merchant_exposure": bank_insights.watchlist_merchant_exposure_job,
    "fraud_label_trend": bank_insights.fraud_label_trend_job,
    "transactions_dedup": bank_insights.transactions_dedup_job,
    "orphan_transactions": bank_insights.orphan_transactions_job,
    "watchlist_screening_normalized": bank_insights.watchlist_screening_normalized_job,
    "customer_currency_spend": bank_insights.customer_currency_spend_job,
    "chess_shred_list": chess.chess_shred_list_job,
    "chess_shred_info": chess.chess_shred_info_job,
    "chess_shred_stats": chess.chess_shred_stats_job,
}


def register_views(spark: SparkSession, folder: str, reports: bool = True) -> list[str]:
    """Register the tables found in ``folder`` (and the reports over them) as temporary views.

    Tables missing from the folder are skipped; reports need the tables they read.
    """
    names = []
    for t in TABLES:
        try:
            df = read_table(spark, folder, t)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                continue
            raise
        df.createOrReplaceTempView(t)
        names.append(t)
    register_sql_functions(spark)
    if reports:
        for name, job in REPORTS.items():
            job(spark, folder).createOrReplaceTempView(name)
            names.append(name)
    return names
