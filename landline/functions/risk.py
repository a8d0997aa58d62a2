"""Banding expressions used by the bank reports.

Each band is a first-match ``CASE``: a comparison with a NULL input is not true, so NULLs fall
through to the last branch. The same rules are available to SQL users through
:func:`register_sql_functions`, which Catalyst inlines like any other expression.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Labels of the bank's bands, as reported.
HIGH, MEDIUM, LOW = "High", "Medium", "Low"
HIGH_RISK, MEDIUM_RISK, LOW_RISK = "High Risk", "Medium Risk", "Low Risk"
HIGH_UTILIZATION, NORMAL_UTILIZATION = "High Utilization", "Normal Utilization"
HIGH_SPENDER, MEDIUM_SPENDER, LOW_SPENDER = "High Spender", "Medium Spender", "Low Spender"
HIGH_VALUE, WATCHLIST_MERCHANT, FLAGGED, NORMAL = (
    "High Value",
    "Watchlist Merchant",
    "Flagged Transaction",
    "Normal",
)

# Money is summed exactly as a decimal and reported as a double, so totals do not depend on
# the order in which partitions are combined.
MONEY = "decimal(28,6)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_risk_level(amount: Column | str) -> Column:
    """'High' above 500, 'Medium' from 100 to 200 inclusive, otherwise 'Low' (NULL included).

    Amounts above 200 and up to 500 are deliberately 'Low': that is the bank's rule as published.
    """
    a = _c(amount)
    return F.when(a > 500, HIGH).when(a.between(100, 200), MEDIUM).otherwise(LOW)


def credit_risk_level(score: Column | str, bankruptcies: Column | str) -> Column:
    """'High Risk' for a score under 600 or any bankruptcy, 'Medium Risk' for 600-700, else 'Low Risk'."""
    s, b = _c(score), _c(bankruptcies)
    return (
        F.when((s < 600) | (b > 0), HIGH_RISK)
        .when(s.between(600, 700), MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )


def utilization_percentage(used: Column | str, limit: Column | str) -> Column:
    """used / limit * 100 rounded half away from zero to 2 places; NULL for a zero or NULL limit."""
    return F.round(F.try_divide(_c(used), _c(limit)) * F.lit(100.0), 2)


def utilization_risk(percentage: Column | str) -> Column:
    """'High Utilization' when the rounded percentage exceeds 80, else 'Normal Utilization'."""
    return F.when(_c(percentage) > 80, HIGH_UTILIZATION).otherwise(NORMAL_UTILIZATION)


def spending_category(total_spent: Column | str) -> Column:
    """'High Spender' above 10000, 'Medium Spender' from 5000 to 10000, else 'Low Spender'."""
    t = _c(total_spent)
    return F.when(t > 10000, HIGH_SPENDER).when(t.between(5000, 10000), MEDIUM_SPENDER).otherwise(LOW_SPENDER)


def fraud_risk(amount: Column | str, on_watchlist: Column | str, is_flagged: Column | str) -> Column:
    """First label that applies: high value, watchlisted merchant, bank flag, else normal."""
    return (
        F.when(_c(amount) > 5000, HIGH_VALUE)
        .when(_c(on_watchlist), WATCHLIST_MERCHANT)
        .when(_c(is_flagged), FLAGGED)
        .otherwise(NORMAL)
    )


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column as a decimal (NULL when every input is NULL)."""
    return F.sum(_c(c).cast(MONEY))


def as_money(c: Column | str) -> Column:
    """Report an exact decimal total as a double."""
    return _c(c).cast("double")


def worst_credit_risk(level: Column | str) -> Column:
    """Aggregate: the worst credit risk level of a group (High over Medium over Low)."""
    lv = _c(level)
    rank = F.when(lv == HIGH_RISK, 3).when(lv == MEDIUM_RISK, 2).when(lv == LOW_RISK, 1)
    worst = F.max(rank)
    return F.when(worst == 3, HIGH_RISK).when(worst == 2, MEDIUM_RISK).when(worst == 1, LOW_RISK)


def worst_utilization(risk: Column | str) -> Column:
    """Aggregate: 'High Utilization' if any member is high, else 'Normal Utilization'; NULL if empty."""
    r = _c(risk)
    worst = F.max(F.when(r == HIGH_UTILIZATION, 2).when(r == NORMAL_UTILIZATION, 1))
    return F.when(worst == 2, HIGH_UTILIZATION).when(worst == 1, NORMAL_UTILIZATION)


AMOUNT_RISK_LEVEL_SQL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION amount_risk_level(amount DOUBLE) RETURNS STRING RETURN
  CASE WHEN amount > 500 THEN 'High'
       WHEN amount BETWEEN 100 AND 200 THEN 'Medium'
       ELSE 'Low' END
"""

CREDIT_RISK_LEVEL_SQL_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION credit_risk_level(credit_score BIGINT, bankruptcies BIGINT)
RETURNS STRING RETURN
  CASE WHEN credit_score < 600 OR bankruptcies > 0 THEN 'High Risk'
       WHEN credit_score BETWEEN 600 AND 700 THEN 'Medium Risk'
       ELSE 'Low Risk' END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register the two risk bands as SQL functions of the session (inlined by Catalyst)."""
    spark.sql(AMOUNT_RISK_LEVEL_SQL_FUNCTION)
    spark.sql(CREDIT_RISK_LEVEL_SQL_FUNCTION)
