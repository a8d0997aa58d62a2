"""Each deterministic query equals its reference SQL run by DuckDB over the same tables."""

import pytest

from landline.plans import bank_insights
from oracle import assert_same_rows, duck


def test_dedup_matches_reference_sql_without_ties(spark, sf001):
    assert_same_rows(bank_insights.transactions_dedup_job(spark, sf001), duck(sf001), bank_insights.TRANSACTIONS_DEDUP_SQL)
