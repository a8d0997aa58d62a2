"""The six bank reports against plain Python over the same tables."""

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from landline.plans import bank_reports as reports

AS_OF_YEAR = 2027


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


def close(got, want):
    """Equal multisets once doubles are rounded."""
    def plain(row):
        return tuple(round(v, 6) if isinstance(v, float) else v for v in row)
    assert Counter(map(plain, got)) == Counter(map(plain, want))


def spending(spark, folder):
    amounts, ids = defaultdict(list), Counter()
    for t in rows(spark, folder, "bank_transactions"):
        ids[t.customer_id] += t.transaction_id is not None
        if t.amount is not None:
            amounts[t.customer_id].append(Decimal(repr(t.amount)))
    return {c: (n, float(sum(amounts[c])) if amounts[c] else None) for c, n in ids.items() if c is not None}


@pytest.mark.parametrize("job", [reports.fraud_detection_job, reports.fraud_detection_stream_job])
def test_fraud_labels(spark, folder, job):
    listed = {w.entity_name for w in rows(spark, folder, "watchlist_entities")} - {None}

    def label(t):
        if t.amount is not None and t.amount > 5000:
            return "High Value"
        if t.merchant_name in listed:
            return "Watchlist Merchant"
        return "Flagged Transaction" if t.is_flagged else "Normal"

    want = Counter((t.transaction_id, label(t)) for t in rows(spark, folder, "bank_transactions"))
    assert Counter((r.transaction_id, r.fraud_risk) for r in job(spark, folder).collect()) == want


def test_credit_reports(spark, folder):
    found = defaultdict(list)
    for r in rows(spark, folder, "credit_reports"):
        found[r.customer_id].append(r)
    pairs = [(c, r) for c in rows(spark, folder, "bank_customers") for r in found[c.customer_id]]

    def risk(r):
        if (r.credit_score is not None and r.credit_score < 600) or (r.bankruptcies or 0) > 0:
            return "High Risk"
        return "Medium Risk" if r.credit_score is not None and r.credit_score <= 700 else "Low Risk"

    got = reports.customer_risk_profiling_job(spark, folder).collect()
    assert Counter((r.customer_id, r.credit_score, r.cd_risk_level) for r in got) == Counter(
        (c.customer_id, r.credit_score, risk(r)) for c, r in pairs)

    def used(r):
        if not r.total_credit_limit or r.total_credit_used is None:
            return None
        share = Decimal(repr(r.total_credit_used / r.total_credit_limit * 100.0))
        return float(share.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    got = reports.credit_utilization_job(spark, folder).collect()
    close([(r.customer_id, r.credit_utilization_percentage, r.utilization_risk) for r in got], [
        (c.customer_id, used(r), "High Utilization" if (used(r) or 0) > 80 else "Normal Utilization") for c, r in pairs])


def test_spending_reports(spark, folder):
    spent, copies, since = spending(spark, folder), Counter(), {}
    for c in rows(spark, folder, "bank_customers"):
        copies[c.customer_id] += 1
        since[c.customer_id] = c.customer_since
    segments, values = [], []
    for customer, n in copies.items():
        count, total = spent.get(customer, (0, None))
        total = None if total is None else total * n
        category = "High Spender" if (total or 0) > 10000 else "Medium Spender" if (total or 0) >= 5000 else "Low Spender"
        segments.append((customer, count * n, total, category))
        if customer in spent:
            days = None if since[customer] is None else (type(since[customer])(AS_OF_YEAR, 1, 1) - since[customer]).days
            values.append((customer, total, days, total / days if total is not None and days else None))
    got = reports.customer_segmentation_job(spark, folder).collect()
    close([(r.customer_id, r.total_transactions, r.total_spent, r.spending_category) for r in got], segments)
    got = reports.customer_lifetime_value_job(spark, folder).collect()
    close([(r.customer_id, r.total_revenue, r.days_as_customer, r.daily_average_spending) for r in got], values)


@pytest.mark.parametrize("job", [reports.transaction_trend_job, reports.transaction_trend_stream_job])
def test_monthly_trend(spark, folder, job):
    months = defaultdict(lambda: [0, []])
    for t in rows(spark, folder, "bank_transactions"):
        month = months[(t.transaction_date.year, t.transaction_date.month) if t.transaction_date else (None, None)]
        month[0] += t.transaction_id is not None
        if t.amount is not None:
            month[1].append(Decimal(repr(t.amount)))
    got = [tuple(r) for r in job(spark, folder).collect()]
    close(got, [(*m, n, float(sum(a)), float(sum(a)) / len(a)) for m, (n, a) in months.items()])
    if job is reports.transaction_trend_job:
        dated = [r[:2] for r in got if r[0]]
        assert dated == sorted(dated)
