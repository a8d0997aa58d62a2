"""Jobs that compare or make timestamps give the same rows in every session time zone."""

from collections import Counter

import pytest

from landline.plans import bank_ingest, bank_loads, generate
from landline.tables import read_table


@pytest.fixture
def in_zone(spark):
    def run(zone, build):
        spark.conf.set("spark.sql.session.timeZone", zone)
        return Counter(tuple(r) for r in build().selectExpr("to_json(struct(*))").collect())

    before = spark.conf.get("spark.sql.session.timeZone")
    yield run
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", ["pending", "loads", "generated"])
def test_same_rows_in_every_zone(spark, sf0001, job, in_zone):
    build = {
        "pending": lambda: bank_ingest.pending_transaction_rows_job(spark, sf0001),
        "loads": lambda: bank_loads.bank_incremental_loads_job(spark, sf0001),
        "generated": lambda: generate.generate_transactions(spark, read_table(spark, sf0001, "bank_customers"), 500),
    }[job]
    utc = in_zone("UTC", build)
    assert utc and in_zone("America/Los_Angeles", build) == utc == in_zone("Asia/Kolkata", build)
