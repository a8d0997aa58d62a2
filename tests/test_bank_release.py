"""Released tables join as the originals do and identify nobody."""

import hashlib
import hmac
from collections import Counter

import pytest

from landline.plans import bank_release, fraud_cases
from landline.tables import read_table
from oracle import assert_same_rows, duck

KEY = b"a key made up for the test"


def test_pseudonyms_stand_for_ids_in_every_table(spark, sf0001):
    for name in bank_release.RELEASED:
        table = read_table(spark, sf0001, name)
        released = bank_release.pseudonymised(table, KEY)
        want = Counter(None if r[0] is None else hmac.new(KEY, r[0].encode(), hashlib.sha256).hexdigest()
                       for r in table.select("customer_id").collect())
        assert Counter(r[0] for r in released.select("customer_pseudonym").collect()) == want
        assert not {*bank_release.IDENTIFYING, "customer_id", "date_of_birth", "source_file"} & set(released.columns)


def test_a_run_without_a_key_draws_its_own(spark, sf0001):
    first, second = (bank_release.pseudonymised_bank_release_job(spark, sf0001) for _ in range(2))
    assert first.count() == read_table(spark, sf0001, "bank_transactions").count()
    assert first.join(second, "customer_pseudonym").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fraud_cases(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert_same_rows(fraud_cases.fraud_case_queue_job(spark, folder), duck(folder), fraud_cases.FRAUD_CASE_QUEUE_SQL)
