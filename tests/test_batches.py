"""Stored tables that grow batch by batch: stopped, repeated and merged batches lose and repeat nothing."""

import datetime as dt
from collections import Counter, defaultdict
from contextlib import contextmanager
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from landline.plans import bank_ingest, customer_totals
from landline.sources import landed_csv
from landline.sources.batches import Batch, finished_batches, merge_small_parts, next_batch, numbered_batch, read_batches
from landline.tables import TRANSACTION_FIELDS, TRANSACTIONS, read_table

class Stopped(Exception):
    pass


@contextmanager
def stopped_before_finish():
    """Batches end before they become visible, as if the process had been killed there."""
    def finish(self, *args, **kwargs):
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Batch, "finish", finish)
        yield


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_totals_equal_a_full_computation_after_every_run(spark, data_root, scale, tmp_path):
    lines, root = read_table(spark, f"{data_root}/{scale}", "bank_landing_lines"), str(tmp_path)
    parsed = landed_csv.parse_feed(lines.where("feed = 'transactions'"), TRANSACTION_FIELDS).select(
        "_reason", "modified_at", "customer_id", "transaction_id", "amount").collect()
    before = dt.datetime.min
    for run_time in customer_totals.RUN_TIMES:
        customer_totals.add_landed_until(lines, root, run_time, buckets=5)
        customer_totals.add_landed_until(lines, root, run_time)
        want, touched = defaultdict(lambda: [0, None]), set()
        for r in parsed:
            if r._reason is None and r.customer_id is not None and r.modified_at <= run_time:
                total = want[r.customer_id]
                total[0] += r.transaction_id is not None
                if r.amount is not None:
                    total[1] = (total[1] or 0) + Decimal(repr(r.amount))
                if r.modified_at > before:
                    touched.add(r.customer_id)
        got = {r.customer_id: [r.transactions, r.spent] for r in customer_totals.current_totals(spark, root).collect()}
        assert got == dict(want)
        updates = customer_totals.total_updates(spark, root).where(F.col("run_at").cast("string") == str(run_time)).collect()
        assert {r.customer_id: r.total_transactions for r in updates} == {c: want[c][0] for c in touched} and len(updates) == len(touched)
        before = run_time
    rejected = sum(r._reason is not None and r.modified_at <= before for r in parsed)
    assert customer_totals.quarantined_lines(spark, root).count() == rejected


def test_merged_parts_hold_every_row_once(spark, tmp_path):
    root, schema = str(tmp_path), spark.range(1).selectExpr("id AS n").schema
    for number in range(5):
        batch = next_batch(spark, root)
        batch.write("rows", spark.range(10 * number, 10 * number + 10, 1, 3).selectExpr("id AS n"))
        batch.finish()
    assert numbered_batch(spark, root, 4) is None and numbered_batch(spark, root, 5).first == 5
    everything = Counter((n,) for n in range(50))
    with stopped_before_finish():
        merge_small_parts(spark, root, "rows", schema)
    assert rows_of(read_batches(spark, root, "rows", schema)) == everything
    assert merge_small_parts(spark, root, "rows", schema) == [(15, 1)]
    assert merge_small_parts(spark, root, "rows", schema) == []
    batch = next_batch(spark, root)
    assert batch.first == 5
    batch.write("rows", spark.range(50, 60, 1, 2).selectExpr("id AS n"))
    batch.finish()
    assert rows_of(read_batches(spark, root, "rows", schema)) == Counter((n,) for n in range(60))
    assert merge_small_parts(spark, root, "rows", schema, small_bytes=1) == []
    assert merge_small_parts(spark, root, "rows", schema) == [(3, 1)]
    assert rows_of(read_batches(spark, root, "rows", schema)) == Counter((n,) for n in range(60))


def test_load_table_is_merged_while_it_is_read(spark, sf001, tmp_path):
    transactions = read_table(spark, sf001, "bank_transactions")
    bank_ingest.load_in_quarters(transactions, str(tmp_path))
    stored = read_batches(spark, f"{tmp_path}/load", "rows", TRANSACTIONS)
    received = read_batches(spark, f"{tmp_path}/reader", "rows", TRANSACTIONS)
    assert rows_of(stored) == rows_of(received) == rows_of(transactions)
    merges = [b for b in finished_batches(spark, f"{tmp_path}/load") if b.first < b.last]
    assert merges and all(m.files_after < m.files_before for m in merges)
    assert len(stored.inputFiles()) < len(received.inputFiles())
