"""Successive loads on one state, clean tables, person versions and player standings."""

import datetime as dt

import pytest

from landline.plans import bank_loads, chess
from landline.sources import landed_csv
from landline.streaming.bank_feeds import LAYOUTS
from landline.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_runs_load_every_file_once(spark, data_root, scale, tmp_path):
    lines, root = read_table(spark, f"{data_root}/{scale}", "bank_landing_lines"), str(tmp_path)
    sizes = []
    for run_time in bank_loads.RUN_TIMES:
        bank_loads.load_landed_until(lines, root, run_time)
        sizes.append(bank_loads.load_history(spark, root).count())
    assert sizes[-1] == sizes[-2] and sizes == sorted(sizes) and sizes[0] < sizes[-1]
    landed = {r.file_name: r.modified_at for r in lines.select("file_name", "modified_at").distinct().collect()}
    audit = {r.file_name: r for r in landed_csv.file_audit(landed_csv.line_checks(lines, LAYOUTS)).collect()}
    history = bank_loads.load_history(spark, root).collect()
    assert {r.file_name for r in history} == {f for f, at in landed.items() if at <= bank_loads.RUN_TIMES[-1]}
    assert len(history) == len({r.file_name for r in history})
    for r in history:
        assert r.loaded_at == min(t for t in bank_loads.RUN_TIMES if landed[r.file_name] <= t)
        assert (r.rows_loaded, r.rows_rejected) == (audit[r.file_name].rows_loaded, audit[r.file_name].rows_rejected)
    staged = sum(bank_loads.staged_rows(spark, root, feed).count() for feed in LAYOUTS)
    assert staged == sum(r.rows_loaded for r in history)
    assert bank_loads.quarantined_lines(spark, root).count() == sum(r.rows_rejected for r in history)
    since = dt.datetime(2026, 7, 1)
    assert bank_loads.load_history(spark, root, since).count() == sum(r.loaded_at >= since for r in history)


def test_clean_transactions_hold_the_latest_line_per_id(spark, sf001):
    lines = read_table(spark, sf001, "bank_landing_lines")
    parsed = landed_csv.parse_feed(lines.where("feed = 'transactions'"), LAYOUTS["transactions"]).where("_reason IS NULL")
    latest = {}
    for r in parsed.where("transaction_id IS NOT NULL").collect():
        order = (r.modified_at, r.file_name, r.line_number)
        if r.transaction_id not in latest or order > latest[r.transaction_id][0]:
            latest[r.transaction_id] = order, r.amount, r.customer_id
    customers = {r.customer_id for r in bank_loads.clean_feed(lines, "customers").collect()}
    got = bank_loads.bank_landing_to_clean_tables_job(spark, sf001).collect()
    assert {r.transaction_id: (r.source_file, r.amount, r.customer_known) for r in got} == {
        i: (order[1], amount, customer in customers) for i, (order, amount, customer) in latest.items()
    }
    assert len(got) == len(latest)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_standings_count_higher_ratings(spark, data_root, scale):
    rows = chess.chess_player_standings_job(spark, f"{data_root}/{scale}").collect()
    assert rows and len(rows) == len({(r.mode, r.username) for r in rows})
    for r in rows:
        better = [o for o in rows if o.mode == r.mode and o.rating > r.rating]
        assert r.overall_rank == 1 + len(better)
        same = [o for o in better if o.country == r.country]
        assert r.country_rank == (None if r.country is None else 1 + len(same))
    rated = chess.chess_shred_stats_job(spark, f"{data_root}/{scale}").where("last_blitz IS NOT NULL AND username IS NOT NULL")
    assert {r.username for r in rows if r.mode == "blitz"} == {r.username for r in rated.collect()}
