"""Incremental loads: a rerun adds nothing, files landing later are picked up, late rows update."""

from pyspark.sql import functions as F

from landline.plans import bank_reports
from landline.sources.batches import finished_batches
from landline.streaming import bank_feeds, bank_reports_stream
from landline.streaming.runner import CATCH_UP, finish, stream_table
from landline.tables import BANK_LANDING_LINES, TRANSACTIONS


def _land(df, folder, part):
    df.write.mode("errorifexists").parquet(f"{folder}/part-{part}")


def test_feed_ingest_resumes_without_repeats(spark, sf001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "bank")
    lines = spark.read.parquet(f"{sf001}/bank_landing_lines.parquet")
    first = lines.where(F.col("feed") != "transactions")
    _land(first, landing, 1)

    def run():
        finish(bank_feeds.start_feed_ingest(stream_table(spark, f"{landing}/*", BANK_LANDING_LINES), root, CATCH_UP))

    run()
    audit1 = {r.file_name: r.rows_loaded for r in bank_feeds.audit(spark, root).collect()}
    assert audit1 and all("transactions" not in f for f in audit1)
    run()
    assert {r.file_name: r.rows_loaded for r in bank_feeds.audit(spark, root).collect()} == audit1
    _land(lines.where(F.col("feed") == "transactions"), landing, 2)
    run()
    audit2 = {r.file_name: r.rows_loaded for r in bank_feeds.audit(spark, root).collect()}
    assert set(audit2) == {r[0] for r in lines.select("file_name").distinct().collect()}
    staged = bank_feeds.stage_table(spark, root, "transactions").count()
    assert staged == sum(v for f, v in audit2.items() if "/transactions/" in f)
    rejects = bank_feeds.quarantine(spark, root).count()
    assert rejects == sum(r.rows_rejected for r in bank_feeds.audit(spark, root).collect())


def test_stage_to_load_appends_each_row_once(spark, sf001, tmp_path):
    root = str(tmp_path / "bank")
    stage = f"{root}/stage/bank_transactions"
    txns = spark.read.parquet(f"{sf001}/bank_transactions.parquet")
    txns.where("loaded_at <= '2026-01-01'").write.parquet(f"{stage}/a")
    def run():
        finish([bank_feeds.start_transactions_to_load(spark, f"{stage}/*", None, f"{root}/load", f"{root}/_ck", CATCH_UP)])

    run()
    run()
    txns.where("loaded_at > '2026-01-01'").write.parquet(f"{stage}/b")
    run()
    loaded = spark.read.parquet(f"{root}/load")
    assert loaded.exceptAll(txns).count() == 0 and txns.exceptAll(loaded).count() == 0


def test_trend_stream_takes_late_rows(spark, sf001, tmp_path):
    src, root = str(tmp_path / "stage"), str(tmp_path / "trend")
    txns = spark.read.parquet(f"{sf001}/bank_transactions.parquet")
    early = txns.where("loaded_at <= '2026-06-01'")
    _land(early, src, 1)

    def run():
        finish([bank_reports_stream.start_trend(stream_table(spark, f"{src}/*", TRANSACTIONS), root, CATCH_UP)])

    run()
    _land(txns.where("loaded_at > '2026-06-01'"), src, 2)
    run()
    run()
    got = {(r.year, r.month): tuple(r)[2:] for r in bank_reports_stream.published_trend(spark, root).collect()}
    want = {(r.year, r.month): tuple(r)[2:] for r in bank_reports.transaction_trend(txns).collect()}
    assert got == want


def test_pending_stage_rows_are_shown_without_consuming(spark, sf001, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "bank")
    lines = spark.read.parquet(f"{sf001}/bank_landing_lines.parquet").where(F.col("feed") == "transactions")
    files = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    _land(lines.where(F.col("file_name") == files[0]), landing, 1)
    finish(bank_feeds.start_feed_ingest(stream_table(spark, f"{landing}/*", BANK_LANDING_LINES), root, CATCH_UP))
    finish([bank_feeds.start_stage_to_load(spark, root, "transactions", CATCH_UP)])
    _land(lines.where(F.col("file_name") != files[0]), landing, 2)
    finish(bank_feeds.start_feed_ingest(stream_table(spark, f"{landing}/*", BANK_LANDING_LINES), root, CATCH_UP))
    pending = bank_feeds.pending_stage_rows(spark, root, "transactions")
    first = pending.count()
    assert first > 0 and {r[0] for r in pending.select("source_file").distinct().collect()} == set(files[1:])
    assert bank_feeds.pending_stage_rows(spark, root, "transactions").count() == first
    finish([bank_feeds.start_stage_to_load(spark, root, "transactions", CATCH_UP)])
    assert bank_feeds.pending_stage_rows(spark, root, "transactions").count() == 0


def test_chess_layers_resume_without_repeats(spark, sf001, tmp_path):
    from landline.plans import chess
    from landline.streaming import chess_feeds
    from landline.tables import CHESS_LANDING

    src, root = str(tmp_path / "landing"), str(tmp_path / "chess")
    landing = spark.read.parquet(f"{sf001}/chess_landing.parquet")
    names = sorted(r[0] for r in landing.select("file_name").collect())
    _land(landing.where(F.col("file_name").isin(names[::2])), src, 1)

    def run():
        chess_feeds.catch_up(spark, stream_table(spark, f"{src}/*", CHESS_LANDING), root, CATCH_UP)

    run()
    _land(landing.where(~F.col("file_name").isin(names[::2])), src, 2)
    run()
    run()
    stats, info, live = chess_feeds.typed_tables(spark, root)
    elements = chess.raw_elements(landing)
    for got, want in [(stats, chess.shred_stats(elements)), (info, chess.shred_info(elements)),
                      (live, chess.shred_list(elements))]:
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert chess_feeds.audit(spark, root).count() == landing.count()


def test_stream_reads_a_table_stored_as_a_folder(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/bank_transactions.parquet").repartition(3).write.parquet(f"{tmp_path}/bank_transactions.parquet")
    spark.read.parquet(f"{sf0001}/watchlist_entities.parquet").write.parquet(f"{tmp_path}/watchlist_entities.parquet")
    as_folder, as_file = (bank_reports.fraud_detection_stream_job(spark, str(f)) for f in (tmp_path, sf0001))
    assert as_folder.count() == as_file.count() > 0 and as_folder.exceptAll(as_file).count() == 0


def test_backlog_in_small_batches_equals_one_batch(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/bank_landing_lines.parquet")
    lines.repartition(3).write.parquet(f"{tmp_path}/landing")
    audits = []
    for files in (1, 10):
        root = f"{tmp_path}/bank-{files}"
        stream = stream_table(spark, f"{tmp_path}/landing", BANK_LANDING_LINES, files_per_batch=files)
        finish(bank_feeds.start_feed_ingest(stream, root, CATCH_UP))
        audits.append({tuple(r) for r in bank_feeds.audit(spark, root).collect()})
        assert len(finished_batches(spark, f"{root}/ingest")) == (3 if files == 1 else 1)
    assert audits[0] == audits[1] and audits[0]
