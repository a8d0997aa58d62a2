"""Generated tables exported to a landing folder reach the stage tables through the file readers."""

import pyspark.sql.functions as F

from landline.plans import chess, generate
from landline.sources import landing_files
from landline.streaming import bank_feeds
from landline.streaming.runner import CATCH_UP, finish
from landline.tables import CUSTOMERS


def _generated(spark, n_customers, n_txn, seed):
    customers = generate.generate_customers(spark, n_customers, seed=seed)
    return {
        "customers": customers,
        "accounts": generate.generate_accounts(spark, customers, n=200, seed=seed),
        "transactions": generate.generate_transactions(spark, customers, n=n_txn, seed=seed),
        "credit_data": generate.generate_credit_data(customers, seed=seed),
    }


def test_generated_customers_shape(spark):
    rows = generate.generate_customers(spark, 500).collect()
    assert len({r.customer_id for r in rows}) == 500 and list(rows[0].asDict()) == [f.name for f in CUSTOMERS.fields]
    ages = [(dt_asof - r.date_of_birth).days / 365.25 for r in rows for dt_asof in [generate.AS_OF]]
    assert min(ages) >= 17.9 and max(ages) <= 80.1
    assert any("," in r.address for r in rows)


def test_export_land_and_ingest_files(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "bank")
    first = _generated(spark, 100, 3000, seed=1)
    for feed, df in first.items():
        generate.export_to_landing(df, landing, feed, "batch-1")

    def run():
        lines = landing_files.landed_lines(spark, landing, streaming=True)
        finish(bank_feeds.start_feed_ingest(lines, root, CATCH_UP))

    run()
    audit = bank_feeds.audit(spark, root).groupBy("feed").agg(F.sum("rows_loaded").alias("n"), F.sum("rows_rejected").alias("bad"))
    got = {r.feed: (r.n, r.bad) for r in audit.collect()}
    assert got == {feed: (df.count(), 0) for feed, df in first.items()}
    staged = bank_feeds.stage_table(spark, root, "transactions").drop("source_file", "loaded_at")
    assert staged.exceptAll(first["transactions"]).count() == 0
    second = _generated(spark, 50, 500, seed=2)
    generate.export_to_landing(second["transactions"], landing, "transactions", "batch-2")
    run()
    run()
    assert bank_feeds.stage_table(spark, root, "transactions").count() == 3500
    inventory = landing_files.list_files(spark, landing).where(F.col("file_name").endswith(".csv"))
    assert inventory.count() == bank_feeds.audit(spark, root).count()


def test_json_documents_from_files(spark, tmp_path, sf001):
    landing = tmp_path / "chess"
    rows = spark.read.parquet(f"{sf001}/chess_landing.parquet").collect()
    for i, r in enumerate(rows):
        folder = landing / r.feed
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{i:05d}.json").write_text(r.body, encoding="utf-8")
    docs = landing_files.landed_documents(spark, str(landing))
    from_files = chess.shred_stats(chess.raw_elements(docs))
    from_table = chess.chess_shred_stats_job(spark, sf001)
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0
