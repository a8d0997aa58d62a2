"""The staged view over exported files sees files added later; unloads never overwrite."""

import pytest

from landline.plans import staged
from landline.sources import staged_files


def test_view_sees_files_added_later(spark, sf0001, tmp_path):
    folder = str(tmp_path / "export")
    shoppers = spark.read.parquet(f"{sf0001}/shopper_profiles.parquet")
    staged.unload_shoppers(shoppers, folder)
    first = staged.staged_shopper_scan(spark, folder).count()
    shoppers.limit(5).write.mode("append").options(**staged_files.UNLOAD_OPTIONS).csv(folder)
    assert spark.table(staged.VIEW).count() == first + 5


def test_unload_refuses_an_existing_folder(spark, sf0001, tmp_path):
    folder = str(tmp_path / "export")
    shoppers = spark.read.parquet(f"{sf0001}/shopper_profiles.parquet")
    staged.unload_shoppers(shoppers, folder)
    with pytest.raises(Exception):
        staged.unload_shoppers(shoppers, folder)


def test_unload_writes_several_gzip_files(spark, sf0001, tmp_path):
    import os

    folder = str(tmp_path / "export")
    staged.unload_shoppers(spark.read.parquet(f"{sf0001}/shopper_profiles.parquet"), folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv.gz")]) >= 2


def test_range_scan_opens_matching_files_and_finds_later_ones(spark, tmp_path):
    folder, index = str(tmp_path / "export"), str(tmp_path / "index")

    def scan(first, last):
        rows, opened, skipped = staged_files.scan_range(spark, folder, index, 2, {1: "name"}, 2, first, last)
        return sorted(r.name for r in rows.collect()), opened, skipped

    days = spark.range(80).selectExpr("concat('n', id) AS name", "if(id < 8, NULL, id) AS day")
    staged_files.unload_arranged_csv(days, folder, "day")
    found, opened, skipped = scan(30, 31)
    assert found == ["n30", "n31"] and opened <= 2 and opened + skipped >= 7
    assert scan(500, 600) == ([], 0, opened + skipped)
    spark.range(500, 502).selectExpr("concat('n', id) AS name", "id AS day").coalesce(1).write.mode("append").options(
        **staged_files.UNLOAD_OPTIONS).csv(folder)
    assert scan(500, 600) == (["n500", "n501"], 1, opened + skipped)
