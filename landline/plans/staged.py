"""Retail customer master exported to a storage folder and queried there, in place.

The export is gzip CSV (``\\N`` for NULL). The staged view reads 17 of its 18 fields by position
as text, skipping the birth country (position 15). Lookups, counts and a join of a 10,000-row
sample run directly against the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landline.session import new_run_dir
from landline.sources import staged_files
from landline.tables import SHOPPER_PROFILES, read_table

VIEW = "staged_shopper"
WIDTH = 18
SKIPPED_POSITION = 15
POSITIONS = {i + 1: f.name for i, f in enumerate(SHOPPER_PROFILES.fields) if i + 1 != SKIPPED_POSITION}
REVIEW_DATE_POSITION = 18
#: Julian day numbers of a month in the middle of the reviews.
FIRST_DAY, LAST_DAY = 2_452_500, 2_452_529
SAMPLE_ROWS = 10_000
LOOKUP_KEY = "42"


def unload_shoppers(shoppers: DataFrame, folder: str) -> None:
    staged_files.unload_csv(shoppers, folder)


def staged_shopper_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The exported files as a named view of 17 text columns."""
    return staged_files.staged_view(spark, VIEW, folder, WIDTH, POSITIONS)


def staged_lookup(scan: DataFrame, key: str = LOOKUP_KEY) -> DataFrame:
    """Rows whose key text equals ``key`` exactly (the filter is pushed into the CSV scan)."""
    return scan.where(F.col("c_customer_sk") == F.lit(key))


def staged_name_counts(scan: DataFrame) -> DataFrame:
    return scan.groupBy("c_first_name", "c_last_name").agg(F.count(F.lit(1)).alias("name_count"))


def smallest_keys_sample(shoppers: DataFrame, n: int = SAMPLE_ROWS) -> DataFrame:
    """The ``n`` rows with the smallest key (distributed top-n: each task keeps n rows)."""
    return shoppers.orderBy("c_customer_sk").limit(n)


def sample_join(sample: DataFrame, scan: DataFrame) -> DataFrame:
    """Left join from the sample to the files on the numeric key; sample columns only.

    The file side is first reduced by a semi-join against the sample's keys (broadcast: the sample
    has a fixed row count), so only matching lines reach the outer join.
    """
    keys = sample.select(F.col("c_customer_sk").alias("_k"))
    numeric = scan.select(F.col("c_customer_sk").try_cast("bigint").alias("_k"))
    matching = numeric.join(keys, "_k", "left_semi")
    return sample.join(matching, sample["c_customer_sk"] == matching["_k"], "left").select(*sample.columns)


# ---------------------------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------------------------

def _export(spark: SparkSession, tables: str, job: str) -> tuple[str, str]:
    root = new_run_dir(spark, job)
    folder = f"{root}/export/shopper_profiles"
    unload_shoppers(read_table(spark, tables, "shopper_profiles"), folder)
    return root, folder


def shopper_profiles_unload_job(spark: SparkSession, tables: str) -> DataFrame:
    """Unload the table and return it read back by position with its types."""
    _, folder = _export(spark, tables, "shopper_profiles_unload")
    return staged_files.read_unloaded(spark, folder, SHOPPER_PROFILES)


def staged_shopper_scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """The exported files as a named view of 17 text columns."""
    _, folder = _export(spark, tables, "staged_shopper_scan")
    return staged_shopper_scan(spark, folder)


def staged_shopper_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Point lookup of customer key '42' straight from the exported files."""
    _, folder = _export(spark, tables, "staged_shopper_lookup")
    return staged_lookup(staged_shopper_scan(spark, folder))


def staged_shoppers_by_review_date_job(spark: SparkSession, tables: str, first_day: int = FIRST_DAY, last_day: int = LAST_DAY) -> DataFrame:
    """Customers last reviewed in a period, from the exported files that can hold them.

    The run's ``lookups`` table tells how many files were opened and skipped.
    """
    root = new_run_dir(spark, "staged_shoppers_by_review_date")
    folder = f"{root}/export/shopper_profiles"
    staged_files.unload_arranged_csv(read_table(spark, tables, "shopper_profiles"), folder, "c_last_review_date_sk")
    rows, opened, skipped = staged_files.scan_range(
        spark, folder, f"{root}/index", WIDTH, POSITIONS, REVIEW_DATE_POSITION, first_day, last_day)
    report = spark.createDataFrame([(first_day, last_day, opened, skipped)], "first_day int, last_day int, opened int, skipped int")
    report.write.parquet(f"{root}/lookups")
    return rows


def staged_name_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Customers per first and last name, counted straight from the exported files."""
    _, folder = _export(spark, tables, "staged_name_counts")
    return staged_name_counts(staged_shopper_scan(spark, folder))


def staged_sample_join_export_job(spark: SparkSession, tables: str) -> DataFrame:
    """Materialise the sample, join it to the files, export the result outside the scanned folder."""
    root, folder = _export(spark, tables, "staged_sample_join_export")
    sample_path = f"{root}/tables/shopper_sample"
    smallest_keys_sample(read_table(spark, tables, "shopper_profiles")).write.parquet(sample_path)
    result = sample_join(spark.read.parquet(sample_path), staged_shopper_scan(spark, folder))
    out = f"{root}/export/sample_join"
    staged_files.unload_csv(result, out)
    return staged_files.read_unloaded(spark, out, SHOPPER_PROFILES)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables of the same names.
# ---------------------------------------------------------------------------------------------

SHOPPER_PROFILES_SQL = "SELECT * FROM shopper_profiles"

_AS_TEXT = ", ".join(
    f"CAST({name} AS VARCHAR) AS {name}" for _, name in sorted(POSITIONS.items())
)
STAGED_SHOPPER_SCAN_SQL = f"SELECT {_AS_TEXT} FROM shopper_profiles"
STAGED_SHOPPER_LOOKUP_SQL = f"SELECT {_AS_TEXT} FROM shopper_profiles WHERE CAST(c_customer_sk AS VARCHAR) = '42'"
STAGED_NAME_COUNTS_SQL = """
SELECT c_first_name, c_last_name, COUNT(*) AS name_count FROM shopper_profiles GROUP BY 1, 2
"""
STAGED_SAMPLE_JOIN_SQL = "SELECT * FROM shopper_profiles ORDER BY c_customer_sk LIMIT 10000"
SHOPPERS_BY_REVIEW_DATE_SQL = f"""
{STAGED_SHOPPER_SCAN_SQL} WHERE c_last_review_date_sk BETWEEN 2452500 AND 2452529
"""
