"""Export tables as CSV files to a storage folder and query such files in place.

Unloads write gzip CSV without a header, NULL as ``\\N`` and an empty string as ``""``, so the
two stay apart; leading and trailing blanks are kept. Staged scans read the files by 1-based field
position as text, without casting, like a query over files that were never loaded.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landline.streaming.runner import read_table_or_empty

NULL_TEXT = "\\N"
UNLOAD_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": NULL_TEXT, "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "compression": "gzip",
}
SCAN_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "PERMISSIVE",
}
FILE_RANGES = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("smallest", T.LongType()), T.StructField("largest", T.LongType()),
])
# Header-first CSV for landing folders: an empty field is NULL.
LANDING_OPTIONS = {
    "sep": ",", "quote": '"', "escape": '"', "header": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def unload_csv(df: DataFrame, folder: str, min_files: int = 2) -> None:
    """Write ``df`` as gzip CSV files into a new ``folder`` (fails if it exists; never overwrites).

    A gzip file is read by one task, so rows are dealt over as many files as a shuffle has partitions.
    """
    files = max(min_files, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    df.repartition(files).write.mode("errorifexists").options(**UNLOAD_OPTIONS).csv(folder)


def unload_arranged_csv(df: DataFrame, folder: str, by: str, min_files: int = 8) -> None:
    """Unload ``df`` so that each file holds a narrow range of column ``by``; equal values may fill several files."""
    files = max(min_files, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    arranged = df.repartitionByRange(files, F.col(by), F.xxhash64(*df.columns))
    arranged.write.mode("errorifexists").options(**UNLOAD_OPTIONS).csv(folder)


def index_new_files(spark: SparkSession, folder: str, index: str, width: int, position: int) -> DataFrame:
    """Smallest and largest whole number in field ``position`` of every exported file.

    Reads only files that the table ``index`` does not list yet and adds them there. Returns
    ``file_name, smallest, largest`` (NULL for a file without such numbers).
    """
    found = spark.read.format("binaryFile").load(folder).select(F.col("_metadata.file_name").alias("file_name"))
    known = read_table_or_empty(spark, index, FILE_RANGES)
    new = [f"{folder}/{r.file_name}" for r in found.join(known, "file_name", "left_anti").collect()]
    if new:
        field = _raw_scan(spark, new, width).select(
            F.col("_metadata.file_name").alias("file_name"), F.col(f"_{position}").try_cast("bigint").alias("value"))
        ranges = field.groupBy("file_name").agg(F.min("value").alias("smallest"), F.max("value").alias("largest"))
        listed = spark.createDataFrame([(n.rsplit("/", 1)[1],) for n in new], "file_name string")
        listed.join(ranges, "file_name", "left").coalesce(1).write.mode("append").parquet(index)
    return read_table_or_empty(spark, index, FILE_RANGES)


def scan_range(spark: SparkSession, folder: str, index: str, width: int, positions: Mapping[int, str], position: int,
               smallest: int, largest: int) -> tuple[DataFrame, int, int]:
    """Exported lines whose field ``position`` lies between two whole numbers, both included.

    Opens only files that can hold such lines, by ``index``; files added since are indexed first.
    Returns the fields as :func:`staged_csv_scan` does, and the number of files opened and skipped.
    """
    ranges = index_new_files(spark, folder, index, width, position)
    matching = ranges.where((F.col("largest") >= smallest) & (F.col("smallest") <= largest)).select("file_name").collect()
    names = [f"{folder}/{r.file_name}" for r in matching]
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(1, width + 1)])
    raw = _raw_scan(spark, names, width) if names else spark.createDataFrame([], schema)
    rows = raw.where(raw[f"_{position}"].try_cast("bigint").between(smallest, largest))
    return rows.select(*[raw[f"_{p}"].alias(name) for p, name in sorted(positions.items())]), len(names), ranges.count() - len(names)


def _raw_scan(spark: SparkSession, paths: str | list[str], width: int) -> DataFrame:
    schema = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(1, width + 1)])
    return spark.read.schema(schema).options(**SCAN_OPTIONS).csv(paths)


def read_unloaded(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read unloaded files back by position with ``schema``."""
    return spark.read.schema(schema).options(**SCAN_OPTIONS).csv(folder)


def staged_csv_scan(spark: SparkSession, folder: str, width: int, positions: Mapping[int, str]) -> DataFrame:
    """Fields of CSV files as text by 1-based position: ``{position: column name}``."""
    raw = _raw_scan(spark, folder, width)
    return raw.select(*[raw[f"_{p}"].alias(name) for p, name in sorted(positions.items())])


def staged_view(spark: SparkSession, name: str, folder: str, width: int, positions: Mapping[int, str]) -> DataFrame:
    """(Re)create temporary view ``name`` over the files; each query lists them anew.

    The view is stored as SQL text, so files added after its creation are seen as well.
    """
    def quoted(value: object) -> str:
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"

    options = ", ".join(f"{quoted(k)} = {quoted(v)}" for k, v in SCAN_OPTIONS.items())
    columns = ", ".join(f"_c{p - 1} AS `{column}`" for p, column in sorted(positions.items()))
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {columns} FROM csv.`{folder}` WITH ({options})")
    return spark.table(name)


def export_csv(df: DataFrame, folder: str) -> None:
    """Write CSV files with a header line into a new ``folder`` (never overwrites landed files)."""
    df.write.mode("errorifexists").options(**LANDING_OPTIONS).csv(folder)
