"""Consecutive row numbers 0..n-1 in a given order, without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one task. Here the
rows are range-sorted across many tasks, each task's row count is collected (one small row per
partition), and each row's number is its partition's offset plus its position in the partition.
The sorted, tagged rows are checkpointed first so that both passes see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_index(df: DataFrame, order: Sequence[Column], out: str = "idx") -> DataFrame:
    """``df`` with ``out`` = 0-based position of each row in ``order`` (ties broken by all columns)."""
    tie_break = [F.col(c) for c in df.columns]
    tagged = (
        df.orderBy(*order, *tie_break)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset", "_first")
    j = tagged.join(F.broadcast(offsets), "_pid")
    return j.select(*df.columns, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias(out))
