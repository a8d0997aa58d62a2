"""Per-group text lists without collecting a group's rows.

Values are first counted per (group, value), a mergeable aggregate, and only the distinct values of
a group with their counts are gathered; each value is then repeated as often as it occurred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sorted_value_list(
    df: DataFrame, keys: Sequence[str], value: str, out: str, sep: str = ", ", count_name: str | None = None
) -> DataFrame:
    """Per ``keys``: non-NULL ``value`` texts, repeats kept, sorted by code point, joined by ``sep``.

    NULL when a group has no non-NULL value. Groups with only NULL values are still returned.
    With ``count_name``, the number of rows of the group is returned as well.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    gathered = counted.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"),
        F.array_sort(
            F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n"))))
        ).alias("_vals")
    )
    repeated = F.flatten(F.transform("_vals", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    extra = [F.col("_rows").cast("bigint").alias(count_name)] if count_name else []
    return gathered.select(*keys, F.when(F.size("_vals") > 0, F.array_join(repeated, sep)).alias(out), *extra)
