"""Flatten JSON held as VARIANT: one row per array element or object entry.

Built on Spark's ``variant_explode`` table function in a lateral join, which Catalyst plans as a
``Generate`` inside the same stage (no join, no shuffle). Flattens can be chained: each adds
``<name>_pos``, ``<name>_key`` (NULL for array elements) and ``<name>_value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_flatten(df: DataFrame, column: str, name: str | None = None, outer: bool = False) -> DataFrame:
    """Rows of ``df`` times the elements (arrays) or entries (objects) of VARIANT ``column``.

    Without ``outer``, empty, scalar and NULL values give no row; with it they give one row of NULLs.
    """
    spark = df.sparkSession
    explode = spark.tvf.variant_explode_outer if outer else spark.tvf.variant_explode
    p = name or column
    cols = df.columns
    flat = df.alias("_src").lateralJoin(explode(F.col(f"_src.{column}").outer()).alias("_e"))
    return flat.select(
        *[F.col(f"_src.{c}") for c in cols],
        F.col("_e.pos").alias(f"{p}_pos"), F.col("_e.key").alias(f"{p}_key"), F.col("_e.value").alias(f"{p}_value"),
    )
