"""Top-k with ties, distributed.

``rank() over (order by v desc)`` with no partition sends every row to one task. Instead:

1. the k-th largest value is found with a distributed ``orderBy().limit(k)`` (each task keeps only
   k rows) and used as a scalar-subquery filter, keeping every row at or above it;
2. at most k distinct values can be at or above the k-th largest, so the survivors' distinct values
   with their counts form a table of at most k rows; ranks are computed there
   (rank = 1 + rows with a larger value) and broadcast back.

No step moves an unbounded set of rows into one task, even when many rows tie at the boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, value: str, k: int, rank_name: str = "rank") -> DataFrame:
    """Rows whose ``rank`` (1 + number of rows with a larger ``value``) is at most ``k``.

    NULL values never rank. Ties at the boundary are all kept. ``df`` is read twice (cut-off and
    filter), so pass a materialised DataFrame when it is expensive to compute.
    """
    ranked_input = df.where(F.col(value).isNotNull())
    cutoff = ranked_input.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    survivors = ranked_input.where(F.col(value) >= cutoff)
    per_value = survivors.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_value.select(value, (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + 1).alias(rank_name))
    return survivors.join(F.broadcast(ranks), value, "inner").select(*df.columns, rank_name)
