"""Upsert (MERGE) of keyed records into a table: the latest version of every key.

Parquet tables have no ``MERGE INTO``, so the merged table is a new DataFrame. Target rows and source
records compete under one order, so an older record never replaces a newer row, whatever order the
batches arrive in. All columns come from the winner, NULLs included. Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landline.operators.latest import pick_per_key


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The largest row per key by ``order`` among ``target`` and ``source``, with the target's columns.

    Order columns that the target lacks count as NULL there, so a source record wins such a tie.
    Rows with a NULL key never match and are kept as they are.
    """
    rows = target.unionByName(source, allowMissingColumns=True)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    latest = pick_per_key(rows.where(has_key), keys, order, largest=True)
    return latest.unionByName(rows.where(~has_key)).select(*target.columns)
