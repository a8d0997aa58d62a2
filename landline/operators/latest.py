"""One row per key chosen by an ordering, computed with a mergeable aggregate.

``max(struct(order..., row...))`` is a hash aggregate with map-side partial aggregation, so a key
holding a third of all rows is reduced inside each task before the shuffle; a window with
``row_number`` would send every row of that key to one task instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    largest: bool = True,
) -> DataFrame:
    """Keep, per ``keys``, the row whose ``order`` tuple is largest (or smallest).

    Rows tied on the whole order tuple are broken by the remaining columns, so the choice is
    deterministic. NULL order values sort first in ascending order, as in Spark.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in rest]).alias("_row"),
    )
    agg = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_best"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"_best._row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )
