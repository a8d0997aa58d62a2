"""Text normal forms used for matching names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalized_name(c: Column | str) -> Column:
    """Surrounding white space removed, then Unicode lower case; inner text untouched."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, F.lit(_EDGE_SPACE), F.lit("")))
