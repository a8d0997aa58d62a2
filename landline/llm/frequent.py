"""Compare names that many places share, without gathering one name's places in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landline.session import materialize, new_run_dir

#: So many of the most frequent names are compared by partial sums; any other holds about a thousandth of all rows at most.
FREQUENT = 1000


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as Parquet to the shared folder and read back, for several readers."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def frequent_names(rows: DataFrame, *columns: str, most: int = FREQUENT) -> DataFrame:
    """``kind`` (a column) and ``name``: up to ``most`` frequent values of each of these bigint columns.

    Every task fills a small sketch, so no rows move. A name that the sketch misses is compared like a rare one.
    """
    tops = materialize(rows.agg(*[F.expr(f"approx_top_k({c}, {most}, {8 * most})").alias(c) for c in columns]))
    found = [tops.select(F.lit(c).alias("kind"), F.explode(F.col(c)["item"]).alias("name")) for c in columns]
    return reduce(DataFrame.union, found)


def compare_names(rows: DataFrame, place: Column, most: int = FREQUENT) -> DataFrame:
    """Tell each row what other rows have the same names.

    ``rows`` has ``core`` and ``low`` (which name what a group of strings shares), ``whole`` (all that it covers) and
    ``copies``. In the result ``copies`` is the sum over all rows with the same three names, ``is_first`` says
    that none of them has a smaller ``place``, and ``mixed`` that rows with this core and low differ in ``whole``.

    Rows with the same core meet in a window. Those of a frequent core are dealt by ``whole`` too, and if that is
    frequent as well, by place: they get their answers from partial sums. These have a row per frequent core and
    low and one per frequent whole, so they are small enough to broadcast at any number of rows.
    ``rows`` is read three times.
    """
    names = frequent_names(rows, "core", "whole", most=most)
    for kind, flag in (("core", "crowded"), ("whole", "common")):
        listed = names.where(F.col("kind") == kind).select(F.col("name").alias(kind), F.lit(True).alias(flag))
        rows = rows.join(F.broadcast(listed), kind, "left")
    rows = rows.withColumn("common", F.expr("crowded and common"))
    sums = materialize(rows.where("crowded").groupBy("core", "low", F.when(F.col("common"), F.col("whole")).alias("whole")).agg(
        F.sum("copies").alias("all_copies"), F.min(place).alias("first"), F.min("whole").alias("least"), F.max("whole").alias("largest")))
    cores = sums.groupBy("core", "low").agg((F.min("least") != F.max("largest")).alias("all_mixed"))
    wholes = sums.where("whole is not null").select("core", "low", "whole", "all_copies", "first")
    dealt = rows.join(F.broadcast(cores), ["core", "low"], "left").join(F.broadcast(wholes), ["core", "low", "whole"], "left").withColumn(
        "apart", F.when(F.col("common"), F.xxhash64(place)).when(F.col("crowded"), F.col("whole"))).repartition("core", "apart")
    core = Window.partitionBy("core", "low", "apart")
    whole = Window.partitionBy("core", "low", "apart", "whole").orderBy(place)
    everywhere = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return dealt.withColumns({
        "copies": F.coalesce("all_copies", F.sum("copies").over(everywhere)),
        "is_first": F.coalesce(place == F.col("first"), F.rank().over(whole) == 1),
        "mixed": F.coalesce("all_mixed", F.min("whole").over(core) != F.max("whole").over(core)),
    }).drop("crowded", "common", "all_copies", "first", "all_mixed", "apart")
