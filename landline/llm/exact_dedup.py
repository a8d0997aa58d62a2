"""Exact duplicates by merging runs of text digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landline.session import materialize

LEAF_RUNS = 64
FAN_IN = 8
WHITE_SPACE = " \t\n\x0b\f\r"


def exact_duplicates(docs: DataFrame, leaf_runs: int = LEAF_RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Find texts that are equal once ASCII white space is removed, and which copy stays.

    Documents are dealt into ``leaf_runs`` runs by id. Each run is reduced to one entry per digest
    (the copy to keep and the number of copies), then rounds of merges join ``fan_in`` neighbouring
    runs until one run is left; every level keeps only the best copy of each digest. The verdict goes
    back down through the leaf runs, so that a text with very many copies is spread over all runs and
    never meets in one task. Texts are read once: digests go to the shared checkpoint folder.

    Of equal texts the one with the most code points stays, then the smallest ``doc_id``. Entries
    merge only if SHA-256 digest and normalised length both agree.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``. A NULL text
    counts as empty, and empty texts equal each other. A NULL ``doc_id`` sorts before all others.
    Rows that repeat both ``doc_id`` and text cannot be told apart: they count in ``group_size`` and
    share one verdict. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.translate(text, WHITE_SPACE, "")
    rows = materialize(docs.select(
        F.col("doc_id"),
        F.pmod(F.xxhash64("doc_id"), F.lit(leaf_runs)).cast("int").alias("run"),
        F.unhex(F.sha2(plain, 256)).alias("digest"),
        F.octet_length(plain).alias("length"),
        F.char_length(text).alias("chars"),
    ))
    leaves = rows.groupBy("run", "digest", "length").agg(
        F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id"))).alias("best"),
        F.count(F.lit(1)).alias("copies"),
    )
    merged, runs = leaves, leaf_runs
    while runs > 1:
        runs = -(-runs // fan_in)
        merged = merged.groupBy(
            F.floor(F.col("run") / fan_in).cast("int").alias("run"), "digest", "length"
        ).agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
    verdict = leaves.select("run", "digest", "length").join(
        merged.select("digest", "length", "best", "copies"), ["digest", "length"]
    )
    return rows.join(verdict, ["run", "digest", "length"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("chars") == -F.col("best.order"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
