"""Incremental load of landed chess JSON files, in two layers.

Layout under ``root``::

    raw/<feed>/          one row per array element (VARIANT), with file name, landing time, position
    quarantine/          files whose body is not a JSON array, kept whole for repair (per batch)
    audit/               per file: elements loaded and whether it was rejected (per batch)
    typed/list, typed/info, typed/stats   shredded tables (stats without primary_key)
    _checkpoints/<query>/

The first layer parses each landed document once into the raw element tables; the second streams
from those tables (through their file-sink logs, so only committed files are seen) into the typed
tables, so no document is parsed twice. Quarantine and audit are terminal tables written by one
query per batch id (overwritten on replay). Every table has one writer with its own checkpoint: a
restart neither skips nor repeats a file. ``primary_key`` is added to stats when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landline.plans import chess
from landline.streaming.runner import (
    append_to_table,
    finish,
    read_batch_tables,
    start_batch_tables,
    stream_table,
)

FEEDS = ("list", "info", "stats")
RAW_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()), T.StructField("position", T.IntegerType()),
    T.StructField("element", T.VariantType()),
])


def _sink(df: DataFrame, root: str, name: str, trigger: dict) -> StreamingQuery:
    return append_to_table(df, f"{root}/{name}", f"{root}/_checkpoints/{name.replace('/', '_')}", trigger)


def start_chess_ingest(landing: DataFrame, root: str, trigger: dict,
                       feed_documents: dict[str, DataFrame] | None = None) -> list[StreamingQuery]:
    """Landed documents -> raw element tables per feed, quarantine and audit.

    ``feed_documents`` may give each feed its own stream (its own landing sub-folder), so a raw
    query reads only that feed's files.
    """
    queries = []
    for feed in FEEDS:
        source = (feed_documents or {}).get(feed)
        own = source if source is not None else landing.where(F.col("feed") == feed)
        queries.append(_sink(chess.raw_elements(own), root, f"raw/{feed}", trigger))
    queries.append(start_batch_tables(
        chess.parsed_documents(landing), root, {"quarantine": chess.rejected_of, "audit": chess.audit_of},
        f"{root}/_checkpoints/checked", trigger,
    ))
    return queries


def start_chess_typed(spark: SparkSession, root: str, trigger: dict) -> list[StreamingQuery]:
    """Raw element tables -> typed list, profile and stats tables."""
    raw = {feed: stream_table(spark, f"{root}/raw/{feed}", RAW_SCHEMA) for feed in FEEDS}
    return [
        _sink(chess.shred_list(raw["list"]), root, "typed/list", trigger),
        _sink(chess.shred_info(raw["info"], keep_position=True), root, "typed/info", trigger),
        _sink(chess.shred_stats_rows(raw["stats"]), root, "typed/stats", trigger),
    ]


def catch_up(spark: SparkSession, landing: DataFrame, root: str, trigger: dict) -> None:
    """One catch-up pass through both layers."""
    finish(start_chess_ingest(landing, root, trigger))
    finish(start_chess_typed(spark, root, trigger))


def typed_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(stats with primary_key, profiles, live list) as written under ``root``."""
    info = spark.read.parquet(f"{root}/typed/info").select(*chess.INFO_COLUMNS)
    stats = chess.attach_primary_key(spark.read.parquet(f"{root}/typed/stats"), info)
    live = spark.read.parquet(f"{root}/typed/list")
    return stats, info, live


AUDIT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("elements", T.LongType()), T.StructField("rejected", T.BooleanType()),
])


def audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: elements loaded and whether it was rejected."""
    return read_batch_tables(spark, f"{root}/audit", AUDIT_SCHEMA)
