"""Starting and finishing streaming queries.

Every incremental job here is a Structured Streaming query whose progress lives in its checkpoint
folder: a rerun with the same checkpoint resumes where the last run stopped, so files already
processed are never processed again, and a run started after a stop catches up on everything that
arrived meanwhile. ``trigger`` is ``{"processingTime": "1 minute"}`` for a standing job and
``{"availableNow": True}`` for a catch-up run that stops when the input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

EVERY_MINUTE = {"processingTime": "1 minute"}
CATCH_UP = {"availableNow": True}
#: A catch-up run takes a long backlog in several micro-batches of so many files.
FILES_PER_BATCH = 1_000


def stream_table(spark: SparkSession, folder: str, schema: StructType, file_name: str | None = None,
                 files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A Parquet table folder read as a stream of newly added files, ``files_per_batch`` at a time.

    With ``file_name`` only that table of ``folder`` is read, whether it is one file or a folder of
    files: Spark takes the path for a pattern, and a pattern may match either.
    """
    path = f"{folder}/{file_name[:-1]}[{file_name[-1]}]" if file_name else folder
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def append_to_table(df: DataFrame, path: str, checkpoint: str, trigger: dict, name: str | None = None,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with the file sink (exactly once per file)."""
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return w.outputMode("append").trigger(**trigger).start()


def finish(queries: list[StreamingQuery]) -> None:
    """Wait for catch-up queries to end and re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written table, or an empty one of ``schema`` when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def start_batch_tables(df: DataFrame, root: str, tables: dict, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Write several terminal tables from one stream, each micro-batch parsed once.

    ``tables`` maps a table folder under ``root`` to a function of the micro-batch DataFrame. Each
    batch is written to ``<table>/batch_id=<n>`` with overwrite, so a replayed batch replaces its own
    output and nothing is written twice. Use it for tables that no stream reads downstream (audits,
    quarantines); tables that feed other streams use the file sink (:func:`append_to_table`).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, build in tables.items():
                build(batch).write.mode("overwrite").parquet(f"{root}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_batch_tables(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table written by :func:`start_batch_tables`, without its batch_id column."""
    return read_table_or_empty(spark, path, schema).select(*schema.fieldNames())
