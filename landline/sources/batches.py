"""Tables written in batches: what a batch writes becomes visible at once, when it is finished.

Layout under ``root``::

    batches/                 one small file per finished batch, written last
    <table>/part=<id>/       the rows that one batch wrote to a table

A snapshot table holds one current row per key, dealt into buckets by key. A batch writes only the
buckets that it changes, and says where the others lie.

Readers open the parts of finished batches only, so a batch that was stopped midway leaves nothing
behind that anyone sees, and its repetition writes a part of its own. A batch has a number; one that
is already finished is not written again. Each root has one writer at a time.

Nothing is ever changed or deleted in place. Parts that :func:`merge_small_parts` replaced stay until
the storage's retention rules remove them; keep them for as long as a reader may lag behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from landline.streaming.runner import FILES_PER_BATCH, read_table_or_empty

#: ``first`` and ``last`` differ for a part that replaces those of several batches. ``consumed`` lists
#: what the batch read of another root; ``buckets`` tells the part that holds each bucket of a snapshot.
BATCHES = T.StructType([
    T.StructField("first", T.LongType()), T.StructField("last", T.LongType()), T.StructField("part", T.StringType()),
    T.StructField("consumed", T.ArrayType(T.LongType())),
    T.StructField("buckets", T.MapType(T.IntegerType(), T.StringType())),
    T.StructField("files_before", T.LongType()), T.StructField("files_after", T.LongType()),
])
SMALL_PART_BYTES = 1 << 30
FILE_BYTES = 1 << 28


def finished_batches(spark: SparkSession, root: str) -> list[T.Row]:
    """What is known of every finished batch and merge, in order. Their number grows with loads, not with rows."""
    return sorted(read_table_or_empty(spark, f"{root}/batches", BATCHES).collect(), key=lambda b: (b.last, -b.first))


def visible_parts(batches: Iterable[T.Row]) -> list[T.Row]:
    """The parts that together hold every batch once: merged ones replace those that they cover."""
    visible: list[T.Row] = []
    for batch in sorted(batches, key=lambda b: (b.first, -b.last)):
        if not visible or batch.last > visible[-1].last:
            visible.append(batch)
    return visible


def read_parts(spark: SparkSession, root: str, table: str, schema: T.StructType, parts: Iterable[str]) -> DataFrame:
    """Rows of ``table`` in the given parts (folders below the table's)."""
    paths = [f"{root}/{table}/part={part}" for part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows that finished batches wrote to ``table``."""
    return read_parts(spark, root, table, schema, [b.part for b in visible_parts(finished_batches(spark, root))])


class Batch:
    """A batch being written. Its tables are read by nobody before :meth:`finish`."""

    def __init__(self, spark: SparkSession, root: str, first: int, last: int | None = None):
        self.spark, self.root = spark, root
        self.first, self.last = first, first if last is None else last
        self.part = uuid.uuid4().hex

    def write(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("errorifexists").parquet(f"{self.root}/{table}/part={self.part}")

    def write_snapshot(self, table: str, rows: DataFrame) -> None:
        """Write anew the buckets that ``rows`` hold, by column ``bucket``; pass all their rows."""
        balanced = rows.hint("rebalance", F.col("bucket"))  # a file per bucket, more for large ones
        balanced.write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/{table}/part={self.part}")

    def finish(self, consumed: Iterable[int] = (), buckets: Mapping[int, str | None] | None = None,
               files: tuple[int, int] = (None, None)) -> None:
        """Make the batch's tables visible, by writing a single row into a single file."""
        row = (self.first, self.last, self.part, list(consumed), dict(buckets or {}), *files)
        self.spark.createDataFrame([row], BATCHES).coalesce(1).write.mode("append").parquet(f"{self.root}/batches")


def next_batch(spark: SparkSession, root: str) -> Batch:
    """A new batch after all finished ones."""
    finished = finished_batches(spark, root)
    return Batch(spark, root, finished[-1].last + 1 if finished else 0)


def numbered_batch(spark: SparkSession, root: str, number: int) -> Batch | None:
    """Batch ``number``, for writers that count themselves; None if it is finished already."""
    return None if any(b.first <= number <= b.last for b in finished_batches(spark, root)) else Batch(spark, root, number)


def snapshot_parts(spark: SparkSession, root: str, buckets: int) -> dict[int, str | None]:
    """The part that holds each bucket of the root's snapshot tables; None for a bucket without rows.

    ``buckets`` is their number in a new root; later batches keep it.
    """
    finished = finished_batches(spark, root)
    return dict(finished[-1].buckets) if finished else dict.fromkeys(range(buckets))


def read_snapshot(spark: SparkSession, root: str, table: str, schema: T.StructType, parts: Mapping[int, str | None]) -> DataFrame:
    """Rows of a snapshot table in the given buckets."""
    paths = [f"{root}/{table}/part={part}/bucket={bucket}" for bucket, part in sorted(parts.items()) if part]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def follow_batches(spark: SparkSession, root: str, handle: Callable[[list[T.Row], int], None], checkpoint: str,
                   trigger: dict) -> StreamingQuery:
    """Call ``handle(batches, number)`` with the batches finished since the last call, and its number.

    Progress is kept in ``checkpoint``; after a stop the last call may be repeated with its number.
    Merged parts hold nothing new and are passed over.
    """
    if not finished_batches(spark, root):  # a stream needs the folder
        spark.createDataFrame([], BATCHES).write.mode("append").parquet(f"{root}/batches")
    stream = spark.readStream.schema(BATCHES).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(f"{root}/batches")

    def call(rows: DataFrame, number: int) -> None:
        if batches := rows.where("first = last").orderBy("first").collect():
            handle(batches, number)

    return stream.writeStream.foreachBatch(call).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def part_sizes(spark: SparkSession, root: str, table: str) -> dict[str, tuple[int, int]]:
    """Number of Parquet files and their bytes per part of ``table``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    part = F.regexp_extract("path", "/part=([0-9a-f]+)/", 1)
    sizes = files.load(f"{root}/{table}").groupBy(part.alias("part")).agg(F.count("path").alias("files"), F.sum("length").alias("bytes"))
    return {r.part: (r.files, r.bytes) for r in sizes.collect()}


def merge_small_parts(spark: SparkSession, root: str, table: str, schema: T.StructType, small_bytes: int = SMALL_PART_BYTES,
                      file_bytes: int = FILE_BYTES) -> list[tuple[int, int]]:
    """Rewrite neighbouring parts below ``small_bytes`` into one, with files of about ``file_bytes``.

    For roots with a single table. Loads may go on meanwhile: they add batches after those merged
    here. Returns the number of files before and after, per merge.
    """
    sizes = part_sizes(spark, root, table)
    runs: list[list[T.Row]] = [[]]
    for part in visible_parts(finished_batches(spark, root)):
        if sizes.get(part.part, (0, 0))[1] < small_bytes:
            runs[-1].append(part)
        elif runs[-1]:
            runs.append([])
    merges = []
    for run in runs:
        before = sum(sizes.get(p.part, (0, 0))[0] for p in run)
        after = -(-sum(sizes.get(p.part, (0, 0))[1] for p in run) // file_bytes)
        if len(run) > 1 and after < before:
            merged = Batch(spark, root, run[0].first, run[-1].last)
            merged.write(table, read_parts(spark, root, table, schema, [p.part for p in run]).coalesce(max(1, after)))
            merged.finish(files=(before, max(1, after)))
            merges.append((before, max(1, after)))
    return merges
