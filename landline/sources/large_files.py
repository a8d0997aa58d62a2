"""Records of very large text files, read by many tasks even where a record spans several lines.

Spark hands out a file in byte ranges and cuts it at a separator: the line break of CSV, the comma of a
JSON array. Whether a separator also ends a record depends on the quotes and brackets before it, up to
the start of the file. So each range is first summed up by what it does to quotes and brackets,
whatever comes before; these sums, one row per range, tell the state at every range's start. Then all
ranges are cut into records at once, and records that cross a border are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_BYTES = 128 << 20
QUOTE, BACKSLASH = b'"\\'
OPENING, CLOSING = list(b"[{"), list(b"]}")


@dataclass(frozen=True)
class Nesting:
    """What separates records: ``separator`` outside quotes, at most ``depth`` brackets deep.

    With ``escapes`` a backslash takes away a quote's meaning; otherwise quotes are doubled.
    """

    separator: str
    escapes: bool = False
    depth: int = 0


CSV_RECORDS = Nesting("\n")
JSON_ELEMENTS = Nesting(",", escapes=True, depth=1)

SUMS = "file_name string, start bigint, pieces bigint, flips int, depth_outside bigint, depth_inside bigint"
CUTS = "file_name string, start bigint, number bigint, text binary, begins boolean, ends boolean"


def state_after(data: np.ndarray, ends: np.ndarray, nesting: Nesting, quoted: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether a quote is open, and the depth of brackets, behind each piece that ends at ``ends``."""
    quotes = data == QUOTE
    if nesting.escapes:
        place = np.arange(len(data))
        other = np.maximum.accumulate(np.where(data != BACKSLASH, place, -1))
        quotes[1:] &= (place[:-1] - other[:-1]) % 2 == 0
    inside = (quoted + np.cumsum(quotes)) % 2
    if not nesting.depth:
        return inside[ends - 1], np.zeros(len(ends), np.int64)
    steps = np.isin(data, OPENING).astype(np.int64) - np.isin(data, CLOSING)
    return inside[ends - 1], depth + np.cumsum(steps * (inside == 0))[ends - 1]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Consecutive pieces of one byte range, with its file and start."""
    for batch in batches:
        names, starts = batch["file_name"].to_pylist(), batch["start"].to_pylist()
        first = 0
        for row in range(1, batch.num_rows + 1):
            if row == batch.num_rows or starts[row] != starts[first] or names[row] != names[first]:
                yield (names[first], starts[first]), batch.slice(first, row - first)
                first = row


def _bytes(pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The text of pieces end to end, and where each of them ends."""
    text = pieces["text"].cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    return np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets[1:] - offsets[0]


def _sum_up(pieces: DataFrame, nesting: Nesting) -> DataFrame:
    """Per byte range: pieces, quotes modulo 2, and the change of depth if it starts outside or inside quotes."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], list[int]] = {}
        for key, rows in _ranges(batches):
            count, flips, outside, inside = sums.get(key, (0, 0, 0, 0))
            data, ends = _bytes(rows)
            quoted, after_outside = state_after(data, ends, nesting, flips, outside)
            _, after_inside = state_after(data, ends, nesting, 1 - flips, inside)
            sums[key] = [count + rows.num_rows, int(quoted[-1]), int(after_outside[-1]), int(after_inside[-1])]
        rows = [(*key, *values) for key, values in sums.items()]
        if rows:
            types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in SUMS.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    return pieces.mapInArrow(add, SUMS)


def _states(sums: DataFrame) -> DataFrame:
    """State at the start of every byte range, and whether all is closed at the end of the file."""
    file = Window.partitionBy("file_name")
    before = file.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    known = sums.withColumn("quoted", (F.coalesce(F.sum("flips").over(before), F.lit(0)) % 2).cast("int"))
    known = known.withColumn("change", F.when(F.col("quoted") == 1, F.col("depth_inside")).otherwise(F.col("depth_outside")))
    return known.select(
        "file_name", "start", "quoted", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth"),
        F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("number"),
        ((F.sum("flips").over(file) % 2 == 0) & (F.sum("change").over(file) == 0)).alias("closed"),
    )


def _cut(pieces: DataFrame, nesting: Nesting) -> DataFrame:
    """Records within byte ranges; ``begins`` and ``ends`` tell which ends lie in the range."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, (0, 0, 0)
        held, held_number, begins = b"", 0, True

        def rest() -> Iterator[pa.RecordBatch]:
            if held:
                yield record_batch(current, [held_number], pa.array([held], pa.large_binary()), [begins], [False])

        for key, rows in _ranges(batches):
            if key != current:
                yield from rest()
                quoted, depth, number = (rows[c][0].as_py() for c in ("quoted", "depth", "number"))
                current, state = key, (quoted, depth, number)
                held, held_number, begins = b"", number, key[1] == 0 or (not quoted and depth <= nesting.depth)
            data, ends = _bytes(rows)
            quoted, depth = state_after(data, ends, nesting, *state[:2])
            last = np.flatnonzero((quoted == 0) & (depth <= nesting.depth))
            if len(last):
                stops = ends[last]
                texts = [held + data[: stops[0]].tobytes()]
                numbers = np.concatenate([[held_number], state[2] + last[:-1] + 1])
                offsets = pa.py_buffer(np.concatenate([[0], stops[1:] - stops[0]]).astype(np.int64))
                others = pa.Array.from_buffers(pa.large_binary(), len(last) - 1, [None, offsets, pa.py_buffer(data[stops[0] :].tobytes())])
                text = pa.concat_arrays([pa.array(texts, pa.large_binary()), others])
                yield record_batch(key, numbers, text, [begins, *[True] * (len(last) - 1)], [True] * len(last))
                held, held_number, begins = data[stops[-1] :].tobytes(), int(state[2] + last[-1] + 1), True
            else:
                held += data.tobytes()
            state = int(quoted[-1]), int(depth[-1]), state[2] + rows.num_rows
        yield from rest()

    def record_batch(key: tuple[str, int], numbers: list[int], text: pa.Array, begins: list[bool], ends: list[bool]) -> pa.RecordBatch:
        size = len(text)
        columns = [pa.array([key[0]] * size), pa.array([key[1]] * size, pa.int64()), pa.array(numbers, pa.int64()),
                   text.cast(pa.binary()), pa.array(begins), pa.array(ends)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in CUTS.split(", ")])

    return pieces.mapInArrow(cut, CUTS)


def split_records(spark: SparkSession, path: str, nesting: Nesting, work: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Cut the text files at ``path`` into records; intermediate tables go to the new folder ``work``.

    Returns ``file_name``, ``number`` (separators before the record, so for CSV its first line counts
    from 0), ``text``, ``last`` (the file's last record) and ``closed`` (no quote or bracket is left open
    at the end of the file). A task holds at most whole records, never a whole file.
    """
    # A session of its own, so that both passes cut files alike however many cores there are.
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", range_bytes)
    reader.conf.set("spark.sql.files.minPartitionNum", 1)
    separator = F.lit(nesting.separator.encode())
    pieces = reader.read.text(path, lineSep=nesting.separator).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.concat(F.col("value").cast("binary"), separator).alias("text"),
    )
    _states(_sum_up(pieces, nesting)).write.parquet(f"{work}/ranges")
    states = reader.read.parquet(f"{work}/ranges")  # a row per range_bytes of input
    _cut(pieces.join(F.broadcast(states), ["file_name", "start"]), nesting).write.parquet(f"{work}/cuts")

    cuts = spark.read.parquet(f"{work}/cuts").withColumn("text", F.col("text").cast("string"))
    whole = cuts.where("begins AND ends").select("file_name", "number", "text")
    # The few pieces of records that cross a border belong to the last record begun before them.
    begun = F.max(F.when(F.col("begins"), F.col("number"))).over(Window.partitionBy("file_name").orderBy("start", "number"))
    crossing = cuts.where("NOT (begins AND ends)").select("file_name", begun.alias("number"), F.struct("start", "text").alias("part"))
    parts = F.transform(F.array_sort(F.collect_list("part")), lambda part: part["text"])
    records = whole.unionByName(crossing.groupBy("file_name", "number").agg(F.array_join(parts, "").alias("text")))
    ends = cuts.where("begins").groupBy("file_name").agg(F.max("number").alias("last_number"))
    files = spark.read.parquet(f"{work}/ranges").select("file_name", "closed").distinct()
    return records.join(ends, "file_name").join(files, "file_name").select(
        "file_name", "number", F.expr("left(text, length(text) - 1)").alias("text"),
        (F.col("number") == F.col("last_number")).alias("last"), "closed",
    )
