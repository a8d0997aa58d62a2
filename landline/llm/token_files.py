"""Tokenized corpora as Arrow files of equal-length sequences.

A corpus is a folder of file pairs, one pair per range of documents in ascending ``doc_id`` order:

* ``<name>.arrow``: Arrow IPC file with ``input_ids`` (fixed-size list of uint16, or of uint32 for
  vocabularies that need it) and ``mask`` (fixed-size list of bits: false for the padding at the end);
* ``<name>.documents.arrow``: Arrow IPC file with ``doc_id``, ``start`` (ids before it in the pair's
  token file) and ``n_tokens`` of every document.

Every batch but the last holds the same number of sequences, so a sequence, and any stretch of ids,
is found by arithmetic and read from the mapped file without copying.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landline.llm.tokenizer_files import tokenizer_file
from landline.session import materialize

SEQUENCE_TOKENS = 2048
BATCH_SEQUENCES = 256
END_OF_DOCUMENT = 2
CACHED_CHUNKS = 1_000_000
DOCUMENTS_AT_ONCE = 200
CHUNKS_PER_LINE = 256

#: Byte-level vocabularies always split before a single space that a visible character follows.
CHUNK_SPACE = re.compile(r" (?=\S)")
OTHER_SPACE = re.compile(r" (?!\S)")

FILES = "path string, part int, n_ids bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


class ByteLevelEncoder:
    """Encodes texts with a byte-level BPE vocabulary, remembering the ids of every chunk.

    A chunk is a space and what follows it up to the next one. New chunks are encoded many at a time,
    and their ids are told apart by the number of bytes that each token stands for.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.sizes[number] = len(token)  # one symbol stands for each byte
        for number, token in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes[number] = len(token.content.encode())
        self.known: dict[str, bytes] = {}

    def token_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return (np.array(e.ids, "<u4") for e in found)

    def learn(self, chunks: list[str]) -> None:
        """Remember the ids of chunks, given without their leading space."""
        lines = [chunks[at : at + CHUNKS_PER_LINE] for at in range(0, len(chunks), CHUNKS_PER_LINE)]
        for line, ids in zip(lines, self.token_ids([" " + " ".join(line) for line in lines]), strict=True):
            ends = np.cumsum([len(c.encode()) + 1 for c in line])
            places = 4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right")
            data, places = ids.tobytes(), places.tolist()
            self.known.update((c, data[a:b]) for c, a, b in zip(line, [0, *places], places))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of every text as little-endian unsigned 32-bit numbers."""
        chunks = [CHUNK_SPACE.split(t) if OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        firsts = self.token_ids([c.pop(0) for c in chunks])
        known = self.known
        if len(known) > CACHED_CHUNKS:
            known.clear()
        if new := [c for c in set().union(*chunks) if c not in known]:
            self.learn(new)
        return (f.tobytes() + b"".join(map(known.__getitem__, c)) for f, c in zip(firsts, chunks, strict=True))


@lru_cache(maxsize=1)
def byte_level_encoder(definition: str) -> ByteLevelEncoder:
    """The encoder of this Python process; later tasks find the chunks of earlier ones."""
    return ByteLevelEncoder(definition)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there; ``s3a`` is Spark's name for ``s3``."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]://", "s3://", folder)))


class SequenceWriter:
    """Writes a stream of token ids as equal-length sequences, a full batch at a time."""

    def __init__(self, sink: pa.NativeFile, sequence_tokens: int, largest_id: int, batch_sequences: int = BATCH_SEQUENCES):
        self.width = sequence_tokens
        self.id_type = np.uint16 if largest_id < 1 << 16 else np.uint32
        self.batch_ids = sequence_tokens * batch_sequences
        self.schema = pa.schema([
            ("input_ids", pa.list_(pa.from_numpy_dtype(self.id_type), sequence_tokens)), ("mask", pa.list_(pa.bool_(), sequence_tokens)),
        ])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting = bytearray()
        self.n_ids = 0

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.width) * self.width, self.id_type)
        padded[: len(ids)] = ids
        mask = np.arange(len(padded)) < len(ids)
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(a), self.width) for a in (padded, mask)]
        self.writer.write_batch(pa.record_batch(lists, schema=self.schema))

    def append(self, ids: bytes) -> None:
        self.waiting += ids
        self.n_ids += len(ids) // 4
        whole = len(self.waiting) // (4 * self.batch_ids) * self.batch_ids
        for at in range(0, whole, self.batch_ids):
            self._write(np.frombuffer(bytes(self.waiting[4 * at : 4 * (at + self.batch_ids)]), "<u4"))
        del self.waiting[: 4 * whole]

    def close(self) -> None:
        if self.waiting:
            self._write(np.frombuffer(bytes(self.waiting), "<u4"))
        self.writer.close()


class SequenceFile:
    """Random access to the sequences, masks and ids of a token file; local files are mapped, not read."""

    def __init__(self, path: str):
        system, place = open_folder(path)
        local = isinstance(system, fs.LocalFileSystem)
        self.reader = pa.ipc.open_file(pa.memory_map(place) if local else system.open_input_file(place))
        self.width = self.reader.schema.field("input_ids").type.list_size
        batches = self.reader.num_record_batches
        self.batch_sequences = self.reader.get_batch(0).num_rows if batches else 1
        self.n_sequences = (batches - 1) * self.batch_sequences + self.reader.get_batch(batches - 1).num_rows if batches else 0
        self.batch = lru_cache(maxsize=1)(self.reader.get_batch)

    def sequence(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """The ids and the mask of sequence ``number``, as views of the file."""
        batch, row = divmod(number, self.batch_sequences)
        ids, mask = (self.batch(batch).column(name)[row].values for name in ("input_ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask

    def stretches(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to before ``stop``, as one view per batch that holds some."""
        size = self.width * self.batch_sequences
        for batch in range(start // size, -(-stop // size)):
            ids = self.batch(batch).column("input_ids").flatten().to_numpy(zero_copy_only=True)
            yield ids[max(start - batch * size, 0) : stop - batch * size]


def write_token_files(
    docs: DataFrame, folder: str, definition: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
    end_of_document: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize every whole text and write the ids in ascending ``doc_id`` order into ``folder``.

    ``definition`` is the content of a byte-level ``tokenizers`` JSON file; ``end_of_document`` closes
    each document, and a NULL text is empty. Returns one row per token file: ``path``, its ``part`` in
    the order of the files, ``n_ids`` in it and ``first_id``, the ids in all files before it. A file
    that a lost task left behind has no row. Documents without an id come first, equal ids are
    ordered by text, and an empty table gives no files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition or tokenizer_file("byte_bpe_50k.json"))
    closing = np.array([end_of_document], "<u4").tobytes()
    index_schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encoder = byte_level_encoder(shared.value)
        part = TaskContext.get().partitionId()
        system, place = open_folder(folder)
        system.create_dir(place, recursive=True)
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}"
        with (
            system.open_output_stream(f"{place}/{name}.arrow") as sink,
            system.open_output_stream(f"{place}/{name}.documents.arrow") as index_sink,
            pa.ipc.new_file(index_sink, index_schema) as index,
        ):
            tokens = SequenceWriter(sink, sequence_tokens, max(len(encoder.sizes) - 1, end_of_document))
            for batch in chain([first], batches):
                for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                    rows = batch.slice(at, DOCUMENTS_AT_ONCE)
                    starts = []
                    for ids in encoder.encode([t or "" for t in rows.column("text").to_pylist()]):
                        starts.append(tokens.n_ids)
                        tokens.append(ids + closing)
                    sizes = np.diff([*starts, tokens.n_ids])
                    columns = [rows.column("doc_id"), pa.array(starts, pa.int64()), pa.array(sizes)]
                    index.write_batch(pa.record_batch(columns, schema=index_schema))
            tokens.close()
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{folder}/{name}.arrow"], "part": pa.array([part], pa.int32()), "n_ids": [tokens.n_ids]}
        )

    # The row's place splits an id that very many rows share over several files.
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text", F.monotonically_increasing_id().alias("place")).orderBy(
        "doc_id", F.xxhash64("text"), "place")
    files = materialize(ordered.select("doc_id", "text").mapInArrow(write, FILES))
    # One row per file, so a single task adds them up.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents stored in token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``files`` has a ``path`` and ``first_id`` per file, as :func:`write_token_files` returns them.
    ``start`` counts the ids of all documents before; ``ids_crc32`` is the checksum of the document's
    ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first_id in zip(*(batch.column(c).to_pylist() for c in ("path", "first_id")), strict=True):
                tokens = SequenceFile(path)
                system, place = open_folder(path.removesuffix(".arrow") + ".documents.arrow")
                with system.open_input_file(place) as source, pa.ipc.open_file(source) as index:
                    for number in range(index.num_record_batches):
                        rows = index.get_batch(number)
                        sums = []
                        for start, size in zip(rows["start"].to_pylist(), rows["n_tokens"].to_pylist(), strict=True):
                            checksum = 0
                            for ids in tokens.stretches(start, start + size):
                                checksum = zlib.crc32(ids.astype("<u4"), checksum)
                            sums.append(checksum)
                        starts = pa.array(rows["start"].to_numpy() + first_id)
                        yield pa.RecordBatch.from_arrays(
                            [rows["doc_id"], starts, rows["n_tokens"], pa.array(sums, pa.int64())],
                            ["doc_id", "start", "n_tokens", "ids_crc32"],
                        )

    files = files.select("path", "first_id")
    return files.repartition(max(1, files.count())).mapInArrow(read, DOCUMENTS)
