"""Packing tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landline.llm.tokenizer_files import tokenizer_file
from landline.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
PIECES_PER_TASK = 1_000_000
CACHED_CHUNKS = 500_000
DOCUMENTS_AT_ONCE = 200
WORDS_PER_LINE = 256

#: An ASCII letter before punctuation other than an apostrophe: the tokenizer always splits there.
WORD_END = re.compile(rb"([a-z])(?=[!-&(-/:-@\[-`{-~])")

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = PIECES + ", sequence_id bigint, offset bigint"


class ChunkEncoder:
    """Encodes texts chunk by chunk between ASCII white space, remembering each chunk's ids.

    Exact only for tokenizers that ignore case, drop white space and never merge across it, and whose
    vocabulary marks the tokens that end a word.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def chunks(self, text: bytes) -> list[bytes]:
        """The text's chunks; in lower case and without closing punctuation, unless an added token is near."""
        lower = text.lower()
        return text.split() if any(a in lower for a in self.added) else WORD_END.sub(rb"\1 ", lower).split()

    def learn(self, chunks: list[bytes]) -> None:
        """Remember the ids of new chunks; words of letters only share lines, which is faster."""
        words, others = [], []
        for chunk in chunks:
            (words if chunk.decode().isalpha() else others).append(chunk)
        lines = [words[at : at + WORDS_PER_LINE] for at in range(0, len(words), WORDS_PER_LINE)]
        for line, ids in zip(lines, self.token_ids([b" ".join(line) for line in lines]), strict=True):
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(line):  # the tokenizer splits one of these words
                others += line
                continue
            places, data = [0, *(4 * ends).tolist()], ids.tobytes()
            self.known.update((w, data[a:b]) for w, a, b in zip(line, places, places[1:]))
        self.known.update((c, ids.tobytes()) for c, ids in zip(others, self.token_ids(others), strict=True))

    def token_ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return (np.array(e.ids, "<u4") for e in found)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The token ids of every text as little-endian unsigned 32-bit numbers."""
        texts = [self.chunks(t.encode()) for t in texts]
        known = self.known
        if len(known) > CACHED_CHUNKS:
            known.clear()
        if new := [c for c in set().union(*texts) if c not in known]:
            self.learn(new)
        return (b"".join(map(known.__getitem__, t)) for t in texts)


@lru_cache(maxsize=1)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """The encoder of this Python process; later tasks find the chunks of earlier ones."""
    return ChunkEncoder(definition)


def document_pieces(docs: DataFrame, definition: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every document, end it with id 0 and cut it into pieces of ``sequence_tokens``.

    ``definition`` is the content of a ``tokenizers`` JSON file. Returns ``doc_id, piece, start,
    length, ids_crc32``. A NULL or empty text is one piece that holds only the closing id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    width = 4 * sequence_tokens

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(shared.value)
        closing = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows, pieces, sizes, sums = [], [], [], []
            texts = batch.column("text")
            encoded = (
                ids for at in range(0, len(texts), DOCUMENTS_AT_ONCE)
                for ids in encoder.encode([t or "" for t in texts.slice(at, DOCUMENTS_AT_ONCE).to_pylist()])
            )
            for row, ids in enumerate(encoded):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append(row)
                    pieces.append(piece)
                    sizes.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            piece = np.array(pieces, np.int32)
            yield pa.RecordBatch.from_arrays(
                [pc.take(batch.column("doc_id"), pa.array(rows, pa.int64())), pa.array(piece),
                 pa.array(piece.astype(np.int64) * sequence_tokens), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(tokenize, PIECES)


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place items into bins so that the squared counts of open bins per residual gap stay smallest.

    ``lengths`` must not increase. Returns each item's bin and its offset there. For every item the
    gap is chosen whose use changes the sum of squares of open-bin counts least; ties go to the
    smallest gap. A new bin is opened only if the item fits into no open one.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    opened = 0
    for item, length in enumerate(lengths.tolist()):
        before = count[length:capacity]
        after = count[: capacity - length].copy()
        if len(after):
            after[0] = -1  # a full bin is closed: its gap of zero adds nothing
        change = np.where(before > 0, 2 * (after - before), np.iinfo(np.int64).max)
        best = int(change.argmin()) if len(change) else 0
        if len(change) and before[best] > 0:
            gap = best + length
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen = capacity, opened
            opened += 1
        bins[item], offsets[item] = chosen, capacity - gap
        if gap > length:
            open_bins[gap - length].append(chosen)
            count[gap - length] += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Place pieces of at most ``sequence_tokens`` tokens into as few sequences as possible.

    ``pieces`` has ``doc_id, piece, start, length, ids_crc32`` and is read twice. Pieces are dealt
    evenly over tasks of about ``per_task`` and each task packs its own, longest first; a task leaves
    at most a few sequences partly filled. Adds ``sequence_id`` and the ``offset`` within it.
    """
    tasks = max(1, -(-pieces.count() // per_task))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]
        )
        bins, offsets = sum_of_squares_fit(table["length"].to_numpy(), sequence_tokens)
        first = TaskContext.get().partitionId() << 40
        table = table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets))
        yield from table.to_batches(max_chunksize=100_000)

    return pieces.repartition(tasks, "doc_id", "piece").mapInArrow(place, PLACED)


def pack_documents(docs: DataFrame, definition: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences of ``sequence_tokens`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Only documents longer than a sequence are cut. NULL texts count as empty, rows that repeat are
    packed as often as they occur, and an empty table gives an empty result.
    """
    definition = definition or tokenizer_file("word_bpe_49k.json")
    return pack_pieces(materialize(document_pieces(docs, definition, sequence_tokens)), sequence_tokens)
