"""Repeated byte strings found by ranking sparse text positions over growing lengths."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landline.llm.frequent import compare_names, stored
from landline.llm.substring_dedup import NO_ID, identified, identity, with_ranges
from landline.llm.text_arrays import as_signed, byte_hash, first_of_each, mix, text_slices, winnow

STRING_BYTES = 400
#: Texts are read in slices so small that the hashes of all their places stay in a processor's cache.
SLICE_BYTES = 1 << 17
#: A round decides about groups of this many neighbouring string starts at once.
ROUNDS = (256, 32, 4, 1)
RANKED = "doc_id bigint, digest bigint, position int, low int, core bigint, whole bigint, copies bigint, settled boolean"
KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_text binary"


def _names(hashes, at, low, size, begin, end, length):
    """Names of what all strings of a group share, and of all that they cover.

    A group holds the strings that start ``low`` to ``low + size - 1`` bytes before ``at``. Only groups
    with a string inside the document are named; the first result says which.
    """
    high = low + size - 1
    inside = np.maximum(low, at + length - end) <= np.minimum(high, at - begin)
    at, low, high, begin, end = at[inside], low[inside], high[inside], begin[inside], end[inside]
    left = np.maximum(begin, at - high)
    core = hashes.spans(at - low, at - high + length)
    whole = hashes.spans(left, np.minimum(end, at - low + length)) + mix((at - left).astype(np.uint64))
    return inside, core, whole


def _positions(data: np.ndarray, documents: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Positions chosen so that every string of ``length`` bytes holds one, with their first names.

    Returns position, document, core, whole, and whether it is the first with these names in its
    document, and how many there are.
    """
    spread, hashes = ROUNDS[0], byte_hash(data)
    fits = np.arange(length, len(data) + length) <= np.repeat(documents[1:], np.diff(documents))
    order = (hashes.every(length - spread + 1) >> np.uint64(32)).astype(np.uint32)
    at = np.flatnonzero(winnow(order, fits, spread)[0])
    rows = np.searchsorted(documents, at, "right") - 1
    _, core, whole = _names(hashes, at, np.zeros(len(at), np.int64), spread, documents[rows], documents[rows + 1], length)
    return at, rows, core, whole, *first_of_each(whole, core, rows)


def first_ranks(texts: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """The chosen positions of all texts; those that repeat in one document are listed once, with their number."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text"), SLICE_BYTES):
                at, rows, core, whole, first_here, copies = _positions(data, documents, length)
                at, rows, core, whole, copies = (x[first_here] for x in (at, rows, core, whole, copies))
                yield pa.RecordBatch.from_arrays(
                    [*identity(batch, rows + first), pa.array((at - documents[rows]).astype(np.int32)),
                     pa.array(np.zeros(len(at), np.int32)), pa.array(as_signed(core)), pa.array(as_signed(whole)), pa.array(copies),
                     pa.array(np.zeros(len(at), bool))],
                    ["doc_id", "digest", "position", "low", "core", "whole", "copies", "settled"],
                )

    return texts.mapInArrow(rank, RANKED)


def next_ranks(texts: DataFrame, undecided: DataFrame, size: int, parts: int, length: int = STRING_BYTES) -> DataFrame:
    """Split each undecided group into ``parts`` groups of ``size`` starts and name those."""

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text"), SLICE_BYTES):
                hashes = byte_hash(data)
                listed = batch.column("groups").slice(first, len(documents) - 1)
                sizes = np.diff(listed.offsets.to_numpy())
                groups = listed.flatten()
                rows = np.repeat(np.repeat(np.arange(len(sizes)), sizes), parts)
                position = np.repeat(groups.field("position").to_numpy(), parts)
                settled = np.repeat(groups.field("settled").to_numpy(zero_copy_only=False), parts)
                low = (groups.field("low").to_numpy()[:, None] + np.arange(parts) * size).ravel()
                inside, core, whole = _names(
                    hashes, position + documents[rows], low, size, documents[rows], documents[rows + 1], length
                )
                yield pa.RecordBatch.from_arrays(
                    [*identity(batch, rows[inside] + first), pa.array(position[inside]),
                     pa.array(low[inside].astype(np.int32)), pa.array(as_signed(core)), pa.array(as_signed(whole)),
                     pa.array(np.ones(len(core), np.int64)), pa.array(settled[inside])],
                    ["doc_id", "digest", "position", "low", "core", "whole", "copies", "settled"],
                )

    listed = undecided.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("position", "low", "settled")).alias("groups"))
    return texts.join(listed, ["doc_id", "digest"]).select("doc_id", "digest", "text", "groups").mapInArrow(rank, RANKED)


def repeated_strings(texts: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that occur more than once: ``doc_id, digest, start, stop``.

    Each round sorts the pair of names of every group of neighbouring string starts. ``core`` names
    the bytes that all strings of the group share: if it is unique, so are they. ``whole`` names all
    the bytes they cover: if that repeats, so does every one of them. Groups in between are split and
    ranked again by longer cores (145, 369, 397, then 400 bytes), until they are unique or the core has the
    full length. One group of each repeated ``whole`` goes on as a witness for others.
    Further repeats within one document are left to :func:`remove_repeated_strings`.
    Each round is written to the shared folder, so a lost executor costs its part of one round.
    """
    found = None
    ranked = first_ranks(texts, length)
    for size, following in zip(ROUNDS, (*ROUNDS[1:], 0), strict=True):
        judged = compare_names(stored(ranked, "ranks"), F.struct("doc_id", "digest", "position"))
        judged = stored(judged.where("(copies > 1 and not settled) or (mixed and is_first)"), "judged-ranks")
        covered = judged.where("copies > 1 and not settled").select(
            "doc_id", "digest", F.greatest(F.lit(0), F.col("position") - F.col("low") - size + 1).alias("start"),
            (F.col("position") - F.col("low") + length).alias("stop"),
        )
        found = covered if found is None else found.union(covered)
        if following:
            undecided = judged.where("mixed and is_first").withColumn("settled", F.expr("settled or copies > 1"))
            ranked = next_ranks(texts, undecided, following, size // following, length)
    return found


def remove_repeated_strings(docs: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts anywhere else too.

    Texts are UTF-8 bytes; strings never cross documents, may overlap, and are judged on the input.
    All occurrences go, the first included. Returns one row per input row: ``doc_id, n_bytes,
    n_removed, n_spans`` (maximal removed runs), ``kept_sha256`` and ``kept_text`` (binary, since a cut
    may fall inside a character).

    NULL and empty texts have no bytes. A NULL ``doc_id`` is an id like any other. Rows that share a
    ``doc_id`` are judged each by its own text; if they repeat it, they count as two places and remove
    each other.
    """
    texts = identified(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text"), SLICE_BYTES):
                at, rows, _, _, _, copies = _positions(data, documents, length)
                at, rows = at[copies > 1], rows[copies > 1]
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, np.maximum(at - ROUNDS[0] + 1, documents[rows]), 1)
                np.add.at(edges, np.minimum(at + length, documents[rows + 1]), -1)
                for name, change in (("starts", 1), ("stops", -1)):
                    listed = batch.column(name).slice(first, len(documents) - 1)
                    rows = np.repeat(np.arange(len(listed)), pc.fill_null(pc.list_value_length(listed), 0).to_numpy())
                    np.add.at(edges, np.minimum(listed.flatten().to_numpy() + documents[rows], documents[rows + 1]), change)
                stays = np.cumsum(edges[:-1], dtype=np.int32) == 0
                fresh = np.concatenate([[True], stays])
                fresh[documents] = True
                spans = np.diff(np.searchsorted(np.flatnonzero(fresh[:-1] & ~stays), documents))
                kept = [(data[begin:end][stays[begin:end]] if cut_here else data[begin:end]).tobytes()
                        for begin, end, cut_here in zip(documents[:-1], documents[1:], spans, strict=True)]
                sizes = np.diff(documents)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes), pa.array(sizes - np.array([len(k) for k in kept])),
                     pa.array(spans), pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
                )

    return with_ranges(texts, repeated_strings(texts, length)).mapInArrow(cut, KEPT).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))
