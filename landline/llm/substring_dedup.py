"""Repeated word passages found from winnowed anchors that are extended both ways."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landline.llm.frequent import compare_names, stored
from landline.llm.text_arrays import (
    SPACE_BYTES, RollingHash, as_signed, byte_class, byte_hash, first_of_each, mix, text_slices, winnow, word_spans,
)

PASSAGE_WORDS = 20
ANCHORS_AMONG = 16
NO_ID = -(1 << 63)
ANCHORS = "doc_id bigint, digest bigint, position int, seed bigint, context bigint"
KEPT = "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string"
_IS_WORD = byte_class(SPACE_BYTES)


def identified(docs: DataFrame) -> DataFrame:
    """``doc_id`` (never NULL), ``digest`` and ``text``: rows are one document only if id and text agree."""
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("digest"), "text")


def identity(batch: pa.RecordBatch, rows: np.ndarray) -> list[pa.Array]:
    """``doc_id`` and ``digest`` of the given rows."""
    return [batch.column(key).take(pa.array(rows)) for key in ("doc_id", "digest")]


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every text with the ``starts`` and ``stops`` of its distinct ranges: ``doc_id, text, starts, stops``."""
    listed = ranges.groupBy("doc_id", "digest").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
    return texts.join(listed, ["doc_id", "digest"], "left").select(
        "doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops"))


class Passages:
    """The words of one slice of documents, their anchors, and hashes of any run of words."""

    def __init__(self, data: np.ndarray, documents: np.ndarray, length: int):
        starts, ends, self.firsts = word_spans(data, documents, _IS_WORD)
        count = len(starts)
        self.length, self.seed_words = length, length - ANCHORS_AMONG + 1
        self.words = RollingHash(byte_hash(data).spans(starts, ends))
        sizes = np.diff(self.firsts)
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        self.begin, self.end = np.repeat(self.firsts[:-1], sizes), np.repeat(self.firsts[1:], sizes)
        places = np.arange(count)
        seeds = self.words.spans(places, np.minimum(places + self.seed_words, count))
        self.picked, self.smallest = winnow(seeds, places + length <= self.end, ANCHORS_AMONG)
        self.seeds = seeds | np.uint64(1)

    def reach(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of words that passages around each anchor can cover."""
        return np.maximum(self.begin[anchors], anchors - ANCHORS_AMONG + 1), np.minimum(self.end[anchors], anchors + self.length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All anchors, a hash of each one's reach, and whether it is the first such in its document."""
        at = np.flatnonzero(self.picked)
        left, right = self.reach(at)
        context = self.words.spans(left, right) + mix((at - left).astype(np.uint64))
        return at, context, first_of_each(context, self.seeds[at], self.document[at])[0]


def anchors(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Winnowed anchors: ``doc_id, digest, position, seed, context``; every passage of ``length`` words holds one.

    Of anchors that repeat with their whole reach in one document, only the first is listed.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text")):
                texts = Passages(data, documents, length)
                at, context, first_here = texts.anchors()
                at, context = at[first_here], context[first_here]
                rows = texts.document[at]
                yield pa.RecordBatch.from_arrays(
                    [*identity(batch, rows + first), pa.array((at - texts.firsts[rows]).astype(np.int32)),
                     pa.array(as_signed(texts.seeds[at])), pa.array(as_signed(context))],
                    ["doc_id", "digest", "position", "seed", "context"],
                )

    return docs.mapInArrow(find, ANCHORS)


def passages_around(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """The passages whose smallest seed is one of ``positions``: ``doc_id, digest, position, seed, context``.

    ``docs`` has ``doc_id, digest, text, positions``. Here ``position`` is the passage's first word and
    ``context`` the hash of its words.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text")):
                texts = Passages(data, documents, length)
                listed = batch.column("positions").slice(first, len(documents) - 1)
                sizes = np.diff(listed.offsets.to_numpy())
                at = listed.flatten().to_numpy() + np.repeat(texts.firsts[:-1], sizes)
                begins = (at[:, None] - np.arange(ANCHORS_AMONG)).ravel()
                at = np.repeat(at, ANCHORS_AMONG)
                own = (begins >= texts.begin[at]) & (texts.smallest[np.maximum(begins, 0)] == texts.seeds[at])
                at, begins = at[own], begins[own]
                rows = texts.document[at]
                yield pa.RecordBatch.from_arrays(
                    [*identity(batch, rows + first), pa.array((begins - texts.firsts[rows]).astype(np.int32)),
                     pa.array(as_signed(texts.seeds[at])), pa.array(as_signed(texts.words.spans(begins, begins + length)))],
                    ["doc_id", "digest", "position", "seed", "context"],
                )

    return docs.mapInArrow(extend, ANCHORS)


def compare(places: DataFrame) -> DataFrame:
    """Add to each place whether it is the first with its context, and whether its seed has several contexts."""
    named = stored(places, "places").select(
        "doc_id", "digest", "position", F.col("seed").alias("core"), F.lit(0).alias("low"), F.col("context").alias("whole"), F.lit(1).alias("copies"))
    return compare_names(named, F.struct("doc_id", "digest", "position")).select("doc_id", "digest", "position", "is_first", "mixed")


def repeated_passages(texts: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Word ranges covered by passages that start earlier in another place: ``doc_id, digest, start, stop``.

    Anchors with equal seeds are sorted together, extended to the full reach of a passage. Where the
    whole reach repeats an earlier one, all of it is covered. Only the first anchor of each distinct
    reach is left, and only if its seed has several; those are extended word by word.
    Repeats of a whole reach within one document are left to :func:`remove_repeated_passages`.
    Rows that repeat a document list the same anchors, which come first together.
    Both steps are written to the shared folder, so a lost executor costs its part of one step.
    """
    found = compare(anchors(texts, length))
    found = stored(found.where("not is_first or mixed"), "repeated-anchors")
    whole = found.where("not is_first").select(
        "doc_id", "digest", F.greatest(F.lit(0), F.col("position") - ANCHORS_AMONG + 1).alias("start"),
        (F.col("position") + length).alias("stop")
    )
    open_ = found.where("is_first").groupBy("doc_id", "digest").agg(F.collect_set("position").alias("positions"))
    contested = texts.join(open_, ["doc_id", "digest"]).select("doc_id", "digest", "text", "positions")
    single = compare(passages_around(contested, length)).where("not is_first").select(
        "doc_id", "digest", F.col("position").alias("start"), (F.col("position") + length).alias("stop")
    )
    return whole.union(single)


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word that lies in a passage of ``length`` words seen earlier in the corpus.

    Words are runs between ASCII white space. "Earlier" means a smaller ``doc_id``, or an earlier
    start in the same document, so the first occurrence of each passage stays. Passages are judged on
    the input texts. Returns one row per input row: ``doc_id, n_words, n_removed, kept_sha256`` (of
    the kept words joined by single spaces) and ``kept_text``.

    NULL and empty texts have no words. A NULL ``doc_id`` comes before all others. Rows that repeat a
    ``doc_id`` and its text are one document: they do not remove each other. Rows that share a
    ``doc_id`` but not the text are documents of their own, in the order of a digest of their texts.
    """
    texts = identified(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text")):
                here = Passages(data, documents, length)
                at, _, first_here = here.anchors()
                edges = np.zeros(len(here.document) + 1, np.int64)
                for ends, change in zip(here.reach(at[~first_here]), (1, -1), strict=True):
                    np.add.at(edges, ends, change)
                for name, change in (("starts", 1), ("stops", -1)):
                    listed = batch.column(name).slice(first, len(documents) - 1)
                    rows = np.repeat(np.arange(len(listed)), pc.fill_null(pc.list_value_length(listed), 0).to_numpy())
                    np.add.at(edges, np.minimum(listed.flatten().to_numpy() + here.firsts[rows], here.firsts[rows + 1]), change)
                stays = np.cumsum(edges[:-1]) == 0
                sizes, kept, removed = np.diff(here.firsts), [], []
                for row, begin in enumerate(here.firsts[:-1]):
                    words = data[documents[row] : documents[row + 1]].tobytes().split()
                    own = stays[begin : begin + len(words)]
                    removed.append(len(words) - int(np.count_nonzero(own)))
                    kept.append(b" ".join(compress(words, own.tolist()) if removed[-1] else words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes.astype(np.int64)), pa.array(removed, pa.int64()),
                     pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
                )

    return with_ranges(texts, repeated_passages(texts, length)).mapInArrow(cut, KEPT).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))
