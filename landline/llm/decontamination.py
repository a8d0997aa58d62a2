"""Benchmark passages found in documents through a positional inverted index."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landline.llm.text_arrays import RollingHash, _BYTE_VALUES, as_signed, text_slices, word_spans

WINDOW_WORDS = 10
RARE_TERMS = 3
#: Starts the internal keys of items without an id.
NO_ITEM_ID = "\x00"
BUCKET_BITS = 18
POSTINGS = "doc_id bigint, term bigint, position int"
REPORT = "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: ASCII letters, digits and every byte of a non-ASCII character belong to words.
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(data: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the index of each document's first word."""
    starts, ends, firsts = word_spans(data, documents, _IS_WORD)
    return RollingHash(_BYTE_VALUES[_LOWER[data]]).spans(starts, ends), firsts


def _buckets(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def item_terms(benchmark: DataFrame) -> DataFrame:
    """``item_id`` (string) and its ``terms`` (word hashes in order); items without words are left out.

    Items with a NULL id get a key made from their text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text")):
                terms, firsts = _terms(data, documents)
                column = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(as_signed(terms)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").slice(first, len(column)), column], ["item_id", "terms"]
                )

    key = F.concat(F.lit(NO_ITEM_ID), F.sha2("text", 256))
    return benchmark.select(F.coalesce(F.col("item_id").cast("string"), key).alias("item_id"), "text").where("text is not null").mapInArrow(read, "item_id string, terms array<bigint>").where("size(terms) > 0")


def bucket_counts(docs: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """How often words of each wanted hash bucket occur in all documents.

    The table has 2^18 entries whatever the corpus. Words that share a bucket only make a term look
    more frequent than it is, which affects speed and never results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, data, documents in text_slices(batch.column("text")):
                total += np.bincount(_buckets(_terms(data, documents)[0]), minlength=len(total))
        found = np.flatnonzero(total * shared.value)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def _marked(terms: DataFrame) -> np.ndarray:
    """A table of 2^18 flags: the buckets of all ``term`` values."""
    bucket = F.shiftrightunsigned("term", 64 - BUCKET_BITS).alias("bucket")
    flags = np.zeros(1 << BUCKET_BITS, bool)
    flags[terms.select(bucket).distinct().toArrow()["bucket"].to_numpy()] = True
    return flags


def rarest_terms(items: DataFrame, counts: np.ndarray, window: int, rare: int) -> DataFrame:
    """The places of each item whose terms are among the ``rare`` rarest of some window.

    Returns ``item_id, term, place``.
    """
    shared = items.sparkSession.sparkContext.broadcast(counts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, chosen = [], [], []
            for row, terms in enumerate(batch.column("terms")):
                terms = np.array(terms.as_py(), np.int64)
                often = shared.value[_buckets(terms.view(np.uint64))]
                windows = np.lib.stride_tricks.sliding_window_view(often, min(window, len(often)))
                picked = np.argsort(windows, axis=1, kind="stable")[:, :rare] + np.arange(len(windows))[:, None]
                for place in np.unique(picked).tolist():
                    rows.append(row)
                    places.append(place)
                    chosen.append(terms[place])
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows, pa.int64())), pa.array(chosen, pa.int64()), pa.array(places, pa.int32())],
                ["item_id", "term", "place"],
            )

    return items.mapInArrow(choose, "item_id string, term bigint, place int")


def postings(docs: DataFrame, kept: np.ndarray) -> DataFrame:
    """The positional index: ``doc_id, term, position`` of every word whose bucket is in ``kept``."""
    shared = docs.sparkSession.sparkContext.broadcast(kept)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text")):
                terms, firsts = _terms(data, documents)
                at = np.flatnonzero(shared.value[_buckets(terms)])
                rows = np.searchsorted(firsts, at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows + first)), pa.array(as_signed(terms[at])),
                     pa.array((at - firsts[rows]).astype(np.int32))],
                    ["doc_id", "term", "position"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(index, POSTINGS)


def term_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, rare: int = RARE_TERMS) -> DataFrame:
    """Occurrences of the items' rarest terms: ``item_id, doc_id, place, shift``.

    ``shift`` is the position in the document less the place in the item, so terms that occur with
    the item's own spacing share one shift.
    """
    counts = bucket_counts(docs, _marked(items.select(F.explode("terms").alias("term"))))
    seeds = rarest_terms(items, counts, window, rare)
    return postings(docs, _marked(seeds)).join(seeds, "term").select(
        "item_id", "doc_id", "place", (F.col("position") - F.col("place")).alias("shift")
    )


def proximity_matches(docs: DataFrame, benchmark: DataFrame, slop: int = 5, window: int = WINDOW_WORDS) -> DataFrame:
    """Items whose rare terms all occur close together in a document, though not as a phrase perhaps.

    A match has every indexed term of the item within ``slop`` words of the item's own spacing.
    Returns distinct ``doc_id, item_id``.
    """
    items = item_terms(benchmark)
    found = term_matches(docs, items, window)
    near = Window.partitionBy("item_id", "doc_id").orderBy("shift").rangeBetween(0, slop)
    needed = found.groupBy("item_id").agg(F.count_distinct("place").alias("needed"))
    return found.withColumn("places", F.size(F.collect_set("place").over(near))).join(needed, "item_id").where(
        "places = needed").select(
        "doc_id", F.when(~F.col("item_id").startswith(NO_ITEM_ID), F.col("item_id")).alias("item_id")).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, rare: int = RARE_TERMS) -> DataFrame:
    """Find every ``window``-word passage of ``benchmark`` (``item_id, text``) in ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. An item with
    fewer words than a window is one window. Only words that are among the ``rare`` rarest of some
    window are indexed; their posting lists, shifted by the place in the item, are intersected, and
    what is left is compared with the documents word by word.

    Returns one row per input row: ``doc_id, n_words, n_hit`` (words inside a found passage),
    ``n_items``, ``items_sha256`` (of the sorted, comma-joined ids of found items) and
    ``contaminated``. NULL and empty texts have no words; items without words match nothing. Items
    with a NULL id count like others but are left out of ``items_sha256``. Rows that share a ``doc_id`` but not the text are still compared each on its own.
    """
    items = item_terms(benchmark)
    candidates = term_matches(docs, items, window, rare).groupBy("item_id", "doc_id", "shift").agg(
        F.count_distinct("place").alias("places")
    ).join(items, "item_id").where(F.col("places") >= F.least(F.lit(rare), F.size("terms")))
    by_document = candidates.groupBy(F.col("doc_id").alias("found_in")).agg(
        F.collect_list(F.struct("item_id", "shift", "terms")).alias("candidates")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, documents in text_slices(batch.column("text")):
                terms, firsts = _terms(data, documents)
                terms, sizes = as_signed(terms), np.diff(firsts)
                hits, items, digests = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
                for row in range(len(sizes)):
                    found: set[str] = set()
                    if (listed := batch.column("candidates")[first + row]).is_valid:
                        own = terms[firsts[row] : firsts[row + 1]]
                        hit = np.zeros(len(own) + 1, np.int64)
                        for candidate in listed:
                            item = np.array(candidate["terms"].as_py(), np.int64)
                            shift, width = candidate["shift"].as_py(), min(window, len(item))
                            low, high = max(0, -shift), min(len(item), len(own) - shift)
                            if high - low < width:
                                continue
                            same = np.concatenate([[0], np.cumsum(own[low + shift : high + shift] == item[low:high])])
                            begins = np.flatnonzero(same[width:] - same[:-width] == width) + low + shift
                            if len(begins):
                                found.add(candidate["item_id"].as_py())
                                np.add.at(hit, begins, 1)
                                np.add.at(hit, begins + width, -1)
                        hits[row] = np.count_nonzero(np.cumsum(hit))
                    items[row] = len(found)
                    digests.append(hashlib.sha256(",".join(sorted(i for i in found if not i.startswith(NO_ITEM_ID))).encode()).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(sizes)), pa.array(sizes.astype(np.int64)), pa.array(hits),
                     pa.array(items), pa.array(digests), pa.array(hits > 0)],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
                )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    return texts.join(by_document, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select(
        "doc_id", "text", "candidates").mapInArrow(verify, REPORT)
