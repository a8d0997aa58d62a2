"""SimHash near-duplicates found by joining a binary trie of fingerprints with itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landline.llm.components import connected_components
from landline.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
NODE_FINGERPRINTS = 20_000
LEAF_PAIRS = 1 << 16
HELD_LINKS = 1 << 20
SHINGLES_AT_ONCE = 1 << 18
SALTS = 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles: a bit is set if over half the shingles set it."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(at, at + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], ends[part], strict=True)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and its 64-bit ``fingerprint`` (as bigint); NULL and blank texts get zero."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint((t.as_py() or "").encode(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Give linked positions the smallest label among them."""
    while True:
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, before[left], low)
        np.minimum.at(labels, before[right], low)
        labels = labels[labels]
        if (labels[left] == labels[right]).all() and (labels == before).all():
            return labels


def trie_links(values: np.ndarray, middle: int | None, skip: int, budget: int) -> np.ndarray:
    """Label sorted fingerprints by the links within ``budget`` bits among them.

    The sorted array is the trie: a node is a range whose members share their leading bits. Pairs of
    nodes are walked down together from bit ``skip``; the bits in which two nodes differ add up, and
    a pair is dropped as soon as they exceed the budget. Small pairs are compared directly. With
    ``middle``, only links between the two parts of the array are sought.
    """
    n = len(values)
    labels = np.arange(n)
    if middle in (0, n):
        return labels
    left, right, held = [], [], 0
    start = (0, n, 0, n) if middle is None else (0, middle, middle, n)
    spent = 0 if middle is None else int(np.bitwise_count((values[0] ^ values[middle]) >> np.uint64(64 - skip)))
    stack = [(*start, spent, skip)]
    while stack:
        a0, a1, b0, b1, errors, bit = stack.pop()
        if a0 == a1 or b0 == b1 or errors > budget:
            continue
        if (a1 - a0) * (b1 - b0) <= LEAF_PAIRS or bit == 64:
            step = max(1, LEAF_PAIRS // (b1 - b0))
            for at in range(a0, a1, step):
                near = np.bitwise_count(values[at : min(at + step, a1), None] ^ values[None, b0:b1]) <= budget
                i, j = np.nonzero(near)
                left.append(i + at)
                right.append(j + b0)
                held += len(i)
                if held > HELD_LINKS:
                    labels = _merge(labels, np.concatenate(left), np.concatenate(right))
                    left, right, held = [], [], 0
            continue
        half = np.uint64(1 << (63 - bit))
        fixed = np.uint64(((1 << bit) - 1) << (64 - bit))
        a = a0 + int(np.searchsorted(values[a0:a1], (values[a0] & fixed) | half))
        b = b0 + int(np.searchsorted(values[b0:b1], (values[b0] & fixed) | half))
        stack += [(a0, a, b0, b, errors, bit + 1), (a, a1, b, b1, errors, bit + 1), (a0, a, b, b1, errors + 1, bit + 1)]
        if a0 != b0:
            stack.append((a, a1, b0, b, errors + 1, bit + 1))
    return _merge(labels, np.concatenate(left), np.concatenate(right)) if left else labels


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, node_size: int = NODE_FINGERPRINTS) -> DataFrame:
    """Links that connect all distinct ``fingerprint`` values within ``max_bits`` differing bits.

    The bits are cut into ``max_bits + 1`` blocks; two near fingerprints agree in at least one, so a
    trie is built per block, with that block's bits first, and only pairs under one top node count.
    A top node with more than ``node_size`` members is split further by the following bits, and its
    members meet in every pair of subnodes that differ in at most ``max_bits`` of them: no task ever
    holds more than about two subnodes, and no pair is lost. Each task returns links to the smallest
    member of each cluster it finds, so the output never exceeds its input.
    """
    blocks, width = max_bits + 1, min(12, 64 // (max_bits + 1))
    turned = prints.select(F.explode(F.array(*[
        F.struct(
            F.lit(b).alias("block"),
            (F.shiftleft("fingerprint", b * (64 // blocks)).bitwiseOR(
                F.shiftrightunsigned("fingerprint", 64 - b * (64 // blocks))) if b else F.col("fingerprint")).alias("value"),
        ) for b in range(blocks)
    ])).alias("t")).select("t.*").withColumn("top", F.shiftrightunsigned("value", 64 - width))
    # At most blocks * 2^width rows, whatever the number of documents.
    large = turned.groupBy("block", "top").count().where(F.col("count") > node_size).select(
        "block", "top", F.least(F.ceil(F.log2(F.col("count") / node_size)), F.lit(12)).cast("int").alias("deeper")
    )
    placed = turned.join(F.broadcast(large), ["block", "top"], "left").withColumn("deeper", F.coalesce("deeper", F.lit(0)))
    own = F.expr(f"shiftrightunsigned(shiftleft(value, {width}), 1) >> (63 - deeper)")
    placed = placed.withColumn("own", F.when(F.col("deeper") > 0, own).otherwise(F.lit(0)))
    placed = placed.withColumn("other", F.explode(F.expr(
        f"filter(sequence(0L, shiftleft(1L, deeper) - 1), o -> bit_count(o ^ own) <= {max_bits})"
    ))).select("block", "top", "deeper", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "value")

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, _, deeper, low, high = (k.as_py() for k in key)
        values = np.sort(table["value"].to_numpy().view(np.uint64))
        skip, middle = width + deeper, None
        if low != high:
            nodes = (values >> np.uint64(64 - skip)) & np.uint64((1 << deeper) - 1)
            middle = int(np.searchsorted(nodes, np.uint64(high)))
        roots = trie_links(values, middle, skip, max_bits)
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        turn = np.uint64(block * (64 // blocks))
        back = values if not block else (values >> turn) | (values << (np.uint64(64) - turn))
        return pa.table({"a": back[linked].view(np.int64), "b": back[roots[linked]].view(np.int64)})

    return placed.groupBy("block", "top", "deeper", "low", "high").applyInArrow(join, "a bigint, b bigint")


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest ``doc_id`` reachable over links. Words are split at ASCII white space with A-Z in
    lower case. NULL and blank texts have fingerprint zero and are linked like any other; a text with
    fewer words than a shingle is one shingle. Equal fingerprints are joined before the search, so
    copies cost one entry. Only documents that have company are looked up by a (salted) join.
    """
    rows = materialize(fingerprints(docs, shingle_words))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", "copies", F.coalesce("root", "fingerprint").alias("root"), F.col("root").isNotNull().alias("linked")
    )
    smallest = members.where("linked").groupBy("root").agg(F.min("first").alias("component_id"))
    company = members.where("linked or copies > 1").join(smallest, "root", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    return rows.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(SALTS))).join(company, ["fingerprint", "salt"], "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
