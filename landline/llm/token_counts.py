"""Token counts by merging byte pairs of many pre-tokens at once."""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landline.llm.tokenizer_files import tokenizer_file

#: The public split pattern of byte-level vocabularies.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TOKEN_LIMIT = 512
CACHED_TOKENS = 1_000_000
DOCUMENTS_AT_ONCE = 200
NO_MERGE = np.iinfo(np.int64).max
COUNTS = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves, the others for characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass
class MergeTable:
    """Merge rules as arrays sorted by symbol pair, and the added strings that are one token each."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    added: list[str]

    @classmethod
    def from_json(cls, definition: str) -> MergeTable:
        """Read the rules from the content of a byte-level ``tokenizers`` JSON file."""
        parsed = json.loads(definition)
        vocabulary = parsed["model"]["vocab"]
        rules = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parsed["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in rules], np.int64)
        order = np.argsort(pairs, kind="stable")
        return cls(
            np.array([vocabulary[c] for c in byte_symbols()], np.int64),
            pairs[order],
            order.astype(np.int64),
            np.array([vocabulary[a + b] for a, b in rules], np.int64)[order],
            [t["content"] for t in parsed["added_tokens"]],
        )


def count_symbols(pre_tokens: list[bytes], table: MergeTable) -> np.ndarray:
    """The number of symbols left of each non-empty pre-token after all merges.

    The pre-tokens lie end to end in one array. Each pass finds every sequence's lowest-ranked pair
    and merges all of its occurrences, in all sequences together; sequences without a mergeable pair
    are counted and leave the array.
    """
    result = np.zeros(len(pre_tokens), np.int64)
    owners = np.arange(len(pre_tokens))
    lengths = np.array([len(t) for t in pre_tokens], np.int64)
    symbols = table.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
    while len(owners):
        firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        keys = symbols << 32
        keys[:-1] |= symbols[1:]
        rule = np.minimum(np.searchsorted(table.pairs, keys), len(table.pairs) - 1)
        ranks = np.where(table.pairs[rule] == keys, table.ranks[rule], NO_MERGE)
        ranks[firsts + lengths - 1] = NO_MERGE
        lowest = np.minimum.reduceat(ranks, firsts)
        going = lowest != NO_MERGE
        result[owners[~going]] = lengths[~going]
        chosen = (ranks == np.repeat(lowest, lengths)) & (ranks != NO_MERGE)
        # Of a run of overlapping pairs (a a a ...), every second one merges, from the left.
        place = np.arange(len(symbols))
        begins = chosen & ~np.concatenate([[False], chosen[:-1]])
        chosen &= (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0
        symbols = np.where(chosen, table.merged[rule], symbols)
        kept = np.repeat(going, lengths)
        kept[1:] &= ~chosen[:-1]
        lengths = np.add.reduceat(kept.astype(np.int64), firsts)[going]
        owners, symbols = owners[going], symbols[kept]
    return result


class TokenCounter:
    """Counts the tokens of texts, remembering the count of each pre-token."""

    def __init__(self, definition: str):
        import regex

        self.table = MergeTable.from_json(definition)
        self.split = regex.compile(PRE_TOKEN).findall
        added = sorted(self.table.added, key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, added)) or r"(?!)")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        tokens, specials = [], []
        for text in texts:
            parts = self.added.split(text)
            specials.append(len(parts) - 1)
            tokens.append([t for part in parts for t in self.split(part)])
        known = self.known
        if len(known) > CACHED_TOKENS:
            known.clear()
        if new := [t for t in set().union(*tokens) if t not in known]:
            known.update(zip(new, count_symbols([t.encode() for t in new], self.table).tolist(), strict=True))
        return [sum(map(known.__getitem__, t)) + s for t, s in zip(tokens, specials, strict=True)]


@lru_cache(maxsize=1)
def token_counter(definition: str) -> TokenCounter:
    """The counter of this Python process; later tasks find the pre-tokens of earlier ones."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text with a byte-level BPE vocabulary.

    ``definition`` is the content of a ``tokenizers`` JSON file. Returns ``doc_id, n_bytes, n_tokens,
    over_limit`` (more than ``limit`` tokens), one row per input row. NULL texts count as empty; added
    strings of the vocabulary that occur in a text are one token each, as in the tokenizer's default.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition or tokenizer_file("byte_bpe_50k.json"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(shared.value)
        for batch in batches:
            sizes, totals = [], []
            for first in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                texts = [t or "" for t in batch.column("text").slice(first, DOCUMENTS_AT_ONCE).to_pylist()]
                totals += counter.count(texts)
                sizes += [len(t.encode()) for t in texts]
            n_tokens = np.array(totals, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(n_tokens), pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, COUNTS)
