"""Duplicate operators against brute-force versions, on small texts made up for the tests."""

import hashlib
import random
import re

import pytest

from landline.llm.byte_dedup import remove_repeated_strings
from landline.llm.exact_dedup import exact_duplicates
from landline.llm.simhash import fingerprint, near_links, simhash_components
from landline.llm.substring_dedup import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, words):
    dealt = random.Random(seed)
    return " ".join(dealt.choice(("oak", "élan", "river", "stone", "日本", "of", "the", "a")) + str(dealt.randrange(30)) for _ in range(words))


SHARED = prose(1, 90)
ROWS = [
    (1, prose(2, 60) + " " + SHARED + " " + prose(3, 50)),
    (2, SHARED + " " + prose(4, 300)),
    (3, prose(5, 40) + "\n" + SHARED),
    (4, prose(6, 10) + " " + SHARED[:450] + " " + prose(7, 30)),
    (5, SHARED),
    (6, SHARED),
    (7, "la " * 500),
    (8, "ab" * 600),
    (9, None),
    (10, ""),
    (11, " \t\n"),
    (12, "short text"),
    (None, "short  text "),
]


def test_exact_duplicates(documents):
    rows = [*ROWS, (20, "short\ttext"), (20, "short\ttext")]
    got = exact_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append((-len(text or ""), doc_id))
    for row in got:
        group = groups[row.text_sha256]
        best = min(group, key=lambda g: (g[0], g[1] is not None, g[1] or 0))
        assert (row.keep_id, row.group_size, row.kept) == (best[1], len(group), row.doc_id == best[1])


def test_repeated_passages(documents):
    seen, expected = set(), {}
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0])):
        words = WORDS.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            passage = tuple(words[i : i + 20])
            if passage in seen:
                gone.update(range(i, i + 20))
            seen.add(passage)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    rows = [*ROWS, ROWS[1], (20, prose(8, 50)), (20, prose(8, 50))]
    words = prose(8, 50)
    expected[20] = (50, 0, hashlib.sha256(words.encode()).hexdigest(), words)
    got = remove_repeated_passages(documents(rows)).collect()
    assert len(got) == len(rows) and all(tuple(r)[1:] == expected[r.doc_id] for r in got)


def test_repeated_strings(documents):
    texts = [(i, (t or "").encode()) for i, t in ROWS]
    places = {}
    for _, data in texts:
        for i in range(len(data) - 399):
            places[data[i : i + 400]] = places.get(data[i : i + 400], 0) + 1
    for row in remove_repeated_strings(documents(ROWS)).collect():
        data = dict(texts)[row.doc_id]
        gone = {k for i in range(len(data) - 399) if places[data[i : i + 400]] > 1 for k in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        spans = sum(i - 1 not in gone for i in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept_text)) == (len(data), len(gone), spans, kept), row.doc_id


@pytest.mark.parametrize("doc_id", [None, 7])
@pytest.mark.parametrize(("operator", "removed"), [(remove_repeated_passages, 90), (remove_repeated_strings, 2 * len(SHARED.encode()))])
def test_texts_that_share_an_id(documents, doc_id, operator, removed):
    unique = [prose(11, 300), "short", None]
    texts = [prose(12, 40) + " " + SHARED, SHARED + " " + prose(13, 200), *unique]
    got = operator(documents([(doc_id, t) for t in texts])).collect()
    kept = {r.kept_text if isinstance(r.kept_text, str) else bytes(r.kept_text).decode(errors="replace") for r in got}
    assert len(got) == len(texts) and {r.doc_id for r in got} == {doc_id}
    assert sum(r.n_removed for r in got) == removed and kept >= {t or "" for t in unique}


def linked(fingerprints, bits):
    groups = {f: {f} for f in fingerprints}
    for a in fingerprints:
        for b in fingerprints:
            if (a ^ b).bit_count() <= bits and groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for member in groups[a]:
                    groups[member] = groups[a]
    return {frozenset(g) for g in groups.values()}


def test_simhash_components(documents):
    rows = [*ROWS, (30, SHARED + " end"), (31, ROWS[1][1] + " end")]
    prints = {i: fingerprint((t or "").encode()) for i, t in rows}
    groups = linked(set(prints.values()), 4)
    for row in simhash_components(documents(rows)).collect():
        group = next(g for g in groups if prints[row.doc_id] in g)
        members = [i for i, f in prints.items() if f in group and i is not None]
        assert row.fingerprint == f"{prints[row.doc_id]:016x}" and row.component_id == min(members)


@pytest.mark.parametrize("node_size", [2, 20_000])
def test_near_links_with_split_nodes(spark, node_size):
    dealt = random.Random(3)
    centres = [dealt.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in dealt.sample(range(64), dealt.randrange(5))) for c in centres for _ in range(15)}
    signed = {f - (1 << 64) if f >> 63 else f for f in prints}
    links = near_links(spark.createDataFrame([(f,) for f in signed], "fingerprint bigint"), 4, node_size).collect()
    parent = {f: {f} for f in prints}
    for a, b in ((r.a % (1 << 64), r.b % (1 << 64)) for r in links):
        merged = parent[a] | parent[b]
        for member in merged:
            parent[member] = merged
    assert {frozenset(g) for g in parent.values()} == linked(prints, 4)


@pytest.mark.parametrize("operator", [exact_duplicates, remove_repeated_passages, remove_repeated_strings, simhash_components])
def test_empty_table(documents, operator):
    assert operator(documents([])).collect() == []
