"""Token files hold exactly the ids of the tokenizer library; the texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from landline.llm.token_files import SequenceFile, read_documents, write_token_files

TEXTS = [
    "The rain in Spain,*** doesn't stay!", "x <|endoftext|> y<|ENDOFTEXT|>z", "", None, "  two  spaces \n and \n\n lines  ",
    "日本語　のテキスト é", " \x1c \x85b", "word, " * 3000, "The rain in Spain,*** doesn't stay!", "a" * 5000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_ids(library, text):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_round_trip(spark, documents, library, tmp_path):
    order = [4, 9, 0, 2, 7, 1, 3, 8, 6, 5]
    docs = documents([(i, TEXTS[i]) for i in order]).repartition(3)
    files = write_token_files(docs, str(tmp_path / "tokens"), sequence_tokens=7)
    rows = sorted(read_documents(files).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    start, everything = 0, []
    for row in rows:
        ids = expected_ids(library, TEXTS[row.doc_id])
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        everything.append(ids)
    stored = []
    for file in sorted(files.collect(), key=lambda f: f.part):
        tokens = SequenceFile(file.path)
        for number in range(tokens.n_sequences):
            ids, mask = tokens.sequence(number)
            mask = mask.to_numpy(zero_copy_only=False)
            assert len(ids) == len(mask) == 7 and not ids.flags.owndata and not ids[~mask].any()
            assert mask.all() or number == tokens.n_sequences - 1
            stored.append(ids[mask])
    assert np.array_equal(np.concatenate(stored), np.concatenate(everything))


def test_missing_and_repeated_ids(documents, library, tmp_path):
    docs = documents([(None, "b c"), (None, "d"), (5, "same"), (5, "same"), (5, None)])
    rows = read_documents(write_token_files(docs, str(tmp_path / "tokens"))).collect()
    sizes = sorted((r.doc_id is not None, r.n_tokens) for r in rows)
    assert sizes == sorted((i is not None, len(expected_ids(library, t))) for i, t in [(None, "b c"), (None, "d"), (5, "same"), (5, "same"), (5, None)])
    ends = sorted((r.start, r.start + r.n_tokens) for r in rows)
    assert [a for a, _ in ends] == [0, *[b for _, b in ends[:-1]]]
    assert max(r.start for r in rows if r.doc_id is None) < min(r.start for r in rows if r.doc_id == 5)


def test_empty_table(documents, tmp_path):
    assert read_documents(write_token_files(documents([]), str(tmp_path / "tokens"))).collect() == []
