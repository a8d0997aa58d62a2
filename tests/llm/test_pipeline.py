"""Stages of the corpus pipeline on rows without an id of their own; all texts are made up for the test."""

import random

from corpus_pipeline import STAGES, known_language, run
from landline.session import materialize


def prose(seed):
    dealt = random.Random(seed)
    return " ".join(dealt.choice(("oak", "river", "stone", "cloud")) + dealt.choice("abcdefghij") * 2 for _ in range(80))


def test_rows_without_an_id_of_their_own(spark, tmp_path):
    leaked = " ".join(prose(1).split()[20:40])
    spark.createDataFrame([("a", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [
        (None, prose(1)), (None, prose(2)), (None, prose(2)), (None, prose(3)), (None, "12 !"), (None, None),
        (4, prose(4)), (4, prose(4)), (4, prose(5)), (5, prose(5)), (6, prose(6)), (7, prose(6) + " "), (8, prose(7)), (9, prose(7) + " end"),
    ]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id bigint, text string, lang string")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert docs.columns == ["doc_id", "text", "lang"]
    kept = [(None, prose(2)), (None, prose(3)), (4, prose(4)), (4, prose(5)), (7, prose(6) + " "), (8, prose(7))]
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(kept, key=str)


def test_whole_run_packs_what_every_stage_keeps(spark, tmp_path):
    leaked = " ".join(prose(1).split()[20:40])
    spark.createDataFrame([("a", leaked)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, prose(1)), (2, prose(2)), (3, prose(2)), (4, " 12 !"), (5, prose(5)), (6, None), (7, prose(7) * 30)]
    docs = spark.createDataFrame([(i, t, "en", 0) for i, t in rows], "doc_id bigint, text string, lang string, row_key int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == {2, 5, 7}
    assert all(0 <= p.offset and p.offset + p.length <= 2048 for p in pieces)


def test_chosen_languages_stay(spark, tmp_path):
    rows = [(i, f"the house and the garden {i}", "en") for i in range(20)] + [(i, f"das haus und der garten {i}", "de") for i in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = known_language(spark, docs, str(tmp_path), languages={"de"})
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20, 40))
