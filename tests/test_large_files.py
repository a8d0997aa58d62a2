"""Records of text files cut into small byte ranges equal those read by Python's own parsers."""

import csv
import datetime as dt
import io
import json

import numpy as np
import pytest

from landline.plans import bank_loads, chess
from landline.sources.large_files import CSV_RECORDS, JSON_ELEMENTS, split_records


def records(spark, tmp_path, name, text, nesting, range_bytes):
    (tmp_path / name).write_bytes(text.encode())
    rows = split_records(spark, str(tmp_path / name), nesting, str(tmp_path / f"work-{range_bytes}"), range_bytes).collect()
    rows.sort(key=lambda r: r.number)
    assert [r.last for r in rows] == [False] * (len(rows) - 1) + [True]
    return rows


@pytest.mark.parametrize("range_bytes", [7, 64, 1 << 20])
def test_csv_records(spark, tmp_path, range_bytes):
    # Made-up fields with quotes, commas and line breaks, some of them blank lines.
    draw = np.random.default_rng(1)
    words = ["Main St 5\n\nBack yard", 'the "old" mill', "a,b", "", "\n", "plain", "é 漢字", 'x"\n"y', "long " * 9]
    table = [[str(draw.choice(words)) for _ in range(3)] for _ in range(60)]
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(table)
    rows = records(spark, tmp_path, "t.csv", out.getvalue(), CSV_RECORDS, range_bytes)
    assert [next(csv.reader(io.StringIO(r.text))) for r in rows] == table
    before = 0
    for r in rows:
        assert r.number == before and r.closed
        before += r.text.count("\n") + 1


@pytest.mark.parametrize("range_bytes", [5, 64, 1 << 20])
@pytest.mark.parametrize("indent", [None, 2])
def test_json_elements(spark, tmp_path, range_bytes, indent):
    # Made-up elements whose texts hold brackets, commas, quotes and backslashes.
    elements = [{"a": 'x",{[', "b": [1, 2, {"c": "\\\\"}]}, [], {}, "],[", 5, None, {"é": "\\\""}, [[["]"]]], ["\\", ","]] * 9
    rows = records(spark, tmp_path, "t.json", json.dumps(elements, indent=indent), JSON_ELEMENTS, range_bytes)
    texts = [r.text for r in rows]
    assert texts[0].startswith("[") and texts[-1].endswith("]") and all(r.closed for r in rows)
    texts[0], texts[-1] = texts[0][1:], texts[-1][:-1]
    assert [json.loads(t) for t in texts] == elements
    cut = records(spark, tmp_path, "cut.json", json.dumps(elements, indent=indent)[:-40], JSON_ELEMENTS, range_bytes + 1)
    assert not any(r.closed for r in cut)


def test_load_csv_files_sets_bad_records_aside(spark, tmp_path):
    header = "customer_id,first_name,last_name,date_of_birth,gender,email,phone_number,address,city,country,occupation,income_bracket,customer_since"
    # Made-up customers: one with a blank line in the address, one with a bad date, one with too few fields.
    good, bad, short = 'c1,Ann,,1990-01-02,,,,"1 Mill\n\nLane, ""B""",X,,,,2020-01-01', 'c2,Bo,,x,,,,"2\nHill",,,,,', "c3"
    (tmp_path / "f.csv").write_text("\r\n".join([header, good, "", bad, short]) + "\r\n")
    rows = bank_loads.load_csv_files(spark, str(tmp_path / "f.csv"), "customers", str(tmp_path / "root"), range_bytes=20).collect()
    assert [(r.customer_id, r.address, r.last_name, r.customer_since) for r in rows] == [("c1", '1 Mill\n\nLane, "B"', None, dt.date(2020, 1, 1))]
    rejected = spark.read.parquet(f"{tmp_path}/root/quarantine").orderBy("line_number").collect()
    assert [(r.line_number, r.line, r.reason) for r in rejected] == [(6, bad, "bad value"), (8, "c3", "field count")]


def test_profile_export_is_loaded_whole_or_not_at_all(spark, tmp_path):
    # Made-up profiles; the files after the second are no JSON arrays.
    texts = ['[{"username": "a,]b"},\n {"username": "c", "followers": 5}]', " [ ] ", '[{"username": "d"}, {"username"', '{"username": "e"}',
             '[{"username": "f"}] [{"username": "g"}]', '[{"username": "h"},]', '{"username": "i"}]', '[{"username": "j"}, 1]]', ""]
    (tmp_path / "export").mkdir()
    for number, text in enumerate(texts):
        (tmp_path / "export" / f"{number}.json").write_text(text)
    rows = chess.load_profile_export(spark, str(tmp_path / "export"), str(tmp_path / "root"), range_bytes=9).collect()
    assert sorted((r.username, r.followers) for r in rows) == [("a,]b", None), ("c", 5)]
    rejected = spark.read.parquet(f"{tmp_path}/root/quarantine").collect()
    assert sorted(r.file_name[-6:] for r in rejected) == [f"{n}.json" for n in range(2, 8)]
