"""CSV feeds: columns by header name, exact text, loud failures. All texts are made up for the test."""

from __future__ import annotations

import pytest

from panelcast.plans.readings import import_feed
from panelcast.sources.sinks import load_dataset, multi_file_scan, write_if_rows

NOTES = ['"Line one\nline two"', '"  outer blanks\t"', '"She said ""stop"", twice"', '"a,b;c\\"', '"Größe – 5 €\r\nend"', "", '""', "plain"]
TEXTS = ["Line one\nline two", "  outer blanks\t", 'She said "stop", twice', "a,b;c\\", "Größe – 5 €\r\nend", None, None, "plain"]


def test_columns_go_by_name_and_texts_come_back(spark, tmp_path):
    first, second = tmp_path / "first.CSV", tmp_path / "second.txt"
    first.write_bytes(("Reading ID,STATUS NOTE, Downtime \n" + "".join(f"{i},{n},{i * 2}\n" for i, n in enumerate(NOTES))).encode())
    second.write_bytes(b"extra,DOWNTIME,adjust-capacity,reading_id\nx,7,NaN,100\n")
    rows = import_feed(spark, {"a": str(first), "b": str(second)}).orderBy("reading_id").collect()
    assert [(r.reading_id, r.status_note, r.downtime, r.origin) for r in rows] == [
        *((i, t, i * 2, "a") for i, t in enumerate(TEXTS)), (100, None, 7, "b")]
    assert rows[-1].adjust_capacity is None and len(rows[0]) == 14


def test_bad_files_fail(spark, tmp_path):
    (tmp_path / "clash.csv").write_text("a b,A_B\n1,2\n")
    with pytest.raises(ValueError, match="both normalise"):
        load_dataset(spark, str(tmp_path / "clash.csv"))
    with pytest.raises(ValueError, match="unsupported"):
        load_dataset(spark, str(tmp_path / "feed.xlsx"))
    folder = tmp_path / "parts.csv"
    folder.mkdir()
    (folder / "1.csv").write_text("a,b\n1,2\n")
    (folder / "2.csv").write_text("b,a\n3,4\n5,6\n7,8\n")
    with pytest.raises(Exception, match="(?i)header"):
        multi_file_scan(spark, {"x": str(folder)}, schema="a int, b int").collect()


def test_an_old_output_does_not_pass_for_a_new_one(spark, tmp_path):
    rows = spark.range(3)
    path = str(tmp_path / "out")
    assert not write_if_rows(rows.limit(0), path) and not (tmp_path / "out").exists()
    assert write_if_rows(rows, path) and spark.read.parquet(path).count() == 3
    assert not write_if_rows(rows.filter("id > 5"), path) and spark.read.parquet(path).count() == 0
