"""Removal of repeated lines against brute force on small invented documents, odd ones included."""

from __future__ import annotations

from collections import defaultdict

import pytest

from panelcast.llm import repeated_lines as R

FOOTER, MENU = "All rights reserved, 2021.", "Home | About | Contact"
SCHEMA = "doc_id long, text string, keep string, row int"         # the last two clash with the operator's names


def brute_force(rows: list[tuple]) -> list[tuple]:
    key = lambda line: line.strip(R.WHITE_SPACE).encode().lower()
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n") if i is not None else ():
            if len(line.strip(R.WHITE_SPACE)) >= 20:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders.get(key(x), ())) < 3 or i == max(holders[key(x)])]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def documents() -> list[tuple]:
    rows = [(i, f"{FOOTER}\nown line number {i} of this text\n  {MENU.upper()}\t\n{MENU}") for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "short\nshort"), (54, "short"), (55, "short"), (None, FOOTER),
             (56, "É" * 20), (57, "é" * 20), (58, "É" * 20), (59, "É" * 20 + " "), (60, "x" * 19), (61, "x" * 19),
             (62, "x" * 19), (39, FOOTER), (39, MENU + "\n" + FOOTER), (3, "\n".join([FOOTER] * 20 + ["end of it"] * 3)),
             (63, "word " * 50_000 + "\n" + FOOTER)]
    return rows


@pytest.mark.parametrize("part_rows", [1_000_000, 7])
def test_lines_that_stay(spark, monkeypatch, part_rows):
    monkeypatch.setattr(R, "PARTITION_ROWS", part_rows)             # 7: the common lines reach over many partitions
    df = spark.createDataFrame([(*r, "k", 1) for r in documents()], SCHEMA)
    got = R.without_repeated_lines(df).collect()
    assert all(r.row.keep == "k" for r in got)
    order = lambda r: (r[0] is None, r[0] or 0, r[3])
    assert sorted([(r.row.doc_id, r.n_lines, r.n_dropped, r.kept) for r in got], key=order) == sorted(
        brute_force(documents()), key=order)


def test_no_documents(spark):
    assert R.without_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
