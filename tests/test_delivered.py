"""CSV deliveries with columns in any order, awkward texts and broken lines. All rows are made up."""

from __future__ import annotations

import pytest

from airlens.sources.delivered import read_delivered
from airlens.sources.tables import MissingColumnsError

COLUMNS = [("id", "string"), ("day", "date"), ("x", "double"), ("place", "string")]


def deliver(folder, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_columns_go_by_name_and_broken_lines_go_aside(spark, tmp_path):
    path = deliver(tmp_path / "in", {
        "a.csv": 'id,day,x,place\na1,2023-01-02,0.1,"Kisumu, ""west"""\na2,2023-01-03,,""\nshort\na3,2023-01-04,1,b,surplus\n',
        "b.csv": 'place,x,more,day,id\n" two\nlines ",NaN,?,2023-02-01,b1\n,1e-3,?,2023-02-02,b2\np,word,?,2023-02-03,b3\n',
        "c.csv": "id,day,x,place\nc1,someday,1,p\n",
        "d.csv": "id,day,x,place\n",
    })
    rows, broken = read_delivered(spark, path, COLUMNS)
    got = {r.id: (str(r.day), r.x, r.place) for r in rows.collect()}
    assert got.pop("b1")[::2] == ("2023-02-01", " two\nlines ")
    assert got == {
        "a1": ("2023-01-02", 0.1, 'Kisumu, "west"'), "a2": ("2023-01-03", None, ""), "b2": ("2023-02-02", 0.001, None),
    }
    aside = sorted((r.file.rsplit("/", 1)[1], r.line.strip()) for r in broken.collect())
    assert aside == [
        ("a.csv", "a3,2023-01-04,1,b,surplus"), ("a.csv", "short"), ("b.csv", "p,word,?,2023-02-03,b3"), ("c.csv", "c1,someday,1,p"),
    ]


def test_a_file_without_a_wanted_column_stops_the_import(spark, tmp_path):
    path = deliver(tmp_path / "in", {"a.csv": "id,day,x,place\n", "b.csv": "id,day,place\n"})
    with pytest.raises(MissingColumnsError, match="b.csv lacks required columns: x"):
        read_delivered(spark, path, COLUMNS)
