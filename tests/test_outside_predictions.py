"""Predictions without ids are matched by line, however the files are split for reading."""

from __future__ import annotations

import os

import pytest
from airlens.sources.lines import numbered_lines


@pytest.fixture
def small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write_lines(folder, parts: dict[str, list[str]]) -> str:
    os.makedirs(folder)
    for name, lines in parts.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("".join(f"{line}\n" for line in lines))
    return str(folder)


def test_lines_keep_their_numbers_over_splits_and_files(spark, tmp_path, small_splits):
    lines = [f"{i}" * (i % 5) for i in range(700)]  # every fifth line is empty
    folder = write_lines(tmp_path / "lines", {"part-0": lines[:400], "part-1": [], "part-2": lines[400:]})
    found = numbered_lines(spark, folder)
    assert spark.read.text(folder).rdd.getNumPartitions() > 5
    assert {r.line: r["value"] for r in found.collect()} == {i + 1: line for i, line in enumerate(lines)}
