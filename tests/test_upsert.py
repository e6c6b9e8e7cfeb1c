import glob
import os

import pytest

from dropzone.operators import upsert
from dropzone.sources.schemas import CELLS


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def _read(spark, table):
    return sorted(tuple(r) for r in upsert.read_merged(spark, table, CELLS).collect())


def test_add_merge_resumes_after_a_crash_before_the_ledger(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "cells")
    first = _cells(spark, [("A", 0, 0, 2), ("A", 1, 0, 1), ("B", 3, 3, 5)])
    second = _cells(spark, [("A", 0, 0, 4), ("C", 9, 9, 1)])
    assert upsert.merge_into(spark, table, first, ["map_code", "cx", "cy"], ["map_code"], "add", "run-1")

    real = type(spark).createDataFrame

    def crash_on_ledger(self, data, schema=None, *a, **k):
        if schema is upsert._LEDGER:
            raise RuntimeError("simulated crash before the run is recorded")
        return real(self, data, schema, *a, **k)

    monkeypatch.setattr(type(spark), "createDataFrame", crash_on_ledger)
    with pytest.raises(RuntimeError):
        upsert.merge_into(spark, table, second, ["map_code", "cx", "cy"], ["map_code"], "add", "run-2")
    monkeypatch.setattr(type(spark), "createDataFrame", real)

    assert upsert.merge_into(spark, table, second, ["map_code", "cx", "cy"], ["map_code"], "add", "run-2")
    assert upsert.merge_into(spark, table, second, ["map_code", "cx", "cy"], ["map_code"], "add", "run-2") is False
    assert _read(spark, table) == [("A", 0, 0, 6), ("A", 1, 0, 1), ("B", 3, 3, 5), ("C", 9, 9, 1)]


def test_replace_merge_updates_in_place(spark, scratch):
    table = os.path.join(scratch, "cells")
    upsert.merge_into(spark, table, _cells(spark, [("A", 0, 0, 2), ("B", 1, 1, 1)]), ["map_code", "cx", "cy"], ["map_code"])
    upsert.merge_into(spark, table, _cells(spark, [("A", 0, 0, 7), ("A", 2, 2, 1)]), ["map_code", "cx", "cy"], ["map_code"])
    assert _read(spark, table) == [("A", 0, 0, 7), ("A", 2, 2, 1), ("B", 1, 1, 1)]


def test_upsert_rewrites_only_partitions_with_changed_rows(spark, scratch):
    table = os.path.join(scratch, "cells")

    def upsert_cells(*rows):
        upsert.upsert_rows(spark, table, _cells(spark, list(rows)), ["map_code", "cx", "cy"], ["map_code"])
        return {(folder, f) for folder in "ABC" for f in glob.glob("*.parquet", root_dir=f"{table}/map_code={folder}")}

    first = upsert_cells(("A", 0, 0, 2), ("B", 1, None, 1), ("C", 5, 5, 5))
    again = upsert_cells(("A", 0, 0, 2), ("B", 1, None, 1), ("B", 1, None, 1))
    assert again == first
    after = upsert_cells(("A", 0, 0, 3), ("B", 1, None, 1), ("B", 2, 2, 2), ("C", 5, 5, 5))
    assert {folder for folder, _ in first - after} == {"A"}
    assert {folder for folder, _ in after - first} == {"A", "B"}
    rows = {tuple(r) for r in upsert.read_merged(spark, table, CELLS).collect()}
    assert rows == {("A", 0, 0, 3), ("B", 1, None, 1), ("B", 2, 2, 2), ("C", 5, 5, 5)}


def test_merge_needs_partitions(spark, scratch):
    with pytest.raises(ValueError):
        upsert.merge_into(spark, os.path.join(scratch, "t"), _cells(spark, [("A", 0, 0, 1)]), ["map_code"], [])
