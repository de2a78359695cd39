"""Withdrawn people leave every stored table; all other rows stay as they are."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest

from cohortscan.operators import consent
from cohortscan.plans import population_jobs as jobs
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_purge_matches_sql_and_is_complete(spark, data_dir, tmp_path, folder):
    tables = os.path.join(data_dir, folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    first = jobs.purge_people(spark, tables, str(tmp_path)).collect()
    assert_same_rows(first, duck(tables).sql(jobs.WITHDRAWN_ROWS_SQL).fetchall())
    assert any(r.removed for r in first)
    shutil.copy(f"{tables}/participants.parquet", tmp_path)
    again = jobs.purge_people(spark, str(tmp_path), str(tmp_path / "again")).collect()
    assert [(r.table, r.removed, r.kept, r.people) for r in again] == [(r.table, 0, r.kept, 0) for r in first]


def test_kept_rows_are_unchanged(spark, tmp_path):
    people = spark.createDataFrame([(1, True), (1, False), (2, False), (3, None), (None, True), (4, True)], "eid bigint, withdrawn boolean")
    rows = [(1, "1", "x"), (2, " 1\r", None), (3, "2 ", "a"), (3, "2 ", "a"), (4, None, "b"), (5, "3", None), (6, "01", "c"), (7, "", "d")]
    table = spark.createDataFrame(rows, "n int, sample_id string, _note string")
    report = consent.purge(table, people, str(tmp_path / "kept")).first()
    kept = spark.read.parquet(str(tmp_path / "kept"))
    assert kept.columns == table.columns
    assert Counter(map(tuple, kept.collect())) == Counter(rows[2:])
    assert tuple(report) == (2, 6, 1)
    assert tuple(consent.purge(table.limit(0), people, str(tmp_path / "none")).first()) == (0, 0, 0)
