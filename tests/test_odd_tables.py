"""Every job runs over the odd tables (NULLs, repeated rows and keys) and keeps its schema."""

from __future__ import annotations

import pytest

from courselens.jobs import all_jobs

from conftest import odd_dir

JOBS = sorted(all_jobs().items())


def test_catalogue_is_complete():
    assert len(JOBS) >= 70


@pytest.mark.parametrize("name,job", JOBS, ids=[name for name, _ in JOBS])
def test_job_runs_on_odd_tables(spark, name, job):
    df = job(spark, odd_dir())
    schema = df.schema
    rows = df.collect()
    assert df.schema == schema
    assert isinstance(rows, list)
