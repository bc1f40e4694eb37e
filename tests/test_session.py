"""Session sizing and the shared work folder."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from conftest import data_dir

from courselens.sources.tables import read_table
from courselens.session import PARTITION_BYTES, job_dir, scale_settings, work_root


def test_scale_settings_grow_with_input():
    small = scale_settings(10 * 1024**2)
    assert small["spark.sql.shuffle.partitions"] == "200"
    large = scale_settings(100 * 1024**4)
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // PARTITION_BYTES
    assert large["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(PARTITION_BYTES)


def test_job_dirs_are_fresh_and_under_the_work_root(spark):
    root = work_root(spark)
    a, b = job_dir(spark, "x"), job_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_missing_column_is_named(spark, tmp_path):
    spark.range(3).selectExpr("id AS chapter_id", "id AS course").write.parquet(f"{tmp_path}/chapters.parquet")
    with pytest.raises(ValueError, match="chapters lacks the columns course_id"):
        read_table(spark, str(tmp_path), "chapters")


def test_writing_job_without_settings(tmp_path):
    """A session that names no checkpoint folder gets one of its own."""
    code = (
        "import sys; from courselens.session import build_session; from courselens.plans import engagement;"
        "print('scores', engagement.run_course_scores(build_session('local[2]'), sys.argv[1]).count())"
    )
    settings = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", code, data_dir()], env=settings, capture_output=True, text=True, timeout=300)
    assert "scores 61" in run.stdout, run.stderr[-2000:]
