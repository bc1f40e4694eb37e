"""The command line lists jobs and rejects unknown ones."""

from __future__ import annotations

import pytest

from courselens.__main__ import main
from courselens.jobs import all_jobs


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == sorted(all_jobs())
    assert "course_scores" in listed and "stream_level_counts_sliding" in listed


def test_unknown_job_is_an_error(capsys):
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "x", "--out", "y"])
