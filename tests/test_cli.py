"""Tests for the command-line interface."""

import pytest

from halfstar import cli
from halfstar.jobs import JOBS
from halfstar.sources.store import read_table
from tests.support import assert_same_rows, compute_expected_rows


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS)


@pytest.mark.parametrize("job", ["top_movies", "ingest_movie_catalogue"])
def test_run_writes_and_prints_result(spark, tmp_path, capsys, small_dir, job):
    cli.main(["run", job, "--data", small_dir, "--output", str(tmp_path)])
    assert_same_rows(
        read_table(spark, f"{tmp_path}/results/{job}"),
        compute_expected_rows(job, small_dir),
    )
    assert "movie_id" in capsys.readouterr().out
