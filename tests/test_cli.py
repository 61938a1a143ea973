"""The command-line runner lists jobs and runs one by name."""

import contextlib
import io

from tidewater.__main__ import find_job, job_names, main


def test_lists_every_job_once():
    names = job_names()
    assert "disease_counts" in names and "ingest_users_catchup" in names
    assert len(names) == len(set(names))
    assert all(find_job(n) is not None for n in names)


def test_runs_a_job(spark, small_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["cohort_by_sex", small_dir, "--show", "1"]) == 0
    assert "n_female" in buf.getvalue()


def test_passwords_are_masked(spark, small_dir):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["first_response_per_email", small_dir, "--show", "3"]) == 0
    out = buf.getvalue()
    assert "***" in out and "password" in out
