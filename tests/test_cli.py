"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import contextlib
import io

from travelpanel import __main__ as cli


def test_lists_runnable_jobs():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        cli.main(["--list"])
    names = out.getvalue().split()
    assert "recovery_mart" in names and "recovery_by_party" in names
    assert "land_trip_records" not in names


def test_writes_a_result(spark, sf001, scratch_dir):
    cli.main(["recovery_over_time", sf001, "--out", f"{scratch_dir}/out"])
    assert spark.read.parquet(f"{scratch_dir}/out").count() > 0
