"""The command line runs a job to Parquet and gates the build on error checks."""

from __future__ import annotations

import os

from marketlens.__main__ import main


def test_job_to_parquet(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["at_risk_sellers", sf001, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))


def test_build_fails_on_error_checks(sf01, scratch_dir, capsys):
    # The tables hold items whose order is missing, so error-severity checks fail.
    assert main(["build", sf01, "--location", scratch_dir]) == 1
    assert "error checks failed" in capsys.readouterr().err
