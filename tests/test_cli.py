"""The command line runs a named job and writes or prints its result."""

from __future__ import annotations

import os

import pytest

from mrrkit.__main__ import main
from mrrkit.plans import jobs


def test_cli_writes_the_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "gross")
    assert main(["gross_mrr", str(data_dir / "sf0.001"), "--as-of", "2025-06-30",
                 "--output", out]) == 0
    written = spark.read.parquet(out)
    expected = jobs.gross_mrr(spark, str(data_dir / "sf0.001"), as_of="2025-06-30")
    assert written.count() == expected.count()
    assert written.columns == expected.columns


def test_cli_rejects_unknown_jobs(data_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", str(data_dir / "sf0.001")])
