"""The command-line entry point."""

from __future__ import annotations

import os

import pytest

from telemetra.__main__ import job_names, main


def test_every_job_is_listed():
    assert "vehicle_performance" in job_names() and "enriched_events" not in job_names()


def test_run_writes_result_and_keeps_existing_output(spark, data_dir, scratch):
    out = f"{scratch}/safety"
    folder = os.path.join(data_dir, "sf0.001")
    assert main(["run", "safety_metrics", folder, out]) == 0
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception):
        main(["run", "safety_metrics", folder, out])
