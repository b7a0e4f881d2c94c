"""The command-line entry point runs a job by name and commits its output."""

from __future__ import annotations

import os

from pitwall.__main__ import available_jobs, main
from pitwall.sources import versioned


def test_every_job_is_runnable_by_name():
    names = available_jobs()
    assert {"driver_standings", "weekly_refresh", "snapshot_dim_driver", "stint_summary"} <= set(names)


def test_job_output_is_committed(spark, sf0001, scratch):
    out = os.path.join(scratch, "dim_meeting")
    main(["dim_meeting", sf0001, "--output", out])
    written = versioned.read_latest(spark, out)
    assert written.count() == spark.read.parquet(f"{sf0001}/meeting_info.parquet").count()
