"""Restart points from audit rows built by the test (runs and errors are made up)."""

import datetime as dt

from starforge.plans.auditlog import resume_failed_run_of, run_outcomes_by_month_of

SCHEMA = ("log_id long, run_id long, process_name string, start_time timestamp_ntz, end_time timestamp_ntz, "
          "status string, error_message string")


def _t(minute):
    return dt.datetime(2024, 3, 1, 10, minute)


def test_resume_points(spark):
    rows = [
        # Run 1 finished.
        *[(i, 1, s, _t(i), _t(i), "Success", None) for i, s in enumerate(
            ["Data Reading", "Price Validation", "Data Cleaning", "Data Transformation", "Dimension Creation",
             "Custom Dimension Creation", "Fact Creation", "S3 Upload"])],
        # Run 2 failed at cleaning; its reading was logged twice.
        (20, 2, "Data Reading", _t(20), _t(21), "Success", None),
        (21, 2, "Data Reading", _t(20), _t(21), "Success", None),
        (22, 2, "Price Validation", _t(22), _t(23), "Success", None),
        (23, 2, "Data Cleaning", _t(24), _t(25), "Failed", "disk full"),
        # Run 3 resumed at transformation and was killed there (no end time).
        (30, 3, "Data Transformation", _t(30), None, "Success", None),
        # Run 4 failed at its first stage.
        (40, 4, "Data Reading", _t(40), _t(41), "Failed", "no file"),
    ]
    log = spark.createDataFrame(rows, SCHEMA)
    got = {r["run_id"]: (r["resume_stage"], r["failed_stage"], r["last_start"])
           for r in resume_failed_run_of(log).collect()}
    assert got == {2: ("Data Cleaning", "Data Cleaning", _t(24)),
                   3: ("Data Transformation", None, _t(30)),
                   4: ("Data Reading", "Data Reading", _t(40))}
    months = run_outcomes_by_month_of(log).collect()
    assert [(r["runs"], r["completed"], r["failed"]) for r in months] == [(4, 1, 2)]
