"""Batch jobs, grouped by subject area.

A job is a function that takes a SparkSession and the input data directory and returns a DataFrame.
Jobs that write tables accept a `target` directory and default to scratch space. If a NAME.sql file sits
next to a job, it holds the equivalent DuckDB SQL query, and the tests compare the two results.
"""

from datetime import datetime

# Default as-of timestamp for reports. No job reads the wall clock,
# so runs are reproducible.
REPORT_TS = datetime(2024, 5, 31, 12)
REPORT_DATE = REPORT_TS.date()
