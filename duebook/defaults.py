"""Defaults shared by several jobs. Each can be overridden by an argument."""

from datetime import date

# End of the reporting period. Days past due use this date instead of the current date, so reruns are reproducible.
REPORTING_DATE = date(2026, 6, 30)

SEED = 42

# Placeholder for null values in CSV files and human-readable text.
MISSING = "NA"
