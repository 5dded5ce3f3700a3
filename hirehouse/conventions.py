"""Domain constants for the recruitment system."""

from datetime import datetime, timedelta

SOURCE_SCHEMA = "hrms"
SOURCE_TABLES = (
    "applyfor",
    "candidates",
    "job_description",
    "person_in_charge",
    "employee",
    "department",
    "query_log",
)

# Maps a source table to the extract containing its historical snapshots.
ODS_TABLES = {"candidates": "ods_candidates", "job_description": "ods_job_description"}

# Strings treated as null. Matching is case- and whitespace-sensitive.
NULL_SENTINELS = ("", "nan", "None")

# Status codes of an opening. Other codes have no known meaning.
STATUS_LABELS = {10: "Open", 7: "Open", -1: "Closed"}
OPEN_STATUS_CODES = tuple(
    code for code, label in STATUS_LABELS.items() if label == "Open"
)

# Maximum time a candidate may spend in a stage (inclusive).
SLA = timedelta(days=5)

# Stage names as they appear in the source system.
HIRED = "Hired"
OFFERED = "Offered"
MAIN_STAGES = ("Applied", "Screen", "Interview", OFFERED, HIRED)
WAITING_STAGES = ("Applied", "Screen", "Test", "Interview", OFFERED, "On Hold")
CLOSING_STAGES = (HIRED, "Rejected", "Withdrawn")

# Composite key of an application.
APPLICATION_KEY = ("candidate_id", "opening_id")

# Partition column that holds the snapshot date.
LOAD_DATE = "load_date"

# Default run time for queries, fixed so that results are reproducible.
DEFAULT_RUN_TIME = datetime(2024, 2, 1)

# Months covered by monthly and daily series, enough for a year-over-year comparison of the latest month.
REPORTED_MONTHS = 13
