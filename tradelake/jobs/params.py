"""Default parameters of the scheduled jobs.

Every job function takes ``(spark, data_root)`` and runs with these
values; the plan functions they call take the same values as arguments.
"""

# Catalog snapshot and table selection.
RUN_DATE = "2025-01-01"
ALLOW = "dbo.%;Scenario.%;;"
DENY = "dbo.%_to__;dbo.lingre%"
DELTA_TABLES: list[str] = []

# Nightly raw upload: bookmark window (UTC) and run identity.
RAW_RUN_ID = "raw-20240401"
RAW_LO = "2024-01-01 00:00:00"
RAW_HI = "2024-03-31 23:59:59"
RAW_LOAD_DATE = "2024-04-01"
RAW_ALLOW = "dbo.%"
RAW_DENY = ""

# Delta extract of promotions reconciled against its source count.
RECONCILE_LO = "2024-01-01 00:00:00"
RECONCILE_HI = "2024-01-31 23:59:59"
RECONCILE_DATE = "2024-02-01"

# Bookmark of the extraction job.
BOOKMARK_JOB = "raw_upload"
BOOKMARK_SOURCE = "planning_db"
BOOKMARK_INITIAL = "2024-06-01 00:00:00"

# Error log and retention.
LOG_RUN_ID = "night-20241231"
RETENTION_AS_OF = "2024-06-30"
RETENTION_DAYS = 14

# The night's recalculation.
NIGHT_TS = "2024-06-30 22:30:00"
NEXT_NIGHT_TS = "2024-07-01 22:30:00"
RELEASE_TS = "2024-07-02 06:00:00"
HANDLER_1 = "h1-night"
HANDLER_2 = "h2-night"
#: Handler, run time and error of successive nights.
NIGHTS = [("night-1", "2024-06-28 22:30:00", None), ("night-2", "2024-09-30 22:30:00", "upload of the results failed"),
          ("night-3", "2024-10-31 22:30:00", None)]
DIFFERENCE_DAY = "2023-03-09"

# How long a file may wait for its status, and an extraction run for its results.
FILE_LIMIT_MS = 3 * 24 * 3600 * 1000
RUN_LIMIT_MS = 8000

# Marts.
ROLLING_START = "2024-01-01"
ESTIMATE_YEAR = 2024
ESTIMATE_AS_OF = "2024-07-01"

# Mart builds between which late and corrected deliveries are found.
BUILD_BEFORE = "2024-06-01 00:00:00"
BUILD_AFTER = "2024-09-01 00:00:00"
#: Successive builds of the weekly sell-in mart.
SELLIN_BUILDS = ["2024-10-01 00:00:00", "2024-10-08 00:00:00", "2024-10-15 12:00:00"]

# Weeks that end before this day are compared with their baseline.
ACCURACY_BEFORE = "2024-10-01"

# Baseline change sets and derivation coefficients per product category.
UPSERT_D1 = "2023-06-01 00:00:00"
UPSERT_D2 = "2024-06-01 00:00:00"
UPSERT_MODE = "both"
COEFFICIENTS = {
    "beverages": (1.1, 0.95),
    "dairy": (1.02, 0.98),
    "frozen": (1.05, 0.9),
    "snacks": (0.97, 1.03),
}

# Scenario upload.
SCENARIO_YEAR = 2023
SCENARIOS = [1, 2]
SCENARIO_SHIFT = 1_000_000

# Copies, intake and exports.
SNAPSHOT_TS = "2024-06-30 20:00:00"
EXPORT_DAY = "2024-06-30"
EXPORT_LIMIT = 3
INTAKE_TS = "2024-06-30 21:15:00"
INTAKE_HANDLER = "h-intake"
INGESTION_TS = "2024-06-30 23:00:00"
COPY_RUN_ID = "copy-20240630"
COPY_ENTITIES = ["promos", "promo_products", "supports", "incidents"]
