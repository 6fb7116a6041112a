"""Column names and explicit schemas. The library never infers a schema from data.

Timestamps are local times without a time zone (``TIMESTAMP_NTZ``), exactly as the provider reports them.
kWh values are net consumption and are negative when a site exports power to the grid.
"""

METER_ID = "meter_id"
ACCOUNT_ID = "account_id"
TIME = "interval_start_date_time"
KWH = "net_consumption_kwh"
DAY = "interval_day"
MONTH = "month_start"
HOUR_START = "hour_start"

EXPORT_ID = "export_id"
LINE_NO = "line_no"
RUN_DATE = "run_date"
OBJECT_NAME = "object_name"
RAW_TIME = "interval_start"
RAW_KWH = "net_consumption"
FILE_PATH = "file_path"
METER_BUCKET = "meter_bucket"

# Default meter ID for readings that have none, such as those in single-household files.
HOUSEHOLD_METER_ID = 0

# The only two CSV columns retained during cleaning. All other export columns are treated as PII.
TIME_HEADER = "Interval Start Date/Time"
KWH_HEADER = "Net Consumption (kWh)"

PII_COLUMNS = ("account_number", "account_holder", "service_address")

_RAW_FIELDS = (
    "account_number STRING, account_holder STRING, service_address STRING, "
    "interval_start STRING, net_consumption STRING"
)
_READING_FIELDS = "interval_start_date_time TIMESTAMP_NTZ, net_consumption_kwh DOUBLE"

# Schemas of the tables in a data folder, each stored as <name>.parquet. See the README for details.
TABLE_SCHEMAS = {
    "meters": (
        "meter_id BIGINT, account_id BIGINT, city STRING, premise_type STRING, "
        "connected_on DATE, closed_on DATE, replaces_meter_id BIGINT"
    ),
    "export_files": "export_id BIGINT, meter_id BIGINT, run_date DATE, file_name STRING, created_at TIMESTAMP_NTZ",
    "export_rows": f"export_id BIGINT, line_no BIGINT, {_RAW_FIELDS}",
    "history_rows": f"meter_id BIGINT, line_no BIGINT, {_RAW_FIELDS}",
    "csv_files": "file_id BIGINT, meter_id BIGINT, file_name STRING, csv_text STRING",
    "range_requests": (
        "request_id BIGINT, meter_id BIGINT, from_day STRING, from_month STRING, from_year STRING, "
        "to_day STRING, to_month STRING, to_year STRING"
    ),
    "landing_rows": f"meter_id BIGINT, object_name STRING, uploaded_at TIMESTAMP_NTZ, {_READING_FIELDS}",
    "readings": f"meter_id BIGINT, account_id BIGINT, {_READING_FIELDS}",
    "reading_revisions": (
        f"revision_id BIGINT, meter_id BIGINT, {_READING_FIELDS}, withdrawn BOOLEAN, issued_at TIMESTAMP_NTZ"
    ),
    "meter_feed": f"message_id BIGINT, meter_id BIGINT, account_id BIGINT, {_READING_FIELDS}, received_at TIMESTAMP_NTZ",
}

# export_id identifies the daily export an object came from; it is null for historical backfills.
LANDING_SCHEMA = f"meter_id BIGINT, object_name STRING, uploaded_at TIMESTAMP_NTZ, export_id BIGINT, {_READING_FIELDS}"
LAKE_SCHEMA = f"meter_id BIGINT, interval_day DATE, object_name STRING, uploaded_at TIMESTAMP_NTZ, {_READING_FIELDS}"
DAILY_RUNS_SCHEMA = "meter_id BIGINT, run_date DATE, export_id BIGINT, status STRING, n_rows BIGINT, n_usable BIGINT"
LEDGER_FILES_SCHEMA = "file_path STRING, length BIGINT, modified_at TIMESTAMP_NTZ, step STRING, intake BIGINT, run_date DATE"
LEDGER_LINES_SCHEMA = (
    f"meter_id BIGINT, created_at TIMESTAMP_NTZ, export_id BIGINT, line_no BIGINT, {_READING_FIELDS}, "
    "kwh_kind STRING, problem STRING, file_id BIGINT, intake BIGINT, run_date DATE"
)

# revision_id identifies the revision that produced a row; it is null for unrevised rows.
STAGING_SCHEMA = (
    "meter_id BIGINT NOT NULL, account_id BIGINT, interval_start_date_time TIMESTAMP_NTZ NOT NULL, "
    "net_consumption_kwh DOUBLE, revision_id BIGINT"
)
