"""SQL fragments shared by the plans' reference queries.

The queries use the DuckDB dialect and refer to the tables in a data directory by name. They favour simplicity over
scalability, using decimals and window functions, so that they verify the Spark code independently
instead of mirroring its implementation.
"""

DAY = "CAST(interval_start_date_time AS DATE)"
MONTH = "CAST(date_trunc('month', interval_start_date_time) AS DATE)"
HOUR = "date_trunc('hour', interval_start_date_time)"
KWH = "CASE WHEN isfinite(net_consumption_kwh) THEN net_consumption_kwh END"

IS_EXPORT = "starts_with(file_name, 'usage_export') AND ends_with(file_name, '.csv')"
IS_PARQUET = "ends_with(object_name, '.parquet')"

_DECIMAL_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_LENIENT_TIME_PATTERN = "([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?"

RAW_KWH = f"""CASE WHEN regexp_full_match(trim(net_consumption, ' '), {_DECIMAL_PATTERN})
                    AND isfinite(TRY_CAST(trim(net_consumption, ' ') AS DOUBLE))
               THEN TRY_CAST(trim(net_consumption, ' ') AS DOUBLE) END"""

RAW_KWH_IS_MISSING = """coalesce(trim(net_consumption, ' ') IN (
    '', 'N/A', 'n/a', 'NA', '<NA>', '#N/A', '#N/A N/A', '#NA', 'NULL', 'null',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), true)"""

STRICT_TIME = f"""CASE WHEN regexp_full_match(interval_start, '{_DATE_PATTERN} {_TIME_PATTERN}')
                   THEN try_strptime(interval_start, '%Y-%m-%d %H:%M') END"""

LENIENT_TIME = f"""CASE
    WHEN regexp_full_match(trim(interval_start, ' '), '{_DATE_PATTERN}([ T]{_LENIENT_TIME_PATTERN})?')
    THEN try_strptime(replace(trim(interval_start, ' '), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])
    WHEN regexp_full_match(trim(interval_start, ' '), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} {_TIME_PATTERN}')
    THEN try_strptime(trim(interval_start, ' '), '%m/%d/%Y %H:%M') END"""

# All readings with derived day, month and hour columns. Non-finite kWh values become null.
READINGS = f"""(SELECT meter_id, account_id, interval_start_date_time, {KWH} AS kwh,
                       {DAY} AS interval_day, {MONTH} AS month_start, {HOUR} AS hour_start FROM readings)"""
FINITE_READINGS = f"(SELECT * FROM {READINGS} WHERE kwh IS NOT NULL)"

# Lines from files that match the export name pattern, with file metadata and strictly parsed values.
EXPORT_LINES = f"""(SELECT export_id, line_no, meter_id, run_date, created_at, interval_start, net_consumption,
                           {STRICT_TIME} AS interval_start_date_time, {RAW_KWH} AS kwh
                    FROM export_rows JOIN export_files USING (export_id) WHERE {IS_EXPORT})"""

# Rows from the objects eligible for loading: Parquet objects with no null timestamps.
ACCEPTED_OBJECTS = f"""(SELECT * REPLACE ({KWH} AS net_consumption_kwh) FROM landing_rows WHERE {IS_PARQUET}
    QUALIFY bool_and(interval_start_date_time IS NOT NULL) OVER (PARTITION BY meter_id, object_name))"""


def decimal(expr: str) -> str:
    """Return SQL that casts a double to an exact decimal."""
    return f"CAST(CAST({expr} AS VARCHAR) AS DECIMAL(28, 9))"


def rounded(decimal_expr: str, places: int = 2) -> str:
    """Return SQL that rounds a decimal half away from zero and casts it to a double."""
    return f"CAST(round({decimal_expr}, {places}) AS DOUBLE)"


def rounded_sum(expr: str = "kwh", places: int = 2) -> str:
    """Return SQL for a rounded sum computed in decimal arithmetic."""
    return rounded(f"sum({decimal(expr)})", places)


def rounded_ratio(decimal_total: str, count: str, places: int = 2) -> str:
    """Return SQL that divides a decimal by a count using integers, because DuckDB divides decimals as doubles."""
    scaled_total = f"CAST({decimal_total} * 1000000000 AS HUGEINT)"
    divisor = f"(nullif({count}, 0) * {10 ** (9 - places)})"
    scaled_ratio = f"sign({scaled_total}) * ((2 * abs({scaled_total}) + {divisor}) // (2 * {divisor}))"
    return f"CAST({scaled_ratio} AS DOUBLE) / {10**places}"


def rounded_mean(expr: str = "kwh", places: int = 2) -> str:
    """Return SQL for a rounded mean computed in decimal arithmetic."""
    return rounded_ratio(f"sum({decimal(expr)})", f"count({expr})", places)


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def label(column: str) -> str:
    """Return SQL that trims and lowercases a meter register label. Empty labels become null."""
    return f"nullif(lower(trim({column}, ' ')), '')"
