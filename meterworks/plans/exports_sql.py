"""DuckDB reference queries for the plans in ``exports``. The CSV plans are tested against Python's CSV reader."""

from meterworks.plans.common_sql import (
    DAY,
    EXPORT_LINES,
    IS_EXPORT,
    LENIENT_TIME,
    RAW_KWH,
    RAW_KWH_IS_MISSING,
    STRICT_TIME,
    count_where,
    rounded_mean,
    rounded_sum,
)

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

SCAN_LATEST_EXPORT = f"""
WITH newest AS (
    SELECT *, (SELECT count(*) FROM export_rows WHERE export_id = files.export_id) AS n_lines
    FROM export_files files WHERE {IS_EXPORT}
    QUALIFY row_number() OVER (PARTITION BY meter_id, run_date ORDER BY created_at DESC, export_id DESC) = 1),
folders AS (
    SELECT meter_id, run_date, greatest({count_where(IS_EXPORT)} - 1, 0) AS n_superseded,
           {count_where(f"NOT ({IS_EXPORT})")} AS n_ignored
    FROM export_files GROUP BY ALL)
SELECT meter_id, run_date, export_id, file_name, n_lines, n_superseded, n_ignored
FROM folders LEFT JOIN newest USING (meter_id, run_date)
"""

DROP_PII = "SELECT export_id, line_no, interval_start, net_consumption FROM export_rows"

FILTER_DAY = f"""
SELECT export_id, line_no, run_date, interval_start, net_consumption FROM {EXPORT_LINES}
WHERE starts_with(interval_start, strftime(run_date - 1, '%Y-%m-%d'))
"""

PARSE_TIMESTAMP = f"SELECT export_id, line_no, {STRICT_TIME} AS interval_start_date_time FROM export_rows"

PARSE_TIMESTAMP_LENIENT = f"SELECT meter_id, line_no, {LENIENT_TIME} AS interval_start_date_time FROM history_rows"

COERCE_KWH = f"""
SELECT export_id, line_no, {RAW_KWH} AS net_consumption_kwh,
       CASE WHEN {RAW_KWH_IS_MISSING} THEN 'missing' WHEN {RAW_KWH} IS NULL THEN 'invalid' ELSE 'valid' END AS kwh_kind
FROM export_rows
"""

CHECK_NUMERIC = f"""
SELECT export_id, count(*) AS n_rows, {count_where("kwh_kind = 'missing'")} AS n_missing,
       {count_where("kwh_kind = 'invalid'")} AS n_invalid, bool_and(kwh_kind <> 'invalid') AS is_numeric
FROM ({COERCE_KWH}) GROUP BY ALL
"""

PII_LEAK_AUDIT = f"""
WITH kept AS (UNPIVOT export_rows ON interval_start, net_consumption INTO NAME kept_column VALUE kept_text),
pairs AS (UNPIVOT kept ON account_number, account_holder, service_address INTO NAME personal_column VALUE personal)
SELECT export_id, line_no, kept_column, personal_column FROM pairs
WHERE trim(personal, ' ') <> '' AND contains(translate(kept_text, {_LOWERCASE_TRANSLATE_ARGS}), translate(trim(personal, ' '), {_LOWERCASE_TRANSLATE_ARGS}))
"""

TIMESTAMP_FORMAT_AUDIT = f"""
SELECT meter_id,
       CASE WHEN coalesce(text, '') = '' THEN 'missing' WHEN time IS NULL THEN 'unreadable'
            WHEN text = strftime(time, '%Y-%m-%d %H:%M') THEN 'standard'
            WHEN text = strftime(time, '%Y-%m-%d') THEN 'date_only'
            WHEN text = strftime(time, '%m/%d/%Y %H:%M') THEN 'month_first' ELSE 'iso_variant' END AS form,
       count(*) AS n_lines, min(time) AS first_time, max(time) AS last_time
FROM (SELECT meter_id, trim(interval_start, ' ') AS text, {LENIENT_TIME} AS time FROM history_rows) GROUP BY ALL
"""

FREQUENT_KWH_TEXTS = """
SELECT trim(net_consumption, ' ') AS kwh_text, count(*) AS approx_count,
       CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
FROM (SELECT net_consumption FROM export_rows UNION ALL SELECT net_consumption FROM history_rows)
WHERE net_consumption IS NOT NULL GROUP BY 1 QUALIFY approx_count * 200 > n_total
"""

# Vancouver was on UTC-7 until 02:00 on 2020-11-01, then UTC-8, and UTC-7 again from 02:00 on 2021-03-14.
WALL_CLOCK_TO_UTC = f"""
SELECT meter_id, line_no, time AS interval_start_date_time,
       CASE WHEN status = 'skipped' THEN NULL
            WHEN status = 'second' OR (time >= '2020-11-01 02:00' AND time < '2021-03-14 02:00')
                THEN time + INTERVAL 8 HOUR
            ELSE time + INTERVAL 7 HOUR END AS utc_time,
       status
FROM (
    SELECT *, CASE WHEN date_trunc('hour', time) = '2021-03-14 02:00' THEN 'skipped'
                   WHEN date_trunc('hour', time) <> '2020-11-01 01:00' THEN 'plain'
                   WHEN line_no = min(line_no) OVER (PARTITION BY meter_id, time) THEN 'first'
                   ELSE 'second' END AS status
    FROM (SELECT meter_id, line_no, {LENIENT_TIME} AS time FROM history_rows) WHERE time IS NOT NULL)
"""

EXPORT_RESTATEMENTS = f"""
WITH stated AS (
    SELECT * FROM {EXPORT_LINES} WHERE interval_start_date_time IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY export_id, interval_start_date_time))
SELECT export_id, interval_start_date_time, meter_id, lag(export_id) OVER w AS old_export_id,
       lag(kwh) OVER w AS old_kwh, kwh AS new_kwh,
       CASE WHEN old_kwh IS NULL THEN 'filled' WHEN kwh IS NULL THEN 'blanked' ELSE 'changed' END AS change_kind
FROM stated WINDOW w AS (PARTITION BY meter_id, interval_start_date_time ORDER BY created_at, export_id)
QUALIFY old_export_id IS NOT NULL AND old_kwh IS DISTINCT FROM new_kwh
"""

MERGE_OVERLAPPING_EXPORTS = f"""
SELECT export_id, line_no, meter_id, interval_start_date_time, kwh AS net_consumption_kwh
FROM {EXPORT_LINES} WHERE interval_start_date_time IS NOT NULL
QUALIFY export_id = first_value(export_id) OVER (
    PARTITION BY meter_id, interval_start_date_time ORDER BY kwh IS NULL, created_at DESC, export_id DESC)
"""

QUARANTINE_EXPORT_LINES = f"""
SELECT export_id, line_no,
       CASE WHEN coalesce(interval_start, '') = '' THEN 'no_timestamp'
            WHEN {STRICT_TIME} IS NULL THEN 'bad_timestamp'
            WHEN run_date - CAST({STRICT_TIME} AS DATE) NOT IN (1, 2) THEN 'outside_window'
            WHEN {RAW_KWH} IS NULL AND NOT {RAW_KWH_IS_MISSING} THEN 'bad_kwh'
            WHEN line_no > min(line_no) OVER (PARTITION BY export_id, interval_start, net_consumption) THEN 'repeated'
       END AS reason
FROM export_rows LEFT JOIN export_files USING (export_id) QUALIFY reason IS NOT NULL
"""

REBUILD_FROM_EXPORTS = f"""
WITH lines AS (
    SELECT meter_id, 'history' AS source, NULL AS created_at, NULL AS export_id,
           {LENIENT_TIME} AS interval_start_date_time, {RAW_KWH} AS kwh
    FROM history_rows
    UNION ALL
    SELECT meter_id, 'daily', created_at, export_id, {LENIENT_TIME}, kwh FROM {EXPORT_LINES}),
taken AS (
    SELECT *, {DAY} AS interval_day FROM lines WHERE interval_start_date_time IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY meter_id, interval_day ORDER BY source, created_at DESC, export_id DESC) = 1)
SELECT meter_id, interval_day, source, count(*) AS n_rows, {rounded_mean()} AS avg_kwh, {rounded_sum()} AS sum_kwh
FROM taken GROUP BY ALL
"""
