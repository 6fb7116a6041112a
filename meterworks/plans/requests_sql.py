"""DuckDB SQL equivalents of the plans in ``requests``."""

from meterworks.plans.common_sql import (
    DAY,
    IS_EXPORT,
    READINGS,
    rounded_mean,
    rounded_sum,
)


def _parse_form_date(prefix: str) -> str:
    date_text = f"trim({prefix}_day, ' ') || '/' || trim({prefix}_month, ' ') || '/' || trim({prefix}_year, ' ')"
    pattern = "'[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}'"
    return f"CASE WHEN regexp_full_match({date_text}, {pattern}) THEN CAST(try_strptime({date_text}, '%d/%b/%Y') AS DATE) END"


RANGE_LABEL = f"""
SELECT request_id, from_date, to_date,
       CASE WHEN from_date IS NULL OR to_date IS NULL THEN 'unreadable'
            WHEN from_date > to_date THEN 'reversed' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok'
            THEN strftime(from_date, '%Y%m%d') || '-' || strftime(to_date, '%Y%m%d') END AS batch_label,
       CASE WHEN status = 'ok' THEN CAST(to_date - from_date + 1 AS INTEGER) END AS n_days
FROM (SELECT request_id, {_parse_form_date("from")} AS from_date, {_parse_form_date("to")} AS to_date FROM range_requests)
"""

FILTER_DATE_RANGE = f"""
SELECT request_id, meter_id, interval_start_date_time, kwh AS net_consumption_kwh
FROM ({RANGE_LABEL}) JOIN range_requests USING (request_id) JOIN {READINGS} USING (meter_id)
WHERE interval_day BETWEEN from_date AND to_date
"""

SERVE_STAGED_REQUESTS = f"""
SELECT request_id, interval_day, count(*) AS n_rows, {rounded_mean()} AS avg_kwh, {rounded_sum()} AS sum_kwh
FROM (SELECT request_id, {DAY} AS interval_day, net_consumption_kwh AS kwh FROM ({FILTER_DATE_RANGE}))
GROUP BY ALL
"""

MISSED_RUN_WINDOWS = f"""
WITH runs AS (
    SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date
    FROM export_files),
delivered AS (SELECT meter_id AS meter, run_date AS run FROM export_files WHERE {IS_EXPORT})
SELECT meter_id, run_date, run_date - 2 AS from_date, run_date - 1 AS to_date,
       strftime(run_date - 2, '%-d %b %Y') AS from_text, strftime(run_date - 1, '%-d %b %Y') AS to_text,
       strftime(run_date - 1, '%Y%m%d.parquet') AS object_name,
       EXISTS (FROM delivered WHERE meter = meter_id AND run = run_date + 1) AS covered_by_next
FROM meters JOIN runs ON coalesce(run_date - 1 >= connected_on, true) AND coalesce(run_date - 1 < closed_on, true)
WHERE NOT EXISTS (FROM delivered WHERE meter = meter_id AND run = run_date)
"""

RUN_WINDOW = "SELECT export_id, run_date, run_date - 2 AS from_date, run_date - 1 AS to_date FROM export_files"

FORMAT_DATE_KEYS = """
SELECT export_id, strftime(run_date - 1, '%Y-%m-%d') AS day_text, strftime(run_date - 1, '%Y%m%d') AS day_key,
       strftime(run_date - 1, '%Y%m%d.parquet') AS object_name, strftime(run_date - 1, '%-d %b %Y') AS form_text
FROM export_files
"""
