"""DuckDB batch queries that reproduce the final output tables of the plans in ``streams``."""

from meterworks.plans.common_sql import (
    EXPORT_LINES,
    FINITE_READINGS,
    HOUR,
    KWH,
    READINGS,
    count_where,
    rounded_mean,
    rounded_sum,
)
from meterworks.plans.revisions_sql import LATEST_REVISIONS

_MESSAGES = f"(SELECT DISTINCT ON (message_id) *, {KWH} AS kwh, {HOUR} AS hour_start FROM meter_feed)"
_LATEST_FIRST = "ORDER BY received_at DESC, message_id DESC"

STREAM_DAILY_ROLLUPS = f"""
SELECT account_id, interval_day, count(*) AS n_rows, {rounded_mean()} AS avg_kwh, {rounded_sum()} AS sum_kwh
FROM {READINGS} GROUP BY ALL
"""

STREAM_APPLY_REVISIONS = f"""
SELECT meter_id, interval_start_date_time, revision_id, issued_at, net_consumption_kwh
FROM ({LATEST_REVISIONS}) WHERE NOT withdrawn
"""

STREAM_EXPORT_QUALITY = f"""
SELECT run_date, count(*) AS n_lines, count(*) - count(interval_start_date_time) AS n_bad_timestamp,
       count(*) - count(kwh) AS n_without_kwh, n_without_kwh / n_lines AS without_kwh_share
FROM {EXPORT_LINES} GROUP BY run_date
"""

STREAM_HOURLY_KWH = f"""
WITH judged AS (
    SELECT *, received_at > hour_start + INTERVAL 3 HOUR AS late FROM {_MESSAGES} WHERE hour_start IS NOT NULL),
counted AS (
    SELECT *, CASE WHEN NOT late AND row_number() OVER (
        PARTITION BY meter_id, interval_start_date_time, late {_LATEST_FIRST}) = 1 THEN kwh END AS counted_kwh
    FROM judged)
SELECT meter_id, hour_start, {rounded_sum("counted_kwh", 3)} AS net_consumption_kwh, count(counted_kwh) AS n_intervals,
       {count_where("late")} AS n_late
FROM counted GROUP BY ALL
"""

STREAM_ROLLING_DEMAND = f"""
SELECT account_id, time_bucket(INTERVAL 15 MINUTE, interval_start_date_time) - to_minutes(15 * back) AS window_start,
       {rounded_sum(places=3)} AS sum_kwh, count(*) AS n_intervals
FROM (
    SELECT * FROM {_MESSAGES} WHERE hour_start IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id, interval_start_date_time {_LATEST_FIRST}) = 1), range(4) b(back)
WHERE kwh IS NOT NULL GROUP BY ALL
"""

STREAM_LATEST_READING = f"""
WITH newest AS (
    SELECT meter_id, message_id, interval_start_date_time, net_consumption_kwh FROM {_MESSAGES}
    WHERE hour_start IS NOT NULL AND kwh IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id ORDER BY interval_start_date_time DESC, received_at DESC, message_id DESC) = 1)
SELECT * FROM (SELECT meter_id, max(received_at) AS last_received_at FROM meter_feed GROUP BY ALL)
LEFT JOIN newest USING (meter_id)
"""

STREAM_METER_SILENCES = """
SELECT meter_id, silent_from, silent_until, date_diff('microsecond', silent_from, ended) // 1000000 AS silent_seconds
FROM (
    SELECT meter_id, received_at AS silent_from,
           lead(received_at) OVER (PARTITION BY meter_id ORDER BY received_at) AS silent_until,
           coalesce(silent_until, (SELECT max(received_at) FROM meter_feed)) AS ended
    FROM (SELECT DISTINCT meter_id, received_at FROM meter_feed))
WHERE ended > silent_from + INTERVAL 60 MINUTE
"""

STREAM_USAGE_ALERTS = f"""
WITH levels AS (
    SELECT meter_id, list(kwh ORDER BY kwh)[(99 * count(*) + 99) // 100] AS high_kwh
    FROM {FINITE_READINGS} GROUP BY meter_id HAVING count(*) >= 168)
SELECT message_id, meter_id, interval_start_date_time, net_consumption_kwh, high_kwh
FROM {_MESSAGES} JOIN levels USING (meter_id) WHERE high_kwh > 0 AND 4 * kwh > 2 * high_kwh
"""
