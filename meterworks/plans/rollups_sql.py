"""DuckDB SQL equivalents of the plans in ``rollups``."""

from meterworks.plans.common_sql import (
    FINITE_READINGS,
    HOUR,
    KWH,
    READINGS,
    count_where,
    decimal,
    label,
    rounded,
    rounded_mean,
    rounded_sum,
)

DAILY_AVG_KWH = (
    f"SELECT interval_day, {rounded_mean()} AS avg_kwh FROM {READINGS} GROUP BY ALL"
)

DAILY_SUM_KWH = (
    f"SELECT interval_day, {rounded_sum()} AS sum_kwh FROM {READINGS} GROUP BY ALL"
)

REFRESH_ROLLUPS = f"""
SELECT meter_id, interval_day, {rounded_mean()} AS avg_kwh, {rounded_sum()} AS sum_kwh FROM {READINGS} GROUP BY ALL
"""

SCAN_TABLE = "SELECT meter_id, account_id, interval_start_date_time, net_consumption_kwh FROM readings"

OVERWRITE_RESULT = f"SELECT account_id, interval_day, {rounded_sum()} AS sum_kwh FROM {READINGS} GROUP BY ALL"

PREVIEW = f"""
SELECT interval_day, count(*) AS n_rows, {rounded_mean()} AS avg_kwh, {rounded_sum()} AS sum_kwh
FROM {READINGS} GROUP BY ALL ORDER BY interval_day LIMIT 20
"""

TO_INTERVAL_DAY = (
    f"SELECT meter_id, interval_start_date_time, interval_day FROM {READINGS}"
)

ROUND_KWH = f"SELECT message_id, {KWH} AS net_consumption_kwh, {rounded(decimal(KWH))} AS rounded_kwh FROM meter_feed"

SQL_OVER_READINGS = f"""
SELECT account_id, CAST(date_trunc('week', interval_day) AS DATE) AS week_start,
       count(DISTINCT meter_id) FILTER (WHERE kwh IS NOT NULL) AS n_meters,
       count(DISTINCT interval_day) FILTER (WHERE kwh IS NOT NULL) AS n_days,
       {rounded_sum()} AS sum_kwh, {rounded_mean()} AS avg_kwh
FROM {READINGS} GROUP BY ALL
"""

HOURLY_KWH = f"""
SELECT meter_id, hour_start AS interval_start_date_time,
       {rounded_sum(places=3)} AS net_consumption_kwh, count(kwh) AS n_intervals
FROM (
    SELECT meter_id, {HOUR} AS hour_start, {KWH} AS kwh FROM meter_feed WHERE interval_start_date_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, interval_start_date_time ORDER BY received_at DESC, message_id DESC) = 1)
GROUP BY ALL
"""

DAILY_USAGE_SERIES = f"""
SELECT account_id, interval_day,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY interval_day) AS INTEGER) AS point_no, sum_kwh
FROM ({OVERWRITE_RESULT})
"""

ROLLING_DAILY_USAGE = f"""
WITH days AS ({REFRESH_ROLLUPS})
SELECT today.meter_id, today.interval_day, today.sum_kwh,
       count(other.sum_kwh) AS n_days_7, avg(other.sum_kwh) AS mean_7_kwh,
       {rounded(f"any_value({decimal('today.sum_kwh')} - {decimal('earlier.sum_kwh')})")} AS week_change_kwh
FROM days today
JOIN days other ON other.meter_id = today.meter_id AND today.interval_day - other.interval_day BETWEEN 0 AND 6
LEFT JOIN days earlier ON earlier.meter_id = today.meter_id AND earlier.interval_day = today.interval_day - 7
GROUP BY 1, 2, 3
"""

DAILY_HOUR_MATRIX = f"""
WITH sums AS (
    SELECT meter_id, interval_day, hour(hour_start) AS hour, {rounded_sum()} AS kwh FROM {READINGS} GROUP BY ALL),
grid AS (SELECT *, unnest(range(24)) AS hour FROM (SELECT DISTINCT meter_id, interval_day FROM sums))
SELECT meter_id, interval_day, list(kwh ORDER BY hour) AS hour_kwh, CAST(count(kwh) AS INTEGER) AS n_hours,
       CAST(first(hour ORDER BY kwh DESC, hour) FILTER (WHERE kwh IS NOT NULL) AS INTEGER) AS peak_hour
FROM grid LEFT JOIN sums USING (meter_id, interval_day, hour) GROUP BY ALL
"""

HOURLY_LOAD_PROFILE = f"""
SELECT meter_id, if(isodow(interval_day) >= 6, 'weekend', 'weekday') AS day_kind,
       CAST(hour(hour_start) AS INTEGER) AS hour_of_day,
       count(*) AS n_readings, avg(kwh) AS avg_kwh, min(kwh) AS min_kwh, max(kwh) AS max_kwh
FROM {FINITE_READINGS} GROUP BY ALL
"""

MONTHLY_USAGE_CUBE = f"""
SELECT coalesce(c, 'ALL') AS city, coalesce(p, 'ALL') AS premise_type, coalesce(m, 'ALL') AS usage_month,
       count(DISTINCT meter_id) AS n_meters, count(*) AS n_readings,
       {rounded_sum()} AS sum_kwh, {rounded_mean()} AS avg_kwh
FROM (
    SELECT meter_id, kwh, coalesce({label("city")}, 'unknown') AS c, coalesce({label("premise_type")}, 'unknown') AS p,
           strftime(month_start, '%Y-%m') AS m
    FROM {FINITE_READINGS} LEFT JOIN meters USING (meter_id))
GROUP BY CUBE (c, p, m) HAVING count(*) > 0
"""

NET_EXPORT_SUMMARY = f"""
SELECT meter_id, month_start, {rounded_sum("greatest(kwh, 0)")} AS drawn_kwh,
       {rounded_sum("greatest(-kwh, 0)")} AS returned_kwh, {rounded_sum()} AS net_kwh,
       {count_where("kwh < 0")} AS n_negative, count(DISTINCT interval_day) FILTER (WHERE sum_kwh < 0) AS n_surplus_days
FROM {FINITE_READINGS} JOIN ({REFRESH_ROLLUPS}) USING (meter_id, interval_day)
GROUP BY ALL HAVING min(kwh) < 0
"""

TOP_METERS_PER_ACCOUNT = f"""
SELECT account_id, month_start,
       CAST(row_number() OVER (account ORDER BY sum_kwh DESC, meter_id) AS INTEGER) AS place, meter_id, sum_kwh,
       CASE WHEN sum({decimal("sum_kwh")}) OVER account > 0 THEN sum_kwh / sum(sum_kwh) OVER account END AS share
FROM (SELECT account_id, month_start, meter_id, {rounded_sum()} AS sum_kwh FROM {FINITE_READINGS} GROUP BY ALL)
WINDOW account AS (PARTITION BY account_id, month_start)
QUALIFY place <= 3
"""
