"""DuckDB reference queries for the plans in ``quality``."""

from meterworks.plans.common_sql import (
    DAY,
    EXPORT_LINES,
    FINITE_READINGS,
    HOUR,
    KWH,
    READINGS,
    count_where,
    decimal,
    rounded,
    rounded_mean,
    rounded_sum,
)

CHECK_MISSING_DAYS = f"""
SELECT meter_id, interval_day, count(*) AS n_rows, count(*) - count(kwh) AS n_missing, count(kwh) = 0 AS all_missing
FROM {READINGS} GROUP BY ALL
"""

DEDUPE_READINGS = f"""
WITH moments AS (
    SELECT meter_id, interval_start_date_time,
           count(DISTINCT kwh) > if(any_value(hour_start) = TIMESTAMP '2020-11-01 01:00', 2, 1) AS conflicting
    FROM {READINGS} GROUP BY 1, 2)
SELECT meter_id, account_id, interval_start_date_time, kwh AS net_consumption_kwh, count(*) AS n_copies, conflicting
FROM {READINGS} JOIN moments USING (meter_id, interval_start_date_time) GROUP BY ALL
"""

STUCK_METER_RUNS = f"""
WITH hours AS (SELECT meter_id, hour_start, max(kwh) AS kwh FROM {FINITE_READINGS} GROUP BY ALL),
marked AS (
    SELECT *,
           coalesce(lag(kwh) OVER w = kwh AND lag(hour_start) OVER w + INTERVAL 1 HOUR = hour_start, false) AS goes_on
    FROM hours WINDOW w AS (PARTITION BY meter_id ORDER BY hour_start)),
numbered AS (SELECT *, sum(if(goes_on, 0, 1)) OVER (PARTITION BY meter_id ORDER BY hour_start) AS run FROM marked)
SELECT meter_id, min(hour_start) AS run_start, max(hour_start) AS run_end, count(*) AS n_hours, max(kwh) AS stuck_kwh
FROM numbered GROUP BY meter_id, run HAVING count(*) >= 6
"""

USAGE_SPIKES = f"""
WITH centred AS (
    SELECT *, median(kwh) OVER w AS median_kwh, count(*) OVER w AS n FROM {FINITE_READINGS}
    WINDOW w AS (PARTITION BY meter_id, hour(hour_start))),
spread AS (SELECT *, median(abs(kwh - median_kwh)) OVER (PARTITION BY meter_id, hour(hour_start)) AS mad FROM centred)
SELECT meter_id, interval_start_date_time, kwh AS net_consumption_kwh, median_kwh,
       0.6745 * (kwh - median_kwh) / mad AS score
FROM spread WHERE n >= 14 AND mad > 0 AND abs(score) > 10
"""

COPIED_DAYS = f"""
SELECT meter_id, interval_day,
       first(meter_id ORDER BY interval_day, meter_id) OVER copies AS first_meter_id,
       min(interval_day) OVER copies AS first_day,
       count(*) OVER copies AS n_days, count(DISTINCT meter_id) OVER copies AS n_meters
FROM (
    SELECT meter_id, interval_day, list(kwh + 0.0 ORDER BY hour_start) AS profile FROM {READINGS} GROUP BY ALL
    HAVING count(*) = 24 AND count(kwh) = 24 AND count(DISTINCT hour_start) = 24 AND min(kwh) < max(kwh))
WINDOW copies AS (PARTITION BY profile)
QUALIFY n_days > 1
"""

READING_GAPS = f"""
WITH hours AS (SELECT meter_id, hour_start, count(kwh) > 0 AS covered FROM {READINGS} GROUP BY ALL),
gaps AS (
    SELECT meter_id, lag(hour_start) OVER (PARTITION BY meter_id ORDER BY hour_start) + INTERVAL 1 HOUR AS gap_start,
           hour_start AS gap_end
    FROM hours WHERE covered QUALIFY gap_start < gap_end)
SELECT gaps.*, date_diff('hour', gap_start, gap_end) AS n_hours, count(hour_start) AS n_placeholder_hours
FROM gaps LEFT JOIN (SELECT * FROM hours WHERE NOT covered) placeholders
    ON placeholders.meter_id = gaps.meter_id AND hour_start >= gap_start AND hour_start < gap_end
GROUP BY ALL
"""

METER_COMPLETENESS = f"""
WITH period AS (
    SELECT CAST(unnest(generate_series(min({DAY}), max({DAY}), INTERVAL 1 DAY)) AS DATE) AS interval_day FROM readings),
due AS (
    SELECT meter_id, interval_day FROM meters JOIN period
    ON coalesce(interval_day >= connected_on, true) AND coalesce(interval_day < closed_on, true)),
covered AS (SELECT meter_id, interval_day, count(DISTINCT hour_start) AS n FROM {FINITE_READINGS} GROUP BY ALL)
SELECT meter_id, CAST(date_trunc('month', interval_day) AS DATE) AS month_start, 24 * count(*) AS expected_hours,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS covered_hours, covered_hours / expected_hours AS completeness
FROM due LEFT JOIN covered USING (meter_id, interval_day) GROUP BY 1, 2
"""

FEED_EXPORT_RECONCILIATION = f"""
WITH intervals AS (
    SELECT meter_id, {HOUR} AS hour_start, {KWH} AS kwh FROM meter_feed WHERE interval_start_date_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, interval_start_date_time ORDER BY received_at DESC, message_id DESC) = 1),
fed AS (SELECT meter_id, hour_start, sum({decimal("kwh")}) AS feed FROM intervals GROUP BY ALL HAVING count(kwh) = 4),
exported AS (
    SELECT meter_id, interval_start_date_time AS hour_start, {decimal("kwh")} AS export
    FROM {EXPORT_LINES} WHERE kwh IS NOT NULL AND interval_start_date_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, interval_start_date_time ORDER BY created_at DESC, export_id DESC, line_no DESC) = 1)
SELECT meter_id, CAST(hour_start AS DATE) AS interval_day, count(*) AS n_hours,
       {count_where("abs(feed - export) > 0.05")} AS n_mismatched,
       {rounded("sum(feed)", 3)} AS feed_kwh, {rounded("sum(export)", 3)} AS export_kwh
FROM fed JOIN exported USING (meter_id, hour_start) GROUP BY ALL
"""

INTERPOLATE_GAPS = f"""
WITH measured AS (SELECT meter_id, hour_start, avg(kwh) AS kwh FROM {FINITE_READINGS} GROUP BY ALL),
grid AS (
    SELECT meter_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM measured GROUP BY meter_id),
bracketed AS (
    SELECT grid.*, before.kwh AS kwh_before, after.kwh AS kwh_after,
           date_diff('hour', before.hour_start, grid.hour_start) AS step,
           date_diff('hour', before.hour_start, after.hour_start) AS span
    FROM grid
    ASOF JOIN measured before ON before.meter_id = grid.meter_id AND before.hour_start <= grid.hour_start
    ASOF JOIN measured after ON after.meter_id = grid.meter_id AND after.hour_start >= grid.hour_start),
filled AS (
    SELECT *, CASE WHEN span <= 7 THEN kwh_before + (kwh_after - kwh_before) * step / greatest(span, 1) END AS kwh
    FROM bracketed)
SELECT meter_id, hour_start AS interval_start_date_time, {rounded(decimal("kwh"), 6)} AS net_consumption_kwh,
       CASE WHEN span = 0 THEN 'measured' WHEN span <= 7 THEN 'interpolated' ELSE 'unfilled' END AS method
FROM filled
"""

IMPUTE_HOUR_PROFILE = f"""
SELECT meter_id, interval_start_date_time, coalesce(any_value(profile), any_value(overall)) AS estimate_kwh,
       CASE WHEN count(profile) > 0 THEN 'profile' WHEN count(overall) > 0 THEN 'meter' ELSE 'none' END AS basis
FROM (
    SELECT *, avg(kwh) OVER (PARTITION BY meter_id, hour(hour_start), isodow(interval_day) >= 6) AS profile,
           avg(kwh) OVER (PARTITION BY meter_id) AS overall
    FROM {READINGS})
GROUP BY 1, 2 HAVING count(kwh) = 0
"""

IMPUTED_DAILY_ROLLUPS = f"""
SELECT account_id, interval_day, count(filled) - count(kwh) AS n_imputed, {rounded_sum()} AS measured_kwh,
       {rounded_mean("filled")} AS avg_kwh, {rounded_sum("filled")} AS sum_kwh
FROM (SELECT *, coalesce(kwh, avg(kwh) OVER (PARTITION BY meter_id)) AS filled FROM {READINGS})
GROUP BY ALL
"""
