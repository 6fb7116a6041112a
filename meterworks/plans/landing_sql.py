"""DuckDB reference queries for the plans in ``landing``."""

from meterworks.plans.common_sql import (
    ACCEPTED_OBJECTS,
    DAY,
    IS_PARQUET,
    KWH,
    rounded_mean,
    rounded_sum,
)

_LANDING_COLUMNS = (
    "meter_id, object_name, interval_start_date_time, net_consumption_kwh"
)
_IS_HISTORY = "contains(object_name, '-')"

SCAN_LANDING = f"""
SELECT meter_id, object_name, uploaded_at, interval_start_date_time, {KWH} AS net_consumption_kwh
FROM landing_rows WHERE {IS_PARQUET}
"""

LAND_DAY = f"SELECT {_LANDING_COLUMNS} FROM ({SCAN_LANDING}) WHERE NOT {_IS_HISTORY}"

LAND_RANGE = f"SELECT {_LANDING_COLUMNS} FROM ({SCAN_LANDING}) WHERE {_IS_HISTORY}"

UNION_HISTORY_DAILY = f"""
SELECT meter_id, if({_IS_HISTORY}, 'history', 'daily') AS source, interval_start_date_time, net_consumption_kwh
FROM ({SCAN_LANDING})
"""

RELOAD_STAGING = f"SELECT meter_id, interval_start_date_time, net_consumption_kwh FROM {ACCEPTED_OBJECTS}"

LANDING_TO_DASHBOARD = f"""
SELECT account_id, interval_day,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY interval_day) AS INTEGER) AS point_no,
       count(*) AS n_rows, {rounded_mean()} AS avg_kwh, {rounded_sum()} AS sum_kwh
FROM (
    SELECT account_id, {DAY} AS interval_day, net_consumption_kwh AS kwh
    FROM {ACCEPTED_OBJECTS} JOIN meters USING (meter_id))
GROUP BY account_id, interval_day
"""

ENFORCE_SCHEMA = """
SELECT meter_id, object_name, count(*) AS n_rows, count(*) - count(interval_start_date_time) AS n_bad_rows,
       if(n_bad_rows > 0, 'interval_start_date_time', NULL) AS null_column, n_bad_rows = 0 AS conforms
FROM landing_rows GROUP BY meter_id, object_name
"""

COLUMN_MEAN = """
SELECT meter_id, object_name, avg(net_consumption_kwh) AS mean_kwh FROM landing_rows
WHERE isfinite(net_consumption_kwh) GROUP BY ALL
"""

IMPUTE_MEAN = f"""
SELECT meter_id, object_name, interval_start_date_time, coalesce(kwh, batch_mean) AS net_consumption_kwh, batch_mean,
       kwh IS NULL AND batch_mean IS NOT NULL AS imputed
FROM (SELECT *, {KWH} AS kwh, avg({KWH}) OVER (PARTITION BY meter_id, object_name) AS batch_mean FROM landing_rows)
"""

LANDING_OVERLAP_AUDIT = f"""
SELECT meter_id, interval_day, count(DISTINCT object_name) AS n_objects, count(*) AS n_rows, latest_object,
       {rounded_sum("net_consumption_kwh")} AS loaded_kwh,
       {rounded_sum("if(object_name = latest_object, net_consumption_kwh, NULL)")} AS latest_kwh
FROM (
    SELECT *, {DAY} AS interval_day, first_value(object_name) OVER (
        PARTITION BY meter_id, {DAY} ORDER BY uploaded_at DESC, object_name DESC) AS latest_object
    FROM ({SCAN_LANDING}) WHERE interval_start_date_time IS NOT NULL)
GROUP BY ALL HAVING n_objects > 1
"""

PUBLISH_TO_LAKE = f"""
SELECT meter_id, {DAY} AS interval_day, object_name, interval_start_date_time, net_consumption_kwh
FROM (SELECT *, max(uploaded_at) OVER (PARTITION BY meter_id, object_name) AS upload FROM {ACCEPTED_OBJECTS})
QUALIFY rank() OVER (PARTITION BY meter_id, {DAY} ORDER BY upload DESC, object_name DESC) = 1
"""

COMPACT_LANDING = f"""
SELECT coalesce(strftime(interval_start_date_time, '%Y-%m'), 'unknown') AS landing_month, count(*) AS n_rows,
       count(DISTINCT meter_id) AS n_meters, count(DISTINCT (meter_id, object_name)) AS n_objects,
       count(*) - count(net_consumption_kwh) AS n_missing, {rounded_sum("net_consumption_kwh")} AS sum_kwh
FROM ({SCAN_LANDING}) GROUP BY ALL
"""
