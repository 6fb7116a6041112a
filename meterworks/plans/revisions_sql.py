"""DuckDB SQL equivalents of the plans in ``revisions``."""

from meterworks.plans.common_sql import DAY, KWH, READINGS, rounded_mean, rounded_sum

LATEST_REVISIONS = f"""
SELECT * REPLACE ({KWH} AS net_consumption_kwh) FROM reading_revisions
QUALIFY row_number() OVER (
    PARTITION BY meter_id, interval_start_date_time ORDER BY issued_at DESC, revision_id DESC) = 1
"""

APPLY_REVISIONS = f"""
WITH winners AS ({LATEST_REVISIONS})
SELECT meter_id, interval_start_date_time, kwh AS net_consumption_kwh, CAST(NULL AS BIGINT) AS revision_id
FROM {READINGS} ANTI JOIN winners USING (meter_id, interval_start_date_time)
UNION ALL
SELECT meter_id, interval_start_date_time, net_consumption_kwh, revision_id FROM winners WHERE NOT withdrawn
"""

UPDATE_ROLLUPS_INCREMENTALLY = f"""
WITH old AS (SELECT meter_id, interval_day, {rounded_sum()} AS old_sum_kwh FROM {READINGS} GROUP BY ALL),
new AS (
    SELECT meter_id, {DAY} AS interval_day, {rounded_mean("net_consumption_kwh")} AS avg_kwh,
           {rounded_sum("net_consumption_kwh")} AS sum_kwh, count(*) AS n
    FROM ({APPLY_REVISIONS}) GROUP BY ALL)
SELECT meter_id, interval_day, old_sum_kwh, avg_kwh, sum_kwh, coalesce(n, 0) AS n_rows
FROM (SELECT DISTINCT meter_id, {DAY} AS interval_day FROM reading_revisions)
LEFT JOIN old USING (meter_id, interval_day) LEFT JOIN new USING (meter_id, interval_day)
"""

REVISION_HISTORY = f"""
SELECT revision_id, meter_id, interval_start_date_time, CAST(row_number() OVER w AS INTEGER) AS version_no,
       if(withdrawn, NULL, {KWH}) AS net_consumption_kwh, withdrawn, issued_at AS valid_from,
       lead(issued_at) OVER w AS valid_to, lead(revision_id) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT ON (revision_id) * FROM reading_revisions)
WINDOW w AS (PARTITION BY meter_id, interval_start_date_time ORDER BY issued_at, revision_id)
"""
