"""DuckDB reference queries for the plans in ``demand``."""

from meterworks.plans.common_sql import (
    FINITE_READINGS,
    decimal,
    label,
    rounded,
    rounded_mean,
    rounded_sum,
)

_ACCOUNT_LOADS = f"""(
    SELECT account_id, month_start, hour_start, {rounded_sum()} AS load_kwh
    FROM (SELECT account_id, meter_id, month_start, hour_start, max(kwh) AS kwh FROM {FINITE_READINGS} GROUP BY ALL)
    GROUP BY ALL)"""

ACCOUNT_MONTH_TO_DATE = f"""
SELECT account_id, hour_start, {rounded("total")} AS hour_kwh,
       {rounded("sum(total) OVER (PARTITION BY account_id, month_start ORDER BY hour_start)")} AS month_to_date_kwh
FROM (SELECT account_id, month_start, hour_start, sum({decimal("kwh")}) AS total FROM {FINITE_READINGS} GROUP BY ALL)
"""

ACCOUNT_PEAK_DEMAND = f"""
WITH meter_peaks AS (
    SELECT account_id, month_start, {rounded_sum()} AS meter_peaks_kwh
    FROM (SELECT account_id, meter_id, month_start, max(kwh) AS kwh FROM {FINITE_READINGS} GROUP BY ALL) GROUP BY ALL)
SELECT account_id, month_start, max(load_kwh) AS peak_kwh,
       first(hour_start ORDER BY load_kwh DESC, hour_start) AS peak_hour, meter_peaks_kwh,
       CASE WHEN max(load_kwh) > 0 THEN avg(load_kwh) / max(load_kwh) END AS load_factor
FROM {_ACCOUNT_LOADS} JOIN meter_peaks USING (account_id, month_start) GROUP BY ALL
"""

SYSTEM_PEAK_CONTRIBUTION = f"""
WITH peaks AS (
    SELECT *, CAST(row_number() OVER (ORDER BY system_kwh DESC, hour_start) AS INTEGER) AS place
    FROM (SELECT hour_start, {rounded_sum("load_kwh")} AS system_kwh FROM {_ACCOUNT_LOADS} GROUP BY ALL) QUALIFY place <= 10)
SELECT place, account_id, hour_start, system_kwh, load_kwh AS account_kwh,
       CASE WHEN system_kwh > 0 THEN load_kwh / system_kwh END AS share
FROM {_ACCOUNT_LOADS} JOIN peaks USING (hour_start)
"""

LOAD_DURATION_CURVE = f"""
SELECT account_id, CAST(pct AS INTEGER) AS pct, len(loads) AS n_hours,
       loads[greatest((pct * len(loads) + 99) // 100, 1)] AS load_kwh
FROM (SELECT account_id, list(load_kwh ORDER BY load_kwh DESC) AS loads FROM {_ACCOUNT_LOADS} GROUP BY ALL),
     range(0, 101, 5) p(pct)
"""

METER_BASELOAD = f"""
SELECT meter_id, month_start, count(*) AS n_readings, round(quantile_cont(kwh, 0.05), 6) AS baseload_kwh,
       round(quantile_cont(kwh, 0.5), 6) AS median_kwh, round(quantile_cont(kwh, 0.95), 6) AS high_kwh
FROM {FINITE_READINGS} GROUP BY ALL
"""

ACCOUNT_HIGH_READINGS = f"""
WITH thresholds AS (
    SELECT account_id, list(kwh ORDER BY kwh)[(99 * count(*) + 99) // 100] AS threshold_kwh
    FROM {FINITE_READINGS} GROUP BY account_id)
SELECT account_id, meter_id, interval_start_date_time, kwh AS net_consumption_kwh, threshold_kwh
FROM {FINITE_READINGS} JOIN thresholds USING (account_id) WHERE kwh > threshold_kwh
"""

PEER_USAGE_RANK = f"""
SELECT *, count(*) OVER peers AS n_peers,
       (rank() OVER (peers ORDER BY avg_kwh) - 1) / nullif(count(*) OVER peers - 1, 0) AS share_below,
       median(avg_kwh) OVER peers AS peer_median_kwh
FROM (
    SELECT meter_id, month_start, {label("city")} AS city, {label("premise_type")} AS premise_type,
           {rounded_mean(places=4)} AS avg_kwh
    FROM {FINITE_READINGS} JOIN meters USING (meter_id) GROUP BY 1, 2, 3, 4 HAVING count(*) >= 168)
WHERE city IS NOT NULL AND premise_type IS NOT NULL
WINDOW peers AS (PARTITION BY month_start, city, premise_type)
"""

METER_LINEAGE = f"""
WITH RECURSIVE walks AS (
    SELECT meter_id, meter_id AS reached, replaces_meter_id AS next_id, [meter_id] AS path, false AS looped FROM meters
    UNION ALL
    SELECT walks.meter_id, meters.meter_id, meters.replaces_meter_id, list_append(path, meters.meter_id),
           list_contains(path, meters.meter_id)
    FROM walks JOIN meters ON meters.meter_id = walks.next_id WHERE NOT looped),
totals AS (SELECT meter_id AS reached, sum({decimal("kwh")}) AS total FROM {FINITE_READINGS} GROUP BY ALL)
SELECT meter_id,
       if(bool_or(looped), NULL, arg_max(reached, len(path))) AS origin_meter_id,
       if(bool_or(looped), NULL, CAST(count(*) - 1 AS INTEGER)) AS n_predecessors,
       if(bool_or(looped), NULL, {rounded("sum(total)")}) AS lineage_kwh,
       bool_or(looped) AS in_loop
FROM walks LEFT JOIN totals USING (reached) GROUP BY meter_id
"""
