"""DuckDB reference queries for the ``lake`` jobs."""

from wattledger.plans.shared_sql import FILE_LINES, FINITE_AMOUNTS, utc

LAKE_APPEND_UPLOAD = f"""
WITH {FILE_LINES}
SELECT meter_id, ts_time, consumption_kwh, price_cents_per_kwh, cost_euros, loaded_at FROM consumption_lake
UNION ALL
SELECT meter_id, ts_utc, consumption_kwh, price_cents_per_kwh, cost_euros, modified_at FROM sound_lines
"""

LAKE_COMPACTION = f"""
SELECT *, count(*) OVER (PARTITION BY meter_id, ts_time) AS n_copies
FROM consumption_lake WHERE ts_time IS NOT NULL AND {FINITE_AMOUNTS}
QUALIFY row_number() OVER (
    PARTITION BY meter_id, ts_time
    ORDER BY loaded_at DESC, consumption_kwh DESC, price_cents_per_kwh DESC, cost_euros DESC) = 1
"""

STORE_LAKE_RECONCILIATION = f"""
WITH newest AS (
    SELECT *, ts_time AS ts_utc, count(*) OVER (PARTITION BY meter_id, ts_time) AS n_copies,
           {FINITE_AMOUNTS} AS is_finite
    FROM consumption_lake WHERE ts_time IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY meter_id, ts_time)),
compared AS (
    SELECT meter_id, ts_utc, count(s.customer_id) > 0 AS in_store, coalesce(max(n_copies), 0) AS n_lake,
           bool_and(coalesce(is_finite AND l.consumption_kwh = s.consumption_kwh AND l.cost_euros = s.cost_euros
                             AND l.price_cents_per_kwh = s.price_cents_per_kwh, false)) AS is_equal
    FROM consumption_data s FULL JOIN newest l USING (meter_id, ts_utc) GROUP BY ALL)
SELECT meter_id, strftime({utc("ts_utc")}, '%Y-%m') AS cal_month, count(*) FILTER (is_equal) AS n_equal,
       count(*) FILTER (in_store AND n_lake > 0 AND NOT is_equal) AS n_different,
       count(*) FILTER (n_lake = 0) AS n_only_store, count(*) FILTER (NOT in_store) AS n_only_lake,
       sum(greatest(n_lake - 1, 0))::BIGINT AS n_extra_copies
FROM compared GROUP BY ALL
"""

UPLOAD_SUMMARY = f"""
SELECT {utc("loaded_at")}::DATE AS load_date, count(*) AS n_rows, count(DISTINCT meter_id) AS n_meters,
       min(ts_time) AS first_ts, max(ts_time) AS last_ts
FROM consumption_lake GROUP BY ALL
"""
