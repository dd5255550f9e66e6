"""DuckDB batch queries that compute the final state of the ``feed_monitors`` streams."""

from wattledger.plans.shared_sql import CURRENT_READINGS, local_to_instant, utc

DAILY_TOTALS = f"""
WITH {CURRENT_READINGS}
SELECT *, sum(energy_kwh) OVER (
    PARTITION BY meter_id, data_type, date_trunc('month', cal_date) ORDER BY cal_date) AS month_to_date_kwh
FROM (SELECT meter_id, data_type, ts_local::DATE AS cal_date, count(*) AS n_readings, sum(wh / 1000) AS energy_kwh,
             max(wh / 1000) AS peak_kwh
      FROM current_readings GROUP BY ALL)
"""

DELIVERY_DELAYS = f"""
WITH delays AS (
    SELECT DISTINCT reading_id, {utc("received_at")}::DATE AS received_date,
           CASE WHEN isfinite(wh)
                THEN (epoch_us(received_at) - epoch_us({local_to_instant("ts_local")})) / 3600e6 END AS delay
    FROM meter_readings)
SELECT received_date, count(*) AS n_readings, count(*) - count(delay) AS n_unusable,
       count(*) FILTER (delay > 48) AS n_late, max(delay) AS max_delay_hours
FROM delays GROUP BY ALL
"""

SILENT_METERS = """
SELECT meter_id, received_at AS silent_from,
       lead(received_at) OVER (PARTITION BY meter_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT meter_id, received_at FROM meter_readings)
QUALIFY epoch_us(coalesce(resumed_at, max(received_at) OVER ())) - epoch_us(received_at) > 36 * 3600e6
"""
