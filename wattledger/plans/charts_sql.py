"""DuckDB reference queries for the ``charts`` jobs."""

from wattledger.plans.shared_sql import WEEKDAYS, utc

_RECENT = f"""recent AS (
    SELECT *, {utc("ts_time")} AS clock, (isodow(clock) - 1)::INT AS weekday_no, hour(clock)::INT AS hour_of_day,
           CASE WHEN isfinite(consumption_kwh) THEN consumption_kwh END AS kwh
    FROM consumption_lake WHERE ts_time >= TIMESTAMPTZ '2026-01-16 00:00:00+00')"""

RECENT_HOURS_SCAN = f"""
WITH {_RECENT} SELECT meter_id, ts_time, consumption_kwh, price_cents_per_kwh, cost_euros FROM recent
"""

CHART_DAILY_CONSUMPTION = f"""
WITH {_RECENT}
SELECT meter_id, clock::DATE AS cal_date, count(*) AS n_rows, coalesce(sum(kwh), 0) AS consumption_kwh
FROM recent GROUP BY ALL
"""

CHART_HOURLY_PATTERN = f"""
WITH {_RECENT} SELECT meter_id, hour_of_day, count(kwh) AS n_values, avg(kwh) AS mean_kwh FROM recent GROUP BY ALL
"""

CHART_PRICE_VS_CONSUMPTION = f"""
WITH {_RECENT}
SELECT meter_id, price_cents_per_kwh, consumption_kwh FROM recent
WHERE isfinite(price_cents_per_kwh) AND isfinite(consumption_kwh)
"""

_HOUR_COLUMNS = ", ".join(
    f"avg(kwh) FILTER (hour_of_day = {hour}) AS h{hour:02d}" for hour in range(24)
)

CHART_WEEK_PIVOT = f"""
WITH {_RECENT}, {WEEKDAYS},
grid AS (SELECT meter_id, unnest(range(7))::INT AS weekday_no FROM (SELECT DISTINCT meter_id FROM recent))
SELECT meter_id, weekday_no, weekday_name, {_HOUR_COLUMNS}
FROM grid JOIN weekdays USING (weekday_no) LEFT JOIN recent USING (meter_id, weekday_no) GROUP BY ALL
"""

HEATMAP_COLOUR_BOUNDS = f"""
WITH {_RECENT},
cells AS (SELECT meter_id, weekday_no, hour_of_day, avg(kwh) AS mean FROM recent WHERE kwh IS NOT NULL GROUP BY ALL)
SELECT meter_id, count(*) AS n_cells, quantile_cont(mean, 0.02) AS low_kwh, quantile_cont(mean, 0.98) AS high_kwh
FROM cells GROUP BY ALL
"""
