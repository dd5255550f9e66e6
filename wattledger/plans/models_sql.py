"""DuckDB reference queries for the ``models`` jobs that have exact results."""

from wattledger.plans.shared_sql import HOURS

_PASSES = ",\n".join(
    f"""levels_{n} AS MATERIALIZED (
    SELECT meter_id, sum(used) / sum(factor) AS meter_level FROM kept JOIN factors_{n - 1} USING (cal_date) GROUP BY 1),
factors_{n} AS MATERIALIZED (
    SELECT cal_date, sum(used) / sum(meter_level) AS factor FROM kept JOIN levels_{n} USING (meter_id) GROUP BY 1)"""
    for n in range(1, 11)
)

SEASONAL_USAGE_LEVELS = f"""
WITH {HOURS},
kept AS MATERIALIZED (SELECT meter_id, cal_date, 24 * avg(kwh) AS used FROM hours GROUP BY ALL HAVING used > 1e-9),
factors_0 AS (SELECT DISTINCT cal_date, 1::DOUBLE AS factor FROM kept),
{_PASSES}
SELECT meter_id, count(*) AS n_days, avg(used) AS mean_daily_kwh,
       365 * any_value(meter_level) * (SELECT avg(factor) FROM (FROM factors_10 ORDER BY cal_date DESC LIMIT 365))
           AS estimated_annual_kwh
FROM kept JOIN levels_10 USING (meter_id) GROUP BY meter_id
"""

PRICE_SENSITIVITY = f"""
WITH {HOURS}
SELECT meter_id, cal_year, count(*) AS n_hours,
       CASE WHEN count(DISTINCT price) = 1 THEN NULL WHEN count(DISTINCT kwh) = 1 THEN 0
            ELSE regr_slope(kwh, price) END AS slope,
       CASE WHEN count(DISTINCT price) > 1 THEN regr_intercept(kwh, price) END AS intercept,
       CASE WHEN count(DISTINCT price) > 1 AND count(DISTINCT kwh) > 1 THEN corr(kwh, price) END AS correlation
FROM hours GROUP BY ALL
"""

USAGE_ANOMALIES = f"""
WITH {HOURS},
centred AS (
    SELECT *, median(kwh) OVER (PARTITION BY meter_id, cal_month, hour_of_day) AS typical_kwh FROM hours)
SELECT meter_id, ts_utc, consumption_kwh, typical_kwh, median(abs(kwh - typical_kwh)) OVER alike AS spread_kwh,
       CASE WHEN kwh > typical_kwh THEN 'high' ELSE 'low' END AS direction
FROM centred WINDOW alike AS (PARTITION BY meter_id, cal_month, hour_of_day)
QUALIFY count(*) OVER alike >= 14 AND spread_kwh > 1e-9 AND abs(kwh - typical_kwh) - 6 * spread_kwh > 1e-9
"""

HEATING_SIGNATURE = f"""
WITH {HOURS},
measured AS (
    SELECT * FROM outdoor_temperatures WHERE cal_date IS NOT NULL AND isfinite(temperature_c)
    QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY published_at DESC, observation_id DESC) = 1),
weathered AS (
    SELECT meter_id, daily_kwh, greatest(17 - temperature_c, 0) AS cold
    FROM (SELECT meter_id, cal_date, 24 * avg(kwh) AS daily_kwh FROM hours GROUP BY ALL) d
    ASOF LEFT JOIN measured m ON d.cal_date >= m.cal_date)
SELECT meter_id, count(*) AS n_days, sum(cold) AS degree_days,
       CASE WHEN min(cold) < max(cold) THEN regr_intercept(daily_kwh, cold) END AS base_daily_kwh,
       CASE WHEN min(cold) < max(cold) THEN regr_slope(daily_kwh, cold) END AS kwh_per_degree_day
FROM weathered GROUP BY meter_id
"""
