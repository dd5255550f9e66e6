"""DuckDB reference queries for the ``reports`` jobs."""

from wattledger.plans.shared_sql import FILE_LINES, INTERVALS, local

ANNUAL_REPORT = f"""
WITH {FILE_LINES}
SELECT *, 100 * spot_cost_euros / nullif(consumption_kwh, 0) AS effective_price,
       consumption_kwh * mean_price / 100 AS cost_at_mean_price, consumption_kwh * 8.5 / 100 AS fixed_cost_euros,
       fixed_cost_euros - spot_cost_euros AS savings_euros,
       100 * savings_euros / nullif(fixed_cost_euros, 0) AS savings_percent,
       CASE WHEN savings_euros > 1e-9 THEN 'spot' ELSE 'fixed' END AS verdict
FROM (SELECT file_id, meter_id, count(*) AS n_hours, sum(consumption_kwh) AS consumption_kwh,
             sum(cost_euros) AS spot_cost_euros, avg(price_cents_per_kwh) AS mean_price
      FROM sound_lines GROUP BY ALL)
"""

MONTHLY_REPORT = f"""
WITH {FILE_LINES}
SELECT *, 100 * spot_cost_euros / nullif(consumption_kwh, 0) AS effective_price,
       consumption_kwh * 8.5 / 100 AS fixed_cost_euros, fixed_cost_euros - spot_cost_euros AS savings_euros,
       CASE WHEN 8.5 - effective_price > 1e-9 THEN '▼' WHEN effective_price IS NOT NULL THEN '▲' END AS trend
FROM (SELECT file_id, line_text[:7] AS cal_month, meter_id, count(*) AS n_hours,
             sum(consumption_kwh) AS consumption_kwh, sum(cost_euros) AS spot_cost_euros
      FROM sound_lines GROUP BY ALL)
"""

MONTHLY_REPORT_EXTENDED = f"""
WITH {FILE_LINES},
whole_files AS (SELECT file_id, avg(price_cents_per_kwh) AS year_mean_price FROM sound_lines GROUP BY ALL),
file_months AS (
    SELECT file_id, line_text[:7] AS cal_month, meter_id, count(DISTINCT line_text[:10]) AS n_days,
           sum(consumption_kwh) AS consumption_kwh, sum(cost_euros) AS spot_cost_euros,
           avg(price_cents_per_kwh) AS mean_price
    FROM sound_lines GROUP BY ALL)
SELECT file_id, cal_month, meter_id, n_days, consumption_kwh, spot_cost_euros,
       consumption_kwh / n_days AS mean_daily_kwh, mean_price, year_mean_price,
       consumption_kwh * year_mean_price / 100 AS cost_at_year_mean,
       CASE WHEN 8.5 - mean_price > 1e-9 THEN '▼' ELSE '▲' END AS trend
FROM file_months JOIN whole_files USING (file_id)
"""

CURRENT_PRICE_LOOKUP = f"""
WITH {INTERVALS},
lists AS (SELECT fetched_at, max(doc_id) AS doc_id FROM interval_lists GROUP BY ALL),
asked AS (
    SELECT r.*, l.doc_id FROM (SELECT DISTINCT request_id, asked_at FROM price_requests) r
    ASOF LEFT JOIN lists l ON r.asked_at >= l.fetched_at)
SELECT request_id, {local("asked_at")} AS asked_local,
       CASE epoch_us(asked_local) - epoch_us(asked_at)
            WHEN 10800000000 THEN 'EEST' WHEN 7200000000 THEN 'EET' END AS zone_name,
       a.doc_id, price_cents_per_kwh
FROM asked a LEFT JOIN intervals i ON i.doc_id = a.doc_id AND start_ts <= asked_at AND asked_at < end_ts
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY entry_pos) = 1
"""
