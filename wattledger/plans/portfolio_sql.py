"""DuckDB reference queries for the ``portfolio`` jobs."""

from wattledger.plans.shared_sql import CURRENT_PRICES, CURRENT_READINGS, HOURS, LOGINS

_HOURS_WITH_TERMS = f"""{HOURS},
terms AS (
    SELECT * FROM customer_settings
    QUALIFY row_number() OVER (PARTITION BY customer_id, saved_at ORDER BY setting_id DESC) = 1),
hours_on_terms AS (
    SELECT h.*, CASE WHEN isfinite(spot_margin) THEN spot_margin ELSE 0.6 END AS margin,
           CASE WHEN isfinite(fixed_price) THEN fixed_price ELSE 8.5 END AS offer
    FROM hours h ASOF LEFT JOIN terms t ON h.customer_id = t.customer_id AND h.ts_utc >= t.saved_at)"""

CUSTOMER_CONTRACT_COMPARISON = f"""
WITH {_HOURS_WITH_TERMS}
SELECT customer_id, cal_month, count(DISTINCT meter_id) AS n_meters, sum(kwh) AS consumption_kwh,
       sum(kwh * (price + margin) / 100) AS spot_cost_euros, sum(kwh * offer / 100) AS fixed_cost_euros,
       fixed_cost_euros - spot_cost_euros AS savings_euros,
       CASE WHEN savings_euros > 1e-9 THEN 'spot' ELSE 'fixed' END AS verdict
FROM hours_on_terms GROUP BY customer_id, cal_month
"""

MARGIN_AUDIT = f"""
WITH {_HOURS_WITH_TERMS}
SELECT customer_id, cal_month, sum(kwh) AS consumption_kwh, sum(cost) AS stored_cost_euros,
       sum(kwh * (price + margin) / 100) AS agreed_cost_euros, stored_cost_euros - agreed_cost_euros AS excess_euros,
       sum(100 * cost - kwh * price) / nullif(sum(kwh), 0) AS stored_margin,
       sum(kwh * margin) / nullif(sum(kwh), 0) AS agreed_margin
FROM hours_on_terms GROUP BY customer_id, cal_month
"""

PRODUCTION_VALUE = f"""
WITH {CURRENT_READINGS}, {CURRENT_PRICES},
produced AS (
    SELECT meter_id, strftime(ts_local, '%Y-%m') AS cal_month, wh, price_cents_per_kwh AS price
    FROM current_readings LEFT JOIN current_prices USING (ts_local) WHERE data_type = 'production')
SELECT meter_id, cal_month, sum(wh) / 1000 AS production_kwh,
       coalesce(sum(wh) FILTER (price IS NULL), 0) / 1000 AS unpriced_kwh,
       coalesce(sum(wh * price), 0) / 100000 AS value_euros,
       sum(wh * price) / nullif(sum(wh) FILTER (price IS NOT NULL), 0) AS captured_price,
       captured_price / nullif(avg(price), 0) AS capture_rate
FROM produced GROUP BY meter_id, cal_month
"""

FIXED_PRICE_SWEEP = f"""
WITH {HOURS},
offered AS (
    SELECT *, unnest(range(10, 25)) / 2 AS fixed_price
    FROM (SELECT meter_id, cal_year, sum(kwh) AS kwh, sum(cost) AS cost FROM hours GROUP BY ALL))
SELECT cal_year, fixed_price, count(*) AS n_meters, count(*) FILTER (savings > 1e-9) AS n_spot_cheaper,
       coalesce(sum(savings) FILTER (savings > 1e-9), 0) AS winners_savings_euros, sum(savings) AS net_savings_euros
FROM (SELECT *, kwh * fixed_price / 100 - cost AS savings FROM offered) GROUP BY ALL
"""

SAVINGS_RANKING = f"""
WITH {HOURS},
savings AS (
    SELECT cal_month, meter_id, round(sum(kwh) * 8.5 / 100 - sum(cost), 8) AS savings_euros FROM hours GROUP BY ALL)
SELECT cal_month, CASE WHEN savings_euros > 0 THEN 'gain' ELSE 'loss' END AS side,
       (row_number() OVER (PARTITION BY cal_month, side ORDER BY abs(savings_euros) DESC, meter_id))::INT AS rank_no,
       meter_id, savings_euros
FROM savings WHERE savings_euros <> 0 QUALIFY rank_no <= 10
"""

CUSTOMER_PEAK_HOUR = f"""
WITH {HOURS},
together AS (
    SELECT customer_id, cal_month, round(sum(kwh), 6) AS peak_kwh, ts_utc AS peak_ts
    FROM hours GROUP BY customer_id, cal_month, ts_utc
    QUALIFY row_number() OVER (PARTITION BY customer_id, cal_month ORDER BY peak_kwh DESC, ts_utc) = 1),
apart AS (
    SELECT customer_id, cal_month, count(*) AS n_meters, sum(peak) AS meter_peaks_kwh
    FROM (SELECT customer_id, cal_month, meter_id, max(kwh) AS peak FROM hours GROUP BY ALL) GROUP BY ALL)
SELECT customer_id, cal_month, n_meters, peak_kwh, peak_ts, meter_peaks_kwh
FROM together JOIN apart USING (customer_id, cal_month)
"""

CUSTOMER_LOAD_PERCENTILES = f"""
WITH {HOURS}
SELECT customer_id, cal_year, count(*) AS n_hours, quantile_cont(kwh, 0.02) AS p02_kwh,
       quantile_cont(kwh, 0.5) AS p50_kwh, quantile_cont(kwh, 0.98) AS p98_kwh
FROM hours GROUP BY ALL
"""

FLEET_HOURLY_LOAD = f"""
WITH {HOURS}
SELECT ts_utc, count(DISTINCT meter_id) AS n_meters, count(DISTINCT customer_id) AS n_customers,
       sum(kwh) AS consumption_kwh, sum(cost) AS cost_euros, 100 * sum(cost) / nullif(sum(kwh), 0) AS effective_price,
       (row_number() OVER (PARTITION BY cal_year ORDER BY round(sum(kwh), 6) DESC, ts_utc))::INT AS load_rank
FROM hours GROUP BY ts_utc, cal_year
"""

NET_METERING_BALANCE = f"""
WITH {CURRENT_READINGS},
times AS (
    SELECT customer_id, ts_local, coalesce(sum(wh / 1000) FILTER (data_type = 'consumption'), 0) AS c,
           coalesce(sum(wh / 1000) FILTER (data_type = 'production'), 0) AS p
    FROM current_readings
    WHERE data_type IN ('consumption', 'production')
      AND customer_id IN (SELECT customer_id FROM current_readings WHERE data_type = 'production')
    GROUP BY ALL)
SELECT customer_id, strftime(ts_local, '%Y-%m') AS cal_month, sum(c) AS consumption_kwh, sum(p) AS production_kwh,
       sum(least(c, p)) AS self_used_kwh, sum(greatest(c - p, 0)) AS imported_kwh,
       sum(greatest(p - c, 0)) AS exported_kwh
FROM times GROUP BY ALL
"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE {LOGINS},
customers AS MATERIALIZED (
    SELECT doc_id, unnest(json_keys(body, '$.customer_datas')) AS customer_key,
           unnest(json_extract(body, '$.customer_datas.*')) AS customer
    FROM logins),
ties AS MATERIALIZED (
    SELECT customer_key, 'document ' || doc_id AS tie FROM customers
    UNION
    SELECT customer_key, 'point ' || gsrn
    FROM (SELECT customer_key, unnest(customer ->> '$.meteringpoints[*].gsrn') AS gsrn FROM customers)
    WHERE gsrn <> ''),
reach(customer_key, other) AS (
    SELECT customer_key, customer_key FROM customers
    UNION
    SELECT r.customer_key, b.customer_key FROM reach r JOIN ties a ON a.customer_key = r.other JOIN ties b USING (tie))
SELECT *, count(*) OVER (PARTITION BY group_key) AS group_size
FROM (SELECT customer_key, min(other) AS group_key FROM reach GROUP BY ALL)
"""
