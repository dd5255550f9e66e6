"""DuckDB reference queries for the ``combine`` jobs."""

from wattledger.plans.shared_sql import (
    CURRENT_PRICES,
    CURRENT_READINGS,
    DOCUMENTS,
    LINE_PRICES,
    PRICED_AMOUNT_COLUMNS,
    SELECTION,
    VAT_PRICES,
    hours_cte,
    local_to_instant,
    local,
    parse_local_timestamp,
)

COMBINE_HOURLY_COSTS = f"""
WITH {DOCUMENTS}, {LINE_PRICES}
SELECT meter_id, ts_local, {local_to_instant("ts_local")} AS ts_utc,
       strftime(ts_local, '%Y-%m-%dT%H:%M:%S')
           || printf('+%02d00', ((epoch(ts_local) - epoch(ts_utc)) / 3600)::INT) AS ts_text,
       {PRICED_AMOUNT_COLUMNS}
FROM readings JOIN newest_consumption USING (doc_id) JOIN line_prices USING (ts_local)
"""

COMBINE_SERVICE_EXPORT = f"""
WITH {DOCUMENTS}, {LINE_PRICES},
billed AS (
    SELECT meter_id, data_year, month_pos, (generate_subscripts(coalesce(netted, raw), 1) - 1)::INT AS entry_pos,
           unnest(coalesce(netted, raw)) AS e
    FROM document_months JOIN newest_consumption USING (doc_id)),
decimals AS (
    SELECT billed.*, e.v::VARCHAR::DECIMAL(19, 9) * 0.001 AS kwh,
           price_cents_per_kwh::VARCHAR::DECIMAL(15, 9) AS price
    FROM billed JOIN line_prices ON ts_local = {parse_local_timestamp("e.t")}
    WHERE year(ts_local) = data_year AND e.v IS NOT NULL)
SELECT meter_id, data_year, month_pos, entry_pos, e.t || '+0200' AS ts_text,
       round(kwh, 3)::DOUBLE AS consumption_kwh, round(price, 2)::DOUBLE AS price_cents_per_kwh,
       round(kwh * (price + 0.6) * 0.01, 6)::DOUBLE AS cost_euros
FROM decimals
"""

FEED_HOURLY_COSTS = f"""
WITH {CURRENT_READINGS}, {CURRENT_PRICES}
SELECT meter_id, ts_local, {local_to_instant("ts_local")} AS ts_utc, customer_id, {PRICED_AMOUNT_COLUMNS}
FROM (SELECT *, wh AS v FROM current_readings WHERE data_type = 'consumption') JOIN current_prices USING (ts_local)
"""

_LANDED_AND_PRICES = f"""{SELECTION}, {DOCUMENTS}, {VAT_PRICES},
landed AS (
    SELECT doc_id FROM documents
    WHERE data_type = 'consumption' AND gsrn IN (SELECT consumption_gsrn FROM selection)
    QUALIFY row_number() OVER (PARTITION BY meter_id, data_year ORDER BY fetched_at DESC, doc_id DESC) = 1),
prices AS (SELECT data_year, ts_local, arg_max(price_cents_per_kwh, entry_pos) AS price FROM vat_prices GROUP BY ALL)
"""

REFRESH_END_TO_END = f"""
WITH {_LANDED_AND_PRICES}
SELECT meter_id, data_year, count(*) AS n_hours, sum(v / 1000) AS consumption_kwh,
       sum(v / 1000 * (price + 0.6) / 100) AS spot_cost_euros, avg(price) AS mean_price,
       100 * spot_cost_euros / nullif(consumption_kwh, 0) AS effective_price,
       consumption_kwh * 8.5 / 100 AS fixed_cost_euros, fixed_cost_euros - spot_cost_euros AS savings_euros,
       CASE WHEN savings_euros > 1e-9 THEN 'spot' ELSE 'fixed' END AS verdict
FROM readings JOIN landed USING (doc_id) JOIN prices USING (data_year, ts_local)
GROUP BY meter_id, data_year
"""

REFRESH_TO_DASHBOARD = f"""
WITH {_LANDED_AND_PRICES},
refreshed AS (
    SELECT meter_id, customer_id, {local_to_instant("ts_local")} AS ts_utc, {PRICED_AMOUNT_COLUMNS}, true AS is_refreshed
    FROM readings JOIN landed USING (doc_id)
    JOIN (SELECT *, price AS price_cents_per_kwh FROM prices) USING (data_year, ts_local)
    WHERE data_year = 2025 QUALIFY row_number() OVER (PARTITION BY meter_id, ts_utc ORDER BY ts_local DESC) = 1),
updated AS (
    SELECT * FROM refreshed
    UNION ALL BY NAME
    SELECT * FROM consumption_data ANTI JOIN refreshed USING (meter_id, ts_utc)),
{hours_cte("updated")}
SELECT meter_id, cal_year, count(*) AS n_hours, count(is_refreshed) AS n_refreshed,
       count(DISTINCT customer_id) AS n_customers, sum(kwh) AS consumption_kwh, sum(cost) AS cost_euros,
       avg(price) AS mean_price, max(kwh) AS peak_kwh, first(ts_utc ORDER BY kwh DESC, ts_utc) AS peak_ts
FROM hours GROUP BY meter_id, cal_year
"""

MISSING_YEAR_BACKFILL = f"""
SELECT * EXCLUDE (ts_text) FROM ({COMBINE_HOURLY_COSTS}) c
ANTI JOIN (SELECT DISTINCT meter_id, year({local("ts_utc")}) AS cal_year FROM consumption_data) s
    ON s.meter_id = c.meter_id AND s.cal_year = year(c.ts_local)
"""
