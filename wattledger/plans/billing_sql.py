"""DuckDB reference queries for the ``billing`` jobs."""

from wattledger.plans.shared_sql import HOURS, INTERVALS, utc

INTERVAL_PRICE_COSTS = f"""
WITH {HOURS}, {INTERVALS},
quotes AS (
    SELECT i.*, fetched_at FROM intervals i JOIN interval_lists USING (doc_id) WHERE isfinite(price_cents_per_kwh)),
cuts AS (SELECT start_ts AS moment FROM quotes UNION SELECT end_ts FROM quotes),
pieces AS (
    SELECT epoch_us(moment) AS first_us, epoch_us(next_moment) AS end_us,
           first(price_cents_per_kwh ORDER BY fetched_at DESC, doc_id DESC, entry_pos) AS quoted
    FROM (SELECT moment, lead(moment) OVER (ORDER BY moment) AS next_moment FROM cuts)
    JOIN quotes ON start_ts <= moment AND moment < end_ts GROUP BY ALL),
means AS (
    SELECT start_us, sum(micros * quoted) / 3600e6 AS interval_price
    FROM (SELECT start_us, quoted, least(end_us, start_us + 3600000000) - greatest(first_us, start_us) AS micros
          FROM (SELECT DISTINCT epoch_us(ts_utc) AS start_us FROM hours)
          JOIN pieces ON first_us < start_us + 3600000000 AND start_us < end_us)
    GROUP BY start_us HAVING sum(micros) = 3600000000)
SELECT meter_id, cal_month, count(*) AS n_hours, count(interval_price) AS n_covered,
       coalesce(sum(kwh) FILTER (interval_price IS NOT NULL), 0) AS covered_kwh,
       coalesce(sum(cost) FILTER (interval_price IS NOT NULL), 0) AS stored_cost_euros,
       coalesce(sum(cost + kwh * (interval_price - price) / 100), 0) AS interval_cost_euros
FROM hours LEFT JOIN means ON start_us = epoch_us(ts_utc) GROUP BY meter_id, cal_month
"""

_MONTH_CLOSE_CUTOFF = utc(
    "date_trunc('month', ts_local)::TIMESTAMP + INTERVAL 1 MONTH + INTERVAL 1 DAY"
)

MONTH_CLOSE_SETTLEMENT = f"""
WITH views(is_final) AS (VALUES (false), (true)),
readings AS (
    SELECT * FROM meter_readings JOIN views ON is_final OR received_at <= {_MONTH_CLOSE_CUTOFF}
    WHERE data_type = 'consumption' AND ts_local IS NOT NULL AND isfinite(wh)
    QUALIFY row_number() OVER (
        PARTITION BY is_final, meter_id, ts_local ORDER BY received_at DESC, reading_id DESC) = 1),
prices AS (
    SELECT * FROM spot_prices JOIN views ON is_final OR published_at <= {_MONTH_CLOSE_CUTOFF}
    WHERE ts_local IS NOT NULL AND isfinite(price_cents_per_kwh)
    QUALIFY row_number() OVER (PARTITION BY is_final, ts_local ORDER BY published_at DESC, price_id DESC) = 1)
SELECT meter_id, strftime(ts_local, '%Y-%m') AS cal_month, count(*) FILTER (NOT is_final) AS closed_hours,
       coalesce(sum(kwh) FILTER (NOT is_final), 0) AS closed_kwh,
       coalesce(sum(cost) FILTER (NOT is_final), 0) AS closed_cost_euros,
       count(*) FILTER (is_final) AS final_hours, sum(kwh) FILTER (is_final) AS final_kwh,
       sum(cost) FILTER (is_final) AS final_cost_euros,
       round(final_cost_euros - closed_cost_euros, 8) AS adjustment_euros
FROM (SELECT *, wh / 1000 AS kwh, kwh * (price_cents_per_kwh + 0.6) / 100 AS cost
      FROM readings JOIN prices USING (is_final, ts_local))
GROUP BY meter_id, cal_month
"""

YEAR_COST_CHANGE = f"""
WITH {HOURS},
matched AS (
    SELECT * FROM hours WHERE cal_year IN (2025, 2026)
    QUALIFY count(DISTINCT cal_year) OVER (PARTITION BY meter_id, strftime(ts_local, '%m-%d %H:%M:%S.%f')) = 2),
months AS (
    SELECT meter_id, month(ts_local)::INT AS month_no, count(*) FILTER (cal_year = 2026) AS n_hours,
           sum(kwh) FILTER (cal_year = 2026) AS consumption_kwh, sum(cost) FILTER (cal_year = 2026) AS cost_euros,
           sum(kwh) FILTER (cal_year = 2025) AS previous_kwh, sum(cost) FILTER (cal_year = 2025) AS previous_cost_euros
    FROM matched GROUP BY meter_id, month_no)
SELECT * EXCLUDE (rate), (consumption_kwh - previous_kwh) * rate AS use_effect_euros,
       cost_euros - consumption_kwh * rate AS price_effect_euros
FROM (SELECT *, CASE WHEN abs(previous_kwh) > 1e-9 THEN previous_cost_euros / previous_kwh END AS rate FROM months)
"""
