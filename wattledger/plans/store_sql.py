"""DuckDB SQL equivalents of the results returned by the ``store`` jobs."""

from wattledger.plans.shared_sql import (
    CURRENT_PRICES,
    FILE_LINES,
    HOURS,
    LOADED_STORE,
    hours_cte,
    local,
)

_CUMULATIVE = """cumulative AS (
    SELECT meter_id, cal_date, sum(kwh) AS daily_consumption_kwh, avg(price) AS avg_price_cents_per_kwh,
           sum(cost) AS total_daily_cost_euros, sum(sum(kwh)) OVER so_far AS cumulative_consumption_kwh,
           sum(sum(cost)) OVER so_far AS cumulative_cost_euros
    FROM hours GROUP BY meter_id, cal_date
    WINDOW so_far AS (PARTITION BY meter_id, year(cal_date) ORDER BY cal_date))"""

CUMULATIVE_TABLE_BUILD = f"WITH {HOURS}, {_CUMULATIVE} SELECT * FROM cumulative"

CUMULATIVE_TABLE_UPDATE = f"""
WITH {FILE_LINES}, {LOADED_STORE}, {hours_cte("loaded_store")}, {_CUMULATIVE},
touched AS (SELECT DISTINCT meter_id, {local("ts_utc")}::DATE AS cal_date FROM sound_lines)
SELECT * FROM cumulative c
WHERE EXISTS (SELECT 1 FROM touched t
              WHERE t.meter_id = c.meter_id AND year(t.cal_date) = year(c.cal_date) AND t.cal_date <= c.cal_date)
"""

PRICE_CORRECTION_MERGE = f"""
WITH {HOURS}, {CURRENT_PRICES}
SELECT meter_id, ts_utc, price AS old_price, p.price_cents_per_kwh AS new_price, cost AS old_cost_euros,
       cost + kwh * (new_price - old_price) / 100 AS new_cost_euros
FROM hours JOIN current_prices p USING (ts_local)
WHERE published_at > ts_utc AND p.price_cents_per_kwh <> price
"""
