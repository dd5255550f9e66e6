"""DuckDB reference queries for the ``dashboard`` jobs."""

from wattledger.plans.shared_sql import FILE_LINES, HOURS, WEEKDAYS, utc

_DAYS = f"""{HOURS},
daily AS (
    SELECT meter_id, cal_year, cal_month, cal_date, sum(kwh) AS day_kwh, sum(cost) AS day_cost,
           avg(price) AS mean_price, sum(sum(kwh)) OVER so_far AS month_cumulative_kwh,
           sum(avg(price)) OVER so_far AS month_cumulative_price
    FROM hours GROUP BY meter_id, cal_year, cal_month, cal_date
    WINDOW so_far AS (PARTITION BY meter_id, cal_month ORDER BY cal_date))"""

DASHBOARD_VALID_ROWS = f"""
WITH {FILE_LINES}
SELECT file_id, line_no, meter_id, ts_utc, ts_local, consumption_kwh, price_cents_per_kwh, cost_euros
FROM data_lines WHERE has_header AND is_usable
"""

DASHBOARD_OVERVIEW = f"""
WITH {HOURS}
SELECT meter_id, cal_year, count(*) AS n_hours, sum(kwh) AS consumption_kwh, sum(cost) AS cost_euros,
       avg(price) AS mean_price, max(kwh) AS peak_kwh, first(ts_utc ORDER BY kwh DESC, ts_utc) AS peak_ts
FROM hours GROUP BY ALL
"""

DASHBOARD_CONSUMPTION = f"""
WITH {_DAYS}
SELECT meter_id, cal_date, day_kwh AS consumption_kwh, day_cost AS cost_euros, month_cumulative_kwh FROM daily
"""

DASHBOARD_MONTHLY_COST = f"""
WITH {_DAYS}
SELECT meter_id, cal_month, sum(day_kwh) AS consumption_kwh, sum(day_cost) AS cost_euros,
       100 * sum(day_cost) / nullif(sum(day_kwh), 0) AS effective_price, min(cal_date) AS first_date,
       max(month_cumulative_kwh) AS max_cumulative_kwh
FROM daily GROUP BY ALL
"""

DASHBOARD_PRICES = f"WITH {_DAYS} SELECT meter_id, cal_date, mean_price, month_cumulative_price FROM daily"

DASHBOARD_PATTERNS = f"""
WITH {HOURS}, {WEEKDAYS},
grid AS (
    SELECT meter_id, cal_year, (cell // 24)::INT AS weekday_no, (cell % 24)::INT AS hour_of_day
    FROM (SELECT *, unnest(range(168)) AS cell FROM (SELECT DISTINCT meter_id, cal_year FROM hours)))
SELECT meter_id, cal_year, weekday_no, hour_of_day, weekday_name, printf('%02d:00', hour_of_day) AS hour_label,
       count(kwh) AS n_hours, coalesce(sum(kwh), 0) AS total_kwh, coalesce(avg(kwh), 0) AS mean_kwh
FROM grid JOIN weekdays USING (weekday_no) LEFT JOIN hours USING (meter_id, cal_year, weekday_no, hour_of_day)
GROUP BY ALL
"""


def _format_quotient(numerator: str, denominator: str) -> str:
    """Build SQL that formats a quotient of integers to two decimal places, rounding with integer arithmetic."""
    hundredths = f"((200 * abs({numerator}) + abs({denominator})) // nullif(2 * abs({denominator}), 0))"
    sign = f"CASE WHEN {hundredths} > 0 AND sign({numerator}) <> sign({denominator}) THEN '-' ELSE '' END"
    return f"{sign} || ({hundredths} // 100) || '.' || lpad(({hundredths} % 100)::VARCHAR, 2, '0')"


DASHBOARD_ANNUAL = f"""
WITH {HOURS},
billionths AS (
    SELECT meter_id, period_label, sum((kwh::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT) AS k,
           sum((cost::VARCHAR::DECIMAL(28, 9) * 1000000000)::HUGEINT) AS c, 85 * k - 1000 * c AS s
    FROM (SELECT *, unnest([cal_month, cal_month[:4]]) AS period_label FROM hours)
    GROUP BY meter_id, period_label)
SELECT meter_id, period_label,
       CASE WHEN 1000 * c * sign(k) > 85 * abs(k) THEN '▲ ' ELSE '▼ ' END
           || {_format_quotient("100 * c", "k")} || ' snt/kWh' AS price_text,
       {_format_quotient("k", "1000000000::HUGEINT")} || ' kWh' AS consumption_text,
       {_format_quotient("c", "1000000000::HUGEINT")} || ' EUR' AS cost_text,
       CASE WHEN s > 0 THEN 'saved ' ELSE 'spent more ' END
           || {_format_quotient("abs(s)", "1000000000000")} || ' EUR' AS savings_text
FROM billionths
"""

CHART_AXIS_BOUNDS = f"""
WITH {_DAYS}
SELECT meter_id, cal_year, 1.1 * max(day_kwh) AS daily_kwh_limit,
       1.05 * max(month_cumulative_kwh) AS cumulative_kwh_limit, 1.1 * max(mean_price) AS daily_price_limit,
       1.05 * max(month_cumulative_price) AS cumulative_price_limit
FROM daily GROUP BY ALL
"""

CALENDAR_BASIS_TOTALS = f"""
WITH {HOURS},
l AS (SELECT meter_id, cal_month, count(*) AS n, sum(kwh) AS kwh, sum(cost) AS cost FROM hours GROUP BY 1, 2),
u AS (SELECT meter_id, strftime({utc("ts_utc")}, '%Y-%m') AS cal_month, count(*) AS n, sum(kwh) AS kwh,
             sum(cost) AS cost FROM hours GROUP BY 1, 2)
SELECT meter_id, cal_month,
       coalesce(l.n, 0) AS local_hours, coalesce(l.kwh, 0) AS local_kwh, coalesce(l.cost, 0) AS local_cost_euros,
       coalesce(u.n, 0) AS utc_hours, coalesce(u.kwh, 0) AS utc_kwh, coalesce(u.cost, 0) AS utc_cost_euros
FROM l FULL JOIN u USING (meter_id, cal_month)
"""

ROLLING_USAGE_TREND = f"""
WITH {_DAYS}
SELECT d.meter_id, d.cal_date, d.day_kwh AS consumption_kwh, count(*) OVER lately AS window_days,
       avg(d.day_kwh) OVER lately AS window_mean_kwh, y.day_kwh AS year_ago_kwh
FROM daily d LEFT JOIN daily y ON y.meter_id = d.meter_id AND y.cal_date = d.cal_date - 364
WINDOW lately AS (PARTITION BY d.meter_id ORDER BY d.cal_date RANGE INTERVAL 29 DAYS PRECEDING)
"""

CHEAP_HOUR_USAGE = f"""
WITH {HOURS},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id, cal_date ORDER BY price, ts_utc) AS place,
           avg(price) OVER (PARTITION BY meter_id, cal_date) AS day_price
    FROM hours)
SELECT meter_id, cal_month, sum(kwh) AS consumption_kwh, sum(kwh) FILTER (place <= 6) AS cheap_kwh,
       cheap_kwh / nullif(sum(kwh), 0) AS cheap_share, sum(kwh * (day_price - price) / 100) AS timing_gain_euros
FROM ranked GROUP BY meter_id, cal_month
"""
