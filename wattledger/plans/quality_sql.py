"""DuckDB reference queries for the ``quality`` jobs."""

from wattledger.plans.shared_sql import (
    CURRENT_PRICES,
    CURRENT_READINGS,
    DOCUMENTS,
    FILE_LINES,
    HOURS,
    local_to_instant,
    local,
)

READING_DOCUMENT_VALIDATION = f"""
WITH {DOCUMENTS},
counts AS (
    SELECT d.doc_id, count(entry_pos) AS n_entries,
           count(entry_pos) FILTER (year(ts_local) IS DISTINCT FROM d.data_year) AS n_bad_time,
           count(*) FILTER (year(ts_local) = d.data_year AND v IS NULL) AS n_no_value,
           count(DISTINCT ts_local) FILTER (year(ts_local) = d.data_year AND v IS NOT NULL) AS n_kept
    FROM documents d LEFT JOIN entries USING (doc_id) GROUP BY ALL)
SELECT doc_id, n_entries IS NOT NULL AS is_readable, n_entries, n_bad_time, n_no_value,
       n_entries - n_bad_time - n_no_value - n_kept AS n_overwritten, n_kept
FROM reading_documents LEFT JOIN counts USING (doc_id)
"""

READING_REVISIONS = f"""
WITH {DOCUMENTS},
pairs AS (
    SELECT doc_id, meter_id, lag(doc_id) OVER (
        PARTITION BY meter_id, data_type, data_year ORDER BY fetched_at, doc_id) AS previous_doc_id
    FROM documents QUALIFY previous_doc_id IS NOT NULL),
earlier AS (SELECT p.*, ts_local, v AS old_wh FROM pairs p JOIN readings r ON r.doc_id = p.previous_doc_id),
later AS (SELECT p.*, ts_local, v AS new_wh FROM pairs p JOIN readings r ON r.doc_id = p.doc_id)
SELECT doc_id, ts_local, meter_id, previous_doc_id,
       CASE WHEN old_wh IS NULL THEN 'added' WHEN new_wh IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_wh, new_wh
FROM earlier FULL JOIN later USING (doc_id, meter_id, previous_doc_id, ts_local)
WHERE old_wh IS DISTINCT FROM new_wh
"""

NETTING_EFFECT = f"""
WITH {DOCUMENTS}
SELECT meter_id, data_year, month_pos, month_no, list_count([e.v FOR e IN raw]) AS n_raw,
       list_count([e.v FOR e IN netted]) AS n_netted, coalesce(list_sum([e.v / 1000 FOR e IN raw]), 0) AS raw_kwh,
       coalesce(list_sum([e.v / 1000 FOR e IN netted]), 0) AS netted_kwh, raw_kwh - netted_kwh AS reduction_kwh
FROM document_months JOIN newest_consumption USING (doc_id) WHERE len(raw) > 0 AND len(netted) > 0
"""

READINGS_DEDUPLICATE = f"""
WITH {CURRENT_READINGS},
versions AS (
    SELECT meter_id, data_type, ts_local, count(DISTINCT reading_id) AS n_versions
    FROM meter_readings WHERE isfinite(wh) GROUP BY ALL)
SELECT meter_id, data_type, ts_local, {local_to_instant("ts_local")} AS ts_utc, reading_id, wh / 1000 AS energy_kwh,
       n_versions
FROM current_readings JOIN versions USING (meter_id, data_type, ts_local)
"""

SOURCE_PROFILE = f"""
WITH {CURRENT_READINGS}, {CURRENT_PRICES}
SELECT meter_id, data_type, count(*) AS n_readings, min(ts_local) AS first_reading, max(ts_local) AS last_reading,
       (SELECT count(*) FROM current_prices) AS n_prices, (SELECT min(ts_local) FROM current_prices) AS first_price,
       (SELECT max(ts_local) FROM current_prices) AS last_price
FROM current_readings GROUP BY meter_id, data_type
"""

LAST_READINGS = f"""
WITH {CURRENT_READINGS}
SELECT meter_id, data_type,
       (row_number() OVER (PARTITION BY meter_id, data_type ORDER BY ts_local DESC))::INT AS recency,
       ts_local, wh / 1000 AS energy_kwh
FROM current_readings QUALIFY recency <= 5
"""

DAILY_COMPLETENESS = f"""
WITH {CURRENT_READINGS},
dates AS (
    SELECT meter_id, data_type,
           unnest(generate_series(min(ts_local)::DATE, max(ts_local)::DATE, INTERVAL 1 DAY))::DATE AS cal_date
    FROM current_readings GROUP BY meter_id, data_type),
real_hours AS (
    SELECT * FROM (SELECT cal_date, cal_date + to_hours(unnest(range(24))) AS ts_local
                   FROM (SELECT DISTINCT cal_date FROM dates))
    WHERE {local(local("ts_local"))} = ts_local),
expected AS (SELECT cal_date, count(*) AS expected_hours FROM real_hours GROUP BY ALL),
delivered AS (
    SELECT meter_id, data_type, ts_local::DATE AS cal_date, count(h.cal_date) AS n_real, count(*) AS n_times
    FROM current_readings LEFT JOIN real_hours h USING (ts_local) GROUP BY 1, 2, 3)
SELECT meter_id, data_type, cal_date, expected_hours, coalesce(n_real, 0) AS present_hours,
       expected_hours - present_hours AS missing_hours, coalesce(n_times - n_real, 0) AS stray_times
FROM dates JOIN expected USING (cal_date) LEFT JOIN delivered USING (meter_id, data_type, cal_date)
"""

UNPRICED_READINGS = f"""
WITH {CURRENT_READINGS}, {CURRENT_PRICES}
SELECT meter_id, strftime(ts_local, '%Y-%m') AS cal_month, count(*) AS n_readings, sum(wh / 1000) AS consumption_kwh,
       count(*) FILTER (price_id IS NULL) AS n_unpriced,
       coalesce(sum(wh / 1000) FILTER (price_id IS NULL), 0) AS unpriced_kwh,
       min(ts_local) FILTER (price_id IS NULL) AS first_unpriced
FROM current_readings LEFT JOIN current_prices USING (ts_local) WHERE data_type = 'consumption' GROUP BY ALL
"""

_NEIGHBOURS = f"""{HOURS},
neighbours AS (
    SELECT meter_id, ts_utc AS last_before, lead(ts_utc) OVER series AS first_after, kwh,
           lead(kwh) OVER series AS next_kwh, (epoch_us(first_after) - epoch_us(ts_utc)) / 3600e6 AS apart
    FROM hours WINDOW series AS (PARTITION BY meter_id ORDER BY ts_utc))"""

READING_GAPS = f"""
WITH {_NEIGHBOURS}
SELECT meter_id, last_before, first_after, ceil(apart)::BIGINT - 1 AS missing_hours FROM neighbours WHERE apart > 1
"""

READING_GAP_FILL = f"""
WITH {_NEIGHBOURS}
SELECT meter_id, last_before + to_hours(step) AS ts_utc, kwh + (next_kwh - kwh) * step / apart AS estimated_kwh
FROM (SELECT *, unnest(range(1, ceil(apart)::BIGINT)) AS step FROM neighbours WHERE apart > 1 AND apart <= 24)
"""

FIXED_OFFSET_REPAIR = f"""
WITH {FILE_LINES},
repaired AS (SELECT *, {local_to_instant("ts_local")} AS repaired_ts FROM sound_lines)
SELECT file_id, line_no, meter_id, ts_utc AS written_ts,
       line_text[:19] || printf('+%02d00', ((epoch(ts_local) - epoch(repaired_ts)) / 3600)::INT) AS repaired_text,
       repaired_ts
FROM repaired WHERE ts_utc NOT IN (repaired_ts, {local("ts_local")})
"""
