"""DuckDB batch queries that compute the final state of the ``priced_hours`` streams."""

from wattledger.plans.shared_sql import (
    CURRENT_PRICES,
    CURRENT_READINGS,
    DOCUMENTS,
    LINE_PRICES,
    PRICED_AMOUNT_COLUMNS,
    local_to_instant,
)

REFRESHED_HOURS = f"""
WITH {DOCUMENTS}, {LINE_PRICES}
SELECT meter_id, ts_local, {local_to_instant("ts_local")} AS ts_utc, doc_id, {PRICED_AMOUNT_COLUMNS}
FROM readings JOIN line_prices USING (ts_local) WHERE data_type = 'consumption'
QUALIFY row_number() OVER (PARTITION BY meter_id, ts_local ORDER BY fetched_at DESC, doc_id DESC) = 1
"""

HOURLY_COSTS = f"""
WITH {CURRENT_READINGS}, {CURRENT_PRICES}
SELECT meter_id, ts_local, {PRICED_AMOUNT_COLUMNS}
FROM (SELECT *, wh AS v FROM current_readings WHERE data_type = 'consumption') JOIN current_prices USING (ts_local)
"""
