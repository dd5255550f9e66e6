"""DuckDB reference queries for the ``landing`` jobs."""

from wattledger.plans.shared_sql import (
    DOCUMENTS,
    INTERVALS,
    LINE_PRICES,
    SELECTION,
    VAT_PRICES,
)

METERING_POINT_SELECTION = f"WITH {SELECTION} SELECT * FROM selection"

READING_LANDING = f"""
WITH {SELECTION}, {DOCUMENTS},
landed AS (
    SELECT doc_id FROM documents
    WHERE (data_type = 'consumption' AND gsrn IN (SELECT consumption_gsrn FROM selection))
       OR (data_type = 'production' AND gsrn IN (SELECT production_gsrn FROM selection))
    QUALIFY row_number() OVER (PARTITION BY gsrn, data_type, data_year ORDER BY fetched_at DESC, doc_id DESC) = 1)
SELECT doc_id, month_pos, gsrn, data_type, data_year, month_no, len(raw) AS n_records,
       raw[1].t AS first_t, raw[-1].t AS last_t, (sum(len(raw)) OVER (PARTITION BY doc_id))::BIGINT AS total_hours
FROM document_months JOIN landed USING (doc_id) WHERE len(raw) > 0
"""

READING_ENTRIES_FLATTEN = f"""
WITH {DOCUMENTS}
SELECT doc_id, month_pos, entry_pos, meter_id, data_type, is_netted, t IS NULL AS is_untimed, ts_local,
       v / 1000 AS energy_kwh
FROM entries
"""

PRICE_VAT_EXPORT = f"WITH {VAT_PRICES} SELECT * FROM vat_prices"

PRICE_CSV_READ = f"WITH {LINE_PRICES} SELECT * FROM line_prices"

PRICE_INTERVALS_READ = (
    f"WITH {INTERVALS} SELECT *, end_ts <= start_ts AS is_empty FROM intervals"
)
