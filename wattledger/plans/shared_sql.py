"""DuckDB expressions and common table expressions (CTEs) shared by the SQL queries.

All queries assume the default settings and a view for each input table. None depends on the
connection's time zone.
"""

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
HEADER = "timestamp,consumption_kWh,price_cents_per_kWh,cost_euros"

TEXT = "['NULL', 'VARCHAR']"
INTEGER = "['NULL', 'BIGINT', 'UBIGINT']"
NUMERIC = "['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']"
LIST = "['NULL', 'ARRAY']"
OBJECT = "['NULL', 'OBJECT']"


def local(ts_expr: str) -> str:
    return f"timezone('Europe/Helsinki', {ts_expr})"


def utc(ts_expr: str) -> str:
    return f"timezone('UTC', {ts_expr})"


def local_to_instant(local_ts: str) -> str:
    """Convert a local timestamp to an instant, choosing the earlier one in a DST overlap.

    DuckDB resolves an ambiguous time to the later instant, so check one hour earlier first.
    """
    earlier_ts = f"({local(local_ts)} - INTERVAL 1 HOUR)"
    return f"CASE WHEN {local(earlier_ts)} = {local_ts} THEN {earlier_ts} ELSE {local(local_ts)} END"


def parse_local_timestamp(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN}') THEN TRY_CAST({text} AS TIMESTAMP) END"


def parse_utc_timestamp(text: str) -> str:
    naive_ts = f"TRY_CAST(rtrim({text}, 'Z') AS TIMESTAMP)"
    return rf"CASE WHEN regexp_full_match({text}, '{TIMESTAMP_PATTERN}(\.[0-9]{{1,6}})?Z?') THEN {utc(naive_ts)} END"


def parse_leading_number(text: str) -> str:
    return (
        rf"TRY_CAST(regexp_extract({text}, '^[ \t]*({NUMBER_PATTERN})', 1) AS DOUBLE)"
    )


def select_valid_json(
    table: str, root_path: str, root_type: str, path_types: dict[str, str]
) -> str:
    """Select rows whose body is valid JSON, has ``root_type`` at ``root_path`` and matches ``path_types``."""
    checks = " AND ".join(
        f"list_has_all({allowed}, json_type(body, '{path}'))"
        for path, allowed in path_types.items()
    )
    return f"""SELECT * FROM {table}
    WHERE CASE WHEN json_valid(body) THEN json_type(body, '{root_path}') = '{root_type}' AND {checks} END"""


FINITE_AMOUNTS = "isfinite(consumption_kwh) AND isfinite(price_cents_per_kwh) AND isfinite(cost_euros)"


def hours_cte(table: str) -> str:
    return f"""hours AS (
    SELECT *, consumption_kwh AS kwh, price_cents_per_kwh AS price, cost_euros AS cost,
           {local("ts_utc")} AS ts_local, ts_local::DATE AS cal_date, strftime(ts_local, '%Y-%m') AS cal_month,
           year(ts_local)::INT AS cal_year, (isodow(ts_local) - 1)::INT AS weekday_no,
           hour(ts_local)::INT AS hour_of_day
    FROM {table} WHERE {FINITE_AMOUNTS})"""


HOURS = hours_cte("consumption_data")

WEEKDAYS = """weekdays(weekday_no, weekday_name) AS (
    SELECT i::INT, dayname(DATE '2024-01-01' + i::INT) FROM range(7) t(i))"""

CURRENT_READINGS = """current_readings AS (
    SELECT * FROM meter_readings WHERE ts_local IS NOT NULL AND isfinite(wh)
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, data_type, ts_local ORDER BY received_at DESC, reading_id DESC) = 1)"""

CURRENT_PRICES = """current_prices AS (
    SELECT * FROM spot_prices WHERE ts_local IS NOT NULL AND isfinite(price_cents_per_kwh)
    QUALIFY row_number() OVER (PARTITION BY ts_local ORDER BY published_at DESC, price_id DESC) = 1)"""

_POINT = "$.customer_datas.*.meteringpoints"
_LOGIN_TYPES = {
    "$.customer_datas.*": OBJECT,
    _POINT: LIST,
    f"{_POINT}[*]": OBJECT,
    f"{_POINT}[*].device": OBJECT,
    **{
        f"{_POINT}[*].{name}": TEXT
        for name in ("type", "gsrn", "additional_information", "device.name")
    },
}

LOGINS = f"""logins AS (
    SELECT * FROM ({select_valid_json("customer_documents", "$.customer_datas", "OBJECT", _LOGIN_TYPES)})
    WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.token'), 'NULL') IN {TEXT} END)"""

SELECTION = f"""{LOGINS},
judged AS (
    SELECT d.doc_id, l.body,
           CASE WHEN l.body IS NULL THEN 'unreadable'
                WHEN coalesce(l.body ->> '$.token', '') = '' THEN 'no_token'
                WHEN len(json_keys(l.body, '$.customer_datas')) = 0 THEN 'no_customer' ELSE 'ok' END AS outcome
    FROM customer_documents d LEFT JOIN logins l USING (doc_id)),
first_customers AS (
    SELECT doc_id, json_keys(body, '$.customer_datas')[1] AS customer_key,
           json_extract(json_extract(body, '$.customer_datas.*')[1], '$.meteringpoints[*]') AS points
    FROM judged WHERE outcome = 'ok'),
selection AS (
    SELECT doc_id, outcome, customer_key,
           [p ->> 'gsrn' FOR p IN points IF (p ->> 'type') = 'kulutus'][-1] AS consumption_gsrn,
           [p ->> 'gsrn' FOR p IN points
            IF (p ->> 'additional_information') = 'Liittymällä tuotannon käyttöpaikka.'][-1] AS service_gsrn,
           [p ->> 'gsrn' FOR p IN points
            IF (p ->> '$.device.name') = 'Tuotannon virtuaalilaite'][-1] AS production_gsrn
    FROM judged LEFT JOIN first_customers USING (doc_id))"""

_READING_TYPES = {
    "$.months[*]": OBJECT,
    "$.months[*].month": INTEGER,
    **{
        f"$.months[*].{values}{suffix}": allowed
        for values in ("hourly_values", "hourly_values_netted")
        for suffix, allowed in (
            ("", LIST),
            ("[*]", OBJECT),
            ("[*].t", TEXT),
            ("[*].v", NUMERIC),
        )
    },
}
_VALUES_SCHEMA = '[{"t": "VARCHAR", "v": "DOUBLE"}]'
_MONTHS_SCHEMA = f'[{{"month": "INTEGER", "hourly_values": {_VALUES_SCHEMA}, "hourly_values_netted": {_VALUES_SCHEMA}}}]'

DOCUMENTS = f"""documents AS MATERIALIZED (
    SELECT * EXCLUDE (body), from_json(body -> '$.months', '{_MONTHS_SCHEMA}') AS month_list
    FROM ({select_valid_json("reading_documents", "$.months", "ARRAY", _READING_TYPES)})),
newest_consumption AS (
    SELECT doc_id FROM documents WHERE data_type = 'consumption'
    QUALIFY row_number() OVER (PARTITION BY meter_id, data_year ORDER BY fetched_at DESC, doc_id DESC) = 1),
document_months AS (
    SELECT * EXCLUDE (m), m.month AS month_no, m.hourly_values AS raw, m.hourly_values_netted AS netted
    FROM (SELECT * EXCLUDE (month_list), (generate_subscripts(month_list, 1) - 1)::INT AS month_pos,
                 unnest(month_list) AS m FROM documents)),
entries AS (
    SELECT * EXCLUDE (e), e.t AS t, e.v AS v,
           CASE WHEN e.t IS NOT NULL THEN {parse_local_timestamp("e.t")}
                WHEN month_no BETWEEN 1 AND 12
                THEN make_timestamp(data_year, month_no, 1, 0, 0, 0) + to_hours(entry_pos) END AS ts_local
    FROM (SELECT * EXCLUDE (chosen), (generate_subscripts(chosen, 1) - 1)::INT AS entry_pos, unnest(chosen) AS e
          FROM (SELECT * EXCLUDE (raw, netted), coalesce(len(netted) > 0, false) AS is_netted,
                       CASE WHEN len(netted) > 0 THEN netted ELSE raw END AS chosen FROM document_months))),
readings AS (
    SELECT * FROM entries WHERE year(ts_local) = data_year AND v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id, ts_local ORDER BY month_pos DESC, entry_pos DESC) = 1)"""

LINE_PRICES = f"""line_prices AS (
    SELECT ts_local, arg_max(price, line_id) AS price_cents_per_kwh, max(line_id) AS line_id, count(*) AS n_lines
    FROM (SELECT line_id, {parse_local_timestamp("split_part(line_text, ';', 1)")} AS ts_local,
                 {parse_leading_number("regexp_replace(split_part(line_text, ';', 2), ',', '.')")} AS price
          FROM price_lines)
    WHERE ts_local IS NOT NULL AND isfinite(price) GROUP BY ts_local)"""

PRICED_AMOUNT_COLUMNS = """v / 1000 AS consumption_kwh, price_cents_per_kwh,
       v / 1000 * (price_cents_per_kwh + 0.6) / 100 AS cost_euros"""

_PRICE_TYPES = {"$[*]": OBJECT, "$[*].timeStamp": TEXT, "$[*].value": NUMERIC}

VAT_PRICES = f"""price_lists AS MATERIALIZED ({select_valid_json("price_documents", "$", "ARRAY", _PRICE_TYPES)}),
vat_prices AS (
    SELECT data_year, entry_pos, {parse_local_timestamp("(e ->> 'timeStamp')")} AS ts_local,
           round((e ->> 'value')::DECIMAL(30, 16) * 1.255, 2)::DOUBLE AS price_cents_per_kwh
    FROM (SELECT data_year, (generate_subscripts(items, 1) - 1)::INT AS entry_pos, unnest(items) AS e
          FROM (SELECT data_year, json_extract(body, '$[*]') AS items FROM price_lists WHERE len(items) > 0
                QUALIFY row_number() OVER (PARTITION BY data_year ORDER BY fetched_at DESC, doc_id DESC) = 1))
    WHERE ts_local IS NOT NULL AND price_cents_per_kwh IS NOT NULL)"""

_INTERVAL_TYPES = {
    "$.prices[*]": OBJECT,
    "$.prices[*].price": NUMERIC,
    "$.prices[*].startDate": TEXT,
    "$.prices[*].endDate": TEXT,
}

INTERVALS = f"""interval_lists AS MATERIALIZED (
    {select_valid_json("interval_documents", "$.prices", "ARRAY", _INTERVAL_TYPES)}),
intervals AS (
    SELECT doc_id, entry_pos, {parse_utc_timestamp("(e ->> 'startDate')")} AS start_ts,
           {parse_utc_timestamp("(e ->> 'endDate')")} AS end_ts, (e ->> 'price')::DOUBLE AS price_cents_per_kwh
    FROM (SELECT doc_id, (generate_subscripts(items, 1) - 1)::INT AS entry_pos, unnest(items) AS e
          FROM (SELECT doc_id, json_extract(body, '$.prices[*]') AS items FROM interval_lists))
    WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL)"""

FILE_LINES = rf"""files AS (
    SELECT * EXCLUDE (body),
           [l FOR l IN [regexp_replace(x, '\r$', '') FOR x IN string_split(coalesce(body, ''), chr(10))]
            IF l <> ''] AS lines
    FROM combined_files),
data_lines AS MATERIALIZED (
    SELECT * EXCLUDE (f),
           CASE WHEN regexp_full_match(f[1], '.{{19}}[+-][0-9]{{2}}[0-5][0-9]') AND f[1][21:] <= '1800'
                THEN {parse_local_timestamp("f[1][:19]")} END AS ts_local,
           {utc("ts_local")} - to_minutes(
               TRY_CAST(f[1][20:22] AS INT) * 60 + TRY_CAST(f[1][20] || f[1][23:24] AS INT)) AS ts_utc,
           {parse_leading_number("f[2]")} AS consumption_kwh, {parse_leading_number("f[3]")} AS price_cents_per_kwh,
           {parse_leading_number("f[4]")} AS cost_euros,
           coalesce(ts_local IS NOT NULL AND {FINITE_AMOUNTS}, false) AS is_usable,
           is_usable AND regexp_full_match(line_text, '[^,]*(,{NUMBER_PATTERN}){{3}}') AS is_good
    FROM (SELECT *, string_split(line_text, ',') AS f
          FROM (SELECT * EXCLUDE (lines), lines[1] = '{HEADER}' AS has_header,
                       (generate_subscripts(lines, 1) - 1)::INT AS line_no, unnest(lines) AS line_text FROM files))
    WHERE line_no > 0),
sound_lines AS (
    SELECT * FROM data_lines WHERE has_header AND suffix(file_name, '.csv')
    QUALIFY bool_and(is_good) OVER (PARTITION BY file_id)),
newest_lines AS (
    SELECT meter_id, ts_utc, customer_id, file_id, consumption_kwh, price_cents_per_kwh, cost_euros FROM sound_lines
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, ts_utc ORDER BY modified_at DESC, file_id DESC, line_no DESC) = 1)"""

LOADED_STORE = """loaded_store AS (
    SELECT * EXCLUDE (file_id) FROM newest_lines
    UNION ALL BY NAME
    SELECT * FROM consumption_data ANTI JOIN newest_lines USING (meter_id, ts_utc))"""
