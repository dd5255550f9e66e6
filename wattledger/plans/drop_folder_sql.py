"""DuckDB reference query for the ``drop_folder`` audit job."""

from wattledger.plans.shared_sql import FILE_LINES, HEADER

FOLDER_LOAD_AUDIT = f"""
WITH {FILE_LINES},
counts AS (
    SELECT file_id, count(line_no) AS n_data_lines, count(*) FILTER (NOT is_good) AS n_bad_lines,
           min(line_no) FILTER (NOT is_good) AS first_bad_line,
           count(*) FILTER (is_good) - count(DISTINCT ts_utc) FILTER (is_good) AS n_repeated
    FROM (SELECT file_id FROM files) LEFT JOIN data_lines USING (file_id) GROUP BY file_id)
SELECT file_id,
       CASE WHEN NOT suffix(file_name, '.csv') THEN 'skipped' WHEN len(lines) = 0 THEN 'empty'
            WHEN lines[1] <> '{HEADER}' THEN 'bad_header' WHEN n_data_lines = 0 THEN 'no_rows'
            WHEN n_bad_lines > 0 THEN 'bad_rows' ELSE 'sound' END AS outcome,
       n_data_lines, n_bad_lines, first_bad_line, n_repeated
FROM files JOIN counts USING (file_id)
"""
