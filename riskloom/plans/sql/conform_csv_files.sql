SELECT table_name, file_id, line_no,
       string_agg(
           CASE WHEN regexp_matches(field, '[,"]') THEN '"' || replace(field, '"', '""') || '"'
                WHEN table_name = 'fraudsters' THEN coalesce(field, '""')
                ELSE coalesce(field, '') END,
           ',' ORDER BY column_no
       ) AS conformed_line
FROM ${checked_cells}
WHERE fault IS NULL
GROUP BY table_name, file_id, line_no
