WITH RECURSIVE deliveries AS MATERIALIZED (
    SELECT table_name, file_id, usable, count(line_no) AS data_lines, count(reason) AS bad_lines,
           coalesce(list(key_value) FILTER (key_value IS NOT NULL), []) AS own_keys,
           row_number() OVER (PARTITION BY table_name ORDER BY file_id) AS turn
    FROM ${csv_header_audit}
    LEFT JOIN ${checked_lines} USING (table_name, file_id)
    GROUP BY table_name, file_id, usable
), loading(table_name, turn, status, stored_keys) AS (
    SELECT DISTINCT table_name, 0::BIGINT, '', []::VARCHAR[] FROM deliveries
    UNION ALL
    SELECT d.table_name, d.turn,
           CASE WHEN NOT usable THEN 'bad_header'
                WHEN bad_lines > 0 THEN 'bad_line'
                WHEN list_unique(own_keys) < len(own_keys) OR list_has_any(stored_keys, own_keys)
                    THEN 'repeated_key'
                ELSE 'loaded' END AS verdict,
           if(verdict = 'loaded', stored_keys || own_keys, stored_keys)
    FROM loading l
    JOIN deliveries d ON d.table_name = l.table_name AND d.turn = l.turn + 1
)
SELECT table_name, file_id, status, data_lines, if(status = 'loaded', data_lines, 0) AS rows_loaded,
       (sum(rows_loaded) OVER (PARTITION BY table_name))::BIGINT AS table_rows
FROM deliveries
JOIN loading USING (table_name, turn)
