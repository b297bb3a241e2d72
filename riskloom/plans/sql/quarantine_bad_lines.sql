SELECT table_name, file_id, line_no, coalesce(l.reason, 'repeated_key') AS reason,
       if(l.reason IS NULL, key_column, bad_column) AS column_name, line
FROM ${checked_lines} l
QUALIFY l.reason IS NOT NULL OR key_column IS NOT NULL AND 1 < row_number() OVER (
    PARTITION BY table_name, key_value, l.reason ORDER BY file_id, line_no
)
