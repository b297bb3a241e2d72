WITH checked AS ${checked_cells},
found(table_name, file_id, column_name, rule) AS (
    SELECT table_name, file_id, column_name, 'missing_column'
    FROM ${header_columns}
    WHERE field_no IS NULL
    UNION ALL
    SELECT table_name, file_id, '*', fault FROM checked WHERE fault = 'malformed' AND column_no = 1
    UNION ALL
    SELECT table_name, file_id, column_name, rule FROM checked WHERE rule IS NOT NULL
    UNION ALL
    SELECT table_name, file_id, column_name, 'repeated_key'
    FROM checked
    WHERE is_key AND fault IS NULL AND rule IS NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, value ORDER BY file_id, line_no) > 1
)
SELECT table_name, column_name, rule, count(*) AS violations, count(DISTINCT file_id) AS files
FROM found
GROUP BY table_name, column_name, rule
