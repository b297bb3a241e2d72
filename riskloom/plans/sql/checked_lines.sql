-- One row for each data line: its first problem, its key, and its values in declared order.
SELECT table_name, file_id, line_no, line,
       coalesce(fault, first(rule ORDER BY column_no) FILTER (rule IS NOT NULL)) AS reason,
       first(column_name ORDER BY column_no) FILTER (rule IS NOT NULL) AS bad_column,
       first(column_name) FILTER (is_key) AS key_column,
       first(value) FILTER (is_key) AS key_value,
       list(value ORDER BY column_no) AS cells
FROM ${checked_cells}
GROUP BY table_name, file_id, line_no, line, fault
