-- Where each declared column stands in each file; null if it is absent.
SELECT d.*, h.file_id, coalesce(len(h.fields), 0) AS width,
       list_position(h.fields, upper(d.column_name)) AS field_no
FROM ${split_lines} h
JOIN ${declared_columns} d USING (table_name)
WHERE h.is_header
