SELECT table_name, file_id,
       coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (field_no IS NULL), '')
           AS missing_columns,
       (width - count(field_no))::INTEGER AS extra_fields,
       count(field_no) = count(*) AS usable,
       width = count(*) AND bool_and(field_no IS NOT DISTINCT FROM column_no) AS conforms
FROM ${header_columns}
GROUP BY table_name, file_id, width
