-- One row for each data line and declared column: the line's fault, or the field's text, its
-- converted value (still as text) and the rule that it breaks.
WITH headers AS (
    SELECT *, bool_and(field_no IS NOT NULL) OVER (PARTITION BY table_name, file_id) AS usable
    FROM ${header_columns}
), cells AS (
    SELECT h.*, l.line_no, l.line, l.fields[h.field_no] AS field,
           CASE WHEN NOT usable THEN 'bad_header'
                WHEN len(l.fields) IS DISTINCT FROM width THEN 'malformed' END AS fault
    FROM ${split_lines} l
    JOIN headers h USING (table_name, file_id)
    WHERE NOT l.is_header AND l.line <> ''
), converted AS (
    SELECT *,
           CASE kind WHEN 'char' THEN rtrim(field, ' ') WHEN 'uuid' THEN lower(field) ELSE field END
               AS value,
           regexp_full_match(field, '[+-]?[0-9]+') AS is_number,
           regexp_full_match(field[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field[:4] <> '0000'
               AND try_cast(field[:10] AS DATE) IS NOT NULL AS starts_with_date
    FROM cells
)
SELECT table_name, file_id, line_no, line, fault, column_no, column_name, is_key, field, value,
       CASE WHEN fault IS NOT NULL THEN NULL
            WHEN field IS NULL THEN if(required, 'required', NULL)
            WHEN length(value) > longest THEN 'length'
            WHEN NOT CASE kind
                WHEN 'int' THEN is_number AND try_cast(field AS INTEGER) IS NOT NULL
                WHEN 'bigint' THEN is_number AND try_cast(field AS BIGINT) IS NOT NULL
                WHEN 'boolean' THEN lower(field) IN ('1', '0', 't', 'f', 'true', 'false')
                WHEN 'date' THEN starts_with_date AND length(field) = 10
                WHEN 'timestamp' THEN starts_with_date AND regexp_full_match(
                    field[11:], ' ([01][0-9]|2[0-3])(:[0-5][0-9]){2}([.][0-9]{1,6})?')
                WHEN 'uuid' THEN regexp_full_match(
                    value, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
            END THEN 'type' END AS rule
FROM converted
