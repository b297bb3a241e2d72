-- The lines of the files for declared tables. fields is null if a line does not split.
SELECT *, line_no = min(line_no) OVER (PARTITION BY table_name, file_id) AS is_header,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
           nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
       ] END AS fields
FROM csv_lines
WHERE table_name IN (SELECT table_name FROM ${declared_columns})
