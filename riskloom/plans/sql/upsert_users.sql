WITH delivered AS (
    SELECT cells[1] AS id, lower(cells[2]) IN ('1', 't', 'true') AS has_email,
           cells[3] AS phone_country, lower(cells[4]) IN ('1', 't', 'true') AS is_fraudster,
           try_cast(cells[5] AS DATE) AS terms_version,
           try_cast(cells[6] AS TIMESTAMP) AS created_date, cells[7] AS state, cells[8] AS country,
           try_cast(cells[9] AS INTEGER) AS birth_year, cells[10] AS kyc,
           try_cast(cells[11] AS INTEGER) AS failed_sign_in_attempts
    FROM ${checked_lines}
    WHERE table_name = 'users' AND reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY file_id DESC, line_no DESC) = 1
), different AS (
    FROM delivered EXCEPT FROM users
)
SELECT *, if(id IN (SELECT id FROM users), 'updated', 'inserted') AS outcome FROM different
UNION ALL
SELECT *, 'unchanged' FROM users ANTI JOIN different USING (id)
