SELECT cells[11] AS id, cells[1] AS currency, try_cast(cells[2] AS BIGINT) AS amount,
       cells[3] AS state, try_cast(cells[4] AS TIMESTAMP) AS created_date,
       cells[5] AS merchant_category, cells[6] AS merchant_country, cells[7] AS entry_method,
       cells[8] AS user_id, cells[9] AS type, cells[10] AS source,
       try_cast(cells[12] AS BIGINT) AS amount_usd, file_id, line_no
FROM ${checked_lines}
WHERE table_name = 'bank_transactions' AND reason IS NULL
QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY file_id, line_no) = 1
