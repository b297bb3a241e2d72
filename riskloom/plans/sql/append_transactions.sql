SELECT *, NULL::BIGINT AS file_id FROM bank_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (line_no) FROM ${stream_load_files} ANTI JOIN bank_transactions USING (id)
