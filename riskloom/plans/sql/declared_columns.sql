-- The columns of the five declared tables.
SELECT *
FROM (VALUES
    ('bank_transactions', 1, 'currency', 'char', 3, true, false),
    ('bank_transactions', 2, 'amount', 'bigint', NULL, true, false),
    ('bank_transactions', 3, 'state', 'varchar', 25, true, false),
    ('bank_transactions', 4, 'created_date', 'timestamp', NULL, true, false),
    ('bank_transactions', 5, 'merchant_category', 'varchar', 100, false, false),
    ('bank_transactions', 6, 'merchant_country', 'varchar', 3, false, false),
    ('bank_transactions', 7, 'entry_method', 'varchar', 4, true, false),
    ('bank_transactions', 8, 'user_id', 'uuid', NULL, true, false),
    ('bank_transactions', 9, 'type', 'varchar', 20, true, false),
    ('bank_transactions', 10, 'source', 'varchar', 20, true, false),
    ('bank_transactions', 11, 'id', 'uuid', NULL, true, true),
    ('bank_transactions', 12, 'amount_usd', 'bigint', NULL, true, false),
    ('users', 1, 'id', 'uuid', NULL, true, true),
    ('users', 2, 'has_email', 'boolean', NULL, true, false),
    ('users', 3, 'phone_country', 'varchar', 300, false, false),
    ('users', 4, 'is_fraudster', 'boolean', NULL, true, false),
    ('users', 5, 'terms_version', 'date', NULL, false, false),
    ('users', 6, 'created_date', 'timestamp', NULL, true, false),
    ('users', 7, 'state', 'varchar', 25, true, false),
    ('users', 8, 'country', 'varchar', 2, false, false),
    ('users', 9, 'birth_year', 'int', NULL, false, false),
    ('users', 10, 'kyc', 'varchar', 20, false, false),
    ('users', 11, 'failed_sign_in_attempts', 'int', NULL, false, false),
    ('fraudsters', 1, 'user_id', 'uuid', NULL, false, false),
    ('currency_details', 1, 'ccy', 'varchar', 10, true, true),
    ('currency_details', 2, 'exponent', 'int', NULL, false, false),
    ('currency_details', 3, 'is_crypto', 'boolean', NULL, true, false),
    ('countries', 1, 'code', 'char', 2, false, false),
    ('countries', 2, 'name', 'varchar', 80, false, false),
    ('countries', 3, 'code3', 'char', 3, false, false),
    ('countries', 4, 'numcode', 'int', NULL, false, false),
    ('countries', 5, 'phonecode', 'int', NULL, false, false)
) declared(table_name, column_no, column_name, kind, longest, required, is_key)
