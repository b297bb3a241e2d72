-- One row for each categorical model input of each transaction.
SELECT transaction_id, unnest(range(10)) AS attribute_no,
       unnest(['currency', 'transaction_state', 'type', 'source', 'entry_method', 'is_crypto',
               'merchant_country', 'phone_country', 'user_country', 'kyc']) AS attribute,
       unnest([currency, transaction_state, type, source, entry_method, is_crypto::VARCHAR,
               merchant_country, phone_country, user_country, kyc]) AS value
FROM ${joined_transactions}
