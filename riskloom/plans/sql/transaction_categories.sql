-- One row for each non-null category of each transaction.
SELECT user_id, fraudster, attribute, value
FROM (
    UNPIVOT ${clean_transactions}
    ON currency, state, type, source, entry_method, merchant_category
    INTO NAME attribute VALUE value
)
