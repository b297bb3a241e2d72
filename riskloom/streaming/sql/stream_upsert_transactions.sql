SELECT id, currency, amount, state, created_date, merchant_category, merchant_country, entry_method,
       user_id, type, source, amount_usd, event_id, received_at,
       count(*) OVER (PARTITION BY id) AS versions
FROM (SELECT DISTINCT * FROM incoming_transactions)
WHERE COLUMNS(* EXCLUDE (merchant_category, merchant_country)) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, event_id DESC) = 1
