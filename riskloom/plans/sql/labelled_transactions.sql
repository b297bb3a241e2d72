SELECT t.*, (t.user_id IN ${listed_users})::INTEGER AS fraudster, c.ccy, c.exponent, c.is_crypto
FROM bank_transactions t
LEFT JOIN currency_details c ON c.ccy = t.currency
