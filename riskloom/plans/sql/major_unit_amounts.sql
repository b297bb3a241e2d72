SELECT id, currency, amount, exponent, amount / pow(10, exponent) AS amount_major
FROM ${labelled_transactions}
