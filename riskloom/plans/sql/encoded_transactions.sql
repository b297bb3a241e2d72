-- Every transaction under an encoding that is given as the tables scalings and vocabulary.
WITH hot AS (
    SELECT transaction_id,
           coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
    FROM ${input_categories}
    LEFT JOIN vocabulary USING (attribute, value)
    GROUP BY transaction_id
), inputs AS (
    SELECT *, (SELECT means FROM scalings) AS means, (SELECT scales FROM scalings) AS scales
    FROM ${joined_transactions}
)
SELECT transaction_id, fraudster,
       coalesce((failed_sign_in_attempts - means[1]) / scales[1], 0) AS failed_sign_in_attempts,
       coalesce((age - means[2]) / scales[2], 0) AS age,
       coalesce((diff_in_days - means[3]) / scales[3], 0) AS diff_in_days,
       coalesce((amount_usd - means[4]) / scales[4], 0) AS amount_usd, hot_slots
FROM inputs
JOIN hot USING (transaction_id)
WHERE means IS NOT NULL
