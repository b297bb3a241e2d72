SELECT attribute, value, (3 + row_number() OVER (ORDER BY attribute_no, value))::INTEGER AS slot,
       count(*) AS n
FROM ${input_categories}
WHERE transaction_id IN (SELECT id FROM ${feature_table})
GROUP BY attribute_no, attribute, value
