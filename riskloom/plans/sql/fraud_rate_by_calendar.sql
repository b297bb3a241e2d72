SELECT feature, value, count(*) AS transactions, sum(fraudster)::BIGINT AS fraud_transactions,
       avg(fraudster) AS fraud_rate
FROM (
    UNPIVOT ${joined_transactions} ON month, day, day_of_week, is_weekend, quarter
    INTO NAME feature VALUE value
)
GROUP BY feature, value
