WITH bins AS (
    SELECT (range // 99)::INTEGER AS fraudster, (range % 99 + 1)::INTEGER AS bin FROM range(198)
), amounts AS (
    SELECT fraudster, 99 * (amount_usd - 500) AS scaled
    FROM ${labelled_transactions}
    WHERE amount_usd BETWEEN 500 AND 1500
), counts AS (
    SELECT b.fraudster, bin, count(scaled) AS n
    FROM bins b
    LEFT JOIN amounts a ON a.fraudster = b.fraudster AND scaled >= 1000 * (bin - 1)
                       AND scaled < 1000 * bin + (bin = 99)::INTEGER
    GROUP BY ALL
)
SELECT fraudster, bin, 500 + (bin - 1) * 1000 / 99 AS bin_start, 500 + bin * 1000 / 99 AS bin_end,
       n, n / (1000 / 99) / nullif(sum(n) OVER (PARTITION BY fraudster), 0) AS density
FROM counts
