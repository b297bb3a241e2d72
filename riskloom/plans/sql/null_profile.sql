WITH counts AS (
    SELECT count(*) AS total, count(*) - count(COLUMNS(* EXCLUDE (transaction_id)))
    FROM ${joined_transactions}
), shares AS (
    SELECT column_name, null_count, total,
           null_count * 10000 // nullif(total, 0) AS whole,
           2 * (null_count * 10000 % nullif(total, 0)) AS twice_the_rest
    FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME column_name VALUE null_count)
)
SELECT column_name, null_count,
       (whole + (twice_the_rest + whole % 2 > total)::INTEGER) / 100 AS null_percent
FROM shares
