-- The mean and population deviation of the four numeric inputs; no row without feature rows.
SELECT [avg(failed_sign_in_attempts), avg(age), avg(diff_in_days), avg(amount_usd)] AS means,
       [if(deviation = 0, 1, deviation) FOR deviation IN [
           stddev_pop(failed_sign_in_attempts), stddev_pop(age), stddev_pop(diff_in_days),
           stddev_pop(amount_usd)
       ]] AS scales
FROM ${feature_table}
HAVING count(*) > 0
