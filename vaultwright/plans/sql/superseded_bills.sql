-- Bills with two or more distinct (amount, issue time) versions.
WITH versions AS (
    SELECT DISTINCT user_id, billing_period, service, tariff,
           CAST(trim(sum) AS DECIMAL(10,2)) AS sum, CAST(created_at AS TIMESTAMP) AS created_at
    FROM stg_billing
    WHERE created_at IS NOT NULL
)
SELECT user_id, billing_period, service, tariff,
       count(*) AS versions,
       min(created_at) AS first_created,
       max(created_at) AS last_created,
       arg_min_null(sum, (created_at, sum IS NULL, sum)) AS first_sum,
       arg_max_null(sum, (created_at, sum IS NOT NULL, sum)) AS last_sum
FROM versions
GROUP BY user_id, billing_period, service, tariff
HAVING count(*) >= 2
