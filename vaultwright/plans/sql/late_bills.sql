-- Distinct typed bills issued in another calendar year than their billing period.
WITH bills AS (
    SELECT DISTINCT user_id, billing_period, service, tariff,
           CAST(trim(sum) AS DECIMAL(10,2)) AS sum, CAST(created_at AS TIMESTAMP) AS created_at
    FROM stg_billing
)
SELECT CAST(split_part(billing_period, '-', 1) AS INTEGER) AS billing_year,
       CAST(year(created_at) AS INTEGER) AS created_year,
       count(*) AS bills,
       CAST(sum(sum) AS DECIMAL(20,2)) AS amount
FROM bills
WHERE created_at IS NOT NULL
  AND year(created_at) <> CAST(split_part(billing_period, '-', 1) AS INTEGER)
GROUP BY 1, 2
